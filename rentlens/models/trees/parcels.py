"""Compression of the training rows that are shuffled to a forest's branches.

Every tree shuffles its own copy of the rows, so their size determines a forest's disk usage.
Row-major data compresses poorly, whereas a columnar layout split into byte planes is highly
repetitive.
"""

import struct

import numpy as np
import pyarrow as pa

# Batch size for partitioning rows by branch, large enough that payloads are worth compressing.
DIVIDED_ROWS = 1 << 18

# Row count, column count and bytes per value.
_HEADER = struct.Struct("<IHB")


def compress_array(values: np.ndarray) -> bytes:
    """Losslessly compress a non-empty 1-D or 2-D numeric array."""
    columns = np.ascontiguousarray(values.reshape(len(values), -1).T).view(
        f"u{values.itemsize}"
    )
    column_mins = columns.min(axis=1, keepdims=True)
    offsets = columns - column_mins
    offsets = offsets.astype(np.min_scalar_type(offsets.max()))
    byte_planes = offsets.view(np.uint8).reshape(-1, offsets.itemsize).T
    header = _HEADER.pack(len(values), len(columns), offsets.itemsize)
    return (
        header
        + column_mins.tobytes()
        + pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
    )


def restored(payload: bytes, dtype: type) -> np.ndarray:
    """Decompress a ``compress_array`` payload of the given dtype. The result is always 2-D."""
    n_rows, n_columns, itemsize = _HEADER.unpack_from(payload)
    column_mins = np.frombuffer(
        payload, f"u{np.dtype(dtype).itemsize}", n_columns, _HEADER.size
    )
    body = payload[_HEADER.size + column_mins.nbytes :]
    byte_planes = np.frombuffer(
        pa.decompress(body, itemsize * n_columns * n_rows, "zstd"), np.uint8
    )
    offsets = np.stack(byte_planes.reshape(itemsize, n_columns, n_rows), -1).view(
        f"u{itemsize}"
    )[..., 0]
    return np.ascontiguousarray((offsets + column_mins[:, None]).T).view(dtype)
