"""Token id files in the seekable Zstandard format, which any zstd tool decompresses as one stream.

File layout (all numbers are little-endian):

- independently compressed data frames, each holding the token ids of complete documents;
- a skippable frame with the token id width in bytes and a catalogue of the documents;
- a skippable frame with the seek table: the compressed size, decompressed size and content checksum
  of each frame above, then a footer with the frame count, a descriptor and a magic number.
"""

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from rentlens.errors import DataMismatchError, InvalidInput
from rentlens.llm.ragged import Ragged, lengths_to_offsets
from rentlens.llm.tasks import find_run_bounds

# Zstandard seekable format constants, and the magic number of the catalogue's skippable frame.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_CATALOGUE_FRAME_MAGIC = 0x184D2A50

_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_FRAME_DTYPE = np.dtype(
    [("size", "<u4"), ("unpacked_size", "<u4"), ("checksum", "<u4")]
)
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("frame", "<u4")]
)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _encode_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def write_documents(
    stream: BinaryIO,
    documents: Iterable[tuple[int | None, np.ndarray]],
    id_bytes: int,
    frame_tokens: int,
) -> np.ndarray:
    """Write a complete file and return its catalogue. Frames flush on reaching ``frame_tokens``."""
    compressor = zstandard.ZstdCompressor()
    frames, catalogue, pending, pending_tokens = [], [], [], 0

    def flush_frame() -> None:
        ids = np.concatenate(pending)
        if not ((ids >= 0) & (ids < 1 << 8 * id_bytes)).all():
            raise InvalidInput(
                f"A token id is null, negative or too large for {id_bytes} bytes."
            )
        content = ids.astype(f"<u{id_bytes}").tobytes()
        stream.write(frame := compressor.compress(content))
        frames.append((len(frame), len(content), _checksum(content)))

    for doc_id, ids in documents:
        catalogue.append((doc_id or 0, doc_id is not None, len(ids), len(frames)))
        pending.append(ids)
        pending_tokens += len(ids)
        if pending_tokens >= frame_tokens:
            flush_frame()
            pending, pending_tokens = [], 0
    if pending:
        flush_frame()

    entries = np.array(catalogue, _DOCUMENT_DTYPE)
    metadata = bytes([id_bytes]) + entries.tobytes()
    metadata = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
    stream.write(frame := _encode_skippable_frame(_CATALOGUE_FRAME_MAGIC, metadata))
    frames.append((len(frame), 0, _checksum(b"")))
    footer = _FOOTER.pack(len(frames), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
    stream.write(
        _encode_skippable_frame(
            _SEEK_TABLE_MAGIC, np.array(frames, _FRAME_DTYPE).tobytes() + footer
        )
    )
    return entries


class SeekableFile:
    """Random-access reader for one token file. Corrupt data raises ``DataMismatchError``.

    ``catalogue`` lists the documents, and ``starts`` holds each document's token offset.
    """

    def __init__(self, stream: BinaryIO, name: str):
        self._stream, self._name = stream, name
        self._decompressor = zstandard.ZstdDecompressor()
        self._frames = self._read_seek_table()
        self._offsets = lengths_to_offsets(self._frames["size"])
        metadata = self._unpack(
            self._offsets[-2] + _SKIPPABLE_HEADER.size, self._offsets[-1]
        )
        self._id_type = np.dtype(f"<u{metadata[0]}")
        self._frame_starts = (
            lengths_to_offsets(self._frames["unpacked_size"]) // self._id_type.itemsize
        )
        self.catalogue = np.frombuffer(metadata, _DOCUMENT_DTYPE, offset=1)
        self.starts = lengths_to_offsets(self.catalogue["n_tokens"])

    def _require(self, is_valid: bool, section: str) -> None:
        if not is_valid:
            raise DataMismatchError(
                f"The token file {self._name} has a damaged {section}."
            )

    def _read(self, start: int, end: int) -> bytes:
        self._require(0 <= start <= end, "seek table")
        self._stream.seek(int(start))
        return self._stream.read(int(end - start))

    def _read_seek_table(self) -> np.ndarray:
        end = self._stream.seek(0, 2) - _FOOTER.size
        n_frames, *signature = _FOOTER.unpack(self._read(end, end + _FOOTER.size))
        self._require(
            n_frames > 0 and signature == [_CHECKSUM_FLAG, _SEEKABLE_MAGIC],
            "seek table",
        )
        start = end - n_frames * _FRAME_DTYPE.itemsize
        frames = np.frombuffer(self._read(start, end), _FRAME_DTYPE)
        self._require(
            frames["size"].sum() + _SKIPPABLE_HEADER.size == start, "seek table"
        )
        return frames

    def _unpack(self, start: int, end: int) -> bytes:
        decompressor = self._decompressor.decompressobj()
        try:
            content = decompressor.decompress(self._read(start, end))
        except zstandard.ZstdError as error:
            raise DataMismatchError(
                f"The token file {self._name} has a damaged frame."
            ) from error
        self._require(decompressor.eof, "frame")
        return content

    def read(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, Ragged]]:
        """Yield (rows, token ids) per frame for ascending catalogue ``rows``. Skip other frames."""
        if not len(rows):
            return
        for frame_rows in Ragged(rows, find_run_bounds(self.catalogue["frame"][rows])):
            frame = int(self.catalogue["frame"][frame_rows[0]])
            content = self._unpack(self._offsets[frame], self._offsets[frame + 1])
            _, expected_size, checksum = self._frames[frame]
            self._require(
                (len(content), _checksum(content)) == (expected_size, checksum), "frame"
            )
            bounds = (
                self.starts[frame_rows[0] : frame_rows[-1] + 2]
                - self._frame_starts[frame]
            )
            documents = Ragged(np.frombuffer(content, self._id_type), bounds)
            yield frame_rows, documents.take(frame_rows - frame_rows[0])
