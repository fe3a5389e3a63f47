"""Helpers for running NumPy kernels on Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentlens.session import ship_package

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the package to the executors and limit the Arrow batch size unless already configured.

    The text kernels use a few dozen bytes of memory per input byte.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], dict], schema: StructType | str
) -> DataFrame:
    """Apply ``kernel``, which returns a dict of columns, to each non-empty batch of ``df``."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(kernel(batch)) for batch in batches if batch.num_rows)

    prepare_tasks(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last."""
    is_boundary = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.concatenate([[0], np.flatnonzero(is_boundary) + 1, [len(keys[0])]])


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch, np.ndarray], dict],
    schema: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply ``kernel`` to batches of complete groups, passing the group boundaries with each.

    Unlike ``applyInArrow``, this handles thousands of small groups in one call. The keys must be
    non-null integers, and the caller must limit the group size.
    """

    def find_group_bounds(batch: pa.RecordBatch) -> np.ndarray:
        return find_run_bounds(*(batch[key].to_numpy() for key in keys))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = None
        for incoming in filter(len, batches):
            batch = (
                incoming if pending is None else pa.concat_batches([pending, incoming])
            )
            bounds = find_group_bounds(batch)[:-1]
            pending = batch.slice(bounds[-1])
            if bounds[-1]:
                yield pa.record_batch(kernel(batch.slice(0, bounds[-1]), bounds))
        if pending is not None:
            yield pa.record_batch(kernel(pending, find_group_bounds(pending)))

    prepare_tasks(df.sparkSession)
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(map_partition, schema)
    )
