"""Stage intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once are staged instead of cached: a materialized table survives
executor loss, truncates the lineage, and gives Spark accurate size statistics for join planning.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rentlens.errors import MissingInputError
from rentlens.sources.files import Location

# Compression codec for tables that repeat every listing per seed or per model.
COMPACT = "zstd"

_application_folders: dict[str, str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.partition("[")[0] != "local":
        raise MissingInputError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    folder = folder or tempfile.mkdtemp(prefix="rentlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def _get_scratch_folder(spark: SparkSession) -> Location:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        checkpoint_folder = Location(spark, _get_checkpoint_folder(spark))
        _application_folders[app_id] = checkpoint_folder.subfolder_until_exit(
            "rentlens"
        ).path
    return Location(spark, _block_folder.get() or _application_folders[app_id])


def scratch_location(spark: SparkSession, label: str, suffix: str = "") -> Location:
    """Return a unique path in shared storage. It is deleted when the application, or the enclosing
    ``short_lived_scratch`` context, exits."""
    return _get_scratch_folder(spark) / f"{label}-{uuid4().hex}{suffix}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in this context on exit, so long-running jobs do not fill the disk."""
    with _get_scratch_folder(spark).temporary_subfolder("block") as folder:
        token = _block_folder.set(folder.path)
        try:
            yield
        finally:
            _block_folder.reset(token)


def _write_and_reload(
    rows: DataFrame, location: Location, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(location.path, compression=compression)
    return location.spark.read.schema(rows.schema).parquet(location.path)


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table and return that table."""
    return _write_and_reload(
        rows, scratch_location(rows.sparkSession, "table"), compression
    )


def stage_bucketed(
    rows: DataFrame, num_buckets: int, keys: list[str], sort_cols: list[str]
) -> DataFrame:
    """Stage ``rows`` as a sorted, bucketed table, so joining or grouping by ``keys`` needs no shuffle.

    Spark reads bucketing metadata only from the catalog, so the table is registered there until it
    has been loaded as a DataFrame.
    """
    spark = rows.sparkSession
    table_name = f"rentlens_{uuid4().hex}"
    path = scratch_location(spark, "table").path
    writer = rows.write.bucketBy(num_buckets, keys).sortBy(sort_cols)
    writer.saveAsTable(table_name, "parquet", path=path, compression=COMPACT)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def stage_result(spark: SparkSession, build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build_fn`` and delete any intermediate tables that it staged."""
    location = scratch_location(spark, "table")
    with short_lived_scratch(spark):
        return _write_and_reload(build_fn(), location)
