"""Read tables as streams and start the queries that consume them."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentlens.operators.skew import size_in_bytes
from rentlens.settings import SCORES
from rentlens.sources.scratch import scratch_location, short_lived_scratch
from rentlens.sources.store import Store
from rentlens.sources.tables import (
    LISTING_FIELDS,
    REQUEST_LABELS,
    read_table,
    require_path,
    table_path,
)

# Schemas of the tables that can be streamed.
SCHEMAS = {
    "listings": {"listing_id": "bigint", **LISTING_FIELDS},
    "estimate_requests": {
        "request_id": "bigint",
        "session_id": "bigint",
        "requested_at": "timestamp",
        **dict.fromkeys(REQUEST_LABELS, "string"),
    },
    "result_submissions": {
        "submission_id": "bigint",
        "study_id": "bigint",
        "submitted_at": "timestamp",
        "model_name": "string",
        **dict.fromkeys(SCORES, "string"),
    },
    "archived_predictions": {
        "prediction_id": "bigint",
        "model_key": "string",
        "split_name": "string",
        "actual_rent": "bigint",
        "predicted_rent": "double",
        "scored_at": "timestamp",
    },
}

# Rows can arrive arbitrarily late, so state never expires. Store it on disk in RocksDB instead of
# on the heap, unless the session overrides these settings.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_REPLAY_FILE_BYTES = 64 << 20


def read_stream(
    spark: SparkSession, table: str, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of ``table``."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    path = require_path(spark, input_dir, f"the inbox of '{table}'")
    return spark.readStream.schema(schema).options(**options).parquet(path)


def replay(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of batches, in no particular order, for a backfill.

    Batches consist of whole files, so a table with too few files is first repartitioned into a
    scratch copy.
    """
    df = read_table(spark, data_dir, table)
    if (num_files := len(df.inputFiles())) >= num_batches:
        return read_stream(
            spark,
            table,
            table_path(data_dir, table),
            math.ceil(num_files / num_batches),
        )
    files_per_batch = max(
        math.ceil(size_in_bytes(df) / num_batches / _REPLAY_FILE_BYTES), 2
    )
    input_dir = scratch_location(spark, "inbox").path
    df.repartition(num_batches * files_per_batch).write.parquet(input_dir)
    return read_stream(spark, table, input_dir, files_per_batch)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key``, no matter how often or how late it is redelivered.

    Unlike ``dropDuplicates``, this uses partial aggregation to reduce duplicates of a hot key before
    the shuffle. The state holds the timestamp of the batch in which each key first appeared, and
    only that batch emits the row. A batch that is retried after a failure keeps its timestamp.
    """
    arrival = F.struct(
        F.current_timestamp().alias("batch_time"), F.struct("*").alias("row")
    )
    arrivals = stream.select(key, arrival.alias("arrival"))
    first_seen = arrivals.groupBy(key).agg(F.min("arrival").alias("first"))
    return first_seen.where(F.col("first.batch_time") == F.current_timestamp()).select(
        "first.row.*"
    )


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes the new and updated rows of each batch to ``write_batch``.

    Progress is checkpointed in the store under ``name``, so a restart resumes where the last run
    stopped. With a trigger ``interval`` such as '1 minute' the query runs indefinitely; otherwise
    it stops after processing all available data.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(store.spark):
            write_batch(batch_df, batch_id)

    conf = store.spark.conf
    unset_keys = [key for key in _STATE_DEFAULTS if conf.get(key, None) is None]
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    try:
        for key in unset_keys:
            conf.set(key, _STATE_DEFAULTS[key])
        return writer.option(
            "checkpointLocation", (store.folder / f"streams/{name}").path
        ).start()
    finally:
        for key in unset_keys:
            conf.unset(key)
