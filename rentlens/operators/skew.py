"""Size checks, and join and aggregation operators that handle data skew."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.barriers import pushdown_barrier
from rentlens.sources.scratch import stage

# Session config keys: the broadcast size threshold, and the maximum number of rows of one group
# that a single task processes.
SMALL_TABLE_BYTES = "spark.rentlens.smallTableBytes"
MAX_GROUP_ROWS = "spark.rentlens.maxGroupRows"

# Hot keys are hashed into this many slots, which bounds the size of the broadcast hot-key table.
_SLOTS = 1 << 20
_SAMPLED_ROWS_PER_TASK = 200
# This many salts per shuffle partition is enough to spread a key across all tasks.
_SALTS_PER_PARTITION = 8

_AGGREGATED_ROWS_PER_TASK = 200_000

BROADCAST_JOIN = "BroadcastJoin"

Step = Callable[[DataFrame], DataFrame]


def max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS, "250000"))


def _small_table_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_TABLE_BYTES, str(16 << 20)))


def size_in_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``, based on its source files. Does not run a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def has_small_sources(rows: DataFrame) -> bool:
    """Return whether every source table of ``rows`` is within the small-table threshold.

    Spark's output estimate is not enough: it is far too low for arrays and well-compressed columns.
    """
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]
    return max(sizes) <= _small_table_bytes(rows.sparkSession)


def _can_broadcast(table: DataFrame) -> bool:
    max_bytes = _small_table_bytes(table.sparkSession)
    return has_small_sources(table) and size_in_bytes(table) <= max_bytes


def _is_scan(rows: DataFrame, *allowed_nodes: str) -> bool:
    """Return whether the optimized plan contains only file scans and ``allowed_nodes``."""
    plans = [rows._jdf.queryExecution().optimizedPlan()]
    while plans:
        plan = plans.pop()
        node_name = plan.nodeName()
        if node_name == "Join" and "broadcast" in plan.hint().toString():
            node_name = BROADCAST_JOIN
        if node_name not in (*allowed_nodes, "LogicalRelation"):
            return False
        children = plan.children()
        plans += [children.apply(i) for i in range(children.size())]
    return True


def settle(rows: DataFrame, *extra_nodes: str) -> DataFrame:
    """Materialize ``rows`` for reuse, unless its sources are small or it needs no shuffle."""
    allowed_nodes = "Project", "Filter", "Generate", "Expand", "Union", *extra_nodes
    return (
        rows
        if has_small_sources(rows) or _is_scan(rows, *allowed_nodes)
        else stage(rows)
    )


def group_hash(keys: Sequence[str]) -> Column:
    """Hash the grouping keys. Supports null keys and an empty key list. Hashes may collide."""
    return F.xxhash64(F.lit(0), *keys)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``table`` is small; otherwise let Spark choose the join strategy."""
    return F.broadcast(table) if _can_broadcast(table) else table


def _slot(keys: Sequence[str]) -> Column:
    return F.pmod(group_hash(keys), F.lit(_SLOTS)).alias("_slot")


def _find_hot_key_slots(
    rows: DataFrame, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    """Return the slot and salt count (``_salts``) of each key with too many rows for one task.

    A sample is sufficient: the salt count affects a join's load balance, never its result.
    """
    max_rows = max_group_rows(rows.sparkSession)
    sample_threshold = min(_SAMPLED_ROWS_PER_TASK, max_rows)
    counts = (
        rows.select(*keys)
        .sample(sample_threshold / max_rows, seed=0)
        .groupBy(*keys)
        .count()
    )
    n_salts = F.least(
        F.ceil(F.max("count") / sample_threshold),
        F.lit(_SALTS_PER_PARTITION * n_partitions),
    )
    return (
        counts.where(f"count > {sample_threshold}")
        .groupBy(_slot(keys))
        .agg(n_salts.alias("_salts"))
    )


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def tasks_and_hot_keys(
    rows: DataFrame, keys: Sequence[str], prepare: Step = _identity
) -> tuple[int, Column | None]:
    """Estimate the number of fixed-size tasks for ``prepare(rows)`` and build a hot-key predicate
    (None if there are no hot keys). ``prepare`` is applied only to a sample of the rows.
    """
    spark = rows.sparkSession
    max_rows = max_group_rows(spark)
    sample_threshold = min(_SAMPLED_ROWS_PER_TASK, max_rows)
    counts = (
        prepare(rows.sample(sample_threshold / max_rows, seed=0))
        .groupBy(_slot(keys))
        .count()
    )
    hot_slots_agg = F.expr(
        f"collect_list(_slot) FILTER (WHERE count > {sample_threshold})"
    )
    [(n_sampled, hot_slots)] = counts.agg(
        F.expr("coalesce(sum(count), 0)"), hot_slots_agg
    ).collect()
    required_tasks = math.ceil(
        n_sampled * max_rows / sample_threshold / _AGGREGATED_ROWS_PER_TASK
    )
    n_tasks = max(required_tasks, spark.sparkContext.defaultParallelism)
    return n_tasks, _slot(keys).isin(hot_slots) if hot_slots else None


def reduce_by_key(
    rows: DataFrame, keys: Sequence[str], aggregate: Step, prepare: Step = _identity
) -> DataFrame:
    """Apply ``aggregate``, an aggregation by ``keys``, to data where most keys have few rows.

    Map-side aggregation saves little on such data, and holds a whole input split in memory or
    spills it, so the rows are first repartitioned into fixed-size tasks. Only hot keys, detected
    by sampling, are aggregated map-side. The sample never affects the result.

    Pass expensive row-level preprocessing as ``prepare``, so that the sampling pass does not run
    it on every row.
    """
    if rows.isStreaming or has_small_sources(rows):
        return aggregate(prepare(rows))
    rows = settle(rows)
    n_tasks, is_hot = tasks_and_hot_keys(rows, keys, prepare)
    rows = prepare(rows)
    if is_hot is None:
        return aggregate(rows.repartition(n_tasks, *keys))
    flagged = rows.withColumn("_is_hot", is_hot).withColumn(
        "_is_hot", F.expr(pushdown_barrier("_is_hot"))
    )
    regular_df, hot_df = (
        flagged.where(condition).drop("_is_hot")
        for condition in ("NOT _is_hot", "_is_hot")
    )
    return aggregate(regular_df.repartition(n_tasks, *keys)).unionByName(
        aggregate(hot_df)
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed, to a lookup ``table`` with few rows per key.

    A small table is broadcast. Otherwise hot keys are salted in proportion to their row counts,
    and only the rows of ``table`` in a hot key's slot are replicated.
    ``how`` is 'left' or 'inner'. Null keys never match.
    """
    spark, keys = rows.sparkSession, list(keys)
    if not (_can_broadcast(table) or _is_scan(table, "Project")):
        table = stage(table)
    if _can_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)

    # If each partition of the table is small, use a shuffle hash join to avoid sorting.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    can_hash_join = size_in_bytes(table) <= n_partitions * _small_table_bytes(spark)
    strategy = "shuffle_hash" if can_hash_join else "merge"

    rows = settle(rows)
    hot_slots = stage(_find_hot_key_slots(rows, keys, n_partitions))
    if hot_slots.isEmpty():
        return rows.join(table.hint(strategy), keys, how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        flagged = df.select("*", _slot(keys)).join(
            F.broadcast(hot_slots), "_slot", "left"
        )
        return flagged.fillna({"_salts": 1}).drop("_slot")

    # Derive the salt from row content and partition id, so it is stable across task retries while
    # identical rows from different partitions are still spread out.
    hashable_cols = [name for name, data_type in rows.dtypes if "map<" not in data_type]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), "_salts")
    salted = with_salt_count(rows).withColumn("_salt", salt)
    replicated = with_salt_count(table).withColumn(
        "_salt", F.expr("explode(sequence(0, _salts - 1))")
    )
    joined = salted.join(
        replicated.drop("_salts").hint(strategy), [*keys, "_salt"], how
    )
    return joined.drop("_salt", "_salts")
