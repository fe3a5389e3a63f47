"""Skew-tolerant ranks, running aggregates and as-of joins.

A window sorts each group in a single task. To avoid that, large groups are range-partitioned into
chunks. Each chunk runs its own window, then combines the result with the aggregates of the
preceding chunks.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.operators.skew import (
    group_hash,
    has_small_sources,
    lookup,
    max_group_rows,
    settle,
    size_in_bytes,
)
from rentlens.sources.scratch import stage

# Maps each output column name to the SQL expression to aggregate.
Measures = Mapping[str, str]
Order = Sequence[Column | str]

_MAX_CHUNKS = 16**5
_MIN_HASH_CHUNKS = 16**2
_HASH_CHUNK_BYTES = 16 << 20
_HASH_CHUNKS_PER_TASK = 4


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    *,
    sums: Measures | None = None,
    maxima: Measures | None = None,
    totals: Measures | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` (including the current row) and per-group ``totals``.

    ``order_by`` must be unique within a group. Null keys form their own group. Set
    ``small_groups`` if the groups are known to be small and each is already in a single partition.
    """
    measures = (sums or {}, maxima or {}, totals or {})
    if small_groups:
        return df.withColumns(_build_window_columns(keys, order_by, *measures))
    if has_small_sources(df):
        return _accumulate_within_groups(df, keys, order_by, *measures)

    df, max_rows = settle(df), max_group_rows(df.sparkSession)
    group_sizes = df.groupBy(group_hash(keys).alias("_group")).agg(
        F.expr("count(*) AS _rows")
    )
    large_groups = stage(group_sizes.where(f"_rows > {max_rows}"))
    [[n_large_rows]] = large_groups.agg(F.sum("_rows")).collect()
    if not n_large_rows:
        return _accumulate_within_groups(df, keys, order_by, *measures)

    flagged = lookup(
        df.withColumn("_group", group_hash(keys)), large_groups, ["_group"]
    )
    small_df, large_df = (
        flagged.where(f"_rows IS {check}").select(*df.columns)
        for check in ("NULL", "NOT NULL")
    )
    # Range boundaries are sampled, so materialize the chunks to keep both reads consistent.
    n_chunks = min(math.ceil(n_large_rows / max_rows), _MAX_CHUNKS)
    partitioned = large_df.repartitionByRange(n_chunks, *keys, *order_by)
    chunked = stage(partitioned.withColumn("_chunk", F.spark_partition_id()))
    return _accumulate_across_chunks(chunked, keys, order_by, *measures).unionByName(
        _accumulate_within_groups(small_df, keys, order_by, *measures)
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    data_type: str = "int",
) -> DataFrame:
    """Add a 1-based row number within each group, or over the whole table if ``keys`` is empty."""
    ranked = with_running_aggregates(df, keys, order_by, sums={output_col: "1"})
    return ranked.withColumn(output_col, F.expr(f"cast({output_col} AS {data_type})"))


def with_shuffled_position(
    df: DataFrame,
    keys: Sequence[str],
    hash_input: str,
    tiebreaker: str,
    n_tasks: int = 0,
) -> DataFrame:
    """Permute each group deterministically by the MD5 of the SQL expression ``hash_input``.

    Adds a 0-based ``position``. Digests are uniformly distributed, so their leading digits serve
    as chunk ids and no sampling is needed. ``keys`` must not be null. Pass ``n_tasks`` if the
    number of tasks the data needs is already known.
    """
    required_chunks = max(
        size_in_bytes(df) // _HASH_CHUNK_BYTES, n_tasks * _HASH_CHUNKS_PER_TASK
    )
    n_chunks = min(max(required_chunks, _MIN_HASH_CHUNKS), _MAX_CHUNKS)
    n_digits = len(f"{n_chunks - 1:x}")
    chunk_keys = ["_chunk", *keys]
    hashed = df.selectExpr(
        "*", f"int(conv(left(md5({hash_input}), {n_digits}), 16, 10)) AS _chunk"
    )
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_chunk"))
    offsets = (
        hashed.groupBy(*chunk_keys)
        .count()
        .withColumn("_start", running_count - F.col("count"))
    )
    # Digests do not compress, so recompute them after the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*chunk_keys).orderBy(F.md5(F.expr(hash_input)), tiebreaker)
    )
    partitioned = (
        hashed.repartition(n_tasks, *chunk_keys)
        if n_tasks
        else hashed.repartition(*chunk_keys)
    )
    return (
        partitioned.withColumn("_place", row_number)
        .join(offsets.drop("count"), chunk_keys, "left")
        .select(*df.columns, F.expr("_start + _place - 1 AS position"))
    )


def aggregate_as_of(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    probe_id_col: str,
    *,
    sums: Measures | None = None,
    maxima: Measures | None = None,
) -> DataFrame:
    """Add to each probe row the ``sums`` and ``maxima`` of its group's facts as of ``as_of_col``.

    Both sides are unioned and sorted, which avoids joining probes to individual facts. The new
    columns are null if there is no fact at or before the probe. Null keys never match.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregated_facts = (
        facts.dropna(subset=[*keys, as_of_col])
        .groupBy(*keys, as_of_col)
        .agg(*_build_aggregates("sum", sums), *_build_aggregates("max", maxima))
    )
    merged = with_running_aggregates(
        probes.unionByName(aggregated_facts, allowMissingColumns=True),
        keys,
        [as_of_col, F.asc_nulls_first(probe_id_col)],
        sums=_as_columns(sums),
        maxima=_as_columns(maxima),
    )
    return merged.where(f"{probe_id_col} IS NOT NULL")


def _build_aggregates(agg_func: str, measures: Measures) -> list[Column]:
    return [F.expr(f"{agg_func}({expr}) AS {name}") for name, expr in measures.items()]


def _as_columns(measures: Measures) -> Measures:
    return {name: name for name in measures}


def _build_window_columns(
    keys: Sequence[str],
    order_by: Order,
    sums: Measures,
    maxima: Measures,
    totals: Measures,
    last_row: int = Window.currentRow,
) -> dict[str, Column]:
    # Leading with the hash lets the sort distinguish most groups without comparing their keys.
    window = Window.partitionBy(group_hash(keys), *keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, last_row)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        **{
            name: F.expr(f"sum({expr})").over(running_window)
            for name, expr in sums.items()
        },
        **{
            name: F.expr(f"max({expr})").over(running_window)
            for name, expr in maxima.items()
        },
        **{
            name: F.expr(f"sum({expr})").over(full_window)
            for name, expr in totals.items()
        },
    }


def _accumulate_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Order, *measures: Measures
) -> DataFrame:
    """Apply one window per group, partitioned so that grouping by ``keys`` needs no new shuffle."""
    partitioned = df.repartition(*keys) if keys else df
    return partitioned.withColumns(_build_window_columns(keys, order_by, *measures))


def _accumulate_across_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    sums: Measures,
    maxima: Measures,
    totals: Measures,
) -> DataFrame:
    chunk_key = F.struct(*keys, "_chunk").alias("_piece")
    per_chunk = df.groupBy(*keys, "_chunk").agg(
        *_build_aggregates("sum", {**sums, **totals}), *_build_aggregates("max", maxima)
    )
    carry_cols = _build_window_columns(
        keys, ["_chunk"], *map(_as_columns, (sums, maxima, totals)), last_row=-1
    )
    carry_df = per_chunk.select(
        chunk_key,
        F.struct(*[col.alias(name) for name, col in carry_cols.items()]).alias(
            "_carried"
        ),
    )
    combined_exprs = {
        **{n: f"coalesce({n} + _carried.{n}, {n}, _carried.{n})" for n in sums},
        **{n: f"greatest({n}, _carried.{n})" for n in maxima},
        **{n: f"_carried.{n}" for n in totals},
    }
    return (
        df.select("*", chunk_key)
        .withColumns(_build_window_columns(["_piece"], order_by, sums, maxima, {}))
        .join(carry_df, "_piece", "left")
        .withColumns({name: F.expr(expr) for name, expr in combined_exprs.items()})
        .drop("_piece", "_chunk", "_carried")
    )
