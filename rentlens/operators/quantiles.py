"""Exact quantiles for groups of any size.

The built-in ``percentile`` holds all distinct values of a group in a single task's memory. This
module counts equal values first, then computes cumulative counts across as many tasks as the group
needs. For large groups, only values near a requested quantile are sorted: a sample estimates a
bracket around each quantile, and values outside it are only counted (Floyd and Rivest, 1975).
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.numbers import count_true
from rentlens.operators.ordering import with_running_aggregates
from rentlens.operators.skew import (
    BROADCAST_JOIN,
    group_hash,
    has_small_sources,
    lookup,
    max_group_rows,
    settle,
)
from rentlens.sources.scratch import stage

MEDIAN = (Fraction(1, 2),)
QUARTILES = (Fraction(1, 4), Fraction(3, 4))
MIN_MEDIAN_MAX = (Fraction(0), Fraction(1, 2), Fraction(1))

# Bracket margin on either side of a quantile, as a fraction of the group, keyed by the group's
# minimum sample size. Each margin is six standard errors.
_MARGIN_BY_SAMPLE_ROWS = {(3 * parts) ** 2: 1 / parts for parts in (16, 64, 256, 1024)}

# Target number of rows per task when processing small groups.
_SMALL_GROUP_ROWS_PER_TASK = 500_000


def quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[Fraction]
) -> DataFrame:
    """Return one row per group with its non-null count ``n`` and a ``quantiles`` array.

    Quantile p of the SQL expression ``value`` is linearly interpolated at position p(n - 1) of the
    sorted values. Positions use integer arithmetic, so a quantile that falls on a value equals it
    exactly. Groups with no non-null values are omitted.
    """
    return compute_subset_quantiles(df, keys, value, probabilities, ["true"]).drop(
        "subset"
    )


def compute_subset_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Sequence[Fraction],
    subsets: Sequence[str],
    gathered: bool = False,
    repeated_by: str | None = None,
) -> DataFrame:
    """Compute ``quantiles`` for each SQL predicate in ``subsets``, indexed by ``subset``.

    Subsets may overlap. They share one sort, with a running count for each. Set ``gathered`` if all
    groups are small and already bucketed by ``keys``. ``repeated_by`` names a key over which rows
    were replicated; the copies are shuffled to the same partition so that they compress well.
    """
    values = df.selectExpr(
        *keys,
        f"double({value}) AS _value",
        *[
            f"int(({condition}) IS TRUE) AS _weight_{i}"
            for i, condition in enumerate(subsets)
        ],
    ).where("_value IS NOT NULL")
    if gathered:
        return _select_quantiles(
            values, keys, ["_value"], probabilities, len(subsets), True
        )
    if not has_small_sources(values):
        spark = df.sparkSession
        values = settle(values, BROADCAST_JOIN)
        hashed = values.withColumn("_group", group_hash(keys))
        sample_stats = stage(_estimate_brackets(hashed, probabilities))
        brackets = sample_stats.where("_is_large").drop("_rows")
        sample_counts = dict(sample_stats.groupBy("_is_large").sum("_rows").collect())
        n_small_rows = sample_counts.get(False, 0) * max(
            max_group_rows(spark) / min(_MARGIN_BY_SAMPLE_ROWS), 1
        )
        required_tasks = math.ceil(n_small_rows / _SMALL_GROUP_ROWS_PER_TASK)
        n_tasks = max(required_tasks, spark.sparkContext.defaultParallelism)

        def aggregate_small_groups(small_df: DataFrame) -> DataFrame:
            # Values in small groups are mostly distinct, so pre-aggregating only adds a shuffle.
            partition_keys = [key for key in keys if key != repeated_by] or keys
            partitioned = (
                small_df.repartition(n_tasks, *partition_keys) if keys else small_df
            )
            return stage(
                _select_quantiles(
                    partitioned, keys, ["_value"], probabilities, len(subsets), True
                )
            )

        if True not in sample_counts:
            return aggregate_small_groups(values)
        bracketed = _mask_outside_brackets(hashed, brackets, probabilities)
        has_small_groups = False in sample_counts
        large_df = bracketed.where("_is_large") if has_small_groups else bracketed
        result = stage(
            _select_quantiles(
                large_df, keys, ["_zone", "_value"], probabilities, len(subsets)
            )
        )
        # A null quantile means the sampled bracket missed it; fall back to sorting all values.
        if result.where("exists(quantiles, found -> found IS NULL)").isEmpty():
            if has_small_groups:
                return result.unionByName(
                    aggregate_small_groups(bracketed.where("_is_large IS NULL"))
                )
            return result
    return _select_quantiles(values, keys, ["_value"], probabilities, len(subsets))


def compute_medians(
    df: DataFrame, keys: Sequence[str], values: Mapping[str, str]
) -> DataFrame:
    """Return one row per group with the median of each named SQL expression in ``values``.

    ``n`` is the group's largest non-null count across the expressions.
    """
    if len(values) == 1:
        [(name, expr)] = values.items()
        medians = quantiles(df, keys, expr, MEDIAN)
        return medians.selectExpr(*keys, "n", f"quantiles[0] AS {name}")
    values_sql = ", ".join(f"double({expr})" for expr in values.values())
    stacked = df.selectExpr(
        *keys, f"posexplode(array({values_sql})) AS (_measure, _amount)"
    )
    median_cols = [
        F.expr(f"max(if(_measure = {i}, quantiles[0], NULL)) AS {name}")
        for i, name in enumerate(values)
    ]
    medians = compute_subset_quantiles(
        stacked,
        [*keys, "_measure"],
        "_amount",
        MEDIAN,
        ["true"],
        repeated_by="_measure",
    )
    return medians.groupBy(*keys).agg(F.expr("max(n) AS n"), *median_cols)


def compute_weighted_medians(
    counts: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Return each group's median of ``value``, weighted by the ``count`` column, as ``name``."""
    values = counts.selectExpr(
        *keys, f"double({value}) AS _value", "count AS _weight_0"
    )
    medians = _select_quantiles(
        values.where("_value IS NOT NULL"), keys, ["_value"], MEDIAN, 1
    )
    return medians.selectExpr(*keys, f"quantiles[0] AS {name}")


def _estimate_brackets(df: DataFrame, probabilities: Sequence[Fraction]) -> DataFrame:
    """Estimate the bounds (``_lows``, ``_highs``) on each ``_group``'s quantiles from a sample.
    Bounds are null if the group's sample is too small. ``_rows`` is the sampled row count, and
    ``_is_large`` flags groups too large for one task."""
    margins = _MARGIN_BY_SAMPLE_ROWS
    max_rows = max_group_rows(df.sparkSession)
    sample_threshold = min(*margins, max_rows)
    bound_probs = {
        p + sign * margin
        for p in probabilities
        for margin in margins.values()
        for sign in (-1, 1)
    }
    sketch_probs = sorted(prob for prob in bound_probs if 0 < prob < 1)

    def bound_sql(prob: float) -> str:
        if prob in sketch_probs:
            return f"_sketched[{sketch_probs.index(prob)}]"
        return "double('Infinity')" if prob >= 1 else "double('-Infinity')"

    def bounds_array_sql(sign: int) -> str:
        cases = [
            f"WHEN _rows >= {n} THEN array({', '.join(bound_sql(p + sign * margin) for p in probabilities)})"
            for n, margin in reversed(margins.items())
        ]
        return f"CASE {' '.join(cases)} END"

    return (
        df.sample(sample_threshold / max_rows, seed=0)
        .groupBy("_group")
        .agg(
            F.count("*").alias("_rows"),
            F.percentile_approx("_value", sketch_probs).alias("_sketched"),
        )
        .selectExpr(
            "_group",
            "_rows",
            f"_rows >= {sample_threshold} AS _is_large",
            f"{bounds_array_sql(-1)} AS _lows",
            f"{bounds_array_sql(1)} AS _highs",
        )
    )


def _mask_outside_brackets(
    df: DataFrame, brackets: DataFrame, probabilities: Sequence[Fraction]
) -> DataFrame:
    """Null out each ``_value`` of a large group that falls outside all quantile brackets.

    ``_zone`` counts the bracket bounds a value has crossed, so masked values still sort correctly.
    """
    lows_crossed = count_true(
        f"_value >= _lows[{j}]" for j in range(len(probabilities))
    )
    highs_crossed = count_true(
        f"_value > _highs[{j}]" for j in range(len(probabilities))
    )
    return lookup(df, brackets, ["_group"]).withColumns(
        {
            "_zone": F.expr(f"{lows_crossed} + {highs_crossed}"),
            "_value": F.expr(f"if({lows_crossed} = {highs_crossed}, NULL, _value)"),
        }
    )


def _select_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    probabilities: Sequence[Fraction],
    n_subsets: int,
    small_groups: bool = False,
) -> DataFrame:
    subset_ids = range(n_subsets)
    value_counts = values.groupBy(*keys, *order_by).agg(
        *[F.expr(f"sum(_weight_{i}) AS _copies_{i}") for i in subset_ids]
    )
    ranked = with_running_aggregates(
        value_counts,
        keys,
        order_by,
        sums={f"_seen_{i}": f"_copies_{i}" for i in subset_ids},
        totals={f"_n_{i}": f"_copies_{i}" for i in subset_ids},
        small_groups=small_groups,
    )

    def subset_struct_sql(i: int) -> str:
        quantiles_sql = ", ".join(_quantile_sql(prob, i) for prob in probabilities)
        return f"struct({i} AS subset, max(_n_{i}) AS n, array({quantiles_sql}) AS quantiles)"

    return (
        ranked.groupBy(*keys)
        .agg(
            F.expr(f"array({', '.join(map(subset_struct_sql, subset_ids))}) AS _found")
        )
        .selectExpr(*keys, "inline(_found)")
        .where("n > 0")
    )


def _quantile_sql(prob: Fraction, i: int) -> str:
    def value_at(position: str) -> str:
        return (
            f"max(if(_seen_{i} - {position} BETWEEN 1 AND _copies_{i}, _value, NULL))"
        )

    numer = f"(_n_{i} - 1) * {prob.numerator}"
    denom = prob.denominator
    low = value_at(f"{numer} div {denom}")
    high = value_at(f"({numer} + {denom - 1}) div {denom}")
    remainder = f"(max(_n_{i}) - 1) * {prob.numerator} % {denom}"
    interpolated = (
        f"({low} * ({denom} - {remainder}) + {high} * ({remainder})) / {denom}"
    )
    return f"if({low} = {high}, {low}, {interpolated})"
