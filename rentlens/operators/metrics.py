"""Error metrics for rent predictions.

Inputs must have ``actual_rent`` and ``predicted_rent`` columns. ``keys`` are the grouping columns
that identify each set of predictions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.numbers import is_positive
from rentlens.operators.ordering import with_rank
from rentlens.operators.quantiles import compute_medians
from rentlens.operators.skew import lookup, settle
from rentlens.sources.scratch import stage

# Bands of actual rent for the error breakdown, mapped to their inclusive lower bounds.
RENT_BANDS = {
    "under Rs 10k": 0,
    "Rs 10k–20k": 10_000,
    "Rs 20k–40k": 20_000,
    "Rs 40k–1L": 40_000,
    "Rs 1L and above": 100_000,
}

IS_USABLE = f"actual_rent > 0 AND {is_positive('predicted_rent')}"

_ERROR = "(actual_rent - predicted_rent)"
_RELATIVE_ERROR = f"try_divide(abs{_ERROR}, actual_rent)"

# Metrics that support single-pass partial aggregation, including on streaming DataFrames.
_AGGREGATES = {
    "n_predictions": "count(*)",
    "rmse": f"sqrt(avg({_ERROR} * {_ERROR}))",
    "mae": f"avg(abs{_ERROR})",
    "r2": f"1 - try_divide(avg({_ERROR} * {_ERROR}), var_pop(actual_rent))",
    "within_20_pct": f"100 * avg(int({_RELATIVE_ERROR} <= 0.2D))",
}


def get_usable_predictions(log_df: DataFrame) -> DataFrame:
    """Keep rows where both rents are finite and positive, deduplicated by ``prediction_id``."""
    return log_df.where(IS_USABLE).dropDuplicates(["prediction_id"])


def compute_error_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return one row per group with the requested metrics.

    Supported metrics are n_predictions, rmse, mae, r2 (null when all actual rents are equal),
    within_20_pct, and mdape (the exact median absolute percentage error).
    """
    metric_dfs = []
    if agg_exprs := [
        F.expr(f"{_AGGREGATES[name]} AS {name}") for name in metrics if name != "mdape"
    ]:
        metric_dfs.append(df.groupBy(*keys).agg(*agg_exprs))
    if "mdape" in metrics:
        medians_df = compute_medians(df, keys, {"share": _RELATIVE_ERROR})
        metric_dfs.append(medians_df.selectExpr(*keys, "100 * share AS mdape"))
    if len(metric_dfs) == 1:
        return metric_dfs[0]
    # Use a struct as a null-safe join key, so groups with null keys still match their median.
    agg_df, mdape_df = (
        metric_df.withColumn("_group", F.struct(*keys)) for metric_df in metric_dfs
    )
    return agg_df.join(mdape_df.drop(*keys), "_group", "left").selectExpr(
        *keys, *metrics
    )


def error_breakdown(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute error metrics overall, by ``city`` and by band of actual rent."""
    band_cases = " ".join(
        f"WHEN actual_rent >= {lower_bound} THEN '{label}'"
        for label, lower_bound in reversed(RENT_BANDS.items())
    )
    stacked_df = df.selectExpr(
        *keys,
        "actual_rent",
        "predicted_rent",
        f"""stack(3,
                  'Overall', 'All test homes',
                  'City', coalesce(city, '(none)'),
                  'Rent band', CASE {band_cases} END
            ) AS (group_name, group_value)""",
    )
    metrics = ["n_predictions", "mae", "rmse", "mdape", "within_20_pct"]
    return compute_error_metrics(
        stacked_df, [*keys, "group_name", "group_value"], metrics
    )


def with_worst_cities(
    breakdown_df: DataFrame, keys: Sequence[str], top_n: int = 2
) -> DataFrame:
    """Flag the ``top_n`` cities with the highest RMSE in each breakdown as ``worst_city``."""
    ranked_df = with_rank(
        breakdown_df, [*keys, "group_name"], [F.desc("rmse"), "group_value"], "_rank"
    )
    return ranked_df.selectExpr(
        "* EXCEPT (_rank)", f"group_name = 'City' AND _rank <= {top_n} AS worst_city"
    )


def residual_histogram(
    df: DataFrame, keys: Sequence[str], bin_width: int = 2_500, limit: int = 50_000
) -> DataFrame:
    """Count residuals in bins from ``-limit`` to ``limit``, clipping outliers into the end bins."""
    last_bin_start = limit - bin_width
    clipped = f"least(greatest({_ERROR}, {-limit}), {last_bin_start})"
    return (
        df.groupBy(
            *keys,
            F.expr(f"int(floor({clipped} / {bin_width})) * {bin_width} AS bin_start"),
        )
        .count()
        .groupBy(*keys)
        .agg(
            F.expr("map_from_entries(collect_list(struct(bin_start, count))) AS counts")
        )
        .selectExpr(
            "*",
            f"explode(sequence({-limit}, {last_bin_start}, {bin_width})) AS bin_start",
        )
        .selectExpr(
            *keys,
            "bin_start",
            f"bin_start + {bin_width} AS bin_end",
            "coalesce(counts[bin_start], 0) AS n_predictions",
            f"bin_start IN ({-limit}, {last_bin_start}) AS open_ended",
        )
    )


def actual_vs_predicted(df: DataFrame, keys: Sequence[str], run_key: str) -> DataFrame:
    """Add the ``residual`` (positive for underpredictions) and axis limits for plotting.

    ``axis_low`` and ``axis_high`` pad the minimum and maximum rent of the row's group by 10%;
    ``run_axis_low`` and ``run_axis_high`` do the same for its run. Keys must be non-null.
    """
    df = settle(df)
    run_limits_df = df.groupBy(*keys, run_key).agg(
        F.expr("0.9D * min(least(actual_rent, predicted_rent)) AS run_axis_low"),
        F.expr("1.1D * max(greatest(actual_rent, predicted_rent)) AS run_axis_high"),
    )
    group_window = Window.partitionBy(*keys)
    limits_df = run_limits_df.withColumns(
        {
            "axis_low": F.min("run_axis_low").over(group_window),
            "axis_high": F.max("run_axis_high").over(group_window),
        }
    )
    return lookup(df, stage(limits_df), [*keys, run_key]).selectExpr(
        *df.columns,
        f"{_ERROR} AS residual",
        *[
            f"{prefix}axis_{bound}"
            for prefix in ("", "run_")
            for bound in ("low", "high")
        ],
    )
