"""Target encoding of locality by mean log rent, computed out-of-fold to prevent target leakage.

Each locality's mean is shrunk towards the overall mean, more strongly for small samples and high
variance. Training rows use the encoding learned from the other folds; all other rows use the
encoding learned from all folds. All six versions are computed in a single aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.literals import constant
from rentlens.settings import FOLDS

# Version k of a statistic excludes inner fold k. This version includes every fold.
ALL_FOLDS = FOLDS
VERSIONS = range(FOLDS + 1)

# Mean and population variance of ln(1 + rent), indexed by fit and version.
Moments = Sequence[Sequence[dict]]

# Log rents are centred on this typical value before summing, to keep the variance numerically
# stable. Any variance below the tolerance is treated as rounding error.
_CENTRE = 10
_TOLERANCE = 1e-12
_TERMS = {"n": "1", "sum": "y", "squares": "y * y"}


def aggregate_version_sums(
    train_df: DataFrame, keys: Sequence[str], target: str
) -> DataFrame:
    """Compute each version's count, sum and sum of squares by ``keys``, including null keys."""
    agg_exprs = [
        F.expr(f"sum(if(inner_fold = {k}, 0, {term})) AS {name}_{k}")
        for k in VERSIONS
        for name, term in _TERMS.items()
    ]
    centred_df = train_df.selectExpr("*", f"{target} - {_CENTRE} AS y")
    return centred_df.groupBy(*keys).agg(*agg_exprs)


def _mean_sql(k: int) -> str:
    return f"{_CENTRE} + try_divide(sum_{k}, n_{k})"


def _variance_sql(k: int) -> str:
    return f"greatest(try_divide(squares_{k} - try_divide(sum_{k} * sum_{k}, n_{k}), n_{k}), 0)"


def compute_overall_moments(sums_df: DataFrame, n_fits: int) -> Moments:
    """Compute moments over all training rows. Empty versions fall back to ``ALL_FOLDS``."""
    totals_df = sums_df.groupBy("fit").agg(
        *[F.expr(f"sum({name}_{k}) AS {name}_{k}") for k in VERSIONS for name in _TERMS]
    )

    def moments_sql(k: int) -> str:
        variance = f"if({_variance_sql(k)} < {_TOLERANCE}, 0, {_variance_sql(k)})"
        return f"if(n_{k} > 0, struct({_mean_sql(k)} AS mean, {variance} AS variance), NULL)"

    moments_by_fit = dict(
        totals_df.selectExpr(
            "fit", f"array({', '.join(map(moments_sql, VERSIONS))})"
        ).collect()
    )
    return [
        [
            (moments or moments_by_fit[fit][ALL_FOLDS]).asDict()
            for moments in moments_by_fit.get(fit, [])
        ]
        for fit in range(n_fits)
    ]


def with_overall_moments(df: DataFrame, overall_moments: Moments) -> DataFrame:
    """Add ``overall``, an array of the overall moments for the row's fit, indexed by version."""
    moments_by_fit = constant(
        overall_moments, "array<array<struct<mean: double, variance: double>>>"
    )
    return df.withColumn("overall", moments_by_fit[F.expr("fit")])


def with_smoothed_encodings(sums_df: DataFrame, overall_moments: Moments) -> DataFrame:
    """Add ``mean_<k>``, ``weight_<k>`` and ``encoding_<k>`` for each version k of a locality.

    A version with no rows has a null mean and uses the overall mean as its encoding.
    """

    def weight_sql(k: int) -> str:
        scaled_var = f"n_{k} * overall[{k}].variance"
        return f"coalesce(try_divide({scaled_var}, {scaled_var} + {_variance_sql(k)}), 0) AS weight_{k}"

    def encoding_sql(k: int) -> str:
        adjustment = f"weight_{k} * (mean_{k} - overall[{k}].mean)"
        return f"overall[{k}].mean + coalesce({adjustment}, 0) AS encoding_{k}"

    return (
        with_overall_moments(sums_df.where("locality_key IS NOT NULL"), overall_moments)
        .selectExpr(
            "*",
            *[f"{_mean_sql(k)} AS mean_{k}" for k in VERSIONS],
            *map(weight_sql, VERSIONS),
        )
        .selectExpr("*", *map(encoding_sql, VERSIONS))
    )


def pivot_by_fit(
    table: DataFrame, keys: Sequence[str], n_fits: int, **value_exprs: str
) -> DataFrame:
    """Pivot each key's values into arrays indexed by ``fit``, so one join serves all fits."""

    def pivot_sql(expr: str) -> str:
        return ", ".join(
            f"any_value({expr}) FILTER (WHERE fit = {i})" for i in range(n_fits)
        )

    arrays = [
        F.expr(f"array({pivot_sql(expr)}) AS {name}")
        for name, expr in value_exprs.items()
    ]
    return table.groupBy(*keys).agg(*arrays)
