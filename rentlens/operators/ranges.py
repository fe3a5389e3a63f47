"""Prediction intervals (likely ranges) estimated from a model's errors in each price band."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.numbers import count_true
from rentlens.operators.quantiles import quantiles
from rentlens.operators.skew import lookup
from rentlens.sources.scratch import stage

BANDS = 5
COVERAGE = Fraction(4, 5)

# Bands with fewer predictions fall back to ratios pooled over all of the model's predictions.
MIN_BAND_ROWS = 30

PROFILE_TYPE = """array<struct<band_no: int, band_low: double, band_high: double,
    n_predictions: bigint, pooled: boolean, ratio_low: double, ratio_high: double>>"""

_ALL_BANDS = -1


def compute_error_profiles(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per model with its error ``profile``, an array of price bands.

    Bands are equal-frequency bins of predicted rent. In each band, ``ratio_low`` and ``ratio_high``
    bound the central ``COVERAGE`` fraction of actual-to-predicted rent ratios.
    """
    edge_probs = [Fraction(i, BANDS) for i in range(1, BANDS)]
    edges = stage(
        quantiles(predictions, keys, "predicted_rent", edge_probs).selectExpr(
            *keys, "quantiles AS edges"
        )
    )
    band_no = count_true(f"edges[{i}] <= predicted_rent" for i in range(BANDS - 1))
    banded = lookup(predictions, edges, keys).selectExpr(
        *keys,
        f"explode(array({band_no}, {_ALL_BANDS})) AS band_no",
        "try_divide(actual_rent, predicted_rent) AS ratio",
    )
    tail_prob = (1 - COVERAGE) / 2
    ratios = (
        quantiles(banded, [*keys, "band_no"], "ratio", [tail_prob, 1 - tail_prob])
        .groupBy(*keys)
        .agg(
            F.expr("map_from_entries(collect_list((band_no, (n, quantiles)))) AS found")
        )
    )
    band_size = "coalesce(found[band].n, 0)"
    bounds = f"found[if({band_size} < {MIN_BAND_ROWS}, {_ALL_BANDS}, band)].quantiles"
    return edges.join(ratios, list(keys)).selectExpr(
        *keys,
        f"""transform(sequence(0, {BANDS - 1}), band -> struct(
                band AS band_no,
                get(edges, band - 1) AS band_low,
                get(edges, band) AS band_high,
                {band_size} AS n_predictions,
                {band_size} < {MIN_BAND_ROWS} AS pooled,
                {bounds}[0] AS ratio_low,
                {bounds}[1] AS ratio_high
            )) AS profile""",
    )


def with_likely_range(df: DataFrame, rent_col: str) -> DataFrame:
    """Replace the ``profile`` column with the price band and prediction interval for ``rent_col``.

    A rent on a band edge falls in the higher band. The new columns are null if the profile or the
    rent is null.
    """
    band_no = count_true(
        f"profile[{i}].band_low <= {rent_col}" for i in range(1, BANDS)
    )
    n_predictions = " + ".join(f"profile[{i}].n_predictions" for i in range(BANDS))
    return df.withColumn("_band", F.expr(f"profile[{band_no}]")).selectExpr(
        "* EXCEPT (profile, _band)",
        "_band.band_no",
        "_band.band_low",
        "_band.band_high",
        f"if(_band IS NULL, NULL, bigint(rint(({n_predictions}) / {BANDS}))) AS band_size",
        f"{rent_col} * _band.ratio_low AS likely_low",
        f"{rent_col} * _band.ratio_high AS likely_high",
    )


def with_coverage(predictions: DataFrame) -> DataFrame:
    """Round the interval to six decimals and set ``covered`` if it contains the actual rent."""
    rounded = predictions.withColumns(
        {bound: F.round(bound, 6) for bound in ("likely_low", "likely_high")}
    )
    return rounded.withColumn(
        "covered", F.expr("actual_rent BETWEEN likely_low AND likely_high")
    )


def coverage(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the share of actual rents inside, below and above their interval, per price band.

    ``mean_width`` is relative to the prediction. Rows without an interval are excluded.
    """
    return (
        predictions.where("band_no IS NOT NULL")
        .groupBy(*keys, "band_no")
        .agg(
            F.expr("count(*) AS n_predictions"),
            F.expr("avg(int(covered)) AS share_covered"),
            F.expr("avg(int(actual_rent < likely_low)) AS share_below"),
            F.expr("avg(int(actual_rent > likely_high)) AS share_above"),
            F.expr("avg((likely_high - likely_low) / predicted_rent) AS mean_width"),
        )
    )
