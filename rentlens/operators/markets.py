"""Rent statistics by city and locality, and comparisons of individual homes against them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.text import (
    capitalise_if_lower,
    locality_key,
    normalise_locality,
    strip_whitespace,
)
from rentlens.operators.ordering import with_rank
from rentlens.operators.quantiles import compute_medians
from rentlens.operators.skew import lookup, settle
from rentlens.settings import MIN_LOCALITY_ROWS
from rentlens.sources.scratch import stage

# Sentinel locality for city-level rows. It cannot collide with a normalised locality.
WHOLE_CITY = "*"

# A rate counts as in line with the market median if its relative gap is below this threshold.
IN_LINE_SHARE = 0.05

_HAS_ENOUGH_LISTINGS = (
    f"area_locality = '{WHOLE_CITY}' OR n_listings >= {MIN_LOCALITY_ROWS}"
)


def _expand_to_markets(clean_df: DataFrame) -> DataFrame:
    """Explode each listing into a city-level row and a locality-level row."""
    return clean_df.selectExpr(
        "city",
        f"explode(array('{WHOLE_CITY}', area_locality)) AS area_locality",
        "double(rent) AS rent",
        "rent / size_sqft AS rate",
    ).where("city IS NOT NULL AND area_locality IS NOT NULL")


def market_medians(clean_df: DataFrame) -> DataFrame:
    """Compute exact median rent and rate for each city, and each locality with enough listings."""
    value_exprs = {"median_rent": "rent", "median_rate": "rate"}
    homes_df = settle(clean_df.select("city", "area_locality", "rent", "size_sqft"))
    medians_df = compute_medians(
        _expand_to_markets(homes_df), ["city", "area_locality"], value_exprs
    )
    return medians_df.withColumnRenamed("n", "n_listings").where(_HAS_ENOUGH_LISTINGS)


def approx_market_medians(clean_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate ``market_medians`` with a relative rank error of at most ``1 / accuracy``."""
    return (
        _expand_to_markets(clean_df)
        .groupBy("city", "area_locality")
        .agg(
            F.expr("count(*) AS n_listings"),
            F.expr(f"percentile_approx(rent, 0.5, {accuracy}) AS median_rent"),
            F.expr(f"percentile_approx(rate, 0.5, {accuracy}) AS median_rate"),
        )
        .where(_HAS_ENOUGH_LISTINGS)
    )


def locality_directory(listings_df: DataFrame) -> DataFrame:
    """Rank each city's localities by raw listing count, using their most common spelling."""
    spellings_df = (
        listings_df.where("city IS NOT NULL AND area_locality IS NOT NULL")
        .groupBy(
            strip_whitespace("city").alias("city"),
            strip_whitespace("area_locality").alias("spelling"),
        )
        .count()
    )
    localities_df = spellings_df.groupBy(
        "city", normalise_locality("spelling").alias("area_locality")
    ).agg(
        F.expr("min(struct(-count, spelling)).spelling AS display_name"),
        F.expr("sum(count) AS n_listings"),
        F.expr("count(*) AS n_spellings"),
    )
    order = [F.desc("n_listings"), "display_name"]
    ranked_df = with_rank(localities_df, ["city"], order, "locality_rank", "bigint")
    return ranked_df.withColumn(
        "display_name", capitalise_if_lower(F.col("display_name"))
    )


def city_ranking(clean_df: DataFrame, size_sqft: float) -> DataFrame:
    """Rank cities by descending median rate and add the implied rent for ``size_sqft``."""
    known_city_df = clean_df.where("city IS NOT NULL")
    cities_df = stage(
        compute_medians(known_city_df, ["city"], {"median_rate": "rent / size_sqft"})
    )
    max_min_ratio = cities_df.selectExpr("max(median_rate) / min(median_rate)").scalar()
    return with_rank(
        cities_df, [], [F.desc("median_rate"), "city"], "city_rank"
    ).select(
        "city",
        "city_rank",
        F.expr("n AS n_listings"),
        "median_rate",
        (F.col("median_rate") * size_sqft).alias("rent_at_size"),
        max_min_ratio.alias("top_to_bottom"),
    )


def with_market(homes_df: DataFrame, markets_df: DataFrame) -> DataFrame:
    """Look up each home's ``city_rate`` and ``locality_rate`` by ``city`` and ``locality_key``.

    ``basis`` is 'locality' if locality medians exist and 'city' otherwise. ``n_listings``,
    ``median_rent`` and ``median_rate`` come from that market.
    """
    stats = F.expr("struct(n_listings, median_rent, median_rate)")
    cities_df = markets_df.where(f"area_locality = '{WHOLE_CITY}'").select(
        "city", stats.alias("_city")
    )
    localities_df = markets_df.where(f"area_locality != '{WHOLE_CITY}'").select(
        locality_key("city", "area_locality").alias("locality_key"),
        stats.alias("_locality"),
    )
    return (
        lookup(lookup(homes_df, localities_df, ["locality_key"]), cities_df, ["city"])
        .withColumn("_closest", F.expr("coalesce(_locality, _city)"))
        .selectExpr(
            "* EXCEPT (_city, _locality, _closest)",
            "_city.median_rate AS city_rate",
            "_locality.median_rate AS locality_rate",
            "if(_locality IS NULL, 'city', 'locality') AS basis",
            "_closest.*",
        )
    )


def with_market_gap(
    homes_df: DataFrame, rate_col: str, decimals: int | None = None
) -> DataFrame:
    """Compare ``rate_col`` with the market median added by ``with_market``.

    Adds the relative ``gap``, rounded if ``decimals`` is given, its ``verdict``, and
    ``rent_at_median``.
    """
    gap = f"{rate_col} / median_rate - 1"
    return homes_df.selectExpr(
        "*",
        "median_rate * size_sqft AS rent_at_median",
        f"{gap if decimals is None else f'round({gap}, {decimals})'} AS gap",
        f"""CASE WHEN abs(gap) < {IN_LINE_SHARE}D THEN 'same'
                 WHEN gap > 0 THEN 'above' WHEN gap < 0 THEN 'below' END AS verdict""",
    )
