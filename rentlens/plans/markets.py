"""Queries for rental market statistics by city and locality."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.input_schema import InputSchema
from rentlens.operators import cleaning, markets
from rentlens.sources.scratch import stage
from rentlens.sources.store import Store
from rentlens.sources.tables import read_table

__all__ = [
    "locality_directory",
    "market_medians",
    "approx_market_medians",
    "city_ranking",
    "listings_against_market",
    "publish_input_schema",
]

# Reference home size used to compare rents in the city ranking.
RANKING_SIZE_SQFT = 850


def _load_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(read_table(spark, data_dir, "listings"))


def locality_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each city's localities in their most common spelling, by descending listing count."""
    return markets.locality_directory(read_table(spark, data_dir, "listings"))


def market_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median rent and rate per city, and per locality with enough listings."""
    return markets.market_medians(_load_clean_listings(spark, data_dir))


def approx_market_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate market medians with quantile sketches, which avoid a sort and bound the rank error."""
    return markets.approx_market_medians(_load_clean_listings(spark, data_dir))


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by median rent per square foot, with the rent of a mid-sized home in each."""
    return markets.city_ranking(
        _load_clean_listings(spark, data_dir), RANKING_SIZE_SQFT
    )


def listings_against_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each clean listing as priced above, below or near its market's median rate."""
    listings = stage(
        _load_clean_listings(spark, data_dir)
        .where("city IS NOT NULL")
        .selectExpr(
            "listing_id", "city", "area_locality", "locality_key", "rent", "size_sqft"
        )
    )
    enriched = markets.with_market(listings, stage(markets.market_medians(listings)))
    with_rate = enriched.selectExpr("*", "rent / size_sqft AS rate")
    market_cols = ["basis", "n_listings", "median_rate"]
    return markets.with_market_gap(with_rate, "rate", decimals=9).select(
        "listing_id", *market_cols, "rate", "rent_at_median", "gap", "verdict"
    )


def publish_input_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the schema with localities and markets, and return allowed choices and numeric ranges."""
    store = Store.scratch(spark)
    listings = read_table(spark, data_dir, "listings")
    InputSchema.publish(store, listings, stage(cleaning.clean(listings)))
    return InputSchema.load(store).fields.table
