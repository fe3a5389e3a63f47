"""Queries that load, clean and explore listings."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.functions.floors import parse_floors
from rentlens.jobs import exploration as exploration_job
from rentlens.jobs import listings as listing_jobs
from rentlens.operators import cleaning, exploration
from rentlens.sources.scratch import stage
from rentlens.sources.store import Store
from rentlens.sources.tables import LISTING_FIELDS, read_table

__all__ = [
    "ingest_listing_csv",
    "merge_listing_feed",
    "clean_listings",
    "parse_floor_text",
    "cleaning_audit_log",
    "relisting_groups",
    "implausible_rent_listings",
    "explore_listings",
    "table_profile",
    "approx_table_profile",
    "rent_histograms",
    "rent_by_city",
    "log_rent_correlations",
]


def ingest_listing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV feed and return every record, whether parsed or quarantined as malformed."""
    lines = read_table(spark, data_dir, "listing_feed_lines")
    parsed = listing_jobs.ingest_feed(Store.scratch(spark), lines)
    return parsed.selectExpr("line_id", "file_name", "status", *LISTING_FIELDS)


def merge_listing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the clean listings and return the outcome for each record."""
    store = Store.scratch(spark)
    lines = read_table(spark, data_dir, "listing_feed_lines")
    listing_jobs.init_clean_table(store, read_table(spark, data_dir, "listings"))
    return listing_jobs.merge_feed(store, lines)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that pass all five cleaning rules, for modelling and market statistics."""
    listings = read_table(spark, data_dir, "listings")
    return listing_jobs.clean_with_audit(Store.scratch(spark), listings)


def parse_floor_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the current floor and total floors from each raw listing's floor text."""
    floors = parse_floors(read_table(spark, data_dir, "listings"))
    return floors.select("listing_id", "current_floor", "total_floors", "total_raised")


def cleaning_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input and removed row counts for each cleaning rule."""
    listings = read_table(spark, data_dir, "listings")
    return cleaning.build_audit_log(listings, cleaning.clean(listings))


def relisting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return homes posted more than once, with their posting count and date range."""
    return cleaning.relisting_groups(read_table(spark, data_dir, "listings"))


def implausible_rent_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw listings above the cap on rent per square foot, with their city's median rate."""
    return exploration.implausible_rents(read_table(spark, data_dir, "listings"))


def explore_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write detailed reports and return a summary of missing values, duplicates and rent skewness."""
    listings = read_table(spark, data_dir, "listings")
    clean_ids = stage(cleaning.clean(listings).select("listing_id"))
    return exploration_job.explore(Store.scratch(spark), listings, clean_ids)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, missing count and exact distinct count of each raw listing column."""
    return exploration.table_profile(read_table(spark, data_dir, "listings"))


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile in one scan with approximate distinct counts, for tables too large to count exactly."""
    return exploration.approx_table_profile(read_table(spark, data_dir, "listings"))


def rent_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rents in equal-width and logarithmic bins to show why models train on log rent."""
    rent_counts = exploration.rent_counts(read_table(spark, data_dir, "listings"))
    return exploration.rent_histograms(rent_counts)


def rent_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by median raw rent."""
    rent_counts = exploration.rent_counts(read_table(spark, data_dir, "listings"))
    return exploration.rent_by_city(rent_counts)


def log_rent_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of log rent with bedrooms, size and bathrooms."""
    return exploration.log_rent_correlations(read_table(spark, data_dir, "listings"))
