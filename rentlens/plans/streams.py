"""Queries that backfill a streaming job from a stored table and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.plans.inputs import build_serving_store
from rentlens.settings import RULE_KEY
from rentlens.sources.store import Store
from rentlens.sources.tables import read_table
from rentlens.streaming import listings, monitor, requests, selection
from rentlens.streaming.runner import replay

__all__ = [
    "stream_clean_listings",
    "stream_estimate_requests",
    "stream_model_selection",
    "stream_error_monitor",
]


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean listings and their posting counts incrementally from micro-batches."""
    store = Store.scratch(spark)
    listings.start(replay(spark, data_dir, "listings"), store).awaitTermination()
    return listings.clean_table(store).read()


def stream_estimate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed requests with the saved baseline, returning one response per distinct request."""
    store = build_serving_store(spark, data_dir, RULE_KEY)
    requests.start(
        replay(spark, data_dir, "estimate_requests"), store
    ).awaitTermination()
    return requests.read_responses(store).selectExpr(
        "request_id",
        "errors",
        "status",
        "warnings",
        "rent_estimate",
        "likely_low",
        "likely_high",
        "city_rate",
        "locality_rate",
    )


def stream_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's selected model, updated whenever a micro-batch has new results for it."""
    store = Store.scratch(spark)
    selection.start(
        replay(spark, data_dir, "result_submissions"),
        store,
        read_table(spark, data_dir, "model_registry"),
        read_table(spark, data_dir, "studies"),
    ).awaitTermination()
    return selection.choices(store).drop("rmse_limit")


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily held-out error, handling late-arriving and duplicate predictions."""
    store = Store.scratch(spark)
    monitor.start(
        replay(spark, data_dir, "archived_predictions"), store
    ).awaitTermination()
    return monitor.daily_table(store).read()
