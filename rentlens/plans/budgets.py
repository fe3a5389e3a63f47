"""Queries that compare rents with household incomes. Estimates come from the baseline model."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.input_schema import Fields
from rentlens.operators import budgets
from rentlens.plans.inputs import (
    load_clean_homes,
    compute_rule_estimates,
    load_validated_requests,
)
from rentlens.sources.tables import read_table

__all__ = [
    "budget_rents",
    "affordability",
    "rents_against_budget",
    "income_split",
    "affordable_listings",
]


def _compute_budget_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    checks = read_table(spark, data_dir, "budget_checks")
    return budgets.budget_rents(checks, compute_rule_estimates(spark, data_dir))


def budget_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each budget check's rent from the session's latest estimate or a user-entered value."""
    return _compute_budget_rents(spark, data_dir).select(
        "check_id", "request_id", "basis", "rent"
    )


def affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rent-to-income ratio, remaining income, maximum affordable rent and required income."""
    return budgets.affordability(_compute_budget_rents(spark, data_dir))


def rents_against_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the low, middle and high estimates, or a user-entered rent, against each budget."""
    return budgets.rents_against_budget(_compute_budget_rents(spark, data_dir))


def income_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each household's income into rent, other housing costs and the remainder."""
    return budgets.income_split(_compute_budget_rents(spark, data_dir))


def affordable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings each household can afford in its city and find the largest."""
    checks = read_table(spark, data_dir, "budget_checks")
    clean_df = load_clean_homes(spark, data_dir, "listing_id", "rent")
    requests = load_validated_requests(spark, data_dir, Fields.of(clean_df))
    return budgets.affordable_listings(checks, requests, clean_df)
