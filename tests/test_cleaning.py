"""Tests for the cleaning rules and exploratory analysis of raw listings, using handcrafted rows."""

import datetime as dt

import pytest

from rentlens.errors import InvalidInput
from rentlens.operators import cleaning, markets
from tests.made_up import listings

EARLY = dt.date(2024, 3, 1)
LATE = dt.date(2024, 6, 1)


@pytest.fixture(scope="module")
def raw(spark):
    return listings(
        spark,
        {"posted_on": LATE},
        {"posted_on": EARLY, "city": "\tAshpur ", "area_locality": "MILL-ROAD!"},
        {"posted_on": None},
        {"city": None},
        {"city": None},
        {"rent": 450_000},
        {"rent": 450_001},
        {"size_sqft": float("nan")},
        {"size_sqft": float("inf")},
        {"size_sqft": 0.0},
        {"rent": None},
        {"bhk": 0, "rent": 9_000_000},
        {"bathroom": None},
    )


def test_deduplication_keeps_lowest_id_per_valid_home(raw):
    cleaned_df = cleaning.clean(raw).select(
        "listing_id", "posted_on", "locality_key", "total_floors"
    )
    assert sorted(cleaned_df.collect()) == [
        (1, LATE, "Ashpur | mill road", 3.0),
        (4, dt.date(2024, 4, 1), None, 3.0),
        (6, dt.date(2024, 4, 1), "Ashpur | mill road", 3.0),
    ]


def test_cleaning_is_idempotent(raw):
    cleaned_df = cleaning.clean(raw)
    assert sorted(cleaning.clean(cleaned_df).collect()) == sorted(cleaned_df.collect())


def test_audit_log_attributes_dropped_rows_to_first_failing_rule(raw):
    assert sorted(cleaning.build_audit_log(raw, cleaning.clean(raw)).collect()) == [
        (1, "strip_text", 13, 13, 0),
        (2, "validity", 13, 7, 6),
        (3, "rent_per_sqft", 7, 6, 1),
        (4, "dedup_relisted", 6, 3, 3),
        (5, "parse_floor", 3, 3, 0),
    ]


def test_relisting_group_date_range_ignores_nulls(raw):
    assert min(cleaning.relisting_groups(raw).collect()) == (1, 3, 3, 2, EARLY, LATE)


def test_error_lists_all_missing_columns(raw):
    with pytest.raises(InvalidInput, match="rent, city"):
        cleaning.clean(raw.drop("city", "rent"))


def test_locality_median_requires_three_listings_and_five_percent_tolerance_is_exclusive(
    spark,
):
    rents = [19_000, 20_000, 21_000]
    homes = [{"rent": rent, "size_sqft": 1000.0} for rent in rents]
    homes += [
        {"rent": rent, "size_sqft": 500.0, "area_locality": "Quay"}
        for rent in rents[:2]
    ]
    cleaned_df = cleaning.clean(listings(spark, *homes))
    medians_df = markets.market_medians(cleaned_df)
    assert sorted(medians_df.collect()) == [
        ("Ashpur", "*", 5, 20_000, 21),
        ("Ashpur", "mill road", 3, 20_000, 20),
    ]
    enriched_df = markets.with_market(cleaned_df, medians_df).selectExpr(
        "*", "rent / size_sqft AS rate"
    )
    verdicts_df = markets.with_market_gap(enriched_df, "rate", 9).orderBy("listing_id")
    assert verdicts_df.select("basis", "verdict").collect() == [
        ("locality", "below"),
        ("locality", "same"),
        ("locality", "above"),
        ("city", "above"),
        ("city", "above"),
    ]
