"""Test rankings and reports on synthetic data against hand-computed values."""

import pyarrow.parquet as pq
import pytest
from pytest import approx

from rentlens.functions.literals import constant, create_literal_df
from rentlens.jobs.listings import clean_with_audit
from rentlens.models.registry import MODELS
from rentlens.operators import (
    markets,
    metrics,
    ranges,
    results,
    splitting,
)
from rentlens.plans import sql
from rentlens.plans.preparation import feature_catalog
from rentlens.settings import RULE_KEY
from rentlens.sources.tables import read_table
from tests import made_up

RULE_MODEL_NAME = MODELS[RULE_KEY].name


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


@pytest.fixture(scope="module")
def submitted(spark):
    scores = {
        "Ridge": (100, 30),
        "Forest": (110, 20),
        RULE_MODEL_NAME: (125, 40),
        "Mean rent": (300, 90),
    }
    overrides = [
        {"model_name": name, "test_rmse": f"{rmse} ± 10", "cv_rmse": f"{rmse + 1} ± 0"}
        | dict.fromkeys(("test_mae", "test_mdape"), f"{error} ± 0")
        for name, (rmse, error) in scores.items()
    ]
    return results.get_latest_results(
        spark.createDataFrame(made_up.submission_table(overrides))
    )


@pytest.fixture(scope="module")
def listings(spark):
    rows = [("A", "mill road", 10), ("A", "mill road", 20), ("A", "MILL-ROAD", 90)]
    rows += [("A", "Quay", 20), ("B", "Quay", 30), ("B", "Hill", 50)]
    overrides = [
        {
            "city": city,
            "area_locality": locality,
            "rent": 1000 * rate,
            "size_sqft": 1000.0,
        }
        for city, locality, rate in rows
    ]
    return made_up.listings(spark, *overrides)


def test_cv_and_test_rmse_can_select_different_candidates(spark):
    score_schema = "cv_rmse double, val_rmse double, test_rmse double, test_mae double"
    runs = [
        ("m", "grid", 8, 0, 5, 0),
        ("m", "grid", 10, 0, 5, 0),
        ("m", "default", 8.5, 0, 6, 0),
    ]
    runs_df = create_literal_df(
        spark, runs, f"model_key string, candidate string, {score_schema}"
    )
    for selection_metric, expected_candidate in (
        ("cv_rmse", "default"),
        ("test_rmse", "grid"),
    ):
        comparison_df = results.compare_candidates(
            runs_df, ["model_key"], selection_metric
        )
        assert collect_sorted_rows(comparison_df.where("kept"), "candidate") == [
            (expected_candidate,)
        ]


def test_error_breakdown_puts_boundary_rents_in_upper_band_and_flags_two_worst_cities(
    spark,
):
    predictions = [("A", 9_999, 9_998), ("B", 10_000, 10_003), (None, 100_000, 100_002)]
    schema = "city string, actual_rent long, predicted_rent double"
    predictions_df = create_literal_df(spark, predictions, schema)
    breakdown_df = metrics.with_worst_cities(
        metrics.error_breakdown(predictions_df, []), []
    )
    assert collect_sorted_rows(breakdown_df, "group_value", "mae", "worst_city") == [
        ("(none)", 2, True),
        ("A", 1, False),
        ("All test homes", 2, False),
        ("B", 3, True),
        ("Rs 10k–20k", 3, False),
        ("Rs 1L and above", 2, False),
        ("under Rs 10k", 1, False),
    ]


def test_prediction_interval_bounds_are_inclusive(spark):
    band = {"n_predictions": 30, "ratio_low": 0.8, "ratio_high": 1.3}
    profile = [band | {"band_no": n, "band_low": 1000 * n} for n in range(5)]
    rents = [(actual, 100) for actual in (79, 80, 130, 131, 140)]
    predictions_df = create_literal_df(
        spark, rents, "actual_rent long, predicted_rent double"
    )
    profiled_df = predictions_df.withColumn(
        "profile", constant(profile, ranges.PROFILE_TYPE)
    )
    coverage_df = ranges.with_coverage(
        ranges.with_likely_range(profiled_df, "predicted_rent")
    )
    assert collect_sorted_rows(coverage_df.where("covered"), "actual_rent") == [
        (80,),
        (130,),
    ]
    assert tuple(ranges.coverage(coverage_df, []).first()) == approx(
        (0, 5, 0.4, 0.2, 0.4, 0.5)
    )


def test_overlap_counts_listings_by_role_pair(spark):
    roles = [(1, 1, "test", True), (2, 1, "test", True), (3, 1, "train", False)]
    roles += [(1, 2, "train", True), (2, 2, "val", True), (3, 2, "test", True)]
    schema = "listing_id int, seed int, split_name string, kept boolean"
    assignments_df = create_literal_df(spark, roles, schema)
    overlap_df = splitting.count_role_overlap(assignments_df, [1, 2]).where(
        "n_listings > 0"
    )
    assert collect_sorted_rows(overlap_df, "role_a", "role_b", "share_of_a") == [
        ("dropped", "test", 1),
        ("test", "train", 0.5),
        ("test", "val", 0.5),
    ]


def test_localities_rank_by_listing_count_then_name(listings):
    actual = collect_sorted_rows(
        markets.locality_directory(listings), "city", "locality_rank", "display_name"
    )
    assert actual == [
        ("A", 1, "Mill Road"),
        ("A", 2, "Quay"),
        ("B", 1, "Hill"),
        ("B", 2, "Quay"),
    ]


def test_flags_feature_column_name_collisions(spark, tmp_path):
    cities = ["New Town", "New-Town", "Old Town"]
    rows = [
        row | {"city": cities[n % 3]}
        for n, row in enumerate(made_up.generate_homes(120, 4))
    ]
    pq.write_table(made_up.listing_table(rows), tmp_path / "listings.parquet")
    collisions = collect_sorted_rows(
        feature_catalog(spark, str(tmp_path)).where("name_clash"), "column_name"
    )
    assert collisions == [("city_New_Town",)] * 2 + [("logsize_x_New_Town",)] * 2
