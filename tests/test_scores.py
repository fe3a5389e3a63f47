"""Test error metrics, prediction intervals, results tables and model selection on synthetic scores."""

import pytest
from pytest import approx

from rentlens.functions.literals import create_literal_df
from rentlens.operators import metrics, ranges, results
from rentlens.settings import SCORES
from tests.made_up import submission_table

PREDICTION_SCHEMA = "model string, actual_rent bigint, predicted_rent double"
CHOICE_SCHEMA = "study_id bigint, model_choice string"


@pytest.fixture
def table_of(spark):
    def build_latest_results(*overrides):
        return results.get_latest_results(
            spark.createDataFrame(submission_table(list(overrides)))
        )

    return build_latest_results


def test_error_metrics_match_hand_computed_values(spark):
    rows = [
        ("a", 100, 110),
        ("a", 200, 150),
        ("a", 400, 400),
        (None, 100, 80),
        (None, 100, 121),
    ]
    metric_names = ["rmse", "mae", "r2", "mdape", "within_20_pct"]
    metrics_df = metrics.compute_error_metrics(
        create_literal_df(spark, rows, PREDICTION_SCHEMA), ["model"], metric_names
    )
    scores = {model: values for model, *values in metrics_df.collect()}
    assert scores["a"] == approx(
        [(2600 / 3) ** 0.5, 20, 1 - 2600 / (140_000 / 3), 10, 200 / 3]
    )
    assert scores[None][2:] == [None, approx(20.5), 50]


def test_usable_predictions_are_finite_positive_and_deduplicated(spark):
    rows = [
        (1, 5, 5),
        (1, 5, 5),
        (2, 0, 5),
        (3, None, 5),
        (4, 5, float("nan")),
        (5, 5, -1),
    ]
    predictions_df = create_literal_df(
        spark, rows, "prediction_id int, actual_rent bigint, predicted_rent double"
    )
    assert metrics.get_usable_predictions(predictions_df).collect() == [(1, 5, 5)]


def test_residual_histogram_outer_bins_are_unbounded(spark):
    rows = [
        ("a", 100_000, 100_000 - residual)
        for residual in (-9e9, -50_000, -0.001, 0, 2_500, 50_000)
    ]
    bins = metrics.residual_histogram(
        create_literal_df(spark, rows, PREDICTION_SCHEMA), ["model"]
    ).collect()
    counts = {row.bin_start: row.n_predictions for row in bins if row.n_predictions}
    assert len(bins) == 40 and counts == {
        -50_000: 2,
        -2_500: 1,
        0: 1,
        2_500: 1,
        47_500: 1,
    }


def test_constant_predictions_fill_top_band_and_empty_bands_use_pooled_ratios(spark):
    predictions_df = create_literal_df(
        spark, [("a", actual, 100) for actual in range(50, 151)], PREDICTION_SCHEMA
    )
    profile = ranges.compute_error_profiles(predictions_df, ["model"]).first().profile
    band_stats = [(band.n_predictions, band.pooled) for band in profile]
    assert band_stats == [(0, True)] * 4 + [(101, False)]
    assert {(band.ratio_low, band.ratio_high) for band in profile} == {(0.6, 1.4)}


def test_tied_candidates_are_all_selected(spark):
    runs = [
        ("a", 9),
        ("a", 11),
        ("a", float("nan")),
        ("b", 10.0000001),
        ("c", 10.1),
        ("d", None),
    ]
    scores_df = create_literal_df(
        spark, runs, "candidate string, score double"
    ).selectExpr("1 AS model", "candidate", *[f"score AS {name}" for name in SCORES])
    comparison_df = results.compare_candidates(scores_df, ["model"]).orderBy(
        "candidate"
    )
    assert comparison_df.select("n_runs", "kept").collect() == [
        (3, True),
        (1, True),
        *[(1, False)] * 2,
    ]
    summary_df = results.summarize_runs(scores_df, ["candidate"]).where(
        "metric = 'test_r2'"
    )
    assert dict(summary_df.select("candidate", "cell").collect()) == {
        "a": "10.00 ± 1.41",
        "b": "10.00 ± 0.00",
        "c": "10.10 ± 0.00",
    }


def test_malformed_cell_drops_metric_for_entire_study(table_of):
    results_df = table_of(
        {"model_name": "A", "cv_rmse": "nan ± nan"}, {"model_name": "B"}
    )
    parsed = results.parse_results(results_df).collect()
    assert len(parsed) == 12 and "cv_rmse" not in {row.metric for row in parsed}
