"""Queries over archived predictions, run scores and submitted results from multiple studies."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.jobs import results as result_jobs
from rentlens.operators import metrics, ranges, results, selection
from rentlens.operators.skew import lookup, settle
from rentlens.sources.scratch import stage
from rentlens.sources.store import Store
from rentlens.sources.tables import read_table

__all__ = [
    "prediction_metrics",
    "actual_vs_predicted",
    "error_breakdown",
    "residual_histogram",
    "error_profile",
    "likely_ranges",
    "range_coverage",
    "summarize_runs",
    "compare_candidates",
    "compare_candidates_by_cv",
    "upsert_results",
    "read_results",
    "compare_models",
    "select_model",
    "leaderboard",
]

_MODEL_KEYS = ["study_id", "model_key"]


def _predictions(spark: SparkSession, data_dir: str, split_name: str) -> DataFrame:
    predictions = read_table(spark, data_dir, "archived_predictions").drop(
        "run_no", "scored_at"
    )
    return metrics.get_usable_predictions(
        predictions.where(f"split_name = '{split_name}'")
    )


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_scores").dropDuplicates(results.RUN_KEYS)


def _load_latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.get_latest_results(read_table(spark, data_dir, "result_submissions"))


def _build_results_store(spark: SparkSession, data_dir: str) -> Store:
    store = Store.scratch(spark)
    result_jobs.results_table(store).add(
        read_table(spark, data_dir, "result_submissions")
    )
    return store


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE, R squared and MdAPE per study, model, run and split."""
    predictions = read_table(spark, data_dir, "archived_predictions").drop(
        "city", "scored_at"
    )
    return metrics.compute_error_metrics(
        settle(metrics.get_usable_predictions(predictions)),
        [*_MODEL_KEYS, "run_no", "split_name"],
        ["n_predictions", "rmse", "mae", "r2", "mdape"],
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's test predictions with residuals and plot axis limits."""
    predictions = read_table(spark, data_dir, "archived_predictions").where(
        "split_name = 'test'"
    )
    test_df = predictions.select(
        "prediction_id", *_MODEL_KEYS, "run_no", "city", "actual_rent", "predicted_rent"
    )
    return metrics.actual_vs_predicted(
        metrics.get_usable_predictions(test_df), _MODEL_KEYS, "run_no"
    )


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test error overall, by city and by rent band, with its two worst cities."""
    test_df = settle(_predictions(spark, data_dir, "test"))
    return metrics.with_worst_cities(
        metrics.error_breakdown(test_df, _MODEL_KEYS), _MODEL_KEYS
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's test residuals in 40 bins of 2,500 rupees, with unbounded outer bins."""
    return metrics.residual_histogram(
        _predictions(spark, data_dir, "test"), _MODEL_KEYS
    )


def error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's 80% prediction interval multipliers for five price bands."""
    profiles = ranges.compute_error_profiles(
        settle(_predictions(spark, data_dir, "test")), _MODEL_KEYS
    )
    return profiles.selectExpr(*_MODEL_KEYS, "inline(profile)")


def _load_validation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = ranges.compute_error_profiles(
        settle(_predictions(spark, data_dir, "test")), _MODEL_KEYS
    )
    val_with_profiles = lookup(
        _predictions(spark, data_dir, "val"), profiles, _MODEL_KEYS
    )
    return ranges.with_coverage(
        ranges.with_likely_range(val_with_profiles, "predicted_rent")
    )


def likely_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation prediction intervals, calibrated on test errors, with a coverage flag."""
    return _load_validation_coverage(spark, data_dir).selectExpr(
        "prediction_id",
        "band_no",
        "band_low",
        "band_high",
        "band_size",
        "likely_low",
        "likely_high",
        "covered",
    )


def range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation coverage and width of the 80% prediction intervals per model and band."""
    return ranges.coverage(_load_validation_coverage(spark, data_dir), ["model_key"])


def summarize_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's mean and standard deviation per candidate, as numbers and formatted text."""
    return results.summarize_runs(
        _load_runs(spark, data_dir), [*_MODEL_KEYS, "candidate"]
    )


def compare_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's default, grid and narrowed hyperparameters across runs and select one set."""
    return results.compare_candidates(_load_runs(spark, data_dir), _MODEL_KEYS)


def compare_candidates_by_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select candidates by cross-validation only, so that their test scores stay unbiased."""
    return results.compare_candidates(
        _load_runs(spark, data_dir), _MODEL_KEYS, judged_on="cv_rmse"
    )


def upsert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all submissions and return each study's results table in registry order."""
    registry = read_table(spark, data_dir, "model_registry")
    return result_jobs.export_results(_build_results_store(spark, data_dir), registry)


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each results table's formatted scores into numbers, excluding incomplete scores."""
    return results.parse_results(_load_latest_results(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each study's models by rank, overfitting gap and improvement over the baseline."""
    registry = read_table(spark, data_dir, "model_registry")
    return result_jobs.compare_models(_build_results_store(spark, data_dir), registry)


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each study's final model by manual override or lowest test RMSE (MAE breaks near ties)."""
    return selection.choose(
        selection.contenders(_load_latest_results(spark, data_dir)),
        read_table(spark, data_dir, "model_registry"),
        read_table(spark, data_dir, "studies"),
    ).drop("n_models")


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each study's models by test RMSE, tagging the selected, tied and baseline models."""
    return selection.leaderboard(
        stage(selection.contenders(_load_latest_results(spark, data_dir))),
        read_table(spark, data_dir, "model_registry"),
        read_table(spark, data_dir, "studies"),
    )
