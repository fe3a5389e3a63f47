"""Queries that fit, evaluate and explain individual models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentlens.experiment import FOLD_FITS
from rentlens.models import evaluation, explanation
from rentlens.models.averaged import AveragedModel
from rentlens.models.registry import MODELS, fit_family
from rentlens.operators import metrics
from rentlens.plans.inputs import load_experiment
from rentlens.session import concurrently
from rentlens.settings import MAIN_SEED, RULE_KEY, SEEDS
from rentlens.sources.scratch import stage

__all__ = [
    "linear_predictions",
    "ridge_predictions",
    "lasso_predictions",
    "elastic_net_predictions",
    "decision_tree_predictions",
    "random_forest_predictions",
    "boost_depth3_predictions",
    "boost_leafy_predictions",
    "boost_default_predictions",
    "locality_rate_table",
    "rule_test_predictions",
    "cross_validate_ridge",
    "top_coefficients",
    "top_tree_importances",
    "explain_predictions",
]


def _predict_holdouts(spark: SparkSession, data_dir: str, model_key: str) -> DataFrame:
    """Fit ``model_key`` on the main seed and predict rents for its validation and test listings."""
    experiment = load_experiment(spark, data_dir, [MAIN_SEED])
    predictions = evaluation.generate_predictions(
        experiment, fit_family(experiment, [MODELS[model_key]]), held_out_only=True
    )
    return predictions.select(
        "listing_id", "split_name", "actual_rent", "predicted_rent"
    )


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out rents with ordinary least squares on log rent."""
    return _predict_holdouts(spark, data_dir, "linear_regression")


def ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out rents with ridge regression on log rent."""
    return _predict_holdouts(spark, data_dir, "ridge_regression")


def lasso_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out rents with lasso regression on log rent."""
    return _predict_holdouts(spark, data_dir, "lasso_regression")


def elastic_net_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out rents with an elastic net on log rent."""
    return _predict_holdouts(spark, data_dir, "elastic_net")


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out rents with a single regression tree."""
    return _predict_holdouts(spark, data_dir, "decision_tree")


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out rents with a random forest of 100 fully grown trees."""
    return _predict_holdouts(spark, data_dir, "random_forest")


def boost_depth3_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out rents with many shallow gradient-boosted trees."""
    return _predict_holdouts(spark, data_dir, "boost_depth3")


def boost_leafy_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out rents with gradient-boosted trees limited by leaf count rather than depth."""
    return _predict_holdouts(spark, data_dir, "boost_leafy")


def boost_default_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out rents with gradient-boosted trees using default hyperparameters."""
    return _predict_holdouts(spark, data_dir, "boost_default")


def locality_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline model's locality, city and overall median rates for each seed."""
    baseline = fit_family(load_experiment(spark, data_dir), [MODELS[RULE_KEY]])
    return baseline.rates.select(
        "seed", "rate_level", "rate_key", "n_train", "median_rate"
    )


def rule_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted test rents for the baseline model, with plot axis limits."""
    experiment = load_experiment(spark, data_dir)
    predictions = AveragedModel.fit(experiment, MODELS[RULE_KEY]).test_predictions(
        experiment
    )
    columns = [
        "seed",
        "listing_id",
        "city",
        "rate_level",
        "actual_rent",
        "predicted_rent",
    ]
    return metrics.actual_vs_predicted(
        stage(predictions.select(columns)), [], "seed"
    ).selectExpr(*columns, "round(residual, 6) AS residual", "axis_low", "axis_high")


def cross_validate_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ridge error metrics per seed and fold, refitting all preprocessing within each fold."""
    experiment = load_experiment(spark, data_dir, SEEDS, FOLD_FITS)
    ridge = fit_family(experiment, [MODELS["ridge_regression"]])
    return evaluation.compute_fold_metrics(
        evaluation.generate_predictions(experiment, ridge)
    ).selectExpr(
        "* EXCEPT (candidate)",
        "avg(rmse) OVER (PARTITION BY seed) AS cv_rmse",
        "stddev_pop(rmse) OVER (PARTITION BY seed) AS cv_rmse_std",
        "avg(mae) OVER (PARTITION BY seed) AS cv_mae",
        "avg(r2) OVER (PARTITION BY seed) AS cv_r2",
    )


def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 features by coefficient magnitude in the main seed's ridge model."""
    model = AveragedModel.fit(
        load_experiment(spark, data_dir, [MAIN_SEED]), MODELS["ridge_regression"]
    )
    return explanation.leading_coefficients(spark, model, MAIN_SEED)


def top_tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 features by split gain for the tree, forest and robust boosting models."""
    experiment = load_experiment(spark, data_dir, [MAIN_SEED])
    model_keys = ("decision_tree", "random_forest", "gradient_boosting")
    models = concurrently(
        spark,
        *[partial(AveragedModel.fit, experiment, MODELS[key]) for key in model_keys]
    )
    return explanation.leading_splits(spark, models, MAIN_SEED)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley values for the robust boosting model's log rent predictions on validation rows.

    Returns one row per listing and feature. A listing's ``contribution`` values sum to its
    ``predicted_log_rent`` minus ``base_value``, the model's mean prediction on its training rows.
    """
    experiment = load_experiment(spark, data_dir, [MAIN_SEED])
    return explanation.shapley_values(
        AveragedModel.fit(experiment, MODELS["gradient_boosting"]), experiment
    )
