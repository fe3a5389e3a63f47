"""Evaluate newly trained models on their splits and cross-validation folds, in rupees."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.experiment import NO_HOLDOUT, Experiment
from rentlens.functions.literals import constant
from rentlens.models.averaged import AveragedModel
from rentlens.models.base import Regressor
from rentlens.models.registry import ModelSpec
from rentlens.operators.metrics import compute_error_metrics
from rentlens.operators.ranges import compute_error_profiles
from rentlens.sources.scratch import stage


def _get_scoring_rows(data: Experiment, regressor: Regressor) -> DataFrame:
    """Return the rows of every fit with the columns that ``regressor`` needs for prediction."""
    if data.training_only and NO_HOLDOUT in data.holdouts:
        raise ValueError(
            "Scoring splits needs an experiment that prepares its held-out rows."
        )
    data = data.for_target(regressor.target_transform)
    return (
        data.prepared
        if regressor.uses_features
        else data.per_fit(regressor.attach(data.rows))
    )


def generate_predictions(
    data: Experiment, regressor: Regressor, held_out_only: bool = False
) -> DataFrame:
    """Predict rents with every candidate on each seed's three splits and held-out folds ('cv').

    Training rows are scored with the same cross-fitted locality encodings used in training,
    or skipped if ``held_out_only`` is set.
    """
    scoring_df = _get_scoring_rows(data, regressor)
    train_condition = "false" if held_out_only else f"holdout = {NO_HOLDOUT}"
    filtered_df = scoring_df.where(f"split_name != 'train' OR {train_condition}")
    return regressor.predict(filtered_df).selectExpr(
        "candidate",
        "seed",
        "holdout",
        "split_name",
        "listing_id",
        "city",
        "rent AS actual_rent",
        "predicted_rent",
    )


def compute_fold_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute the row count, RMSE, MAE and R squared of each candidate's held-out folds."""
    cv_df = predictions_df.where("split_name = 'cv'").withColumnRenamed(
        "holdout", "fold_no"
    )
    metrics = ["n_predictions", "rmse", "mae", "r2"]
    metrics_df = compute_error_metrics(cv_df, ["candidate", "seed", "fold_no"], metrics)
    return metrics_df.withColumnRenamed("n_predictions", "n_rows")


def compute_fold_rmse(data: Experiment, regressor: Regressor) -> DataFrame:
    """Compute ``rmse`` on the held-out fold for each ``fit`` and ``candidate``."""
    cv_df = _get_scoring_rows(data, regressor).where("split_name = 'cv'")
    return regressor.rmse(cv_df.withColumn("actual_rent", F.col("rent")))


def materialise_test_predictions(predictions_df: DataFrame) -> DataFrame:
    """Materialise the test predictions, which are the only ones read more than once."""
    return stage(predictions_df.where("split_name = 'test'"))


def compute_seed_scores(predictions_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compute the seven results table metrics and the split sizes for each candidate and seed."""

    def avg_metric_sql(split_name: str, metric: str, alias: str) -> str:
        return f"avg({metric}) FILTER (WHERE split_name = '{split_name}') AS {alias}"

    keys = ["candidate", "seed"]
    metrics = ["n_predictions", "rmse", "mae", "r2"]
    all_splits_df = predictions_df.where("split_name != 'test'").unionByName(test_df)
    metrics_df = compute_error_metrics(
        all_splits_df, [*keys, "holdout", "split_name"], metrics
    )
    agg_exprs = [
        "max(n_predictions) FILTER (WHERE split_name = 'train') AS n_train",
        "max(n_predictions) FILTER (WHERE split_name = 'test') AS n_test",
        *[
            avg_metric_sql(split, "rmse", f"{split}_rmse")
            for split in ("train", "cv", "val", "test")
        ],
        avg_metric_sql("test", "r2", "test_r2"),
        avg_metric_sql("test", "mae", "test_mae"),
    ]
    mdape_df = compute_error_metrics(test_df, keys, ["mdape"])
    return (
        metrics_df.groupBy(*keys)
        .agg(*map(F.expr, agg_exprs))
        .join(mdape_df.withColumnRenamed("mdape", "test_mdape"), keys, "left")
    )


def with_model_key(df: DataFrame, specs: Sequence[ModelSpec]) -> DataFrame:
    """Replace the ``candidate`` index with the corresponding ``model_key`` from ``specs``."""
    keys = constant([spec.key for spec in specs], "array<string>")
    return df.select(keys[F.expr("candidate")].alias("model_key"), "*").drop(
        "candidate"
    )


def compute_candidate_profiles(test_df: DataFrame) -> dict[int, list[dict]]:
    """Compute each candidate's error profile from its test predictions pooled across seeds.

    Predictions use the same rounding as estimates so that equal rents fall in the same band.
    """
    rounded_df = test_df.withColumn(
        "predicted_rent", F.expr("round(predicted_rent, 6)")
    )
    profiles = compute_error_profiles(rounded_df, ["candidate"]).collect()
    return {
        candidate: [band.asDict() for band in profile]
        for candidate, profile in profiles
    }


def fit_with_profile(data: Experiment, spec: ModelSpec) -> AveragedModel:
    """Train an ensemble and calibrate its prediction intervals, without cross-validation."""
    model = AveragedModel.fit(data, spec)
    test_df = model.test_predictions(data).select(
        "candidate", "actual_rent", "predicted_rent"
    )
    return replace(model, profile=compute_candidate_profiles(stage(test_df)).get(0))
