"""Results tables: aggregating runs into cells, deduplicating submissions, and parsing cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.cells import (
    cell_deviation,
    cell_mean,
    format_cell,
    is_well_formed,
)
from rentlens.functions.numbers import finite_or_null, is_finite
from rentlens.operators.ordering import with_rank
from rentlens.operators.skew import lookup, settle
from rentlens.settings import RULE_KEY, SCORES

RUN_KEYS = ["study_id", "model_key", "candidate", "run_no"]


def summarize_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each score's mean, sample standard deviation and formatted cell per group of runs.

    Null and non-finite scores are skipped. A single run has a standard deviation of 0.
    """
    return (
        runs.unpivot(list(keys), list(SCORES), "metric", "score")
        .where(is_finite("score"))
        .groupBy(*keys, "metric")
        .agg(
            F.expr("count(*) AS n_runs"),
            F.expr("avg(score) AS mean_value"),
            F.expr("coalesce(stddev_samp(score), 0) AS std_value"),
        )
        .withColumn("cell", F.expr(format_cell("mean_value", "std_value")))
    )


def compare_candidates(
    runs: DataFrame, keys: Sequence[str], judged_on: str = "test_rmse"
) -> DataFrame:
    """Average the scores of each ``candidate`` and flag the best per model, as given by ``keys``.

    ``kept`` is true for all candidates tied for the lowest mean ``judged_on``, to six decimals.
    Use 'cv_rmse' to keep the test set out of model selection.
    """
    means = settle(
        runs.groupBy(*keys, "candidate").agg(
            F.expr("count(*) AS n_runs"),
            F.expr(f"avg({finite_or_null('cv_rmse')}) AS cv_rmse"),
            F.expr(f"avg({finite_or_null('val_rmse')}) AS val_rmse"),
            F.expr(f"avg({finite_or_null('test_rmse')}) AS test_rmse"),
            F.expr(f"stddev_samp({finite_or_null('test_rmse')}) AS test_rmse_std"),
            F.expr(f"avg({finite_or_null('test_mae')}) AS test_mae"),
        )
    )
    score = f"round({judged_on}, 6)"
    best_scores = means.groupBy(*keys).agg(F.expr(f"min({score}) AS _lowest"))
    return lookup(means, best_scores, keys).selectExpr(
        "* EXCEPT (_lowest)", f"coalesce({score} = _lowest, false) AS kept"
    )


def get_latest_results(submissions: DataFrame) -> DataFrame:
    """Return the latest submission for each study and model name.

    Can be applied incrementally to the union of its own output and new submissions.
    """
    submission = f"struct(submitted_at, submission_id, {', '.join(SCORES)})"
    latest = submissions.groupBy("study_id", "model_name").agg(
        F.expr(f"max({submission}) AS sent")
    )
    return latest.select("study_id", "model_name", "sent.*")


def get_registered_names(registry: DataFrame) -> DataFrame:
    """Return one row per model name with its position and its constant and rule-of-thumb flags."""
    return registry.groupBy("model_name").agg(
        F.expr("min(registry_position) AS registry_position"),
        F.expr("bool_or(model_family = 'constant') AS is_constant"),
        F.expr(f"bool_or(model_key = '{RULE_KEY}') AS is_rule"),
    )


def with_row_position(results: DataFrame, registry: DataFrame) -> DataFrame:
    """Number each study's rows in registry order, with unregistered names last, oldest first."""
    joined = lookup(results, get_registered_names(registry), ["model_name"])
    order_by = [F.asc_nulls_last("registry_position"), "submitted_at", "submission_id"]
    return with_rank(joined, ["study_id"], order_by, "row_position").select(
        "study_id", "model_name", "row_position", "submission_id", *SCORES
    )


def mask_incomplete_scores(results: DataFrame) -> DataFrame:
    """Null out a score for a whole study unless its cell is well formed for every model in it."""
    results = settle(results)
    completeness = results.groupBy("study_id").agg(
        *[F.expr(f"bool_and({is_well_formed(name)}) AS _has_{name}") for name in SCORES]
    )
    return lookup(results, completeness, ["study_id"]).selectExpr(
        "study_id",
        "model_name",
        *[f"if(_has_{name}, {name}, NULL) AS {name}" for name in SCORES],
    )


def parse_results(results: DataFrame) -> DataFrame:
    """Parse cells into one numeric row per study, model and score, skipping incomplete scores."""
    return (
        mask_incomplete_scores(results)
        .unpivot(["study_id", "model_name"], list(SCORES), "metric", "cell")
        .where("cell IS NOT NULL")
        .selectExpr(
            "* EXCEPT (cell)",
            f"{cell_mean('cell')} AS mean_value",
            f"{cell_deviation('cell')} AS std_value",
        )
    )
