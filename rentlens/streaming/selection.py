"""Maintain results tables and selected models from a stream of model job submissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentlens.jobs.results import results_table
from rentlens.operators import selection
from rentlens.sources.scratch import stage
from rentlens.sources.store import Store, Table
from rentlens.streaming import runner


def _get_latest_choices(rows: DataFrame) -> DataFrame:
    return rows.groupBy("study_id").agg(
        F.expr("max(batch_id) AS batch_id"),
        F.expr("max_by(choice, batch_id) AS choice"),
    )


def choices_table(store: Store) -> Table:
    """Return the table of selected models.

    A null ``choice`` is a tombstone for a study that can no longer be evaluated.
    """
    return store.table("chosen_models", merge=_get_latest_choices)


def start(
    submissions: DataFrame,
    store: Store,
    registry: DataFrame,
    studies: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each batch into the results table and rerun model selection for affected studies."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        results = results_table(store)
        results.add(batch_df, batch_id)
        affected_studies = stage(batch_df.select("study_id").distinct())
        current_results = stage(results.read(affected_studies))
        selected = selection.choose(
            selection.contenders(current_results), registry, studies
        ).selectExpr("study_id", "struct(* EXCEPT (study_id)) AS choice")
        updates = affected_studies.join(selected, "study_id", "left")
        choices_table(store).add(
            updates.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id
        )

    return runner.start(submissions, store, "model_selection", write_batch, interval)


def choices(store: Store) -> DataFrame:
    """Return the currently selected model for each study that has one."""
    return (
        choices_table(store)
        .read()
        .where("choice IS NOT NULL")
        .select("study_id", "choice.*")
    )
