"""Maintain daily held-out error metrics per model from a stream of scored predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentlens.operators.metrics import IS_USABLE, compute_error_metrics
from rentlens.sources.scratch import stage
from rentlens.sources.store import Store, Table
from rentlens.streaming import runner

_KEYS = ["scored_day", "model_key"]
_METRICS = ["n_predictions", "mae", "rmse", "within_20_pct"]

# Derived from epoch seconds, so it is independent of the session time zone.
_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(scored_at) / 86400)))"


def _merge_daily_metrics(days: DataFrame) -> DataFrame:
    """Aggregate per-batch metrics by day and model, weighted by prediction count."""

    def weighted_mean(expr: str) -> str:
        return f"sum(n_predictions * {expr}) / sum(n_predictions)"

    rmse = f"sqrt({weighted_mean('rmse * rmse')})"
    agg_exprs = [
        "sum(n_predictions)",
        weighted_mean("mae"),
        rmse,
        weighted_mean("within_20_pct"),
    ]
    return days.groupBy(*_KEYS).agg(*map(F.expr, agg_exprs)).toDF(*_KEYS, *_METRICS)


def daily_table(store: Store) -> Table:
    return store.table("daily_errors", merge=_merge_daily_metrics)


def start(
    predictions: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert daily metrics per batch, ignoring duplicates. Late rows count towards their event date."""
    held_out = predictions.where(f"split_name IN ('val', 'test') AND {IS_USABLE}")
    deduplicated = runner.deduplicate_stream(
        held_out.drop("split_name"), "prediction_id"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics = compute_error_metrics(
            batch_df.selectExpr("*", f"{_UTC_DAY} AS scored_day"), _KEYS, _METRICS
        )
        # Spark commits state only when the batch is consumed, so stage it even if already stored.
        daily_table(store).add(stage(metrics), batch_id)

    return runner.start(deduplicated, store, "error_monitor", write_batch, interval)
