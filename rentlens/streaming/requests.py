"""Process a stream of estimate requests with exactly-once semantics."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rentlens.jobs.requests import ESTIMATES, INVALID_REQUESTS, Estimator
from rentlens.session import concurrently
from rentlens.sources.scratch import stage
from rentlens.sources.store import Store
from rentlens.streaming import runner


def start(
    requests: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append estimates and quarantine invalid requests, using the final model as of query start."""
    estimator = Estimator(store)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        responses = stage(estimator.answer(stage(batch_df)))
        tables = estimator.tables(responses).items()
        concurrently(
            store.spark,
            *[partial(store.table(name).add, df, batch_id) for name, df in tables]
        )

    deduplicated = runner.deduplicate_stream(requests, "request_id")
    return runner.start(deduplicated, store, "estimate_requests", write_batch, interval)


def read_responses(store: Store) -> DataFrame:
    """Read all stored responses. Quarantined requests have only their errors and status 'invalid'."""
    invalid_requests = store.table(INVALID_REQUESTS).read()
    error_responses = invalid_requests.selectExpr(
        "request_id", "errors", "'invalid' AS status"
    )
    return (
        store.table(ESTIMATES)
        .read()
        .unionByName(error_responses, allowMissingColumns=True)
    )
