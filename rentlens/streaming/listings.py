"""Maintain a clean listings table from a stream of raw listings.

A home can be relisted arbitrarily late, so deduplication relies on the stored table itself instead
of keeping a second copy of it in streaming state.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rentlens.operators import cleaning
from rentlens.session import concurrently
from rentlens.sources.store import Store, Table
from rentlens.streaming import runner

REJECTED_LISTINGS = "rejected_listings"


def _merge_postings(postings: DataFrame) -> DataFrame:
    deduplicated = cleaning.with_derived_columns(
        cleaning.deduplicate_postings(postings)
    )
    return deduplicated.selectExpr("* EXCEPT (n_postings)", "n_postings")


def clean_table(store: Store) -> Table:
    """Return the clean table: one row per home, with its lowest listing id and posting count."""
    return store.table("streamed_listings", merge=_merge_postings)


def start(
    listings: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert each batch into the clean table and quarantine invalid rows with their failed rule."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected = cleaning.with_failed_rule(batch_df).where("failed_rule IS NOT NULL")
        concurrently(
            store.spark,
            lambda: store.table(REJECTED_LISTINGS).add(rejected, batch_id),
            lambda: clean_table(store).add(
                cleaning.get_valid_postings(batch_df), batch_id
            ),
        )

    return runner.start(listings, store, "clean_listings", write_batch, interval)
