"""Tests that each stream recovers from a mid-batch failure and handles late and duplicate rows.

All test data is synthetic.
"""

import datetime as dt
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from rentlens.functions.literals import create_literal_df
from rentlens.models.registry import build_registry_table
from rentlens.sources.store import Table
from rentlens.sources.tables import read_table
from rentlens.streaming import listings, monitor, requests, runner, selection
from tests import made_up


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Stream two files in two runs, failing the second run after one write and restarting it."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    original_add = Table.add

    def run(source_table, start_query, first_batch, second_batch, fail_after_table):
        def add_then_fail(table, df, batch_id):
            if table.name == fail_after_table:
                original_add(table, df, batch_id)
                raise RuntimeError("staged stop")

        pq.write_table(first_batch, input_dir / "first.parquet")
        start_query(
            runner.read_stream(spark, source_table, str(input_dir))
        ).awaitTermination()
        pq.write_table(second_batch, input_dir / "second.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="staged"
        ):
            patch.setattr(Table, "add", add_then_fail)
            start_query(
                runner.read_stream(spark, source_table, str(input_dir))
            ).awaitTermination()
        start_query(
            runner.read_stream(spark, source_table, str(input_dir))
        ).awaitTermination()

    return run


def test_multi_file_table_is_replayed_in_place(spark, store, tmp_path):
    listings_df = made_up.listings(spark, *[{}] * 12)
    listings_df.repartition(6).write.parquet(str(tmp_path / "listings.parquet"))
    query = listings.start(runner.replay(spark, str(tmp_path), "listings"), store)
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert str(tmp_path) in query.lastProgress.sources[0].description
    assert listings.clean_table(store).read().select("n_postings").collect() == [(12,)]


def test_deduplication_keeps_lowest_id_even_if_it_arrives_late(deliver, store):
    first_batch = made_up.listing_table(
        [{"listing_id": 5}, {"listing_id": 6, "rent": 0}]
    )
    second_batch = made_up.listing_table(
        [
            {"posted_on": None, "area_locality": "MILL ROAD"},
            {"bhk": 3},
            {"rent": 9_000_000},
        ]
    )
    deliver(
        "listings",
        partial(listings.start, store=store),
        first_batch,
        second_batch,
        "streamed_listings",
    )
    clean_df = (
        listings.clean_table(store)
        .read()
        .select("listing_id", "posted_on", "n_postings")
    )
    assert sorted(clean_df.collect()) == [(1, None, 2), (2, dt.date(2024, 4, 1), 1)]
    rejected_df = (
        store.table(listings.REJECTED_LISTINGS)
        .read()
        .select("listing_id", "failed_rule")
    )
    assert sorted(rejected_df.collect()) == [(3, "rent_per_sqft"), (6, "validity")]


def test_newer_submissions_update_or_retract_model_selection(deliver, spark, store):
    def start_query(stream_df):
        studies_df = create_literal_df(
            spark, [], "study_id bigint, model_choice string"
        )
        return selection.start(
            stream_df, store, build_registry_table(spark), studies_df
        )

    first_batch = made_up.submission_table(
        [{"study_id": study_id} for study_id in (1, 2, 3, 4)]
    )
    second_batch = made_up.submission_table(
        [
            {
                "study_id": 1,
                "model_name": "Forest",
                "test_rmse": "0.5 ± 0",
                "minute": 1,
            },
            {"study_id": 2, "test_mae": "garbled", "minute": 1},
            {"study_id": 3, "test_mae": "garbled", "minute": -1},
        ]
    )
    deliver("result_submissions", start_query, first_batch, second_batch, "results")
    selected_df = selection.choices(store).select("study_id", "n_models", "chosen_name")
    assert sorted(selected_df.collect()) == [
        (1, 2, "Forest"),
        (3, 1, "Ridge"),
        (4, 1, "Ridge"),
    ]


def test_daily_metrics_include_late_predictions_and_ignore_duplicates(deliver, store):
    def build_prediction_table(*rows):
        return pa.Table.from_pylist(
            [
                {
                    "prediction_id": prediction_id,
                    "model_key": "m",
                    "split_name": split_name,
                }
                | {"actual_rent": 100, "predicted_rent": predicted_rent}
                | {"scored_at": made_up.NOON + dt.timedelta(hours=offset_hours)}
                for prediction_id, split_name, predicted_rent, offset_hours in rows
            ]
        )

    first_batch = build_prediction_table(
        (1, "val", 120.0, 0), (2, "test", 90.0, 2400), (3, "train", 5.0, 0)
    )
    second_batch = build_prediction_table(
        (1, "val", 120.0, 0), (4, "test", 60.0, 11.9), (5, "test", float("nan"), 0)
    )
    start_query = partial(monitor.start, store=store)
    deliver(
        "archived_predictions", start_query, first_batch, second_batch, "daily_errors"
    )
    assert sorted(monitor.daily_table(store).read().collect()) == [
        (dt.date(2024, 4, 1), "m", 2, 30, approx(1000**0.5), 50),
        (dt.date(2024, 7, 10), "m", 1, 10, 10, 100),
    ]
