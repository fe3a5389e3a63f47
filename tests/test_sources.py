"""Tests for feeds, stores and scratch tables. All CSV lines, valid or malformed, are synthetic."""

import datetime as dt
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rentlens.errors import MissingInputError
from rentlens.functions.literals import create_literal_df
from rentlens.jobs import listings as listing_jobs
from rentlens.session import concurrently
from rentlens.sources import scratch
from rentlens.sources import store as store_module
from rentlens.sources.feed import parse_lines, read_feed_files
from rentlens.sources.files import Location
from rentlens.sources.tables import LISTING_FIELDS, read_table
from tests import made_up
from tests.made_up import CSV_HEADER, csv_line


def feed(spark, *lines, file_name="a.csv"):
    rows = [
        (line_no, file_name, line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    schema = "line_id bigint, file_name string, line_no int, raw_line string"
    return create_literal_df(spark, rows, schema)


def test_parse_lines_flags_malformed_records(spark):
    expected = {
        "\ufeff" + csv_line() + "\r": None,
        csv_line(bhk="+2", rent="", size_sqft='""'): None,
        csv_line(area_locality='"Mill, Road'): "not 12 CSV fields",
        csv_line() + ",more": "not 12 CSV fields",
        csv_line()[:30]: "not 12 CSV fields",
        csv_line(posted_on="2024-02-30"): "unreadable posted_on",
        csv_line(posted_on="2024-4-1"): "unreadable posted_on",
        csv_line(bhk="2.0"): "unreadable bhk",
        csv_line(bhk=" 2"): "unreadable bhk",
        csv_line(bathroom="3000000000"): "unreadable bathroom",
        csv_line(size_sqft="NaN"): "unreadable size_sqft",
    }
    skipped_lines = [CSV_HEADER, "\ufeff" + CSV_HEADER, " \t", "\r", None]
    parsed_rows = parse_lines(feed(spark, *expected, *skipped_lines)).collect()
    assert {row.raw_line: row.problem for row in parsed_rows} == expected
    for row in parsed_rows:
        assert row.status == ("malformed" if row.problem else "ok")
        assert row.point_of_contact == (None if row.problem else "Contact Owner")


def test_parse_lines_handles_csv_quoting_and_preserves_whitespace(spark):
    expected = {
        '"Mill, ""Old"" Road"': 'Mill, "Old" Road',
        '5" Lane': '5" Lane',
        " a ": " a ",
    }
    expected |= {'""': None, "back\\slash": "back\\slash"}
    parsed_df = parse_lines(
        feed(spark, *[csv_line(area_locality=field) for field in expected])
    )
    assert [row.area_locality for row in parsed_df.orderBy("line_id").collect()] == [
        *expected.values()
    ]


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    (tmp_path / "long.csv").write_text(
        "".join(f"line {line_no}\n" for line_no in range(1, 201))
    )
    lines = read_feed_files(session, str(tmp_path)).collect()
    assert len(lines) == 200
    assert all(
        row.raw_line == f"line {row.line_no}" == f"line {row.line_id}" for row in lines
    )


def test_missing_input_errors_identify_the_input(spark, store, tmp_path):
    with pytest.raises(MissingInputError, match="listing files"):
        read_feed_files(spark, str(tmp_path / "*.csv"))
    with pytest.raises(MissingInputError, match="'listings'"):
        read_table(spark, str(tmp_path), "listings")
    with pytest.raises(MissingInputError, match="No table 'results'"):
        store.table("results").read()
    with pytest.raises(MissingInputError, match="No report 'results'"):
        store.read_report("results")


def test_ingest_is_idempotent_and_assigns_unique_ids(spark, store):
    first_feed_df = feed(spark, CSV_HEADER, csv_line(), "cut,short")
    second_feed_df = feed(spark, csv_line(rent=1), csv_line(rent=2), file_name="b.csv")
    for feed_df in (first_feed_df, first_feed_df, second_feed_df):
        listing_jobs.ingest_feed(store, feed_df)
    stored_rows = (
        store.table(listing_jobs.RAW_LISTINGS).read().orderBy("listing_id").collect()
    )
    assert [(row.listing_id, row.rent) for row in stored_rows] == [
        (2, 20_000),
        (3, 1),
        (4, 2),
    ]
    assert {
        name: stored_rows[0][name] for name in LISTING_FIELDS
    } == made_up.DEFAULT_HOME
    quarantined_df = (
        store.table(listing_jobs.MALFORMED_LINES).read().drop("line_digest")
    )
    assert quarantined_df.collect() == [
        (3, "a.csv", 3, "cut,short", "not 12 CSV fields")
    ]


def test_ingest_loads_new_content_when_file_name_is_reused(spark, store):
    first_feed_df = feed(spark, "cut", csv_line(rent=1000), csv_line(rent=2000))
    second_feed_df = feed(
        spark, "cut,too", *[csv_line(rent=rent) for rent in (3000, 4000, 5000)]
    )
    for feed_df in (first_feed_df, second_feed_df, second_feed_df):
        listing_jobs.ingest_feed(store, feed_df)
    stored_rows = (
        store.table(listing_jobs.RAW_LISTINGS).read().orderBy("listing_id").collect()
    )
    assert [row.rent for row in stored_rows] == [1000, 2000, 3000, 4000, 5000]
    assert store.table(listing_jobs.MALFORMED_LINES).read().count() == 2


def test_key_lookup_reads_only_the_matching_bucket(spark, store):
    table = store.table("numbers", bucket_key="id")
    for _ in range(2):
        table.add(spark.range(200))
    matched_df = table.read(spark.range(7, 8))
    assert matched_df.collect() == [(7,), (7,)] and table.read().count() == 400
    all_files = set(table.read().inputFiles())
    bucket_files = {
        path
        for [path] in table.read().where("id = 7").select(F.input_file_name()).collect()
    }
    assert len(bucket_files) * store_module.BUCKETS == len(all_files)
    # Deliberately corrupt the files in all other buckets so that opening any of them fails.
    for path in all_files - bucket_files:
        Path(path.removeprefix("file://")).write_bytes(b"not a Parquet file")
    assert table.read(spark.range(7, 8)).collect() == [(7,), (7,)]
    assert table.read(spark.range(0)).isEmpty()


def test_partition_pruning_applies_after_an_empty_append(spark, store, capsys):
    table = store.table("numbers", bucket_key="id")
    for row_count in (200, 0):
        table.add(spark.range(row_count))
    matched_df = table.read(spark.range(7, 9))
    matched_df.explain()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", capsys.readouterr().out)
    assert sorted(matched_df.collect()) == [(7,), (8,)]


def test_merge_inserts_each_new_listing_once(either, tmp_path):
    store = store_module.Store(either, tmp_path)
    listing_jobs.init_clean_table(store, made_up.listings(either, {"city": None}, {}))
    feed_df = feed(
        either,
        csv_line(city="", posted_on="2024-05-05", area_locality="MILL-ROAD"),
        csv_line(rent=0),
        csv_line(rent=9_000_000),
        "cut,short",
        *[csv_line(rent=21_000, floor_text="Ground out of 2")] * 100,
    )
    outcomes = listing_jobs.merge_feed(store, feed_df).orderBy("line_id").collect()
    assert outcomes == [
        (1, "known", 1, None),
        (2, "invalid", None, None),
        (3, "implausible", None, None),
        (5, "inserted", None, 5),
        *[(line_id, "repeat", None, 5) for line_id in range(6, 105)],
    ]

    rerun_df = listing_jobs.merge_feed(store, feed_df)
    assert (
        rerun_df.where("line_id >= 5 AND outcome = 'known' AND listing_id = 3").count()
        == 100
    )
    stored_df = store.table(listing_jobs.CLEAN_LISTINGS).read()
    assert sorted(
        stored_df.select("listing_id", "current_floor", "line_no").collect()
    ) == [
        (1, 1, None),
        (2, 1, None),
        (3, 0, 5),
    ]
    rejected_df = (
        store.table(listing_jobs.REJECTED_LINES).read().select("line_no", "reason")
    )
    assert sorted(rejected_df.collect()) == [
        (2, "invalid"),
        (3, "implausible"),
        (4, "malformed"),
    ]


def test_tables_stay_consistent_after_batch_replay_and_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "PARTS_PER_REWRITE", 2)

    def sum_by_id(df):
        return df.groupBy("id").agg(
            F.expr("sum(n) AS n"), F.expr("sum(n) > 3 AS is_frequent")
        )

    totals_table = store.table("totals", sum_by_id)
    log_table = store.table("log")
    for batch_id in (0, 1, 1, 2, 3, 2, 4):
        for table in (totals_table, log_table):
            table.add(spark.range(batch_id + 1).selectExpr("id", "1L AS n"), batch_id)
    assert sorted(totals_table.read().collect()) == [
        (i, 5 - i, i < 2) for i in range(5)
    ]
    assert log_table.read().count() == 15
    assert (
        len(totals_table.journal.entry()["parts"])
        == len(log_table.journal.entry()["parts"])
        == 2
    )


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.table("numbers")
    table.add(spark.range(3))
    with pytest.raises(Exception, match="staged failure"):
        table.add(
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('staged failure'), id) AS id"
            )
        )
    assert table.read().count() == 3


def test_create_does_not_overwrite_existing_file(store):
    target = store.folder / "entry.json"
    target.create(b"first")
    with pytest.raises(FileExistsError):
        target.create(b"second")
    assert target.read() == b"first"


def test_reports_round_trip_and_start_with_a_byte_order_mark(spark, store):
    schema = "name string, day date, share double"
    report_df = create_literal_df(
        spark, [(' 1.5 ± "2",\n₹ ', "2024-04-01", 0.1), (None, None, 2)], schema
    )
    store.write_report("odd", report_df)
    assert store.read_report("odd").collect() == report_df.collect()
    assert report_df.first().day == dt.date(2024, 4, 1)
    [csv_path] = Path(store.folder.path).rglob("*.csv")
    assert csv_path.read_bytes().startswith(b"\xef\xbb\xbfname,day,share\n")


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_context_exit(spark):
    long_lived_df = scratch.stage(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in long_lived_df.inputFiles()
    )
    with scratch.short_lived_scratch(spark):
        [temp_files] = concurrently(
            spark, lambda: scratch.stage(long_lived_df).inputFiles()
        )
        assert all(Location(spark, path).exists() for path in temp_files)
    assert temp_files and not any(Location(spark, path).exists() for path in temp_files)
    assert long_lived_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="other", getCheckpointDir=lambda: None
    )
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        scratch.scratch_location(
            SimpleNamespace(sparkContext=context, conf={}), "table"
        )
