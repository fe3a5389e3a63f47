"""Tests that preparing a large table avoids unnecessary shuffles and materialization."""

import re

import pytest

from rentlens.experiment import FULL_AND_FOLD_FITS, Experiment
from rentlens.operators import quantiles
from rentlens.operators.ordering import with_shuffled_position
from rentlens.operators.skew import BROADCAST_JOIN, settle
from rentlens.sources.tables import read_table
from tests.comparison import assert_same_rows, get_query_plan


def shuffled_columns(df) -> set[str]:
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_localities_are_shuffled_before_rows_are_replicated_per_fit(
    experiment, cramped
):
    large_experiment = Experiment(cramped.range(0), holdouts=FULL_AND_FOLD_FITS)
    large_experiment.folded = cramped.read.parquet(*experiment.folded.inputFiles())
    localities_df = large_experiment.encodings.localities
    assert re.search(
        r"seed#\d+, locality_key#\d+, \d+\), REPARTITION_BY_NUM",
        get_query_plan(localities_df),
    )
    tables = localities_df, experiment.encodings.localities
    assert_same_rows(*(table.drop("overall").toArrow() for table in tables))


def test_hash_digests_are_not_shuffled(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS key")
    ranked_df = with_shuffled_position(df, ["key"], "string(id)", "id")
    assert shuffled_columns(ranked_df) == {"id", "key", "_chunk", "count"}


def test_union_of_materialized_tables_is_not_rematerialized(cramped, made_up_dir):
    listings_df = read_table(cramped, made_up_dir, "listings")
    union_df = listings_df.where("bhk = 1").union(listings_df.where("bhk = 2"))
    assert settle(union_df) is union_df


def test_small_groups_in_skewed_data_are_shuffled_once(
    cramped, made_up_dir, monkeypatch
):
    original_stage, plans = quantiles.stage, []
    monkeypatch.setattr(
        quantiles,
        "stage",
        lambda df: plans.append(get_query_plan(df)) or original_stage(df),
    )
    input_df = read_table(cramped, made_up_dir, "listings").selectExpr(
        "if(listing_id % 2 = 0, NULL, listing_id % 200) AS key",
        "listing_id % 97 AS amount",
    )
    actual_df = quantiles.compute_medians(
        input_df, ["key"], {"middle": "amount"}
    ).select("key", "middle")
    expected_df = input_df.groupBy("key").agg({"amount": "median"})
    assert dict(actual_df.collect()) == pytest.approx(dict(expected_df.collect()))
    assert plans[-1].count("hashpartitioning(key#") == 1


def test_small_group_partition_count_scales_with_row_count(cramped, monkeypatch):
    original_stage, plans = quantiles.stage, []
    monkeypatch.setattr(
        quantiles,
        "stage",
        lambda df: plans.append(get_query_plan(df)) or original_stage(df),
    )
    monkeypatch.setattr(quantiles, "_SMALL_GROUP_ROWS_PER_TASK", 30)
    n_partitions = cramped.sparkContext.defaultParallelism + 3
    input_df = cramped.range(30 * n_partitions).selectExpr("id div 3 AS key", "id")
    actual_df = quantiles.compute_medians(input_df, ["key"], {"middle": "id"}).select(
        "key", "middle"
    )
    assert dict(actual_df.collect()) == {
        key: 3 * key + 1 for key in range(10 * n_partitions)
    }
    assert f", {n_partitions}), REPARTITION_BY_NUM" in plans[-1]
    assert plans[-1].count("hashpartitioning(key#") == 1


def test_shuffle_join_is_materialized_but_broadcast_join_is_not(cramped, made_up_dir):
    listings_df = read_table(cramped, made_up_dir, "listings")
    rents_df = listings_df.select("listing_id", "rent")
    sizes_df = listings_df.select("listing_id", "size_sqft")
    broadcast_df, shuffled_df = (
        rents_df.join(sizes_df.hint(h), "listing_id") for h in ("broadcast", "merge")
    )
    assert settle(broadcast_df, BROADCAST_JOIN) is broadcast_df
    assert settle(shuffled_df, BROADCAST_JOIN) is not shuffled_df


def test_multiple_measures_are_shuffled_in_wide_format(cramped, monkeypatch):
    original_stage, plans = quantiles.stage, []
    monkeypatch.setattr(
        quantiles,
        "stage",
        lambda df: plans.append(get_query_plan(df)) or original_stage(df),
    )
    input_df = cramped.range(90).selectExpr("id div 3 AS key", "id")
    actual_df = quantiles.compute_medians(
        input_df, ["key"], {"up": "id", "down": "-id"}
    )
    assert sorted(actual_df.collect()) == [
        (key, 3, 3 * key + 1, -3 * key - 1) for key in range(30)
    ]
    assert re.search(
        r"hashpartitioning\(key#\d+L, \d+\), REPARTITION_BY_NUM", plans[-1]
    )
