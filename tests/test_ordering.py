"""Test ranks, quantiles and joins against brute-force references on skewed data with one hot key."""

import hashlib
import re
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from rentlens.functions.literals import create_literal_df
from rentlens.operators.ordering import (
    aggregate_as_of,
    with_running_aggregates,
    with_rank,
    with_shuffled_position,
)
from rentlens.operators.quantiles import (
    compute_medians,
    quantiles,
    compute_subset_quantiles,
)
from rentlens.operators.skew import lookup
from tests.comparison import get_query_plan, create_low_threshold_session


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    rng = np.random.default_rng(7)
    keys = (
        ["hot"] * 400
        + [None] * 60
        + ["pair"] * 2
        + ["lone"]
        + [f"k{i % 9}" for i in range(90)]
    )
    amounts = rng.integers(-150, 150, len(keys))
    return pd.DataFrame(
        {"id": rng.permutation(len(keys)), "key": keys, "amount": amounts}
    )


@pytest.fixture
def rows(either, skewed):
    return either.createDataFrame(pa.table(skewed))


def group_by_key(pdf: pd.DataFrame) -> dict:
    return {
        None if pd.isna(key) else key: group
        for key, group in pdf.groupby("key", dropna=False)
    }


def test_running_aggregates_accumulate_across_chunks(rows, skewed):
    aggregates = {
        "sums": {"so_far": "amount"},
        "maxima": {"peak": "amount"},
        "totals": {"n": "1"},
    }
    actual = (
        with_running_aggregates(rows, ["key"], ["id"], **aggregates)
        .toPandas()
        .sort_values("id")
    )
    amounts = skewed.sort_values("id").groupby("key", dropna=False).amount
    assert actual.so_far.tolist() == amounts.cumsum().tolist()
    assert actual.peak.tolist() == amounts.cummax().tolist()
    assert actual.n.tolist() == amounts.transform("size").tolist()


def test_ranks_globally_without_partition_keys(rows, skewed):
    actual = (
        with_rank(rows, [], [F.desc("amount"), "id"], "place")
        .toPandas()
        .sort_values("place")
    )
    expected = skewed.sort_values(["amount", "id"], ascending=[False, True])
    assert actual.place.tolist() == list(range(1, len(skewed) + 1))
    assert actual.id.tolist() == expected.id.tolist()


def test_shuffled_positions_follow_hash_order(rows):
    positions_pdf = with_shuffled_position(
        rows.dropna(), ["key"], "concat('x', id)", "id"
    ).toPandas()
    for group in group_by_key(positions_pdf.sort_values("position")).values():
        assert group.position.tolist() == list(range(len(group)))
        digests = [
            hashlib.md5(f"x{row_id}".encode()).hexdigest() for row_id in group.id
        ]
        assert digests == sorted(digests)


def test_quantiles_are_exact(rows, skewed):
    probabilities = [Fraction(i, 10) for i in range(11)]
    actual = {
        row.key: row
        for row in quantiles(rows, ["key"], "amount", probabilities).collect()
    }
    assert actual.keys() == group_by_key(skewed).keys()
    for key, group in group_by_key(skewed).items():
        assert actual[key].n == len(group)
        assert actual[key].quantiles == approx(
            np.quantile(group.amount, np.linspace(0, 1, 11))
        )


def test_overlapping_subsets_get_independent_quantiles(rows, skewed):
    subsets = ["id % 5 != 0", "id % 5 != 1", "amount > 140", "id < 0"]
    actual = compute_subset_quantiles(
        rows, ["key"], "amount", [Fraction(1, 4)], subsets
    ).collect()
    expected = {
        (key, subset_index): group.amount.quantile(0.25)
        for subset_index, condition in enumerate(subsets)
        for key, group in group_by_key(skewed.query(condition)).items()
    }
    assert {(row.key, row.subset): row.quantiles[0] for row in actual} == approx(
        expected
    )


@pytest.mark.parametrize("subsets", [["id >= 0", "id % 5 != 0"], ["amount > 9000"]])
def test_bracketed_quantiles_are_exact_with_unrepresentative_sample(cramped, subsets):
    # Many rows share one amount, and the last subset's quantiles are far from the sample estimates.
    df = cramped.range(50_000).selectExpr(
        "id",
        "CASE WHEN id < 40000 THEN 'hot' WHEN id > 45000 THEN string(id % 3) END AS key",
        "if(id % 7 < 2, 5000, id * 7919 % 10007 + id / 50000) AS amount",
    )
    probabilities = [
        Fraction(0),
        Fraction(1, 4),
        Fraction(1, 2),
        Fraction(99, 100),
        Fraction(1),
    ]
    actual = compute_subset_quantiles(
        df, ["key"], "amount", probabilities, subsets
    ).collect()
    pdf = df.toArrow().to_pandas()
    assert len(actual) == 5 * len(subsets)
    for row in actual:
        amounts = group_by_key(pdf.query(subsets[row.subset]))[row.key].amount
        assert row.n == len(amounts)
        assert row.quantiles == approx(
            np.quantile(amounts, [*map(float, probabilities)]), rel=1e-12
        )


def test_skips_sizing_pass_when_sample_shows_small_groups(cramped, monkeypatch):
    monkeypatch.setattr(
        "rentlens.operators.ordering.settle", lambda _: pytest.fail("measured")
    )
    df = cramped.range(900).selectExpr("id % 100 AS key", "id AS amount")
    actual = quantiles(df, ["key"], "amount", [Fraction(1, 2)]).collect()
    assert sorted(actual) == [(key, 9, [key + 400.0]) for key in range(100)]


def test_medians_ignore_nulls_and_return_no_rows_for_empty_input(spark):
    df = create_literal_df(
        spark, [(1, None), (2, 10), (4, None), (10, 20)], "a int, b int"
    )
    assert compute_medians(df, [], {"a": "a", "b": "b"}).collect() == [(4, 3.0, 15.0)]
    assert compute_medians(df.where("a < 0"), [], {"a": "a"}).collect() == []


def test_as_of_aggregation_uses_inclusive_upper_bound(rows, skewed):
    probes_df = rows.where("id % 4 = 0").selectExpr(
        "id AS probe", "key", "amount AS moment"
    )
    facts_df = rows.where("id % 4 != 0").selectExpr("id", "key", "amount AS moment")
    actual_df = aggregate_as_of(
        probes_df,
        facts_df,
        ["key"],
        "moment",
        "probe",
        sums={"n": "1"},
        maxima={"top": "id"},
    )
    expected = {}
    for probe in skewed.query("id % 4 == 0").itertuples():
        matching_facts = skewed[(skewed.id % 4 != 0) & (skewed.key == probe.key)]
        ids = matching_facts.id[matching_facts.amount <= probe.amount].tolist()
        expected[probe.id] = (len(ids) or None, max(ids, default=None))
    assert {row.probe: (row.n, row.top) for row in actual_df.collect()} == expected


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_standard_join(rows, how):
    labels = [("hot", "a"), ("hot", "b"), ("k1", "c"), (None, "d"), ("absent", "e")]
    lookup_df = create_literal_df(rows.sparkSession, labels, "key string, label string")
    actual_df = lookup(rows, lookup_df, ["key"], how)
    expected_df = rows.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


@pytest.mark.parametrize(
    ("small_bytes", "strategy"),
    [(0, "SortMergeJoin"), (2_000, "ShuffledHashJoin"), (100_000, "BroadcastHashJoin")],
)
def test_lookup_selects_join_strategy_by_size_and_mitigates_skew(
    spark, small_bytes, strategy
):
    session = create_low_threshold_session(spark, small_bytes)
    df = session.range(0, 900, 1, 8).selectExpr("id", "if(id < 800, 0, id) AS key")
    lookup_df = session.range(1_000).toDF("key")
    joined_df = lookup(df, lookup_df, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert re.search(r"\w+Join", get_query_plan(joined_df))[0] == strategy
    partition_ids = joined_df.toPandas().query("key == 0").task
    assert len(partition_ids) == 800 and partition_ids.value_counts().max() < 400
