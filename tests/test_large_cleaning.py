"""Tests that cleaning a large table aggregates it in fixed-size partitions."""

import re

from pyspark.sql import functions as F

from rentlens.operators import cleaning, shorthand, skew
from rentlens.sources.scratch import stage
from rentlens.sources.tables import read_table
from tests.comparison import assert_same_rows, get_query_plan


def test_partition_count_scales_with_posting_count(cramped, made_up_dir, monkeypatch):
    monkeypatch.setattr(skew, "_AGGREGATED_ROWS_PER_TASK", 10)
    listings_df = read_table(cramped, made_up_dir, "listings")
    [n_partitions] = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", get_query_plan(cleaning.clean(listings_df))
    )
    assert int(n_partitions) == -(
        -cleaning.get_valid_postings(listings_df).count() // 10
    )


def test_hot_keys_are_deduplicated_separately(spark, cramped, made_up_dir):
    def run_cleaning(session):
        listings_df = read_table(session, made_up_dir, "listings")
        copies_df = (
            listings_df.orderBy("listing_id").limit(5).crossJoin(session.range(1, 100))
        )
        reposted_df = copies_df.withColumn(
            "listing_id", copies_df.listing_id - 1000 * copies_df.id
        ).drop("id")
        return cleaning.clean(stage(listings_df.unionByName(reposted_df)))

    actual_df = run_cleaning(cramped)
    assert "Union" in get_query_plan(actual_df)
    assert_same_rows(actual_df.toArrow(), run_cleaning(spark).toArrow())


def test_only_frequent_categories_are_dictionary_encoded_for_shuffle(
    spark, cramped, made_up_dir
):
    def run_cleaning(session):
        listings_df = read_table(session, made_up_dir, "listings")
        city_expr = "CASE listing_id % 9 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE 'é' || listing_id % 40 END"
        other_cities_df = listings_df.withColumn("city", F.expr(city_expr))
        union_df = listings_df.unionByName(
            other_cities_df.withColumn("listing_id", -F.col("listing_id") - 1)
        )
        return cleaning.clean(union_df)

    actual_df = run_cleaning(cramped)
    assert re.search(
        rf"{shorthand.CODE_COLUMN}#\d+L, \d+\), REPARTITION_BY_NUM",
        get_query_plan(actual_df),
    )
    assert_same_rows(actual_df.toArrow(), run_cleaning(spark).toArrow())
