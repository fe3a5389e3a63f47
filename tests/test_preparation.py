"""Test that splits, folds and features are reproducible, complete and free of data leakage."""

import hashlib

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from rentlens.errors import InvalidInput
from rentlens.experiment import NO_HOLDOUT, Experiment
from rentlens.operators import cleaning, features, splitting
from rentlens.operators.features import PREPARED
from rentlens.sources.tables import read_table
from tests import made_up
from tests.brute_force import assign_folds
from tests.comparison import get_query_plan


def reference_split(listings_pdf: pd.DataFrame, seed: int) -> dict[int, str]:
    split_by_id = {}
    for _, stratum in listings_pdf.groupby(
        pd.qcut(listings_pdf.rent, 10, duplicates="drop"), observed=True
    ):
        ids = sorted(
            stratum.listing_id,
            key=lambda i: hashlib.md5(f"{seed}|{i}".encode()).digest(),
        )
        n_test = -(-15 * len(ids) // 100)
        n_val = -(-1765 * (len(ids) - n_test) // 10_000)
        split_by_id |= dict(
            zip(ids, ["test"] * n_test + ["val"] * n_val + ["train"] * len(ids))
        )
    return split_by_id


@pytest.mark.parametrize("count", [7, 30_001])
def test_stratified_split_matches_sort_based_reference(either, count):
    # A third of the listings share one rent, and some IDs are negative.
    listings_df = either.range(count).selectExpr(
        "id - 3 AS listing_id", "if(id % 3 = 0, 9000, 1000 + id * 7919 % 20011) AS rent"
    )
    splits_pdf = splitting.stratified_split(listings_df, [42, 7]).toArrow().to_pandas()
    for seed, group in splits_pdf.groupby("seed"):
        assert len(group) == count
        assert dict(zip(group.listing_id, group.split_name)) == reference_split(
            group, seed
        )


def test_splitting_does_not_shuffle_listings(experiment):
    assert "Exchange" not in get_query_plan(experiment.splits)


def test_equal_rents_produce_single_bin(spark):
    listings_df = spark.range(5).selectExpr("id AS listing_id", "900 AS rent")
    assert splitting.compute_rent_bins(listings_df).collect() == [(0, 900, 900, 5)]


def test_stable_split_is_independent_of_other_listings(spark):
    def collect_splits(count: int) -> set:
        listings_df = spark.range(count).toDF("listing_id")
        return set(splitting.stable_split(listings_df, [42, 43]).collect())

    assert collect_splits(100) < collect_splits(300)


def test_rejects_too_few_listings(spark):
    with pytest.raises(InvalidInput, match="too few"):
        Experiment.from_listings(
            made_up.listings(spark, {}, {"rent": -1})
        ).splits.count()


def test_prepared_features_match_per_fit_reference(experiment, expected):
    dense_df = experiment.prepared.selectExpr("*", f"{PREPARED.dense} AS features")
    prepared_pdf = dense_df.toArrow().to_pandas().sort_values("listing_id")
    for fit_index, (seed, holdout) in enumerate(experiment.fits):
        reference_fit = expected.fit(seed, holdout)
        train_pdf = expected.rows(seed, "train")
        holdout_pdf = train_pdf[assign_folds(train_pdf, seed) == holdout]
        if holdout == NO_HOLDOUT:
            holdout_pdf = expected.rows(seed, "val", "test")
        feature_names = experiment.vocabularies[fit_index].names
        assert feature_names == reference_fit.x.columns.tolist()
        fit_pdf = prepared_pdf[prepared_pdf.fit == fit_index]
        matrix = pd.DataFrame(fit_pdf.features.tolist()).to_numpy()
        assert (
            abs(matrix[fit_pdf.split_name == "train"] - reference_fit.x).max(axis=None)
            < 1e-9
        )
        assert (
            abs(
                matrix[fit_pdf.split_name != "train"]
                - reference_fit.features(holdout_pdf)
            ).max(axis=None)
            < 1e-9
        )


def test_categories_with_fewer_than_ten_rows_are_pooled(spark):
    overrides = [{"area_type": "Plot"}] * 9 + [{}] * 10 + [{"tenant_preferred": None}]
    listings_df = made_up.listings(spark, *overrides).withColumn("fit", F.lit(0))
    levels_df = features.select_level_features(
        features.count_categories(listings_df, ["fit"])
    )
    [vocabulary] = features.collect_vocabularies(levels_df, 1)
    feature_rows = features.feature_names(levels_df, 1).collect()
    assert sorted(row.feature for row in feature_rows) == sorted(vocabulary.names)
    assert vocabulary.levels["area_type"] == ["Super Area"]
    assert vocabulary.pooled == ["area_type"]


def test_equal_rents_give_finite_encodings(spark):
    overrides = [
        {"size_sqft": 800.0 + i, "area_locality": f"Ward {i % 3}"} for i in range(40)
    ]
    data = Experiment(cleaning.clean(made_up.listings(spark, *overrides)), [42])
    for weight, encoding in data.encodings.localities.select(
        "weight_5", "encoding_5"
    ).collect():
        assert (weight, encoding) == (0, approx(9.9035376))
