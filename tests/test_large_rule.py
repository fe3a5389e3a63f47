"""Tests that the rule-based baseline is scored without shuffling listings of unskewed localities."""

from pyspark.sql import functions as F

from rentlens.experiment import FULL_AND_FOLD_FITS, Experiment
from rentlens.models import baselines
from rentlens.models.baselines import RuleRegressor
from rentlens.operators import localities
from rentlens.sources.scratch import stage
from tests.comparison import assert_same_rows, get_query_plan


def test_locality_rates_use_bucketed_join(experiment, cramped, monkeypatch):
    original_lookup, plans = baselines.lookup, []
    monkeypatch.setattr(
        baselines,
        "lookup",
        lambda df, *args: plans.append(get_query_plan(df))
        or original_lookup(df, *args),
    )

    def join_rates(data):
        rates_df = (
            data.clean.groupBy("locality_key")
            .max("rent")
            .toDF("rate_key", "median_rate")
        )
        rates_df = rates_df.selectExpr(
            "*", "0 AS fit", "'locality' AS rate_level", "3 AS n_train"
        )
        joined_df = RuleRegressor(stage(rates_df), [1.0], [3]).attach(data.rows)
        return joined_df.select("seed", "listing_id", "fold_no", "_sizes", "_rates")

    cleaned_df = cramped.read.parquet(*experiment.clean.inputFiles())
    large_experiment = Experiment(cleaned_df, holdouts=FULL_AND_FOLD_FITS)
    large_experiment.splits = cramped.read.parquet(
        *stage(experiment.splits).inputFiles()
    )
    actual_df = join_rates(large_experiment)
    assert "Bucketed: true" in plans[0]
    assert_same_rows(actual_df.toArrow(), join_rates(experiment).toArrow())


def test_locality_medians_use_bucketed_scan_without_shuffle(experiment, cramped):
    skewed_key = F.expr(
        "CASE listing_id % 4 WHEN 0 THEN 'A | x' WHEN 1 THEN NULL ELSE locality_key END"
    )
    cleaned_df, splits_df = (
        cramped.read.parquet(
            *stage(df.withColumn("locality_key", skewed_key)).inputFiles()
        )
        for df in (experiment.clean, experiment.splits.where("seed = 42"))
    )
    large_experiment = Experiment(cleaned_df, [42], (-1, 3))
    large_experiment.splits = splits_df
    rates_df = baselines._compute_median_rates(large_experiment).where(
        "rate_level = 'locality'"
    )
    assert "Bucketed: true" in get_query_plan(
        rates_df
    ) and "Exchange" not in get_query_plan(rates_df)
    train_df = large_experiment.per_fit(large_experiment.training).where(
        "split_name = 'train' AND locality_key > ''"
    )
    expected_df = train_df.groupBy("fit", F.col("locality_key").alias("rate_key")).agg(
        F.expr("count(*) AS n"), F.expr("median(rent / size_sqft) AS rate")
    )
    actual_df = rates_df.selectExpr("fit", "rate_key", "n", "quantiles[0] AS rate")
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())
