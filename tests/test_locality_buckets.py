"""Listings are shuffled once for folds and encodings, regardless of the number of seeds and fits."""

import re

from pyspark.sql import functions as F

from rentlens import experiment as experiments
from rentlens.experiment import FOLD_FITS, FULL_AND_FOLD_FITS, Experiment
from rentlens.operators import localities
from rentlens.sources.scratch import stage
from tests.comparison import assert_same_rows, get_query_plan


def columns_per_shuffle(df) -> list[set[str]]:
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_fold_assignment_shuffles_non_id_columns_once(experiment, monkeypatch):
    monkeypatch.setattr(localities, "stage_bucketed", lambda df, *layout: df)
    shuffles = columns_per_shuffle(Experiment(experiment.clean).folded)
    assert (
        len(
            [
                columns
                for columns in shuffles
                if columns & {"rent", "city", "locality_key"}
            ]
        )
        == 1
    )


def test_encoding_shuffles_only_partial_sums_of_salted_localities(
    experiment, monkeypatch
):
    monkeypatch.setattr(experiments, "stage", lambda df, compression: df)
    assert set().union(*columns_per_shuffle(experiment._encoded())) == {
        "fit",
        "locality_key",
        "sum",
        "buf",
    }
    assert not [
        t
        for t in experiment.spark.catalog.listTables()
        if t.name.startswith("rentlens_")
    ]


def test_search_reuses_study_folds(experiment):
    folds_df = experiment.of_first_seed(FOLD_FITS).folded
    assert set(folds_df.inputFiles()) == set(experiment.folded.inputFiles())
    assert [row.seed for row in folds_df.select("seed").distinct().collect()] == [42]


def test_hot_locality_is_salted_without_changing_encodings(experiment, spark, cramped):
    skewed_key = F.expr(
        "CASE listing_id % 4 WHEN 0 THEN 'A | x' WHEN 1 THEN NULL ELSE locality_key END"
    )
    files = stage(experiment.clean.withColumn("locality_key", skewed_key)).inputFiles()
    baseline, salted = (
        Experiment(session.read.parquet(*files), [42, 43], FULL_AND_FOLD_FITS)
        for session in (spark, cramped)
    )
    for hot_key_filter in ("locality_key = 'A | x'", "locality_key IS NULL"):
        assert (
            salted.by_locality.where(hot_key_filter)
            .select(F.input_file_name())
            .distinct()
            .count()
            > 1
        )

    def collect_encodings(data):
        encoded_df = data._encoded()
        return encoded_df.selectExpr(
            "seed", "listing_id", "fold_no", "posexplode(encodings)"
        ).toArrow()

    assert_same_rows(collect_encodings(salted), collect_encodings(baseline))
    assert_same_rows(salted.encoding_table.toArrow(), baseline.encoding_table.toArrow())


def test_split_name_is_dropped_before_shuffle_and_restored(experiment, monkeypatch):
    columns = ["seed", "listing_id", "split_name"]
    dfs = experiment.by_locality, experiment.kept
    assert_same_rows(*(df.select(columns).toArrow() for df in dfs))
    monkeypatch.setattr(localities, "stage_bucketed", lambda df, *layout: df)
    shuffles = columns_per_shuffle(
        localities.store_with_folds(experiment.kept, experiment.clean)
    )
    assert shuffles and not any("split_name" in names for names in shuffles)


def test_listings_are_replicated_per_seed_only_after_shuffle(experiment, monkeypatch):
    monkeypatch.setattr(localities, "stage_bucketed", lambda df, *layout: df)
    [shuffled_columns] = [
        names
        for names in columns_per_shuffle(Experiment(experiment.clean).folded)
        if "rent" in names
    ]
    assert "seed" not in shuffled_columns


def test_single_shuffle_matches_per_seed_output_with_duplicate_ids(experiment):
    duplicates_df = experiment.clean.where("listing_id % 5 = 0").withColumn(
        "bhk", F.expr("bhk + 100")
    )
    data = Experiment(stage(experiment.clean.unionByName(duplicates_df)), [44, 42])
    per_seed_df = localities.store_with_folds(data.kept, data.clean)
    assert_same_rows(data.by_locality.toArrow(), per_seed_df.toArrow())
