"""Queries on splits, folds and features: each step from clean listings to training data."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.literals import constant, create_literal_df
from rentlens.jobs import preparation
from rentlens.models.linear import compute_feature_moments
from rentlens.operators import cleaning, encoding, features, splitting
from rentlens.operators.skew import lookup
from rentlens.plans.inputs import load_experiment
from rentlens.settings import CATEGORY_FIELDS, MAIN_SEED, SEEDS
from rentlens.sources.scratch import stage
from rentlens.sources.store import Store
from rentlens.sources.tables import read_table

__all__ = [
    "rent_deciles",
    "stratified_split",
    "approx_stable_split",
    "far_out_filter",
    "approx_training_fences",
    "cv_folds",
    "split_overlap",
    "numeric_features",
    "one_hot_levels",
    "locality_encoding",
    "cross_fitted_encoding",
    "feature_catalog",
    "prepare_training_data",
    "data_fingerprint",
]


def _stage_clean_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    clean_df = cleaning.clean(read_table(spark, data_dir, "listings"))
    rents = clean_df.select("listing_id", "rent", "size_sqft")
    return stage(splitting.with_digest_prefixes(rents, SEEDS))


def rent_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decile bins of clean rents used to stratify the split."""
    clean_df = cleaning.clean(read_table(spark, data_dir, "listings"))
    return splitting.compute_rent_bins(stage(clean_df.select("rent")))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the clean listings 70/15/15 for each seed, stratified by rent bin."""
    splits = splitting.stratified_split(_stage_clean_rents(spark, data_dir), SEEDS)
    return splits.select("seed", "listing_id", "rent_bin", "split_name")


def approx_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split approximately 70/15/15, keeping existing assignments stable as listings are added."""
    clean_df = cleaning.clean(read_table(spark, data_dir, "listings"))
    return splitting.stable_split(clean_df, SEEDS).select(
        "seed", "listing_id", "split_name"
    )


def far_out_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the training listings whose rent per square foot is within Tukey's outer fences."""
    train_df = load_experiment(spark, data_dir).splits.where("split_name = 'train'")
    return train_df.selectExpr(
        "seed",
        "listing_id",
        "rent / size_sqft AS rate",
        "rate_lower",
        "rate_upper",
        "kept",
    )


def approx_training_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seed's rate outlier bounds and size clipping threshold from approximate quartiles."""
    splits = splitting.stratified_split(_stage_clean_rents(spark, data_dir), SEEDS)
    return splitting.approx_fences(splits)


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each seed's training rows to five shuffled folds of equal size."""
    train_df = load_experiment(spark, data_dir).kept.where("split_name = 'train'")
    return splitting.with_folds(train_df).select("seed", "listing_id", "fold_no")


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count split overlap between seeds, which shows why ensemble members are evaluated separately."""
    return splitting.count_role_overlap(load_experiment(spark, data_dir).splits, SEEDS)


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's clipped size, log features and city-size interaction for the main seed."""
    experiment = load_experiment(spark, data_dir, [MAIN_SEED])
    numeric_df = features.with_numeric_features(
        experiment.per_fit(experiment.kept), experiment.size_fences
    )
    names_array = constant(experiment.vocabularies[0].names, "array<string>")
    return features.with_slots(numeric_df, experiment.vocabularies).select(
        "listing_id",
        "size_fence",
        "clipped_size",
        "log_size",
        "log_bhk",
        "log_bath",
        F.get(names_array, "size_slot").alias("size_feature"),
    )


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category level to its one-hot feature for the main seed, pooling rare levels."""
    return features.one_hot_levels(load_experiment(spark, data_dir, [MAIN_SEED]).kept)


def locality_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each locality's target encoding (smoothed mean log rent) for held-out and new listings."""
    version = encoding.ALL_FOLDS
    return load_experiment(
        spark, data_dir, [MAIN_SEED]
    ).encodings.localities.selectExpr(
        "locality_key",
        f"n_{version} AS n_train",
        f"mean_{version} AS locality_mean",
        f"overall[{version}].mean AS overall_mean",
        f"weight_{version} AS weight",
        f"encoding_{version} AS encoding",
    )


def cross_fitted_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold locality target encoding for each training listing."""
    experiment = load_experiment(spark, data_dir, [MAIN_SEED])
    train_df = experiment.per_fit(experiment.folded)
    localities = experiment.encodings.localities.select(
        "locality_key",
        F.array(*[f"n_{k}" for k in encoding.VERSIONS]).alias("counts"),
        F.array(*[f"encoding_{k}" for k in encoding.VERSIONS]).alias("encodings"),
    )
    joined_df = lookup(train_df, localities, ["locality_key"])
    return encoding.with_overall_moments(
        joined_df, experiment.encodings.overall
    ).selectExpr(
        "listing_id",
        "fold_no",
        "coalesce(counts[fold_no], 0) AS n_other",
        "coalesce(encodings[fold_no], overall[fold_no].mean) AS locality_target_enc",
    )


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prepared features in order, with sanitised column names and scaling statistics."""
    experiment = load_experiment(spark, data_dir, [MAIN_SEED])
    [moments] = compute_feature_moments(experiment)
    feature_names = experiment.vocabularies[0].names
    columns = [features.safe_column_name(name) for name in feature_names]
    column_counts = Counter(columns)
    feature_stats = zip(
        feature_names, columns, moments.means.tolist(), moments.deviations.tolist()
    )
    return create_literal_df(
        spark,
        [
            (name, feature_no, column, column_counts[column] > 1, mean, stddev)
            for feature_no, (name, column, mean, stddev) in enumerate(feature_stats, 1)
        ],
        "feature string, feature_no int, column_name string, name_clash boolean, "
        "mean_value double, std_value double",
    )


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and check the main seed's training, validation and test rows with their features."""
    listings = read_table(spark, data_dir, "listings")
    prepared_df, feature_names = preparation.prepare_training_data(
        Store.scratch(spark), listings, MAIN_SEED
    )
    names_array = constant(feature_names, "array<string>")
    indicators = F.array(
        *[F.get(names_array, f"{field}_slot") for field in CATEGORY_FIELDS]
    )
    return prepared_df.select(
        "listing_id",
        "split_name",
        "rent",
        *features.NUMERIC_FEATURES,
        F.get(names_array, "size_slot").alias("size_feature"),
        F.array_compact(indicators).alias("indicators"),
        features.LOCALITY_FEATURE,
    )


def data_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashes to verify that separate jobs used the same rows, rents and features."""
    hash_cols = [
        "rows_hash",
        "target_hash",
        "names_hash",
        "content_hash",
        "reference_id",
    ]
    fingerprints = preparation.fingerprint(load_experiment(spark, data_dir))
    return fingerprints.select("seed", "split_name", "n_rows", "n_features", *hash_cols)
