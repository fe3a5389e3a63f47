"""Shared inputs for the named queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rentlens.experiment import FULL_FIT, Experiment
from rentlens.input_schema import Fields, InputSchema
from rentlens.jobs import final_model
from rentlens.models.averaged import AveragedModel
from rentlens.models.evaluation import fit_with_profile
from rentlens.models.registry import MODELS
from rentlens.operators import cleaning, estimates, validation
from rentlens.session import concurrently
from rentlens.settings import CATEGORY_FIELDS, NUMBER_FIELDS, RULE_KEY, SEEDS
from rentlens.sources.scratch import stage
from rentlens.sources.store import Store
from rentlens.sources.tables import read_table


def load_experiment(
    spark: SparkSession,
    data_dir: str,
    seeds: Sequence[int] = SEEDS,
    holdouts: Sequence[int] = FULL_FIT,
    training_only: bool = False,
) -> Experiment:
    listings = read_table(spark, data_dir, "listings")
    return Experiment.from_listings(listings, seeds, holdouts, training_only)


def load_clean_homes(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Load the numeric and categorical columns of the clean listings, plus ``extra_cols``."""
    clean_df = cleaning.clean(read_table(spark, data_dir, "listings"))
    return stage(clean_df.select(*NUMBER_FIELDS, *CATEGORY_FIELDS, *extra_cols))


def load_validated_requests(
    spark: SparkSession, data_dir: str, fields: Fields
) -> DataFrame:
    """Load requests, deduplicate them by ``request_id`` and validate them against ``fields``."""
    requests = read_table(spark, data_dir, "estimate_requests").dropDuplicates(
        ["request_id"]
    )
    return stage(validation.validate(requests, fields))


def compute_rule_estimates(
    spark: SparkSession, data_dir: str, with_profile: bool = False
) -> DataFrame:
    """Score deduplicated requests with the baseline model, keeping invalid requests in the output.

    The error profile is only needed for prediction intervals; set ``with_profile`` to fit it.
    """
    experiment = load_experiment(spark, data_dir)
    fit = fit_with_profile if with_profile else AveragedModel.fit
    validated, baseline = concurrently(
        spark,
        lambda: load_validated_requests(spark, data_dir, Fields.of(experiment.clean)),
        lambda: fit(experiment, MODELS[RULE_KEY]),
    )
    return estimates.estimate(validated, baseline)


def build_serving_store(spark: SparkSession, data_dir: str, model_key: str) -> Store:
    """Build a scratch store with the input schema and ``model_key`` published as the final model."""
    store = Store.scratch(spark)
    listings = read_table(spark, data_dir, "listings")
    experiment = Experiment.from_listings(listings)
    concurrently(
        spark,
        lambda: fit_with_profile(experiment, MODELS[model_key]).save(store),
        lambda: InputSchema.publish(store, listings, experiment.clean),
    )
    final_model.publish_final(store, model_key)
    return store
