"""Train logistic regression on all labelled rows and return plain weights for use in tasks."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators.skew import broadcast_if_small
from rentlens.sources.scratch import stage

_ROWS_PER_TASK = 20_000
MAX_ITERATIONS = 60


@dataclass(frozen=True)
class LinearModel:
    """Linear model where the log odds of label 1 are ``features @ weights + intercept``."""

    weights: np.ndarray
    intercept: float


def with_labels(df: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Inner join ``df`` to ``labels`` on ``doc_id``, adding ``label_col`` as ``label``.

    Values other than 0 and 1 are ignored. Multiple labels for an id are resolved by majority vote,
    with ties going to 1.
    """
    label_value = F.col(label_col).try_cast("double")
    labels_by_doc = labels.where(label_value.isin(0, 1)).groupBy("doc_id")
    majority_labels = stage(
        labels_by_doc.agg((F.avg(label_value) >= 0.5).cast("int").alias("label"))
    )
    return df.join(broadcast_if_small(majority_labels), "doc_id")


def build_prior_model(n_features: int, total: int, n_positive: int) -> LinearModel:
    """Build an intercept-only model that predicts the smoothed positive rate."""
    return LinearModel(
        np.zeros(n_features), math.log((n_positive + 0.5) / (total - n_positive + 0.5))
    )


def fit_logistic(
    examples: DataFrame, n_features: int, l2_penalty: float
) -> LinearModel:
    """Fit a model minimising total log loss plus ``l2_penalty / 2`` times the squared weight norm.

    ``examples`` must have a ``label`` column and a ``features`` vector of length ``n_features``.
    If there are no features or either class is missing, fall back to predicting the smoothed
    positive rate, which is 0.5 for an empty training set.
    """
    examples = stage(examples.select("label", "features"))
    total, n_positive = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if not n_features or n_positive in (0, total):
        return build_prior_model(n_features, total, n_positive)
    estimator = LogisticRegression(
        regParam=l2_penalty / total,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        family="binomial",
    )
    model = estimator.fit(examples.coalesce(math.ceil(total / _ROWS_PER_TASK)))
    return LinearModel(model.coefficients.toArray(), model.intercept)
