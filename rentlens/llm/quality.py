"""Score document quality by combining a text classifier with host and path priors.

The classifier predicts the probability that each document is high quality (its ``evidence``). The
evidence of all other documents provides its prior, through a hierarchy of beta posteriors: the
corpus is the prior for each host, and the host is the prior for its paths. Prior strength, a
pseudo-count of documents, is estimated from the corpus itself (empirical Bayes) by comparing
between-site and within-site variance. Sites with few documents therefore shrink towards the global
rate, and the site has no effect if quality does not vary between sites.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm import quality_features
from rentlens.llm.logistic import LinearModel, fit_logistic, with_labels
from rentlens.llm.ragged import matrix_to_lists
from rentlens.llm.rows import row_key, sanitise_text, drop_rejected
from rentlens.llm.tasks import prepare_tasks
from rentlens.llm.url_filter import url_host, url_path
from rentlens.operators.skew import lookup
from rentlens.sources.scratch import stage

QUALITY_THRESHOLD = 0.5

_L2_PENALTY = 0.5
# Bounds on prior strength (pseudo-count), from a uniform prior to an effectively fixed one.
_LEAST_STRENGTH, _MOST_STRENGTH = 2.0, 1e12


@dataclass(frozen=True)
class Site:
    """Column expressions for a document's host and its path or section on that host."""

    host: Column
    path: Column

    @classmethod
    def of_url(cls, url: Column | str) -> "Site":
        """Build a ``Site`` from a URL's host and the first directory in its path."""
        host = F.nullif(url_host(url), F.lit(""))
        return cls(host, F.regexp_extract(url_path(url), "^/([^/]*)/", 1))


@dataclass(frozen=True)
class Priors:
    """Global rate of high-quality documents and the prior strength (pseudo-count) per level."""

    rate: float
    host_strength: float
    path_strength: float


def fit_quality(documents: DataFrame, labels: DataFrame) -> LinearModel:
    """Train the text classifier on every row of ``documents`` (``doc_id``, ``text``) labelled 0
    or 1 in ``labels`` (``doc_id``, ``quality``).

    Null ids and other label values are ignored. Conflicting labels for an id are resolved by
    majority vote, with ties going to 1. With only one class, the model predicts the smoothed
    positive rate for every text; with no labelled rows, it predicts 0.5.
    """
    prepare_tasks(documents.sparkSession)

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return matrix_to_lists(
            quality_features.encode_piecewise_linear(
                quality_features.compute_metrics(texts)
            )
        )

    labelled_docs = with_labels(documents.select("doc_id", "text"), labels, "quality")
    examples = labelled_docs.withColumn(
        "features", array_to_vector(extract_features(sanitise_text("text")))
    )
    return fit_logistic(examples, quality_features.NUM_FEATURES, _L2_PENALTY)


def _estimate_prior_strength(
    within: float, spare: int, between: float, contrasts: int, size: float
) -> float:
    """Estimate the ratio of within-group to between-group variance by the method of moments.

    ``within`` and ``between`` are sums of squares with ``spare`` and ``contrasts`` degrees of
    freedom respectively. ``size`` is the effective sample size of the between-group term.
    """
    if not spare or not contrasts:
        return _MOST_STRENGTH
    within_variance = max(within, 0) / spare
    between_variance = (between - contrasts * within_variance) / size
    if between_variance <= 0:
        return _MOST_STRENGTH
    return min(max(within_variance / between_variance, _LEAST_STRENGTH), _MOST_STRENGTH)


def _estimate_priors(host_stats: DataFrame) -> Priors:
    totals = host_stats.agg(
        F.count("*").alias("hosts"),
        *(F.sum(name).alias(name) for name in ("paths", "squares", "by_path")),
        F.sum("host_n").alias("n"),
        F.sum("host_good").alias("good"),
        F.expr("sum(pow(host_good, 2) / host_n)").alias("by_host"),
        F.expr("sum(pow(host_n, 2))").alias("host_pairs"),
        F.expr("sum(path_pairs / host_n)").alias("path_overlap"),
    ).first()
    if not totals.hosts:
        return Priors(0.5, _MOST_STRENGTH, _MOST_STRENGTH)
    return Priors(
        rate=(totals.good + 1) / (totals.n + 2),
        host_strength=_estimate_prior_strength(
            within=totals.squares - totals.by_host,
            spare=totals.n - totals.hosts,
            between=totals.by_host - totals.good**2 / totals.n,
            contrasts=totals.hosts - 1,
            size=totals.n - totals.host_pairs / totals.n,
        ),
        path_strength=_estimate_prior_strength(
            within=totals.squares - totals.by_path,
            spare=totals.n - totals.paths,
            between=totals.by_path - totals.by_host,
            contrasts=totals.paths - totals.hosts,
            size=totals.n - totals.path_overlap,
        ),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = F.least(F.greatest(probability, F.lit(1e-12)), F.lit(1 - 1e-12))
    return F.log(clipped) - F.log1p(-clipped)


def add_site_posteriors(predictions: DataFrame) -> DataFrame:
    """Combine any classifier's ``log_odds`` with the posteriors of each ``host`` and ``path``.

    Adds ``evidence``, ``host_posterior``, ``path_posterior`` and ``score``. The posteriors are
    leave-one-out to avoid double counting a document's own evidence. Null paths are grouped under
    the empty path. Rows with a null host get the global rate, so their score equals their evidence.
    """
    docs = predictions.withColumn("evidence", _sigmoid(F.col("log_odds"))).fillna(
        "", "path"
    )
    path_stats = docs.where("host IS NOT NULL").groupBy("host", "path")
    path_stats = stage(
        path_stats.agg(
            F.count("*").alias("path_n"),
            F.sum("evidence").alias("path_good"),
            F.sum(F.pow("evidence", 2)).alias("squares"),
        )
    )
    host_stats = stage(
        path_stats.groupBy("host").agg(
            F.sum("path_n").alias("host_n"),
            F.sum("path_good").alias("host_good"),
            F.count("*").alias("paths"),
            F.sum("squares").alias("squares"),
            F.expr("sum(pow(path_good, 2) / path_n)").alias("by_path"),
            F.expr("sum(pow(path_n, 2))").alias("path_pairs"),
        )
    )
    priors = _estimate_priors(host_stats)
    site_stats = lookup(
        path_stats.drop("squares"),
        host_stats.select("host", "host_n", "host_good"),
        ["host"],
    )

    def compute_posterior(
        sum_expr: str, count_expr: str, prior: Column, strength: float
    ) -> Column:
        return F.coalesce(
            (F.expr(sum_expr) + strength * prior) / (F.expr(count_expr) + strength),
            prior,
        )

    global_rate = F.lit(priors.rate)
    host_posterior = compute_posterior(
        "host_good - evidence", "host_n - 1", global_rate, priors.host_strength
    )
    path_posterior = compute_posterior(
        "path_good - evidence", "path_n - 1", host_posterior, priors.path_strength
    )
    return lookup(docs, site_stats, ["host", "path"]).select(
        *docs.columns,
        host_posterior.alias("host_posterior"),
        path_posterior.alias("path_posterior"),
        _sigmoid(
            F.col("log_odds") + _logit(path_posterior) - _logit(global_rate)
        ).alias("score"),
    )


def _compute_scores(documents: DataFrame, model: LinearModel, site: Site) -> DataFrame:
    prepare_tasks(documents.sparkSession)

    @F.arrow_udf("double")
    def predict_log_odds(texts: pa.Array) -> pa.Array:
        features = quality_features.encode_piecewise_linear(
            quality_features.compute_metrics(texts)
        )
        return pa.array(features @ model.weights + model.intercept)

    predictions = documents.select(
        row_key(documents).alias("row_key"),
        site.host.cast("string").alias("host"),
        site.path.cast("string").alias("path"),
        predict_log_odds(sanitise_text("text")).alias("log_odds"),
    )
    return add_site_posteriors(stage(predictions))


def score_quality(
    documents: DataFrame,
    model: LinearModel,
    site: Site,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Score each row of ``documents`` (``doc_id``, ``text``) with its probability of being high
    quality.

    Returns ``doc_id``, ``host``, ``path``, ``evidence``, ``host_posterior``, ``path_posterior``,
    ``score`` and ``kept`` (``score >= threshold``). Texts are never truncated. Null texts and paths
    are treated as empty, and rows with a null host are scored on text alone. Rows with null ids and
    duplicate rows are scored and contribute to site statistics like any other. Extra columns are
    ignored unless ``site`` references them, and empty input produces empty output.
    """
    return _compute_scores(documents, model, site).select(
        "row_key.doc_id",
        *("host", "path", "evidence", "host_posterior", "path_posterior", "score"),
        (F.col("score") >= threshold).alias("kept"),
    )


def drop_low_quality(
    documents: DataFrame,
    model: LinearModel,
    site: Site,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Drop documents that score below ``threshold``, preserving all columns."""
    rejected_docs = _compute_scores(documents, model, site).where(
        F.col("score") < threshold
    )
    return drop_rejected(documents, rejected_docs)
