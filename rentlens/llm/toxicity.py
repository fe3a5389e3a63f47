"""A toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

Following Wang and Manning (2012), each feature is an n-gram count multiplied by the log ratio of
its likelihood in toxic versus clean texts, and a linear model is fitted on those features. Counts
are clipped at three, so a recurring stem is distinguishable from noise but a line repeated a
thousand times gains no further weight. Character n-grams need no tokenizer and generalize across
word forms that share a stem.

Only n-grams significantly associated with either class are selected as features. A text's score is
the maximum over overlapping sliding windows, so spurious matches do not accumulate in long texts
and benign content outside a toxic window cannot dilute its score.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.logistic import LinearModel, with_labels
from rentlens.llm.ragged import Ragged
from rentlens.llm.rows import sanitise_text
from rentlens.llm.sparse_logistic import fit_sparse_logistic, pack_counts
from rentlens.llm.tasks import map_batches, prepare_tasks
from rentlens.sources.scratch import stage

TOXICITY_THRESHOLD = 0.3

_NGRAM_SIZES = range(3, 7)
_BUCKET_BITS = 22
_MAX_NGRAM_COUNT = 3
_L2_PENALTY = 1.0
_UNTRAINED_LOG_ODDS = -3.0

# Minimum G statistic for a feature. Rarely reached by chance, even though n-grams are bursty.
_MIN_SIGNIFICANCE = 25

# In characters. Any passage up to half a window long is fully contained in at least one window.
_WINDOW_SIZE = 3000
_STRIDE = _WINDOW_SIZE // 2

# The odd 32-bit prime nearest to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_IS_SEPARATOR = np.array([not chr(code).isalnum() for code in range(128)] + [False])


def _hash_ngrams_by_size(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """Yield each text's n-gram hash buckets in text order, as one array per n-gram size.

    Texts are lowercased and space-padded at both ends, and ASCII punctuation is treated as a space.
    """
    space = np.array([_SPACE], np.uint32)
    for encoded in Ragged.of_bytes(pc.utf8_lower(texts)):
        code_points = np.frombuffer(
            encoded.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        normalized = np.where(
            _IS_SEPARATOR.take(code_points, mode="clip"), space, code_points
        )
        padded = np.concatenate([space, normalized, space])
        hashes = padded * _HASH_MULTIPLIER
        buckets_by_size = []
        for size in range(2, _NGRAM_SIZES.stop):
            prefix_hashes = hashes[:-1]
            hashes = (
                prefix_hashes ^ (prefix_hashes >> 15) ^ padded[size - 1 :]
            ) * _HASH_MULTIPLIER
            if size in _NGRAM_SIZES:
                buckets_by_size.append(hashes >> (32 - _BUCKET_BITS))
        yield buckets_by_size


def _hash_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield one array per text with the hash buckets of all its n-grams."""
    return map(np.concatenate, _hash_ngrams_by_size(texts))


def _iter_windows(buckets_by_size: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the buckets of the n-grams starting in each window. A text has at least one window."""
    last_start = max(len(buckets_by_size[0]) - _WINDOW_SIZE, 0)
    for start in (*range(0, last_start, _STRIDE), last_start):
        yield np.concatenate(
            [buckets[start : start + _WINDOW_SIZE] for buckets in buckets_by_size]
        )


def _count_buckets(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets of one text and their clipped counts."""
    distinct, counts = np.unique(buckets, return_counts=True)
    return distinct, np.minimum(counts, _MAX_NGRAM_COUNT)


@dataclass(frozen=True)
class NgramFeatures:
    """The hash buckets selected as features, in ascending order, and their log-count ratios."""

    buckets: np.ndarray
    ratios: np.ndarray

    @cached_property
    def _is_feature(self) -> np.ndarray:
        mask = np.zeros(1 << _BUCKET_BITS, bool)
        mask[self.buckets] = True
        return mask

    @cached_property
    def _positions(self) -> np.ndarray:
        indices = np.zeros(1 << _BUCKET_BITS, np.min_scalar_type(len(self.buckets)))
        indices[self.buckets] = np.arange(len(self.buckets))
        return indices

    def counted(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and clipped counts of the features found in the hashed ``ngrams``."""
        return _count_buckets(
            self._positions.take(ngrams[self._is_feature.take(ngrams)])
        )


@dataclass(frozen=True)
class ToxicityModel:
    features: NgramFeatures
    linear: LinearModel

    def _evidence(self, ngrams: np.ndarray) -> float:
        indices, counts = self.features.counted(ngrams)
        return (
            counts * self.features.ratios[indices] * self.linear.weights[indices]
        ).sum()

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability across its windows."""
        max_scores = [
            max(map(self._evidence, _iter_windows(ngrams)))
            for ngrams in _hash_ngrams_by_size(texts)
        ]
        log_odds = self.linear.intercept + np.array(max_scores)
        return np.exp(-np.logaddexp(0, -log_odds))


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each bucket's clipped counts within a partition, separately for clean and toxic texts."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for batch in batches:
        for label, buckets in zip(
            batch["label"].to_pylist(), _hash_ngrams(batch["text"])
        ):
            distinct, clipped_counts = _count_buckets(buckets)
            counts[label][distinct] += clipped_counts
    seen = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _select_features(labelled: DataFrame, max_features: int) -> NgramFeatures:
    counts = labelled.mapInArrow(_count_ngrams, "bucket int, clean int, toxic int")
    sums = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    counts = stage(counts.groupBy("bucket").agg(*sums))
    total_clean, total_toxic = counts.agg(*sums).first()
    if not total_clean or not total_toxic:
        return NgramFeatures(np.zeros(0, np.uint32), np.zeros(0))

    # Smooth with one pseudocount, split by class share, to shrink rare n-grams' ratios toward zero.
    toxic_share = total_toxic / (total_toxic + total_clean)
    clean, toxic = F.col("clean"), F.col("toxic")
    ratio = F.log1p(toxic / toxic_share) - F.log1p(clean / (1 - toxic_share))

    def g_test_term(count: Column, expected_share: float) -> Column:
        return count * F.log(
            F.greatest(count, F.lit(1)) / ((clean + toxic) * expected_share)
        )

    g_statistic = 2 * (
        g_test_term(toxic, toxic_share) + g_test_term(clean, 1 - toxic_share)
    )
    significant = counts.where(g_statistic >= _MIN_SIGNIFICANCE)
    top_features = significant.orderBy(g_statistic.desc(), "bucket").limit(max_features)
    table = (
        top_features.select("bucket", ratio.alias("ratio")).toArrow().sort_by("bucket")
    )
    return NgramFeatures(
        table["bucket"].to_numpy().astype(np.uint32), table["ratio"].to_numpy()
    )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_features: int = 1 << 16
) -> ToxicityModel:
    """Train on the rows of ``documents`` (``doc_id``, ``text``) labelled 0 or 1 in ``labels``
    (``doc_id``, ``toxic``). The model is limited to the ``max_features`` most significant n-grams.

    Null ids and other label values are ignored. Conflicting labels for an id are resolved by
    majority vote, with ties treated as toxic. With only one class, every text's score is the
    smoothed class prior; with no labelled rows, every text scores about 0.05.
    """
    spark = documents.sparkSession
    prepare_tasks(spark)
    labelled = with_labels(documents.select("doc_id", "text"), labels, "toxic")
    labelled = stage(labelled.select("label", sanitise_text("text").alias("text")))
    features = _select_features(labelled, max_features)
    if labelled.isEmpty():
        return ToxicityModel(features, LinearModel(np.zeros(0), _UNTRAINED_LOG_ODDS))
    features_bc = spark.sparkContext.broadcast(features)

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        counts = map(features_bc.value.counted, _hash_ngrams(batch["text"]))
        return {
            "label": batch["label"],
            **pack_counts(counts, len(features_bc.value.buckets)),
        }

    examples = map_batches(
        labelled, featurize_batch, "label int, gaps binary, counts binary"
    )
    return ToxicityModel(
        features, fit_sparse_logistic(examples, features.ratios, _L2_PENALTY)
    )


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Return the maximum toxicity probability over windows of ``text``, treating null as empty."""
    prepare_tasks(spark)
    model_bc = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model_bc.value.scores(texts))

    return score(sanitise_text(text))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``toxic`` for each row of ``documents``, without a shuffle.

    Scores at or above ``threshold`` are flagged as toxic. Texts are never truncated, and null or
    empty text scores like text with no matching features. Null ids and duplicate rows are scored
    normally. Other columns are ignored, and empty input produces an empty result.
    """
    score = toxicity_score(documents.sparkSession, model, documents["text"])
    scored = documents.select("doc_id", score.alias("score"))
    return scored.withColumn("toxic", F.col("score") >= threshold)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out ``documents`` that score at or above ``threshold``, preserving all columns."""
    score = toxicity_score(documents.sparkSession, model, documents["text"])
    return documents.where(score < threshold)
