"""Cluster near-duplicate documents using MinHash LSH, with candidates filtered by odd sketches.

Each step costs more per document than the previous one, but processes fewer documents:

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Compare documents in the same LSH bucket by their 128-byte odd sketches.
3. Group documents with similar sketches into candidate clusters. Full shingle sets are shuffled
   only at this point, for exact comparison.

An oversized bucket is often caused by a passage that many documents quote. Its documents are
regrouped by their rarest shingles (prefix filtering), which prunes unrelated documents without
losing any matches.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm import minhash
from rentlens.llm.components import connected_components
from rentlens.llm.ragged import (
    Ragged,
    matrix_to_binaries,
    matrix_to_lists,
    lengths_to_offsets,
    sorted_distinct,
)
from rentlens.llm.tasks import map_batches
from rentlens.llm.tiles import link_groups, link_small_groups
from rentlens.llm.words import NON_WHITESPACE, hash_ngrams, hash_words
from rentlens.operators.skew import broadcast_if_small, lookup
from rentlens.sources.scratch import stage

# Fixed task overhead per group member on top of its shingle set, measured in shingles.
_MEMBER_WEIGHT = 256


@dataclass(frozen=True)
class JaccardSimilarityConfig:
    """Near-duplicate criteria and settings for partitioning the comparisons across tasks.

    An LSH bucket with more than ``crowd_size`` documents is regrouped by rare shingles, and a task
    compares at most about ``2 * block_shingles`` shingles at a time. Neither setting affects recall.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    crowd_size: int = 256
    block_shingles: int = 1 << 20

    def is_reached(self, overlap, total):
        """Check whether ``overlap / total`` meets the threshold. Accepts numbers or columns."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return overlap * ratio.denominator >= total * ratio.numerator


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    shingle_sets = [
        sorted_distinct(
            hash_ngrams(word_hashes, min(shingle_words, len(word_hashes)) or 1)
        )
        for word_hashes in hash_words(texts, NON_WHITESPACE)
    ]
    return Ragged(
        np.concatenate(shingle_sets), lengths_to_offsets(list(map(len, shingle_sets)))
    )


def _sketch_documents(
    texts: DataFrame, similarity: JaccardSimilarityConfig, with_sets: bool
) -> DataFrame:
    """Compute the size, digest and odd sketch of each text's shingle set.

    The result also includes the set itself if ``with_sets`` is true, or its band keys otherwise.
    """
    banding = minhash.Banding.for_threshold(similarity.threshold)

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = _build_shingle_sets(batch["text"], similarity.shingle_words)
        signatures = np.stack(
            [minhash.compute_signature(shingles) for shingles in shingle_sets]
        )
        columns = {
            "id": batch["id"],
            "n_shingles": shingle_sets.lengths,
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "sketch": matrix_to_binaries(minhash.build_odd_sketches(signatures)),
        }
        if with_sets:
            return columns | {
                "shingles": shingle_sets.with_values(
                    shingle_sets.values.view(np.int64)
                ).to_lists()
            }
        return columns | {"bands": matrix_to_lists(banding.keys(signatures))}

    array_col = "shingles" if with_sets else "bands"
    schema = f"id long, n_shingles long, digest binary, sketch binary, {array_col} array<long>"
    return map_batches(texts, sketch_batch, schema)


def _make_sketch_predicate(
    similarity: JaccardSimilarityConfig, batch: pa.RecordBatch
) -> Callable:
    sketches = (
        Ragged.of_bytes(batch["sketch"]).values.view(np.uint64).reshape(len(batch), -1)
    )
    cutoff = minhash.min_similarity_estimate(similarity.threshold)
    return (
        lambda left, right: minhash.estimate_similarity(sketches[left], sketches[right])
        >= cutoff
    )


def _make_exact_predicate(
    similarity: JaccardSimilarityConfig, batch: pa.RecordBatch
) -> Callable:
    sketch_predicate = _make_sketch_predicate(similarity, batch)
    shingle_sets = list(Ragged.of_lists(batch["shingles"]))

    def verify_pair(left: int, right: int) -> bool:
        merged = np.concatenate([shingle_sets[left], shingle_sets[right]])
        merged.sort(kind="stable")
        intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
        return similarity.is_reached(intersection_size, len(merged) - intersection_size)

    def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = sketch_predicate(left, right)
        candidates = np.flatnonzero(is_match)
        is_match[candidates] = list(
            map(verify_pair, left[candidates].tolist(), right[candidates].tolist())
        )
        return is_match

    return match_pairs


def _group_by_rare_shingles(
    shingle_sets: DataFrame, similarity: JaccardSimilarityConfig
) -> DataFrame:
    """Group documents by prefix filtering, so that every matching pair shares a ``group``.

    With shingles ordered by ascending document frequency, the suffix starting at a matching pair's
    first shared shingle must be large enough in both sets to reach the threshold. Shingles that
    start such a suffix form the prefix. A document joins one group per prefix shingle, keyed by the
    smallest id containing that shingle. Documents with mostly unique shingles join no group.
    """
    postings = shingle_sets.select(
        "id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    doc_freqs = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("id").alias("group")
    )
    shared_shingles = lookup(
        postings, stage(doc_freqs.where("holders > 1")), ["shingle"], "inner"
    )
    shingle_counts = shared_shingles.groupBy(
        "id", "n_shingles", "holders", "group"
    ).count()
    freq_window = Window.partitionBy("id").orderBy(F.desc("holders"), F.desc("group"))
    in_prefix = similarity.is_reached(
        F.sum("count").over(freq_window), F.col("n_shingles")
    )
    return (
        shingle_counts.withColumn("early", in_prefix)
        .where("early")
        .select("id", "group")
        .distinct()
    )


def _find_candidate_clusters(
    texts: DataFrame, unique_docs: DataFrame, similarity: JaccardSimilarityConfig
) -> DataFrame:
    """Cluster documents by sketch similarity, returning each with its shingle set and ``group``."""
    predicate_factory = partial(_make_sketch_predicate, similarity)
    buckets = unique_docs.select("id", F.explode("bands").alias("group"))
    bucket_sizes = stage(buckets.groupBy("group").count().where("count > 1"))
    collisions = stage(lookup(buckets, bucket_sizes, ["group"], "inner"))
    is_oversized = F.col("count") > similarity.crowd_size
    small_bucket_docs = (
        collisions.where(~is_oversized)
        .drop("count")
        .join(unique_docs.select("id", "sketch"), "id")
    )
    edges = stage(link_small_groups(small_bucket_docs, predicate_factory).distinct())

    matched_ids = edges.select(F.explode(F.array("id", "label")), F.lit(0))
    candidates = collisions.where(is_oversized).select("id", "count").union(matched_ids)
    candidates = stage(candidates.groupBy("id").agg(F.sum("count").alias("centrality")))
    candidate_texts = texts.join(broadcast_if_small(candidates), "id", "left_semi")
    shingle_sets = _sketch_documents(candidate_texts, similarity, with_sets=True).where(
        "n_shingles > 0"
    )
    shingle_sets = shingle_sets.dropDuplicates(["id", "digest"]).drop("digest")
    shingle_sets = stage(shingle_sets.join(broadcast_if_small(candidates), "id"))

    large_bucket_docs = shingle_sets.where("centrality > 0")
    if not bucket_sizes.where(is_oversized).isEmpty():
        sketches = large_bucket_docs.select(
            "id", "centrality", "sketch", F.lit(_MEMBER_WEIGHT).alias("weight")
        )
        regrouped = stage(
            _group_by_rare_shingles(large_bucket_docs, similarity).join(sketches, "id")
        )
        edges = edges.union(
            link_groups(regrouped, predicate_factory, similarity.block_shingles)
        )

    clusters = connected_components(edges).withColumnRenamed("component", "group")
    weighted_sets = shingle_sets.withColumn(
        "weight", F.col("n_shingles") + _MEMBER_WEIGHT
    )
    return weighted_sets.join(broadcast_if_small(stage(clusters)), "id")


def group_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarityConfig = JaccardSimilarityConfig(),
) -> DataFrame:
    """Assign each row of ``documents`` (``doc_id``, ``text``) to a near-duplicate cluster.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingle set contains the
    64-bit hashes of its distinct n-grams of ``shingle_words`` words; a shorter document forms a
    single shingle. Two documents match if their Jaccard similarity is at least the threshold.
    Every match is verified on the full sets. The false negative rate for a pair exactly at the
    threshold is about one in a million.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id in the connected component) and ``kept`` (true for that id). Texts are never truncated.
    Null, empty and blank texts match nothing. Rows with a null id also match nothing, and are kept.
    Rows sharing an id are treated as one document with the matches of all its texts. Other columns
    are ignored, and empty input produces empty output.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketched_docs = stage(_sketch_documents(texts, similarity, with_sets=False))
    valid_docs = sketched_docs.where("n_shingles > 0 AND id IS NOT NULL")

    digests = valid_docs.groupBy("digest").agg(
        F.min("id").alias("label"), F.count("*").alias("rows")
    )
    duplicate_digests = stage(digests.where("rows > 1").drop("rows"))
    exact_duplicates = lookup(
        valid_docs.select("id", "digest"), duplicate_digests, ["digest"], "inner"
    ).drop("digest")
    sketch_aggs = [F.any_value(name).alias(name) for name in ("sketch", "bands")]
    unique_docs = valid_docs.groupBy("digest").agg(
        F.min("id").alias("id"), *sketch_aggs
    )

    candidates = _find_candidate_clusters(
        texts, stage(unique_docs.drop("digest")), similarity
    )
    edges = link_groups(
        candidates,
        partial(_make_exact_predicate, similarity),
        similarity.block_shingles,
    )
    components = broadcast_if_small(connected_components(edges.union(exact_duplicates)))
    component_id = F.coalesce("component", "id")
    return sketched_docs.join(components, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarityConfig = JaccardSimilarityConfig(),
) -> DataFrame:
    """Deduplicate ``documents``, keeping the smallest id per cluster and preserving all columns.

    If several rows share a retained id, only one is kept. All rows with a null id are kept.
    """
    clusters = group_near_duplicates(documents, similarity).where("doc_id IS NOT NULL")
    duplicate_ids = stage(
        clusters.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )

    def filter_by_ids(ids: DataFrame, join_type: str) -> DataFrame:
        join_keys = broadcast_if_small(ids.select("doc_id"))
        return documents.join(
            join_keys, documents["doc_id"] == join_keys["doc_id"], join_type
        )

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    multi_row_ids = duplicate_ids.where("kept")
    if multi_row_ids.isEmpty():
        return unique_docs
    canonical_row = F.max_by(F.struct("*"), F.xxhash64("text")).alias("row")
    return unique_docs.union(
        filter_by_ids(multi_row_ids, "left_semi")
        .groupBy("doc_id")
        .agg(canonical_row)
        .select("row.*")
    )
