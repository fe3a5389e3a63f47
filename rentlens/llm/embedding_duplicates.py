"""Group near-duplicate embeddings using binary-code retrieval and exact reranking.

The Hamming tables store only 32-byte codes. A full vector is joined to a bucket only if it has a
candidate there, and links are counted within tasks, so pairs are never materialised as rows.

Vectors within half the threshold angle of a pivot are all linked to each other. In an oversized
bucket they form a ball, whose links are counted without pairwise comparison. A large cluster of
near duplicates therefore has linear cost, and vectors outside it are compared in bounded tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.errors import InvalidInput
from rentlens.llm.components import connected_components, union_components
from rentlens.llm.quantisation import CODE_BITS, HammingIndex, normalise_rows
from rentlens.llm.ragged import Ragged, lists_to_matrix, matrix_to_lists
from rentlens.llm.rows import bounded_sample
from rentlens.llm.tasks import map_batches, map_groups
from rentlens.llm.tiles import TILE_KEYS, assign_tiles
from rentlens.operators.skew import broadcast_if_small, lookup
from rentlens.sources.scratch import stage

_EDGE_SCHEMA = "id long, label long, n_links long"
_IS_VALID_EMBEDDING = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
# Prevents rounding errors from placing a vector on the wrong side of a ball's boundary.
_BALL_MARGIN = 1e-9


@dataclass(frozen=True)
class CosineSimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    ``recall`` is the fraction of pairs found at exactly the cosine ``threshold``; it is higher for
    closer pairs. The index is fitted on at most ``sample_rows`` vectors but contains all of them.
    Buckets average at most ``bucket_rows`` rows, and a task compares about twice ``block_rows``
    rows at a time.
    """

    threshold: float = 0.9
    recall: float = 0.995
    sample_rows: int = 10_000
    bucket_rows: int = 256
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall <= 1):
            raise InvalidInput(
                "The cosine threshold and the recall must lie between 0 and 1."
            )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct vector dimension."""
    dims = Ragged.of_lists(vectors).lengths
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, normalise_rows(lists_to_matrix(vectors.take(rows)))


def _fit_index(
    vectors: DataFrame, config: CosineSimilarityConfig
) -> HammingIndex | None:
    """Fit an index on vectors of the most common dimension, or return None for empty input."""
    dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    most_common = dim_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return None
    same_dim = vectors.where(F.size("vector") == most_common["length"])
    sample = bounded_sample(
        same_dim, "id", config.sample_rows, most_common["count"]
    ).toArrow()
    unit_vectors = normalise_rows(lists_to_matrix(sample["vector"].combine_chunks()))
    n_buckets = most_common["count"] / config.bucket_rows
    return HammingIndex.fit(unit_vectors, config.threshold, config.recall, n_buckets)


def _build_index_entries(vectors: DataFrame, index: Broadcast) -> DataFrame:
    """Return one row per vector and hash table, with ``group`` (bucket), ``id`` and ``code``."""

    def quantise_batch(batch: pa.RecordBatch) -> dict:
        codes = np.empty((len(batch), CODE_BITS // 64), np.uint64)
        keys = np.empty((len(batch), len(index.value.substrings)), np.int64)
        for rows, unit_vectors in _group_by_dimension(batch["vector"]):
            codes[rows] = index.value.quantiser.codes(unit_vectors)
            keys[rows] = index.value.keys(codes[rows], unit_vectors.shape[1])
        code_lists = matrix_to_lists(codes.view(np.int64))
        return {"id": batch["id"], "code": code_lists, "keys": matrix_to_lists(keys)}

    quantised = stage(
        map_batches(
            vectors, quantise_batch, "id long, code array<long>, keys array<long>"
        )
    )
    return quantised.select(F.explode("keys").alias("group"), "id", "code")


def _cosines_to_pivot(batch: pa.RecordBatch) -> dict:
    cosines = np.empty(len(batch))
    for rows, unit_vectors in _group_by_dimension(batch["vector"]):
        cosines[rows] = (
            unit_vectors * normalise_rows(lists_to_matrix(batch["pivot"].take(rows)))
        ).sum(axis=1)
    return {"id": batch["id"], "label": batch["label"], "cosine": cosines}


def _assign_to_balls(
    vectors: DataFrame, entries: DataFrame, radius: int, config: CosineSimilarityConfig
) -> DataFrame:
    """Return the ``id`` of each vector in a ball, with the ball's pivot as ``label``.

    The member with the minimum hash in each oversized bucket is a candidate pivot. A large cluster
    fills buckets in every table, so most of its members see and select the same pivot.
    """
    candidate_pivot = F.min(
        F.struct(F.xxhash64("id").alias("draw"), "id", "code")
    ).alias("offer")
    buckets = entries.groupBy("group").agg(F.count("*").alias("size"), candidate_pivot)
    oversized = stage(buckets.where(F.col("size") > config.block_rows))
    if oversized.isEmpty():
        return oversized.select("offer.id", F.col("offer.id").alias("label"))

    word_indices = range(CODE_BITS // 64)
    distance = sum(
        F.expr(f"bit_count(code[{i}] ^ offer.code[{i}])") for i in word_indices
    )
    candidates = lookup(entries, oversized, ["group"], "inner").where(
        distance <= radius
    )
    assigned = stage(
        candidates.groupBy("id").agg(F.min_by("offer.id", "offer.draw").alias("label"))
    )
    pivots = vectors.toDF("label", "pivot").join(
        assigned.select("label").distinct(), "label"
    )
    pairs = lookup(assigned.join(vectors, "id"), stage(pivots), ["label"], "inner")
    cosines = map_batches(
        pairs, _cosines_to_pivot, "id long, label long, cosine double"
    )
    min_cosine = math.cos(math.acos(config.threshold) / 2) + _BALL_MARGIN
    return stage(cosines.where(F.col("cosine") >= min_cosine).drop("cosine"))


def _iter_candidate_pairs(
    index: HammingIndex, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice and tile-relative pair indices of each tile that has candidate pairs."""
    codes = lists_to_matrix(batch["code"]).view(np.uint64)
    keys, low_blocks, high_blocks, blocks = (
        batch[name].to_numpy() for name in (*TILE_KEYS, "block")
    )
    has_ball = batch["label"].is_valid().to_numpy(zero_copy_only=False)
    ball_ids = batch["label"].fill_null(0).to_numpy()
    for start, end in pairwise(bounds.tolist()):
        tile = slice(start, end)
        rank = (
            np.arange(end - start)
            if low_blocks[start] == high_blocks[start]
            else blocks[tile]
        )
        pair_mask = rank[:, None] < rank
        if has_ball[tile].any():
            pair_mask &= (ball_ids[tile, None] != ball_ids[tile]) | ~(
                has_ball[tile, None] & has_ball[tile]
            )
        left, right = index.candidates(int(keys[start]), codes[tile], pair_mask)
        if len(left):
            yield tile, left, right


def _find_tile_edges(
    vectors: DataFrame, tiles: DataFrame, index: Broadcast, threshold: float
) -> DataFrame:
    """Return each linked vector's link count and local component label, per tile."""

    def filter_candidates(batch: pa.RecordBatch, bounds: np.ndarray) -> dict:
        has_candidate = np.zeros(len(batch), bool)
        for tile, left, right in _iter_candidate_pairs(index.value, batch, bounds):
            has_candidate[tile][left] = has_candidate[tile][right] = True
        return dict(zip(batch.schema.names, batch.filter(has_candidate).columns))

    def rerank(batch: pa.RecordBatch, bounds: np.ndarray) -> dict:
        ids = batch["id"].to_numpy()
        labels = ids.copy()
        n_links = np.zeros(len(batch), np.int64)
        for tile, left, right in _iter_candidate_pairs(index.value, batch, bounds):
            unit_vectors = normalise_rows(lists_to_matrix(batch["vector"][tile]))
            is_link = (unit_vectors @ unit_vectors.T)[left, right] >= threshold
            left = left[is_link]
            right = right[is_link]
            roots = np.arange(len(unit_vectors))
            union_components(roots, left, right)
            labels[tile] = ids[tile][roots]
            n_links[tile] = np.bincount(
                np.concatenate([left, right]), minlength=len(unit_vectors)
            )
        has_links = n_links > 0
        return {
            "id": ids[has_links],
            "label": labels[has_links],
            "n_links": n_links[has_links],
        }

    schema = ", ".join(f"{name} {data_type}" for name, data_type in tiles.dtypes)
    candidates = map_groups(tiles, TILE_KEYS, filter_candidates, schema)
    return map_groups(
        candidates.join(vectors, "id"), TILE_KEYS, rerank, _EDGE_SCHEMA, ["id"]
    )


def _find_edges(vectors: DataFrame, config: CosineSimilarityConfig) -> DataFrame:
    """Return edges (``id``, ``label``) spanning each component, with partial ``n_links`` counts."""
    spark = vectors.sparkSession
    index = _fit_index(vectors, config)
    if index is None:
        return spark.createDataFrame([], _EDGE_SCHEMA)
    broadcast_index = spark.sparkContext.broadcast(index)
    entries = _build_index_entries(vectors, broadcast_index)
    balls = _assign_to_balls(vectors, entries, index.radius, config)
    ball_link_counts = balls.groupBy("label").agg((F.count("*") - 1).alias("n_links"))
    members = entries.join(broadcast_if_small(balls), "id", "left").withColumn(
        "weight", F.lit(1)
    )
    tiles = assign_tiles(members, config.block_rows).drop("weight")
    tile_edges = _find_tile_edges(vectors, tiles, broadcast_index, config.threshold)
    return stage(tile_edges.unionByName(lookup(balls, ball_link_counts, ["label"])))


def group_similar_embeddings(
    embeddings: DataFrame, config: CosineSimilarityConfig = CosineSimilarityConfig()
) -> DataFrame:
    """Assign each row of ``embeddings`` (``vec_id``, ``embedding``) to a near-duplicate group.

    Two vectors are linked if the index retrieves the pair and their double-precision cosine
    similarity is at or above the threshold. Returns one row per input row, with ``vec_id``,
    ``n_links`` (the number of directly linked vectors), ``component_id`` (the smallest id in the
    connected component) and ``kept`` (true for that id).

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Rows with a null id are kept and never linked. Vectors may have any dimension, but those of
    different dimensions are not linked. Rows with the same id count as one, using their greatest
    valid vector. Other columns are ignored, and empty input gives empty output.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    by_id = rows.where(_IS_VALID_EMBEDDING).groupBy(F.col("vec_id").alias("id"))
    edges = _find_edges(stage(by_id.agg(F.max("embedding").alias("vector"))), config)
    counts = edges.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    linked = stage(
        counts.join(connected_components(edges.select("id", "label")), "id", "full")
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(
        broadcast_if_small(linked), F.col("vec_id") == F.col("id"), "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
