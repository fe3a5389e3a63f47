import math
from collections import Counter

import numpy as np
import pytest

from rentlens.llm import queries
from rentlens.llm.embedding_duplicates import (
    CosineSimilarityConfig,
    group_similar_embeddings,
)
from rentlens.llm.quantisation import HammingIndex, learn_rotation, normalise_rows
from tests.llm.corpus import components, read_column_by_key, with_conflicting_columns


def brute_force_duplicates(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = components(range(len(unit_vectors)), np.argwhere(adjacency).tolist())
    return [
        (row, adjacency[row].sum(), root, root == row) for row, root in roots.items()
    ]


def found(spark, rows, config=CosineSimilarityConfig()) -> list[tuple]:
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return list(
        map(
            tuple,
            group_similar_embeddings(with_conflicting_columns(df), config).collect(),
        )
    )


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    noise = normalise_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * noise


def test_learned_rotation_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    data = rng.normal(size=(2000, 16)) * np.geomspace(2, 0.1, 16)
    rotation = learn_rotation(data, rng)
    random_rotations = [np.linalg.qr(rng.normal(size=(16, 16))).Q for _ in range(20)]
    errors = [
        np.linalg.norm(np.sign(data @ r) - data @ r)
        for r in (rotation, *random_rotations)
    ]
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert np.argmin(errors) == 0


def test_index_sized_for_a_billion_vectors_has_balanced_bits_and_high_recall():
    rng = np.random.default_rng(1)
    sample, held_out = (
        normalise_rows(rng.normal(0.3, size=(2000, 64))) for _ in range(2)
    )
    index = HammingIndex.fit(sample, 0.9, 0.95, buckets=1e9 / 256)
    neighbours = rotate_vectors(held_out, np.full(2000, 0.9), rng)
    codes = index.quantiser.codes(held_out)
    neighbour_codes = index.quantiser.codes(neighbours)
    assert np.unpackbits(codes.view(np.uint8), axis=1).mean(axis=0) == pytest.approx(
        0.5, abs=0.07
    )
    assert index.substrings.shape[1] == 22
    assert (index.keys(codes, 64) == index.keys(neighbour_codes, 64)).any(
        axis=1
    ).mean() >= 0.92


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    anchors = normalise_rows(rng.normal(size=(1000, 64)))
    vectors = np.vstack(
        [anchors, 3 * rotate_vectors(anchors, rng.uniform(0.89, 0.91, 1000), rng)]
    )
    expected = np.array([row[1] for row in brute_force_duplicates(vectors)])
    n_links = np.array(
        [row[1] for row in sorted(found(spark, enumerate(vectors.tolist())))]
    )
    assert (n_links <= expected).all()
    assert n_links.sum() >= 0.98 * expected.sum() > 800


def test_large_exact_and_near_duplicate_clusters_match_brute_force(either):
    rng = np.random.default_rng(3)
    centres = normalise_rows(rng.normal(size=(100, 32)))
    cluster = rotate_vectors(centres[[0] * 200], rng.uniform(0.93, 1, 200), rng)
    vectors = rng.permutation(np.vstack([centres, cluster, centres[[1] * 150]]))
    config = CosineSimilarityConfig(recall=1, block_rows=32)
    assert sorted(
        found(either, enumerate(vectors.tolist()), config)
    ) == brute_force_duplicates(vectors)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
    ]
    rows += [(2, [1e300, 2e300]), (3, [-1.0, -2.0]), (4, [1.0, 2.0, 0.0])]
    rows += [(5, [1.0] * 3000), (6, [2.0] * 3000)]
    expected = [(n, 0, n, True) for n in (*range(100, 112), None, 3, 4)]
    expected += [(1, 1, 1, True)] * 2 + [
        (2, 1, 1, False),
        (5, 1, 5, True),
        (6, 1, 5, False),
    ]
    assert Counter(found(spark, rows)) == Counter(expected)


def test_empty_and_single_row_tables(spark):
    assert found(spark, []) == []
    assert found(spark, [(1, [2.0])]) == [(1, 0, 1, True)]


def test_query_matches_brute_force(spark, data_dir):
    vectors = read_column_by_key(data_dir, "embeddings", "vec_id", "embedding")
    ids = sorted(vectors)
    rows = brute_force_duplicates(np.array([vectors[vec_id] for vec_id in ids]))
    expected = [
        (ids[row], n_links, ids[root], is_kept) for row, n_links, root, is_kept in rows
    ]
    result_df = queries.near_duplicate_embeddings(spark, data_dir)
    assert sorted(map(tuple, result_df.collect())) == expected
