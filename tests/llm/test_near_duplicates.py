import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rentlens.errors import InvalidInput
from rentlens.llm import minhash, queries, statements
from rentlens.llm.near_duplicates import (
    JaccardSimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    apply_random_edits,
    prose,
)


def brute_force_duplicates(texts: list[str | None]) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = list(map(build_shingles, texts))
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def found(spark, texts, config=JaccardSimilarityConfig()) -> list[tuple]:
    groups_df = group_near_duplicates(documents(spark, enumerate(texts)), config)
    return sorted(map(tuple, groups_df.collect()))


@pytest.mark.parametrize("shared", [800, 900, 980])
def test_odd_sketches_estimate_high_similarities_accurately(shared):
    unions = np.random.default_rng(shared).integers(
        1 << 63, size=(300, 1000), dtype=np.uint64
    )
    num_exclusive = (1000 - shared) // 2
    left, right = (
        np.stack([minhash.compute_signature(row) for row in shingle_sets])
        for shingle_sets in (unions[:, num_exclusive:], unions[:, :-num_exclusive])
    )
    estimates = minhash.estimate_similarity(
        minhash.build_odd_sketches(left), minhash.build_odd_sketches(right)
    )
    assert estimates.mean() == pytest.approx(shared / 1000, abs=0.005)
    assert (
        4 * estimates.std()
        < shared / 1000 - minhash.min_similarity_estimate(shared / 1000)
        < 0.11
    )

    banding = minhash.Banding.for_threshold(0.8)
    band_matches = banding.keys(left) == banding.keys(right)
    assert band_matches.any(axis=1).all()
    assert band_matches.mean() == pytest.approx(
        (shared / 1000) ** banding.rows, abs=0.02
    )


def test_rejects_threshold_too_low_for_sketches():
    assert (
        minhash.Banding.for_threshold(0.3).rows
        == minhash.Banding.for_threshold(1).bands
        == 1
    )
    with pytest.raises(InvalidInput):
        minhash.Banding.for_threshold(0.1)


def test_transitive_chains_threshold_ties_and_edge_cases_match_brute_force(spark):
    rng = random.Random(3)
    long_doc = prose(rng, 60_000)
    boundary_doc = prose(rng, 104)
    chain = [prose(rng, 200)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    rng.shuffle(chain)
    word_lists = [
        boundary_doc,
        boundary_doc[:84],
        boundary_doc[21:],
        long_doc,
        apply_random_edits(rng, long_doc, 500),
        *chain,
    ]
    texts = [
        *map(" ".join, word_lists),
        "Two Words",
        "two\twords\n",
        "É a",
        "é a",
        *EDGE_CASE_TEXTS * 2,
    ]
    expected = brute_force_duplicates(texts)
    assert [row[2] for row in expected[:5]] == [0, 0, 2, 3, 3]
    assert found(spark, texts) == expected


def test_large_clusters_and_shared_passage_match_brute_force(either):
    rng = random.Random(4)
    base_doc = prose(rng, 120)
    passage = prose(rng, 70)
    cluster = [apply_random_edits(rng, base_doc, rng.randint(0, 4)) for _ in range(150)]
    overlapping_docs = [passage + prose(rng, rng.randint(3, 40)) for _ in range(120)]
    texts = [" ".join(words) for words in cluster + overlapping_docs + [base_doc] * 60]
    rng.shuffle(texts)
    config = JaccardSimilarityConfig(crowd_size=6, block_shingles=8000)
    assert found(either, texts, config) == brute_force_duplicates(texts)


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (None, "a b"),
        (3, None),
        (4, None),
        (5, "c"),
    ]
    rows += [(6, "d"), (6, "c"), (7, "d")]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, None, 3, 4, 5]
    )


def test_empty_input_returns_no_rows(spark):
    assert found(spark, []) == []


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, statements.NEAR_DUPLICATE_DOCUMENTS)
    assert_same_rows(
        queries.near_duplicate_documents(spark, data_dir).toArrow(), expected
    )
