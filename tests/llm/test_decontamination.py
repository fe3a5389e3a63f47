import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from rentlens.llm import queries, statements
from rentlens.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
)
from rentlens.llm.words import ALPHANUMERIC, hash_words
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> Counter:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    results = Counter()
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(words) - ngram_size + 1):
                if matched_ids := ngram_index.get(words[start : start + ngram_size]):
                    hit_positions.update(range(start, start + ngram_size))
                    item_ids |= matched_ids - {None}
        results[
            doc_id, len(words), tuple(sorted(hit_positions)), tuple(sorted(item_ids))
        ] += 1
    return results


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def found(spark, rows, items, config=WinnowingConfig()) -> Counter:
    results = Counter()
    contamination_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), config
    )
    for row in contamination_df.collect():
        hit_positions = tuple(
            pos for span in row.spans for pos in range(span.start, span.end)
        )
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions),
        )
        results[row.doc_id, row.n_words, hit_positions, tuple(row.item_ids)] += 1
    return results


def test_winnowing_selects_about_a_third_of_ngrams_with_bounded_gaps():
    words = hash_words(
        pa.array([" ".join(prose(random.Random(1), 6000))]), ALPHANUMERIC
    )
    positions = (
        WinnowingConfig().fingerprints(words, 10, 0)[1].field("position").to_numpy()
    )
    assert len(positions) == pytest.approx(2000, rel=0.05)
    assert (positions[1:] - positions[:-1]).max() <= 5


@pytest.mark.parametrize("gram_words", [2, 6, 10])
def test_two_word_vocabulary_with_many_near_misses_matches_brute_force(
    spark, gram_words
):
    rng = random.Random(gram_words)
    texts = [" ".join(rng.choices("ab", k=rng.randint(10, 40))) for _ in range(90)]
    rows = list(enumerate(texts[5:]))
    items = list(enumerate(texts[:5]))
    assert found(
        spark, rows, items, WinnowingConfig(10, gram_words)
    ) == brute_force_contamination(rows, items)


def test_injected_passages_short_items_and_edge_cases_match_brute_force(either):
    rng = random.Random(5)
    passage = prose(rng, 25)
    null_id_text = " ".join(prose(rng, 10))
    items = [(1, " ".join(passage))] * 2 + [
        (10, " ".join(passage[:12])),
        (None, null_id_text),
    ]
    items += [(2, "Naïve, café"), (3, "WORD"), (4, None), (5, "..."), (6, "la " * 40)]
    texts = [
        ", ".join(passage[i : i + size]).upper()
        for i in range(15)
        for size in (9, 10, 11)
    ]
    texts += [
        " ".join(prose(rng, 50_000) + passage),
        "la " * 5000,
        null_id_text,
        *EDGE_CASE_TEXTS,
    ]
    texts += [" ".join(passage[:5]), " ".join(passage[5:10])] + [" ".join(passage)] * 60
    rows = [
        *enumerate(texts),
        (None, "a word"),
        (None, "clean"),
        (0, "word"),
        (0, "word"),
    ]
    assert found(either, rows, items) == brute_force_contamination(rows, items)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b")]) == {}
    assert found(spark, [(1, "a b")], []) == {(1, 2, (), ()): 1}


def test_drop_contaminated_filters_rows_by_text_regardless_of_id(spark):
    input_df = documents(
        spark, [(1, "the answer"), (1, "other"), (None, "Answer!"), (None, None)]
    )
    clean_df = drop_contaminated(input_df, benchmark(spark, [(1, "answer")]))
    assert clean_df.columns == input_df.columns
    assert {(row.doc_id, row.text) for row in clean_df.collect()} == {
        (1, "other"),
        (None, None),
    }


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, statements.BENCHMARK_CONTAMINATION)
    assert_same_rows(
        queries.benchmark_contamination(spark, data_dir).toArrow(), expected
    )
