import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rentlens.llm import logistic, queries, sparse_logistic
from rentlens.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_column_by_key,
    with_conflicting_columns,
)

# Fictional insults used as toxic tokens.
TOXIC_STEMS = ("grolch", "zwöbb", "snarq")

# Per-language inputs for synthetic text: syllables, and non-toxic words that share a short
# substring with a toxic stem.
LANGUAGES = {
    "de": ("ber keit ung lich ver en heit ge", "groß zwölf solche Rolle"),
    "en": ("the ing tion ble ed an ly ou", "grown snack role narrow"),
    "es": ("ción ue do ta os ra mente bo", "logro parque colcha farol"),
    "fr": ("eau ier ment que ré eux elle oi", "gros marque parole canard"),
}


def generate_text(
    rng: random.Random, is_toxic: bool, suffixes=("", "er", "ish")
) -> str:
    words = prose(rng, rng.randint(5, 200))
    words += [
        rng.choice(TOXIC_STEMS) + rng.choice(suffixes) for _ in range(2 * is_toxic)
    ]
    rng.shuffle(words)
    return " ".join(words)


def long_clean_text(language: str) -> str:
    rng, words = random.Random(11), []
    syllables, lookalikes = map(str.split, LANGUAGES[language])
    for lookalike in lookalikes * 8:
        words += [
            lookalike,
            *("".join(rng.choices(syllables, k=3)) for _ in range(450)),
        ]
    return " ".join(words)


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    rows = [(n, generate_text(rng, n % 8 == 0)) for n in range(600)] + [
        (600, None),
        (None, "no id"),
    ]
    label_rows = [(n, int(n % 8 == 0)) for n in range(600)] + [
        (600, 0),
        (1, None),
        (None, 1),
        (2, 7),
    ]
    return fit_toxicity(
        documents(spark, rows), labels(spark, label_rows + label_rows[:9])
    )


def test_classifies_held_out_texts_with_unseen_word_forms(spark, model):
    rng = random.Random(10)
    rows = [(n, generate_text(rng, n % 2, ("ing", "S!")).title()) for n in range(200)]
    scored = score_toxicity(documents(spark, rows), model).collect()
    assert sum(row.toxic == row.doc_id % 2 for row in scored) >= 198


def test_detects_toxicity_at_end_of_very_long_text(model):
    clean_text = "a harmless line. " * 100_000
    clean_score, toxic_score = model.scores(
        pa.array([clean_text, clean_text + "You grolcher, you snarq"])
    )
    assert clean_score < 0.05 and toxic_score > 0.9


@pytest.mark.parametrize("language", LANGUAGES)
def test_spurious_matches_do_not_accumulate_in_long_clean_text(spark, model, language):
    assert (
        drop_toxic(documents(spark, [(1, long_clean_text(language))]), model).count()
        == 1
    )


@pytest.mark.parametrize("language", LANGUAGES)
def test_detects_toxicity_at_any_offset_in_long_text(model, language):
    text = long_clean_text(language)
    offsets = [
        0,
        *range(1480, 1505, 4),
        *range(2980, 3005, 4),
        len(text) // 2,
        len(text),
    ]
    texts = [
        f"{text[:offset]} You grolcher, you snarq {text[offset:]}" for offset in offsets
    ]
    assert model.scores(pa.array(texts)).min() > 0.9


def test_clean_word_containing_toxic_stem_is_negative_evidence(spark):
    rows = [(n, "a grolch" if n % 2 else "a grolchberry") for n in range(200)]
    fitted_model = fit_toxicity(
        documents(spark, rows), labels(spark, [(n, n % 2) for n in range(200)])
    )
    clean_score, toxic_score = fitted_model.scores(pa.array(["berry", "grolch"]))
    assert clean_score < fitted_model.scores(pa.array([""]))[0] < toxic_score


def test_drop_toxic_preserves_clean_edge_case_rows_and_all_columns(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (3, "word")]
    input_df = documents(
        spark, [*clean_rows, (None, "grolch snarq"), (3, "zwöbb, grolch")]
    )
    filtered_df = drop_toxic(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert sorted(map(repr, (row[:2] for row in filtered_df.collect()))) == sorted(
        map(repr, clean_rows)
    )


def test_score_equal_to_threshold_is_toxic(spark, model):
    (threshold,) = model.scores(pa.array([""])).tolist()
    assert score_toxicity(documents(spark, [(1, None)]), model, threshold).first().toxic


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)]])
def test_model_without_positive_labels_flags_nothing(spark, marks):
    input_df = documents(spark, [(1, "some text"), (2, None)])
    untrained_model = fit_toxicity(input_df, labels(spark, marks))
    assert drop_toxic(input_df, untrained_model).count() == 2
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()


def test_query_does_not_leak_held_out_labels(spark, data_dir, tmp_path):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    labels_by_id = read_column_by_key(data_dir, "labels", "doc_id", "toxic")
    flipped = [label ^ is_held_out(doc_id) for doc_id, label in labels_by_id.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels_by_id), "toxic": flipped}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{data_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    rows, flipped_rows = (
        sorted(queries.document_toxicity(spark, path).collect())
        for path in (data_dir, tmp_path)
    )
    assert [row.score for row in rows] == pytest.approx(
        [row.score for row in flipped_rows], abs=1e-6
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_large_training_set_is_streamed_and_matches_cached_scores(
    spark, cramped, monkeypatch
):
    rng = random.Random(12)
    rows = [(n, generate_text(rng, n % 4 == 0)) for n in range(200)] + [(201, None)]
    label_rows = [(n, int(n % 4 == 0 or n % 45 == 0)) for n, _ in rows]
    texts = pa.array([text or "" for _, text in rows])
    cached = fit_toxicity(
        documents(spark, rows), labels(spark, label_rows), max_features=5
    )
    monkeypatch.delattr(logistic, "LogisticRegression")
    monkeypatch.setattr(sparse_logistic, "_FAN_IN", 1)
    streamed = fit_toxicity(
        documents(cramped, rows), labels(cramped, label_rows), max_features=5
    )
    assert streamed.scores(texts) == pytest.approx(cached.scores(texts), abs=1e-3)
