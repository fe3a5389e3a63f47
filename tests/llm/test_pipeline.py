import hashlib
import random

import pytest

import corpus_pipeline
from tests.llm.corpus import apply_random_edits, prose, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string"
TOXIC, JUNK, COPY, NEAR_COPY, LEAK, LONG, BLANK = range(1000, 1007)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write synthetic labelled documents, plus unlabelled ones for each stage to filter out."""
    rng = random.Random(14)
    output_dir = tmp_path_factory.mktemp("corpus")

    def generate_text(category: int) -> str:
        words = prose(rng, rng.randint(150, 300))
        return [
            " ".join([*words, "grolch", "snarq"]),
            "### ".join(words),
            " ".join(words),
        ][category]

    texts = {n: generate_text(min(n % 8, 2)) for n in range(240)}
    benchmark_text = " ".join(prose(rng, 20))
    texts |= {
        TOXIC: generate_text(0),
        JUNK: generate_text(1),
        COPY: texts[2],
        LEAK: f"{generate_text(2)} {benchmark_text}",
    }
    texts |= {
        NEAR_COPY: " ".join(apply_random_edits(rng, texts[3].split(), 2)),
        None: generate_text(2),
    }
    texts |= {LONG: " ".join(prose(rng, 50_000)), BLANK: None}
    rows = [(n, body, "en", f"site{n % 3}" if n else None) for n, body in texts.items()]
    tables = {
        "documents": with_conflicting_columns(
            spark.createDataFrame([*rows, rows[4]], SCHEMA)
        ),
        "labels": spark.range(240).selectExpr(
            "id AS doc_id", "int(id % 8 = 0) AS toxic", "int(id % 8 != 1) AS quality"
        ),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_pipeline_keeps_and_encodes_only_clean_documents(spark, corpus_dir, library):
    texts = dict(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    rows = [
        row
        for row in corpus_pipeline.run(spark, corpus_dir).collect()
        if row.doc_id != BLANK
    ]
    clean_ids = [*(n for n in range(240) if n % 8 > 1), LONG, None]
    assert sorted((row.doc_id for row in rows), key=str) == sorted(clean_ids, key=str)
    for row in rows:
        assert row.ids == library.encode(texts[row.doc_id]).ids
        assert (
            row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        )


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES)
def test_stages_accept_empty_input_and_filters_preserve_schema(
    spark, corpus_dir, name, step
):
    empty_df = with_conflicting_columns(spark.createDataFrame([], SCHEMA))
    result_df = step(spark, empty_df, corpus_dir)
    assert result_df.isEmpty()
    assert name == "bpe" or result_df.dtypes == empty_df.dtypes
