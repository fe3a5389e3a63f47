"""Corpus pipeline: drop toxic, low-quality, duplicate and contaminated documents, then tokenize.

Every stage takes a SparkSession, the output of the previous stage, and the input table directory.
The classifiers are trained on all labelled documents in that directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentlens.llm import bpe, decontamination, near_duplicates, quality, toxicity
from rentlens.llm.queries import get_document_site
from rentlens.llm.vocabulary import read_tokenizer
from rentlens.sources.scratch import stage_result
from rentlens.sources.tables import read_table


def _read_training_tables(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, regardless of ids or duplicates. Null or empty text is not toxic."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(*_read_training_tables(spark, sf_dir))
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents.

    Null text is treated as empty. Documents with a null source are scored on their text only.
    """
    model = quality.fit_quality(*_read_training_tables(spark, sf_dir))
    return quality.drop_low_quality(docs, model, get_document_site())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id.

    Rows with no words or no id are never treated as duplicates.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose own text overlaps the benchmark. Rows with null text are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    Null text produces no token ids.
    """
    codec = bpe.BpeCodec.for_corpus(docs, read_tokenizer())
    encoded = codec.digests(codec.encode("text"), with_ids=True).alias("encoded")
    return docs.select("doc_id", encoded).select("doc_id", "encoded.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage.

    The filters never truncate text and pass every column through unchanged, whatever its name.
    Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
