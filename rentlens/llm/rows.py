"""Helpers to identify, sample and drop rows without adding columns to the input DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.operators.skew import broadcast_if_small
from rentlens.sources.scratch import stage


def sanitise_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def row_key(documents: DataFrame) -> Column:
    """Build a non-null key from ``doc_id`` and a text hash, since ids may be null or duplicated."""
    return F.struct(
        documents["doc_id"], F.xxhash64(documents["text"]).alias("text_hash")
    )


def drop_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``rejected`` on ``row_key``, keeping all document columns."""
    rejected_keys = broadcast_if_small(stage(rejected.select("row_key").distinct()))
    return documents.join(
        rejected_keys, row_key(documents) == rejected_keys["row_key"], "left_anti"
    )


def bounded_sample(df: DataFrame, key: str, limit: int, n_rows: int) -> DataFrame:
    """Sample at most ``limit`` of the ``n_rows`` rows by hashing ``key``, not by row position."""
    key_hash = F.xxhash64(key)
    return (
        df.where(F.pmod(key_hash, F.lit(max(n_rows, 1))) < limit)
        .orderBy(key_hash)
        .limit(limit)
    )
