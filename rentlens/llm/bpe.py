"""Byte-level BPE encoding and decoding, with a precomputed lexicon of frequent words.

A small set of words covers most of any corpus. Spark counts word frequencies, the token ids of the
most frequent words are compiled once into a transducer, and every executor memory-maps that file.
Other words fall back to exact BPE merging, so the ids never depend on the lexicon: they match the
tokenizers library with ``add_special_tokens=False``.
"""

import hashlib
from collections.abc import Mapping
from contextvars import Context
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.pretokens import encode_by_word, split_words
from rentlens.llm.ragged import Ragged
from rentlens.llm.rows import sanitise_text
from rentlens.llm.tasks import map_batches
from rentlens.llm.transducer import Transducer
from rentlens.llm.vocabulary import MAX_CACHED_WORD_LENGTH, Vocabulary
from rentlens.sources.scratch import scratch_location, stage

_CLASSES_PER_OCTAVE = 16


@lru_cache(4)
def _mmap_lexicon(file_name: str) -> Transducer:
    return Transducer.map_file(SparkFiles.get(file_name))


def _encode_words(
    vocabulary: Vocabulary, lexicon: Transducer, words: pa.Array
) -> Ragged:
    is_cached, cached_ids = lexicon.look_up(Ragged.of_bytes(words))
    uncached_ids = vocabulary.merge_all(words.filter(~is_cached))
    indices = (
        np.where(
            is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
        )
        - 1
    )
    return cached_ids.followed_by(uncached_ids).take(indices)


def _encode_frequent_words(
    texts: DataFrame, vocabulary: Broadcast, max_words: int
) -> Mapping[bytes, tuple[int, ...]]:
    """Return the token ids of the most frequent short words, excluding words that occur once."""

    def count_words(batch: pa.RecordBatch) -> dict:
        words, _ = split_words(batch["text"], list(vocabulary.value.specials))
        distinct, counts = words.value_counts().flatten()
        is_short = pc.less_equal(pc.binary_length(distinct), MAX_CACHED_WORD_LENGTH)
        return {"word": distinct.filter(is_short), "uses": counts.filter(is_short)}

    def encode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "word": batch["word"],
            "ids": vocabulary.value.merge_all(batch["word"]).to_lists(),
        }

    counts = map_batches(texts, count_words, "word binary, uses long")
    totals = counts.groupBy("word").agg(F.sum("uses").alias("uses")).where("uses > 1")
    # Cut off at a frequency bucket boundary to cap the word count without a single-task sort.
    bucketed = stage(
        totals.selectExpr("word", f"floor({_CLASSES_PER_OCTAVE} * log2(uses)) AS rank")
    )
    sizes = sorted(bucketed.groupBy("rank").count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in sizes)
    top_ranks = [
        rank for (rank, _), total in zip(sizes, running_totals) if total <= max_words
    ]
    frequent = bucketed.where(F.col("rank").isin(top_ranks)).select("word")
    repartitioned = frequent.repartition(
        texts.sparkSession.sparkContext.defaultParallelism
    )
    table = map_batches(
        repartitioned, encode_batch, "word binary, ids array<int>"
    ).toArrow()
    ids = Ragged.of_lists(table["ids"].combine_chunks())
    return {
        word: tuple(word_ids.tolist())
        for word, word_ids in zip(table["word"].to_numpy(), ids)
    }


def _sha256(sequences: Ragged) -> pa.Array:
    return pa.array(
        [hashlib.sha256(sequence).hexdigest() for sequence in sequences], pa.string()
    )


def _distribute_lexicon(spark: SparkSession, lexicon: Transducer) -> str:
    """Distribute the lexicon file to every executor and return its file name."""
    # Executors added later also fetch the file, so it must outlive any scratch scope.
    target = Context().run(scratch_location, spark, "lexicon", suffix=".fst")
    target.create(lexicon.to_bytes())
    spark.sparkContext.addFile(target.path)
    return target.path.rpartition("/")[2]


@dataclass(frozen=True)
class BpeCodec:
    """Column functions that convert between text and token ids without a shuffle."""

    vocabulary: Broadcast
    lexicon_file: str

    @classmethod
    def for_corpus(
        cls, documents: DataFrame, tokenizer: str, lexicon_words: int = 250_000
    ) -> "BpeCodec":
        """Build a codec from the ``tokenizer`` definition, optimised for texts like ``documents``.

        Words are counted over every ``text``. At most ``lexicon_words`` of the most frequent ones
        are compiled and sent to the executors; words that tie at the cutoff are excluded.
        """
        spark = documents.sparkSession
        vocabulary = spark.sparkContext.broadcast(Vocabulary.parse(tokenizer))
        texts = documents.select(sanitise_text("text").alias("text"))
        lexicon = Transducer.compile(
            _encode_frequent_words(texts, vocabulary, lexicon_words)
        )
        return cls(vocabulary, _distribute_lexicon(spark, lexicon))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, recognising special tokens. Null gives no ids."""

        @F.arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            vocabulary = self.vocabulary.value
            encode_words = partial(
                _encode_words, vocabulary, _mmap_lexicon(self.lexicon_file)
            )
            return encode_by_word(
                texts, list(vocabulary.specials), encode_words
            ).to_lists()

        # Mark the UDF nondeterministic, or Spark inlines it in every expression that reads the ids.
        return bpe_encode.asNondeterministic()(sanitise_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. Null gives an empty string."""

        @F.arrow_udf("string")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return self.vocabulary.value.decode(id_lists)

        return bpe_decode(ids)

    def digests(self, ids: Column | str, with_ids: bool = False) -> Column:
        """Return a struct of ``n_tokens`` and SHA-256 digests of the ids and their decoded text.

        The ids are hashed as little-endian 32-bit integers. The text digest matches that of the
        original unless the encoding was lossy.

        When applied directly to ``encode``, both UDFs share one Python worker per task. The ids
        are returned from that worker, as an extra field, only if ``with_ids`` is set.
        """
        schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"

        @F.arrow_udf(f"{schema}, ids array<int>" if with_ids else schema)
        def bpe_digests(id_lists: pa.Array) -> pa.Array:
            token_ids = Ragged.of_lists(id_lists)
            texts = Ragged.of_bytes(self.vocabulary.value.decode(id_lists))
            fields = {
                "n_tokens": token_ids.lengths,
                "ids_sha256": _sha256(
                    token_ids.with_values(token_ids.values.astype("<u4"))
                ),
                "decoded_sha256": _sha256(texts),
            }
            if with_ids:
                fields["ids"] = id_lists
            return pa.record_batch(fields).to_struct_array()

        return bpe_digests(ids)


def encode_documents(documents: DataFrame, codec: BpeCodec) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row of ``documents``.

    Texts and words are never truncated, and a null or empty text has no ids. When pairs tie in
    rank, the leftmost merges first. Rows with null ids and duplicate rows are encoded normally.
    Other columns are ignored, and empty input gives empty output.
    """
    return documents.select("doc_id", codec.encode("text").alias("ids"))
