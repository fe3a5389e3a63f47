"""Detect benchmark contamination in training documents by winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every k-gram of words and keeps the minimum
hash of each sliding window. A window that occurs in two texts selects the same k-gram in both, so
a join on fingerprints finds every shared span at least one window long. Each match is then
extended word by word in both directions for as long as the two texts agree.

Texts are never shuffled. A Bloom filter of the benchmark's fingerprints, capped at 32 MiB
regardless of benchmark size, drops nearly all non-matching fingerprints during the scan.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.errors import InvalidInput
from rentlens.llm.ragged import (
    Ragged,
    matrix_to_lists,
    lengths_to_offsets,
    sorted_distinct,
)
from rentlens.llm.rows import row_key, drop_rejected
from rentlens.llm.tasks import map_batches
from rentlens.llm.words import ALPHANUMERIC, hash_ngrams, hash_words
from rentlens.operators.skew import lookup
from rentlens.sources.scratch import stage

_FINGERPRINT_SCHEMA = (
    "fingerprint long, span int, position long, before array<long>, after array<long>"
)

# Padding for positions outside a text. The values differ so that match extension stops there.
_DOCUMENT_EDGE, _ITEM_EDGE = 0, 1

# A fingerprint's low bits select a 64-bit word of the filter, and the bits at these offsets select
# three bits within it. The high bits are unusable because fingerprints are minima, so biased low.
_MAX_BLOOM_WORDS = 1 << 22
_BLOOM_SHIFTS = (24, 30, 36)


@dataclass(frozen=True)
class WinnowingConfig:
    """Settings for detecting shared spans of ``window_words`` using k-grams of ``gram_words``.

    Shorter k-grams give fewer fingerprints but more false-positive candidates. The final result is
    the same.
    """

    window_words: int = 10
    gram_words: int = 6

    def __post_init__(self) -> None:
        if not 1 <= self.gram_words <= self.window_words:
            raise InvalidInput(
                "A k-gram needs at least one word and must fit in the window."
            )

    @property
    def reach(self) -> int:
        """The maximum number of words a window can extend past either side of its k-gram."""
        return self.window_words - self.gram_words

    def fingerprints(
        self,
        words: Ragged,
        span: int,
        pad_value: int,
        predicate: Callable | None = None,
    ) -> tuple[np.ndarray, pa.StructArray]:
        """Return the text indices and fingerprints selected by windows of ``span`` words.

        A span shorter than the window represents an item of that length, hashed as a single k-gram.
        """
        gram_size = self.gram_words if span == self.window_words else span
        hashes = hash_ngrams(words.values, gram_size)
        word_to_text = words.owners()
        starts = np.flatnonzero(
            np.arange(len(word_to_text)) + span <= words.offsets[1:][word_to_text]
        )
        argmins = starts
        for step in range(1, span - gram_size + 1):
            argmins = np.where(
                hashes[starts + step] < hashes[argmins], starts + step, argmins
            )
        selected = sorted_distinct(argmins)
        if predicate:
            selected = selected[predicate(hashes[selected])]
        text_indices = word_to_text[selected]
        text_starts = words.offsets[text_indices]
        text_ends = words.offsets[text_indices + 1]

        def get_context(steps: np.ndarray) -> pa.Array:
            indices = selected[:, None] + steps
            in_bounds = (indices >= text_starts[:, None]) & (
                indices < text_ends[:, None]
            )
            context = np.where(
                in_bounds, words.values.take(indices, mode="clip"), np.uint64(pad_value)
            )
            return matrix_to_lists(context.view(np.int64))

        fields = {
            "fingerprint": hashes[selected].view(np.int64),
            "span": np.full(len(selected), span, np.int32),
            "position": selected - text_starts,
            "before": get_context(-1 - np.arange(self.reach)),
            "after": get_context(gram_size + np.arange(self.reach)),
        }
        return text_indices, pa.record_batch(fields).to_struct_array()


def _fingerprint_benchmark(benchmark: DataFrame, config: WinnowingConfig) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        words = hash_words(batch["text"], ALPHANUMERIC)
        spans = np.clip(words.lengths, 1, config.window_words)
        id_chunks, fingerprint_chunks = [], []
        for span in np.unique(spans).tolist():
            rows = np.flatnonzero(spans == span)
            text_indices, fingerprints = config.fingerprints(
                words.take(rows), span, _ITEM_EDGE
            )
            id_chunks.append(batch["item_id"].take(rows[text_indices]))
            fingerprint_chunks.append(fingerprints)
        return {
            "item_id": pa.concat_arrays(id_chunks),
            "found": pa.concat_arrays(fingerprint_chunks),
        }

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, found struct<{_FINGERPRINT_SCHEMA}>"
    fingerprinted = map_batches(
        benchmark.select("item_id", "text"), fingerprint_batch, schema
    )
    return fingerprinted.select("item_id", "found.*").drop("position").distinct()


def _build_bloom_filter(fingerprints: DataFrame, count: int) -> np.ndarray:
    size = min(1 << count.bit_length(), _MAX_BLOOM_WORDS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(fingerprint >> {shift} & 63))" for shift in _BLOOM_SHIFTS
    )
    word_index = F.col("fingerprint").bitwiseAND(size - 1).alias("word")
    masks = (
        fingerprints.groupBy(word_index)
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(size, np.int64)
    bloom[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return bloom.view(np.uint64)


def _might_contain(bloom: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    words = bloom[fingerprints & np.uint64(len(bloom) - 1)]
    all_bits_set = np.uint64(1)
    for shift in _BLOOM_SHIFTS:
        all_bits_set = all_bits_set & (
            words >> (fingerprints >> np.uint64(shift) & np.uint64(63))
        )
    return all_bits_set.astype(bool)


def _scan_documents(
    documents: DataFrame, items: DataFrame, config: WinnowingConfig
) -> DataFrame:
    """Return each document's ``n_words`` and ``probes`` (fingerprints that may be in ``items``)."""
    count, spans = items.agg(F.count("*"), F.collect_set("span")).first()
    spans = sorted({*spans, config.window_words})
    bloom = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, count)
    )

    def passes_bloom_filter(fingerprints: np.ndarray) -> np.ndarray:
        return _might_contain(bloom.value, fingerprints)

    def scan_batch(batch: pa.RecordBatch) -> dict:
        words = hash_words(batch["text"], ALPHANUMERIC)
        per_span = [
            config.fingerprints(words, span, _DOCUMENT_EDGE, passes_bloom_filter)
            for span in spans
        ]
        rows = np.concatenate([rows for rows, _ in per_span])
        probes = pa.concat_arrays([probes for _, probes in per_span]).take(
            np.argsort(rows)
        )
        offsets = pa.array(
            lengths_to_offsets(np.bincount(rows, minlength=len(words))), pa.int32()
        )
        return {
            "row_key": batch["row_key"],
            "n_words": words.lengths,
            "probes": pa.ListArray.from_arrays(offsets, probes),
        }

    texts = documents.select(row_key(documents).alias("row_key"), "text")
    key_type = texts.schema["row_key"].dataType.simpleString()
    schema = (
        f"row_key {key_type}, n_words long, probes array<struct<{_FINGERPRINT_SCHEMA}>>"
    )
    return map_batches(texts, scan_batch, schema)


def _extend_matches(matches: DataFrame, config: WinnowingConfig) -> DataFrame:
    """Extend each match while the document and item agree, and keep those that cover a window."""

    def count_matching_words(side: str) -> Column:
        count = F.lit(config.reach)
        for step in reversed(range(config.reach)):
            count = F.when(
                F.col(side)[step] != F.col(f"item_{side}")[step], step
            ).otherwise(count)
        return count

    span, position = F.col("span"), F.col("position")
    gram_size = F.when(span == config.window_words, config.gram_words).otherwise(span)
    bounds = {
        "start": position - count_matching_words("before"),
        "end": position + gram_size + count_matching_words("after"),
    }
    return matches.withColumns(bounds).where(F.col("end") - F.col("start") >= span)


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans. ``starts`` and ``ends`` must each be sorted."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: F.struct(a.alias("start"), b.alias("end")),
    )


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, config: WinnowingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all rows, and the matched spans and item ids of contaminated rows."""
    items = stage(_fingerprint_benchmark(benchmark, config))
    scanned = stage(_scan_documents(documents, items, config))
    probes = scanned.select("row_key", F.inline("probes"))
    items = items.withColumnsRenamed({"before": "item_before", "after": "item_after"})
    matches = _extend_matches(
        lookup(probes, items, ["fingerprint", "span"], "inner"), config
    )
    grouped = matches.groupBy("row_key").agg(
        F.collect_set(F.struct("start", "end")).alias("hits"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    ordered = grouped.withColumns(
        {side: F.sort_array(f"hits.{side}") for side in ("start", "end")}
    )
    spans = _merge_spans(F.col("start"), F.col("end")).alias("spans")
    return scanned.drop("probes"), ordered.select("row_key", spans, "item_ids")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Return one row per row of ``documents`` (``doc_id``, ``text``), with the passages it shares
    with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    Every occurrence of every window is found, regardless of text length.

    Output columns are ``doc_id``, ``n_words``, ``spans`` (disjoint ranges of matched words, with
    zero-based ``start`` and exclusive ``end``), ``n_hit`` (their total length), ``item_ids``
    (sorted) and ``contaminated``.

    A null or empty text has no words. Rows with null or duplicate ids are each checked on their
    own text. All items that share a window are listed, without duplicates; an item with a null id
    matches but is not listed. Other columns are ignored. Empty input gives empty output, and an
    empty benchmark flags no documents.
    """
    counts, overlaps = _find_overlaps(documents, benchmark, config)
    n_hit = F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return lookup(counts, stage(overlaps), ["row_key"]).select(
        "row_key.doc_id",
        "n_words",
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(n_hit, F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("spans").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Drop the ``documents`` that contain a benchmark window, preserving all columns."""
    _, overlaps = _find_overlaps(documents, benchmark, config)
    return drop_rejected(documents, overlaps)
