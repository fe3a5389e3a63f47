"""Store a tokenized corpus as a folder of seekable Zstandard files, sorted by ascending ``doc_id``.

Each task writes one ``doc_id`` range to one file. A Parquet table, ``manifest``, is written last
and commits the output: it records each file's ``doc_id`` range and starting token offset.
"""

import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentlens.errors import InvalidInput
from rentlens.llm import task_files
from rentlens.llm.pretokens import encode_by_word
from rentlens.llm.ragged import Ragged
from rentlens.llm.recent_words import WordLRUCache
from rentlens.llm.rows import sanitise_text
from rentlens.llm.seekable import SeekableFile, write_documents
from rentlens.llm.tasks import BATCH_BYTES, prepare_tasks
from rentlens.llm.vocabulary import to_byte_level_strings, uses_standard_pretokenizer
from rentlens.operators.skew import lookup
from rentlens.sources.files import Location
from rentlens.sources.tables import require_path

_MANIFEST_NAME = "manifest"
_MANIFEST_SCHEMA = (
    "file string, first_id long, last_id long, n_documents long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, ids array<int>"
_DIGEST_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
_IDS_PER_REQUEST = 1 << 16


class TextEncoder:
    """Encodes texts as token ids and appends ``end_id`` to each.

    The ids match the tokenizers library with ``add_special_tokens=False`` for any ``definition``.
    When words can be tokenized independently, the library is called per word instead of per text.
    """

    def __init__(self, definition: str, end_id: int):
        config = json.loads(definition)
        self.definition, self.end_id = definition, end_id
        self._specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._by_word = uses_standard_pretokenizer(config)
        self._recent_words = WordLRUCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, texts: Iterable[str]) -> Ragged:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return Ragged.of_sequences([encode(text).ids for text in texts], np.int32)

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode pre-tokenized words by calling the tokenizer's model directly."""
        tokenize = self._tokenizer.model.tokenize
        special_tokens = pa.array(list(self._specials), pa.binary())
        special_ids = dict(
            zip(to_byte_level_strings(special_tokens), self._specials.values())
        )
        ids = [
            (
                [special_ids[word]]
                if word in special_ids
                else [token.id for token in tokenize(word)]
            )
            for word in to_byte_level_strings(words)
        ]
        return Ragged.of_sequences(ids, np.int32)

    def encode(self, texts: pa.Array) -> Ragged:
        if self._by_word:
            encode_words = partial(
                self._recent_words.encode, encode_new=self._encode_words
            )
            ids = encode_by_word(texts, list(self._specials), encode_words)
        else:
            ids = self._encode_each(texts.to_pylist())
        ids_with_eos = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return Ragged(ids_with_eos, ids.offsets + np.arange(len(ids) + 1))


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: TextEncoder | None = None,
    id_bytes: int = 2,
    frame_tokens: int = 1 << 15,
    files: int | None = None,
) -> None:
    """Write ``documents`` as token files in a new or empty ``folder``. Each row needs ``doc_id``
    and ``ids``, or ``doc_id`` and ``text`` if an ``encoder`` is given.

    Texts are encoded in the writing task to avoid shuffling their token ids. Each token id is
    stored in ``id_bytes`` bytes (2 or 4), and a null or out-of-range one fails the job. Smaller
    frames make single-document reads cheaper but produce larger files. Spark chooses the number
    of ``files`` by default.

    A document is never split across frames, and null ``ids`` or ``text`` is treated as empty.
    Null ``doc_id`` values sort first. Rows with the same ``doc_id`` are all written, ordered by
    content hash. Other columns are ignored, and empty input produces an empty manifest.
    """
    if id_bytes not in (2, 4):
        raise InvalidInput("A token id takes 2 or 4 bytes.")
    spark = documents.sparkSession
    prepare_tasks(spark)
    output_dir = task_files.create_output_dir(spark, folder).path
    encoder_bc = encoder and spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_token_ids = encoder_bc.value.encode if encoder_bc else Ragged.of_lists
        rows = chain.from_iterable(
            zip(batch["doc_id"].to_pylist(), to_token_ids(batch["content"]))
            for batch in batches
        )
        if (first_row := next(rows, None)) is None:
            return
        file_name = task_files.partition_file_name(".tokens.zst")
        with task_files.new_file(output_dir, file_name) as stream:
            doc_index = write_documents(
                stream, chain([first_row], rows), id_bytes, frame_tokens
            )
        doc_ids = doc_index["doc_id"][doc_index["has_id"]].tolist() or [None]
        file_stats = {
            "first_id": doc_ids[0],
            "last_id": doc_ids[-1],
            "n_documents": len(doc_index),
            "n_tokens": int(doc_index["n_tokens"].sum()),
        }
        columns = {
            key: pa.array([value], pa.int64()) for key, value in file_stats.items()
        }
        yield pa.record_batch({"file": [file_name]} | columns)

    content = sanitise_text("text") if encoder else F.col("ids")
    df = documents.select(F.col("doc_id").cast("long"), content.alias("content"))
    keys = ["doc_id", F.xxhash64("content")]
    partitioned_df = (
        df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*keys)
    # An unpartitioned window is safe here: it has one row per write task, not per document.
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n_tokens").over(preceding_files), F.lit(0))
    manifest = sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).withColumn(
        "start", start
    )
    manifest.write.parquet(f"{output_dir}/{_MANIFEST_NAME}")


def _read_request(folder: str, request: dict) -> Iterator[pa.RecordBatch]:
    """Read the requested documents from one file, yielding one batch per frame."""
    id_filter = request.get("wanted")
    with task_files.open_file(
        f"{folder}/{request['file']}", buffered=id_filter is None
    ) as stream:
        file = SeekableFile(stream, request["file"])
        doc_ids = file.catalogue["doc_id"]
        has_id = file.catalogue["has_id"]
        mask = (
            np.ones_like(has_id)
            if id_filter is None
            else has_id & np.isin(doc_ids, id_filter)
        )
        for row_indices, ids in file.read(np.flatnonzero(mask)):
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[row_indices], mask=~has_id[row_indices]),
                    "start": request["start"] + file.starts[row_indices],
                    "ids": ids.with_values(ids.values.astype(np.int32)).to_lists(),
                }
            )


def _read_requests(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    frames, buffered_bytes = [], 0
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        for frame in _read_request(folder, request):
            frames.append(frame)
            buffered_bytes += frame.nbytes
            if buffered_bytes >= BATCH_BYTES:
                yield pa.concat_batches(frames)
                frames, buffered_bytes = [], 0
    if frames:
        yield pa.concat_batches(frames)


def _build_read_requests(manifest: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Group ``requested_ids`` into bounded-size requests for the files whose ranges cover them."""
    ranges = manifest.where("first_id IS NOT NULL").select(
        "file", "first_id", "last_id"
    )
    # Safe to collect: one row per file, comparable to Spark's own range partition bounds.
    ranges_bc = manifest.sparkSession.sparkContext.broadcast(
        ranges.toArrow().sort_by("file")
    )

    @F.arrow_udf("array<string>")
    def find_files(doc_ids: pa.Array) -> pa.Array:
        names, first_ids, last_ids = (
            column.to_numpy() for column in ranges_bc.value.columns
        )
        starts = np.searchsorted(last_ids, doc_ids.to_numpy(), "left")
        ends = np.searchsorted(first_ids, doc_ids.to_numpy(), "right")
        return pa.array(
            [names[start:end] for start, end in zip(starts, ends)],
            pa.list_(pa.string()),
        )

    ids = requested_ids.select(F.col("doc_id").cast("long")).dropna()
    doc_files = ids.select("doc_id", F.explode(find_files("doc_id")).alias("file"))
    grouped = doc_files.groupBy(
        "file", F.expr(f"doc_id div {_IDS_PER_REQUEST}").alias("part")
    )
    return lookup(
        grouped.agg(F.collect_set("doc_id").alias("wanted")),
        manifest,
        ["file"],
        "inner",
    )


def _plan_reads(
    spark: SparkSession, folder: str, requested_ids: DataFrame | None = None
) -> tuple[DataFrame, Callable]:
    """Return the repartitioned read requests and the ``mapInArrow`` function that executes them."""
    prepare_tasks(spark)
    input_dir = Location(spark, str(folder)).qualified().path
    path = require_path(
        spark, f"{input_dir}/{_MANIFEST_NAME}", "the manifest of the token files"
    )
    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(path)
    requests = (
        manifest
        if requested_ids is None
        else _build_read_requests(manifest, requested_ids)
    )
    return requests.repartition(max(manifest.count(), 1)), partial(
        _read_requests, input_dir
    )


def read_token_files(
    spark: SparkSession, folder: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``ids`` and ``start`` (its token offset in the corpus).

    If ``requested_ids`` (a DataFrame of ``doc_id``) is given, only those documents are returned,
    and only their frames are fetched and decompressed. Null, duplicate and unknown ids in it are
    ignored. Every frame read is validated, and a corrupt frame fails the job.
    """
    requests, read = _plan_reads(spark, folder, requested_ids)
    return requests.mapInArrow(read, _DOCUMENT_SCHEMA)


def _checksum_documents(documents: pa.RecordBatch) -> pa.RecordBatch:
    ids = Ragged.of_lists(documents["ids"])
    checksums = map(zlib.crc32, ids.with_values(ids.values.astype("<u4")))
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"],
            "start": documents["start"],
            "n_tokens": ids.lengths,
            "ids_crc32": pa.array(checksums, pa.int64()),
        }
    )


def audit_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document as ``read_token_files`` does and checksum its ids in the same task.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the CRC-32 of the token ids as
    little-endian unsigned 32-bit integers (0 for an empty document).
    """
    requests, read = _plan_reads(spark, folder)
    return requests.mapInArrow(
        lambda batches: map(_checksum_documents, read(batches)), _DIGEST_SCHEMA
    )
