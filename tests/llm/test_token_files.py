import io
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from rentlens.errors import DataMismatchError, InvalidInput, MissingInputError
from rentlens.llm import queries
from rentlens.llm.ragged import Ragged
from rentlens.llm.recent_words import WordLRUCache
from rentlens.llm.seekable import SeekableFile, write_documents
from rentlens.llm.token_files import (
    TextEncoder,
    audit_token_files,
    read_token_files,
    write_token_files,
)
from rentlens.llm.vocabulary import read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_column_by_key

ID_LISTS = [
    np.random.default_rng(n).integers(50_000, size=n % 7 * 100) for n in range(200)
]
PIECES = strategies.text() | strategies.sampled_from(
    ["<|endoftext|>", " word", "'s", "  ", "\n"]
)


class CountingStream(io.BytesIO):
    fetched = 0

    def read(self, size: int) -> bytes:
        self.fetched += size
        return super().read(size)


def serialize_token_file(id_bytes: int = 2) -> bytes:
    stream = io.BytesIO()
    write_documents(stream, enumerate(ID_LISTS), id_bytes, frame_tokens=1000)
    return stream.getvalue()


def read(stream: io.BytesIO, row_indices: list[int]) -> list[list[int]]:
    frames = SeekableFile(stream, "test").read(np.array(row_indices))
    return [ids.tolist() for _, frame_docs in frames for ids in frame_docs]


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_standard_zstd_reader_decompresses_all_ids(id_bytes):
    reader = zstandard.ZstdDecompressor().stream_reader(
        serialize_token_file(id_bytes), read_across_frames=True
    )
    assert np.array_equal(
        np.frombuffer(reader.read(), f"<u{id_bytes}"), np.concatenate(ID_LISTS)
    )


def test_reads_only_frames_of_requested_documents():
    stream = CountingStream(serialize_token_file())
    row_indices = [0, 2, 120, 199]
    assert read(stream, row_indices) == [
        ID_LISTS[index].tolist() for index in row_indices
    ]
    assert stream.fetched < len(stream.getvalue()) / 10


@pytest.mark.parametrize("place", [0, 500, -1, -9, -30, -800])
def test_detects_file_corruption(place):
    # Flip one bit to simulate corruption.
    content = bytearray(serialize_token_file())
    content[place] ^= 1
    with pytest.raises(DataMismatchError):
        read(io.BytesIO(content), list(range(200)))
    if place >= 0:
        assert read(io.BytesIO(content), [150]) == [ID_LISTS[150].tolist()]


def test_rejects_token_id_exceeding_byte_width():
    with pytest.raises(InvalidInput):
        write_documents(io.BytesIO(), [(1, np.array([65_536]))], 2, 10)


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, definition, library, tmp_path
):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(prose(rng, size)) for size in (60_000, *range(40))),
    ]
    rows = [*zip(rng.sample(range(-99, 99), 50), texts), (None, "no id"), (None, None)]
    rows += [(500, "twice")] * 2 + [(500, f"tied {n}") for n in range(30)]
    encoder = TextEncoder(definition, 2)
    write_token_files(
        documents(spark, rows), tmp_path, encoder, frame_tokens=50, files=6
    )
    assert len(list(tmp_path.glob("*.tokens.zst"))) == 6

    actual = read_token_files(spark, tmp_path).orderBy("start").collect()
    expected = Counter((n, *library.encode(text or "").ids, 2) for n, text in rows)
    assert Counter((row.doc_id, *row.ids) for row in actual) == expected
    assert [row.doc_id for row in actual[2:]] == sorted(
        n for n, _ in rows if n is not None
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    expected_audit = [
        (n, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for n, start, ids in actual
    ]
    assert (
        audit_token_files(spark, tmp_path).orderBy("start").collect() == expected_audit
    )

    requested_ids = [rows[3][0], 500, 500, 777, None]
    requested_df = spark.createDataFrame(
        [(doc_id,) for doc_id in requested_ids], "doc_id long"
    )
    subset = read_token_files(spark, tmp_path, requested_df).orderBy("start").collect()
    assert subset == [row for row in actual if row.doc_id in requested_ids[:2]]


@pytest.fixture(scope="module")
def encoder(definition) -> TextEncoder:
    return TextEncoder(definition, 2)


@settings(deadline=None)
@given(strategies.lists(strategies.lists(PIECES).map("".join), max_size=4))
def test_encoder_matches_reference_tokenizer_regardless_of_cache_state(
    encoder, library, texts
):
    actual = encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
    assert actual == [[*library.encode(text).ids, 2] for text in texts]


def test_cache_stores_short_words_and_evicts_least_recently_used():
    cache_misses, long_word = [], b"x" * 100

    def encode_words(words: pa.Array) -> Ragged:
        cache_misses.append(words.to_pylist())
        return Ragged.of_sequences(cache_misses[-1], np.int32)

    cache = WordLRUCache(capacity=3)
    for words in (
        [b"a", b"bb", long_word],
        [b"c", b"a"],
        [],
        [long_word, b"d"],
        [b"bb", b"a", b"d"],
    ):
        actual = cache.encode(pa.array(words, pa.binary()), encode_words)
        assert [bytes(ids.tolist()) for ids in actual] == words
    assert cache_misses == [
        [b"a", b"bb", long_word],
        [b"c"],
        [],
        [long_word, b"d"],
        [b"bb"],
    ]


def test_tokenizer_with_normalizer_receives_unsplit_text():
    tokenizer_json = read_tokenizer("word_bpe_49k.json")
    text = "It's  TWO words"
    (actual,) = (
        TextEncoder(tokenizer_json, 7).encode(pa.array([text])).to_lists().to_pylist()
    )
    assert actual == [
        *Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids,
        7,
    ]


def test_precomputed_token_ids_are_stored_unchanged(spark, tmp_path):
    input_df = spark.createDataFrame(
        [(2, [70_000, 1]), (1, None)], "doc_id long, ids array<int>"
    )
    write_token_files(input_df, tmp_path, id_bytes=4)
    assert sorted(read_token_files(spark, tmp_path).collect()) == [
        (1, 0, []),
        (2, 0, [70_000, 1]),
    ]


def test_read_requires_manifest_and_accepts_empty_dataset(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_token_files(spark, tmp_path)
    empty_df = spark.createDataFrame([], "doc_id long, ids array<int>")
    write_token_files(empty_df, tmp_path)
    assert read_token_files(spark, tmp_path).isEmpty()
    assert audit_token_files(spark, tmp_path).isEmpty()
    assert read_token_files(spark, tmp_path, documents(spark, [(1, "")])).isEmpty()


def test_query_matches_reference_tokenizer(spark, data_dir, library):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_column_by_key(data_dir, "documents", "doc_id", "text").items()
    ):
        ids = np.array([*library.encode(text).ids, 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        sorted(map(tuple, queries.stored_token_ids(spark, data_dir).collect()))
        == expected
    )
