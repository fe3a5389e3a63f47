import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from rentlens.errors import InvalidInput
from rentlens.llm import queries
from rentlens.llm.bpe import BpeCodec, encode_documents
from rentlens.llm.pretokens import encode_by_word
from rentlens.llm.ragged import Ragged
from rentlens.llm.transducer import Transducer
from rentlens.llm.vocabulary import Vocabulary, read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_column_by_key

PIECES = [*"  '\n\t\u00a0\u2003stdma1é東!<", "re", "ve", "ll", "<|endoftext|>"]
TEXTS = (
    strategies.lists(strategies.sampled_from(PIECES)).map("".join) | strategies.text()
)
WORDS = strategies.text("abc", min_size=1, max_size=5).map(str.encode)
IDS = strategies.lists(strategies.integers(0, 2), max_size=4).map(tuple)


@pytest.fixture(scope="module")
def vocabulary(definition) -> Vocabulary:
    return Vocabulary.parse(definition)


@settings(deadline=None, max_examples=400)
@given(texts=strategies.lists(TEXTS, max_size=5))
def test_encoding_matches_reference_tokenizer_and_round_trips(
    vocabulary, library, texts
):
    text_array = pa.array(texts, pa.string())
    ids = encode_by_word(
        text_array, list(vocabulary.specials), vocabulary.merge_all
    ).to_lists()
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]
    assert vocabulary.decode(ids).to_pylist() == texts


@settings(deadline=None)
@given(
    ids=strategies.lists(
        strategies.integers(0, 300) | strategies.integers(50_250, 50_260)
    )
)
def test_decoding_arbitrary_ids_matches_reference_tokenizer(vocabulary, library, ids):
    decoded = vocabulary.decode(pa.array([[*ids, None], None], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False), ""]


@given(strategies.dictionaries(WORDS, IDS), strategies.lists(WORDS))
def test_transducer_lookup_matches_compiled_entries(entries, extra_words):
    words = [*extra_words, *entries]
    lookup_keys = Ragged.of_bytes(pa.array(words, pa.binary()))
    is_known, ids = Transducer.compile(entries).look_up(lookup_keys)
    assert is_known.tolist() == [word in entries for word in words]
    assert list(map(tuple, ids)) == [entries[word] for word in words if word in entries]


def test_memory_mapped_transducer_shares_suffix_states(tmp_path):
    prefixes = {b"w": 1, b"t": 2, b"b": 3}
    suffixes = {b"": (), b"ed": (8,), b"ing": (9,)}
    entries = {
        prefix + b"alk" + suffix: (prefix_id, *suffix_ids)
        for prefix, prefix_id in prefixes.items()
        for suffix, suffix_ids in suffixes.items()
    }
    (tmp_path / "lexicon").write_bytes(Transducer.compile(entries).to_bytes())
    transducer = Transducer.map_file(tmp_path / "lexicon")
    assert len(transducer.final_outputs) == len(
        ["start", "stem", *"alk", "e", *"in", "end"]
    )
    assert not transducer.arc_keys.flags.owndata
    assert transducer.look_up(Ragged.of_bytes(pa.array([b"talking"])))[1][
        0
    ].tolist() == [2, 9]


@pytest.mark.parametrize("lexicon_words", [0, 500])
def test_token_ids_are_independent_of_lexicon_size(
    spark, definition, library, lexicon_words
):
    texts = [*EDGE_CASE_TEXTS, " ".join(prose(random.Random(7), 60_000)), "a" * 100_000]
    rows = [*enumerate(texts), (None, "no id"), *[(1, "twice")] * 2]
    input_df = documents(spark, rows)
    codec = BpeCodec.for_corpus(input_df, definition, lexicon_words)
    result_df = encode_documents(input_df, codec).withColumn(
        "text", codec.decode("ids")
    )
    expected = [
        (n, tuple(library.encode(text or "").ids), text or "") for n, text in rows
    ]
    assert Counter(
        (n, tuple(ids), text) for n, ids, text in result_df.collect()
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark, definition):
    empty_df = documents(spark, [])
    assert encode_documents(
        empty_df, BpeCodec.for_corpus(empty_df, definition)
    ).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(InvalidInput, match="byte-level"):
        Vocabulary.parse(read_tokenizer("word_bpe_49k.json"))


def test_query_matches_reference_tokenizer_and_encodes_once(spark, data_dir, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = np.array(library.encode(text).ids, "<u4")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(raw).hexdigest() for raw in (ids, text.encode())),
        )

    result_df = queries.encoded_documents(spark, data_dir)
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("bpe_encode(")
        == 1
    )
    texts = read_column_by_key(data_dir, "documents", "doc_id", "text")
    assert sorted(map(tuple, result_df.collect())) == sorted(
        build_expected_row(*row) for row in texts.items()
    )
