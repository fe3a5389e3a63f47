r"""Pre-tokenize texts into the words within which a byte-level BPE tokenizer applies merges.

The output matches the standard split pattern,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but is computed with vectorised operations over a whole batch, many times faster than a regex.
"""

import re
from collections.abc import Callable, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from rentlens.llm.ragged import Ragged

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# One example per class: letter, number and symbol. A character in none of these is whitespace.
_CHAR_CLASS_EXAMPLES = "a1!"
_SPACE_CLASS = len(_CHAR_CLASS_EXAMPLES)


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point with ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    class_matches = [
        len(pre_tokenize(example + chr(code_point))) == 1
        for example in _CHAR_CLASS_EXAMPLES
    ]
    return [*class_matches, True].index(True)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    ascii_table = bytes(map(_classify_code_point, range(128))).ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    utf8_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    classes[non_ascii] = np.fromiter(
        map(_classify_code_point, distinct.tolist()), np.uint8
    )[inverse].repeat(utf8_lengths)
    return classes


def _find_special_token_spans(
    texts: Ragged, special_tokens: Sequence[bytes]
) -> list[tuple[int, int]]:
    data = texts.values.tobytes()
    if not any(token in data for token in special_tokens):
        return []
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    text_spans = pairwise(texts.offsets.tolist())
    return [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(data, start, end)
    ]


def split_words(
    strings: pa.Array, special_tokens: Sequence[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat word array and each text's offset into it. Special tokens are never split."""
    texts = Ragged.of_bytes(strings)
    data = texts.values
    classes = _classify_bytes(texts.values)
    special_spans = _find_special_token_spans(texts, special_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.offsets] = True
    is_boundary[np.array(special_spans, np.int64)] = True
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    last_space = np.flatnonzero(
        (classes[:-1] == _SPACE_CLASS)
        & (classes[1:] != _SPACE_CLASS)
        & ~is_boundary[1:-1]
    )
    is_word_start[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation_byte := data[last_space] >> 6 == 0b10).any():
        last_space -= is_continuation_byte
    is_word_start[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    for start, end in special_spans:
        is_word_start[start + 1 : end] = False
    word_starts = np.flatnonzero(is_word_start)
    return Ragged(data, word_starts).to_binaries(), np.searchsorted(
        word_starts, texts.offsets
    )


def encode_by_word(
    strings: pa.Array,
    special_tokens: Sequence[bytes],
    encode_words: Callable[[pa.Array], Ragged],
) -> Ragged:
    """Encode each text as token ids, passing each distinct word to ``encode_words`` only once."""
    words, text_offsets = split_words(strings, special_tokens)
    dict_encoded = words.dictionary_encode()
    return (
        encode_words(dict_encoded.dictionary)
        .take(dict_encoded.indices.to_numpy())
        .joined(text_offsets)
    )
