"""Language-independent features for distinguishing prose from low-quality text."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from rentlens.llm.ragged import Ragged, sorted_distinct
from rentlens.llm.words import NON_WHITESPACE, hash_ngrams, hash_words

_LETTER, _CAPITAL, _DIGIT, _STOP, _SYMBOL, _SPACE, _LINE_END = _KINDS = range(7)
_WORD_LENGTH_CAP = 32
_REPEATED_NGRAM_SIZES = (2, 5)

# Knots for the piecewise linear encoding of each metric, so a linear model can fit nonlinearities.
_KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5, 0.7, 1])

NUM_METRICS = len(_KINDS) + 3 + len(_REPEATED_NGRAM_SIZES)
NUM_FEATURES = NUM_METRICS * (len(_KNOTS) - 1)


def _classify_char(character: str) -> int:
    if character.isspace():
        return _LINE_END if character == "\n" else _SPACE
    if character in ".,。、":
        return _STOP
    if character.isupper():
        return _CAPITAL
    category = unicodedata.category(character)[0]
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category, _SYMBOL)


@cache
def _char_class_table() -> np.ndarray:
    """Build the character class lookup table for the Basic Multilingual Plane.

    The last entry is classed as a symbol and also serves all higher code points.
    """
    return np.array(
        [_classify_char(chr(code_point)) for code_point in range(1 << 16)], np.uint8
    )


def _compute_text_metrics(kinds: np.ndarray, words: np.ndarray) -> list[float]:
    class_counts = np.bincount(kinds, minlength=len(_KINDS))
    n_words = max(len(words), 1)
    mean_word_length = (
        len(kinds) - class_counts[_SPACE] - class_counts[_LINE_END]
    ) / n_words
    ngram_hashes = [hash_ngrams(words, size) for size in _REPEATED_NGRAM_SIZES]
    return [
        *(class_counts / max(len(kinds), 1)),
        n_words**-0.5,
        min(mean_word_length / _WORD_LENGTH_CAP, 1),
        np.count_nonzero(words[1:] == words[:-1]) / n_words,
        *(
            (len(hashes) - len(sorted_distinct(hashes))) / n_words
            for hashes in ngram_hashes
        ),
    ]


def compute_metrics(texts: pa.Array) -> np.ndarray:
    """Compute ``NUM_METRICS`` values in [0, 1] for each text, without truncating it.

    The metrics are the fraction of characters in each class, the inverse square root of the word
    count, the scaled mean word length, and the rates of consecutive duplicate words, duplicate
    bigrams and duplicate 5-grams.
    """
    code_points = Ragged.of_code_points(texts)
    classes = code_points.with_values(
        _char_class_table().take(code_points.values, mode="clip")
    )
    return np.array(
        list(map(_compute_text_metrics, classes, hash_words(texts, NON_WHITESPACE))),
        np.float32,
    )


def encode_piecewise_linear(metrics: np.ndarray) -> np.ndarray:
    """Encode each row of metrics as ``NUM_FEATURES`` piecewise linear features.

    Each feature is a metric's relative position between two adjacent knots, clipped to [0, 1].
    """
    relative_positions = (metrics[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS)
    return relative_positions.clip(0, 1).reshape(len(metrics), NUM_FEATURES)
