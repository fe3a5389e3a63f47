"""64-bit hashing of words and word n-grams."""

import re

import numpy as np
import pyarrow as pa
import xxhash

from rentlens.llm.ragged import Ragged

# The odd 64-bit number nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_byte_mask(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables of the bytes that count as part of a word. Both include all non-ASCII bytes.
NON_WHITESPACE = _build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_mask(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def hash_words(strings: pa.Array, word_byte_mask: bytes) -> Ragged:
    """Tokenize each text and hash its words after ASCII lowercasing. Nulls produce no words."""
    texts = Ragged.of_bytes(strings)
    lowercased = texts.values.tobytes().lower()
    is_word_byte = np.frombuffer(lowercased.translate(word_byte_mask), bool)
    follows_word_byte = np.concatenate([[False], is_word_byte])
    follows_word_byte[texts.offsets] = False
    is_start = is_word_byte & ~follows_word_byte[:-1]

    word_bytes = np.frombuffer(lowercased, np.uint8)[is_word_byte]
    words = Ragged(
        word_bytes, np.append(np.flatnonzero(is_start[is_word_byte]), len(word_bytes))
    )
    encoded = words.to_binaries().dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    offsets = np.searchsorted(np.flatnonzero(is_start), texts.offsets)
    return Ragged(hashes[encoded.indices.to_numpy()], offsets)


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` consecutive words."""
    count = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:count]
    for offset in range(1, ngram_size):
        hashes = mix64(hashes)
        hashes += word_hashes[offset : offset + count]
    return hashes
