"""A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file."""

import heapq
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from rentlens.errors import InvalidInput, MissingInputError
from rentlens.llm.ragged import Ragged

_WORD_CACHE_SIZE = 1 << 16
MAX_CACHED_WORD_LENGTH = 48


def read_tokenizer(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), name)
    if not path.is_file():
        raise MissingInputError(
            f"Cannot find the tokenizer at {path}. Is TOKENIZER_DIR set?"
        )
    return path.read_text(encoding="utf-8")


def uses_standard_pretokenizer(config: dict) -> bool:
    """Return whether the tokenizer's preprocessing is equivalent to ``pretokens.split_words``."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and not any(
            token[option] for token in config["added_tokens"] for option in options
        )
    )


def _byte_alphabet() -> list[str]:
    """Map bytes to characters: printable bytes to themselves, the rest to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    is_printable = [byte != 0x20 and chr(byte).isprintable() for byte in range(256)]
    return [
        chr(byte) if is_printable[byte] else next(substitutes) for byte in range(256)
    ]


def to_byte_level_strings(words: pa.Array) -> Iterator[str]:
    """Convert each word's bytes to a string in the byte-level BPE alphabet."""
    data = Ragged.of_bytes(words)
    chars = np.array(_byte_alphabet(), "<U1")[data.values].tobytes().decode("utf-32-le")
    return (chars[start:end] for start, end in pairwise(data.offsets.tolist()))


@dataclass(frozen=True)
class Vocabulary:
    """BPE tables: ``merges`` maps id pairs to (rank, merged id); ``pieces`` maps ids to bytes."""

    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    specials: dict[bytes, int]
    pieces: pa.Array

    @classmethod
    def parse(cls, definition: str) -> "Vocabulary":
        config = json.loads(definition)
        model = config["model"]
        alphabet = _byte_alphabet()
        unsupported_options = (
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        is_plain = model["type"] == "BPE" and not any(
            map(model.get, unsupported_options)
        )
        vocab = model["vocab"]
        if not (
            is_plain
            and uses_standard_pretokenizer(config)
            and vocab.keys() >= set(alphabet)
        ):
            raise InvalidInput(
                "The tokenizer must be plain byte-level BPE without a normalizer."
            )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        pieces = {token_id: piece for piece, token_id in special_ids.items()}
        for token, token_id in vocab.items():
            if token_id not in pieces:
                pieces[token_id] = bytes(char_to_byte[char] for char in token)
        pieces_by_id = pa.array(
            [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)]
        )
        return cls(
            [vocab[char] for char in alphabet], merges, special_ids, pieces_by_id
        )

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Encode one word by repeatedly merging the lowest-rank pair, leftmost first, until no
        merge applies. A heap over a linked list keeps this efficient for long words."""
        if word in self.specials:
            return (self.specials[word],)
        merges = self.merges
        ids = [*(self.byte_ids[byte] for byte in word), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap = [
            (merges[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            merge, left = heapq.heappop(heap)
            right = next_pos[left]
            if merges.get((ids[left], ids[right])) != merge:
                continue
            ids[left], ids[right] = merge[1], None
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for start in (prev_pos[left], left):
                if start >= 0 and (
                    merge := merges.get((ids[start], ids[next_pos[start]]))
                ):
                    heapq.heappush(heap, (merge, start))
        return tuple(token_id for token_id in ids if token_id is not None)

    @cached_property
    def _merge_remembered(self) -> Callable[[bytes], tuple[int, ...]]:
        return lru_cache(_WORD_CACHE_SIZE)(self.merge)

    def merge_all(self, words: pa.Array) -> Ragged:
        merged = [
            (
                self._merge_remembered
                if len(word) <= MAX_CACHED_WORD_LENGTH
                else self.merge
            )(word)
            for word in words.to_numpy(zero_copy_only=False)
        ]
        return Ragged.of_sequences(merged, np.int32)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Null and unknown ids are skipped, and invalid
        UTF-8 is replaced with U+FFFD."""
        ids = Ragged.of_lists(id_lists)
        if not (is_known := (ids.values >= 0) & (ids.values < len(self.pieces))).all():
            ids = ids.where(is_known)
        pieces = Ragged.of_bytes(
            self.pieces.take(ids.values.astype(np.int32, copy=False))
        )
        texts = pieces.joined(ids.offsets).to_binaries()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )
