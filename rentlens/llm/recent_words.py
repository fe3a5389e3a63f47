"""An LRU cache of token ids by word, so that a worker encodes a frequent word only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentlens.llm.ragged import Ragged
from rentlens.llm.vocabulary import MAX_CACHED_WORD_LENGTH


class WordLRUCache:
    """Caches up to ``capacity`` short words in flat arrays, evicting the least recently used."""

    def __init__(self, capacity: int = 1 << 19):
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = Ragged.of_sequences([], np.int32)

    def encode(
        self, words: pa.Array, encode_new: Callable[[pa.Array], Ragged]
    ) -> Ragged:
        """Return token ids for ``words``, which must be distinct. Only cache misses are encoded."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        is_hit = input_indices >= 0
        slots = np.full(len(words), -1)
        slots[input_indices[is_hit]] = np.flatnonzero(is_hit)

        misses = words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(misses))
        all_words = pa.concat_arrays([self._words, misses])
        all_ids = self._ids.followed_by(encode_new(misses))

        is_cacheable = pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_LENGTH
        retained = np.concatenate([slots[is_cacheable], np.flatnonzero(~is_hit)])[
            : self._capacity
        ]
        self._words, self._ids = all_words.take(retained), all_ids.take(retained)
        return all_ids.take(slots)
