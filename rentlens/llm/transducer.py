"""A lexicon mapping words to token ids, stored as a minimal acyclic finite-state transducer.

Each arc consumes a byte and emits zero or more ids, and a final state emits the remainder. Common
output prefixes are emitted as early as possible, and equivalent states are deduplicated. Words
therefore share both prefixes and suffixes, and the transducer is minimal (Mihov and Maurel, 2001).
It is stored as a few flat arrays that are read directly from a memory-mapped file.
"""

from collections.abc import Mapping
from dataclasses import astuple, dataclass, fields
from itertools import groupby
from os.path import commonprefix

import numpy as np

from rentlens.llm.ragged import Ragged, lengths_to_offsets

_NOT_FINAL = -1
_INT64_DTYPE = np.dtype("<i8")


@dataclass(frozen=True)
class Transducer:
    """An array-backed transducer with arcs sorted by the key ``state * 256 + byte``.

    The start state is last. Outputs are deduplicated and referenced by index; output 0 is empty.
    """

    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_outputs: np.ndarray
    final_outputs: np.ndarray
    output_offsets: np.ndarray
    output_ids: np.ndarray

    @classmethod
    def compile(cls, entries: Mapping[bytes, tuple[int, ...]]) -> "Transducer":
        states: dict[tuple, int] = {}
        outputs: dict[tuple[int, ...], int] = {(): 0}

        def intern_output(ids: tuple[int, ...]) -> int:
            return outputs.setdefault(ids, len(outputs))

        def build_state(words: list[bytes], depth: int, n_emitted: int) -> int:
            """Return the state id for sorted words sharing ``depth`` bytes and ``n_emitted`` ids."""
            is_final = bool(words) and len(words[0]) == depth
            signature = [
                intern_output(entries[words[0]][n_emitted:]) if is_final else _NOT_FINAL
            ]
            for byte, group in groupby(words[is_final:], lambda word: word[depth]):
                branch = list(group)
                prefix = commonprefix([entries[word] for word in branch])
                signature += (
                    byte,
                    build_state(branch, depth + 1, len(prefix)),
                    intern_output(prefix[n_emitted:]),
                )
            return states.setdefault(tuple(signature), len(states))

        build_state(sorted(entries), 0, 0)
        arcs = Ragged.of_sequences([signature[1:] for signature in states], np.int64)
        input_bytes, targets, arc_outputs = arcs.values.reshape(-1, 3).T
        final_outputs = np.array([signature[0] for signature in states])
        pool = Ragged.of_sequences(list(outputs), np.int64)
        keys = arcs.owners()[::3] * 256 + input_bytes
        return cls(keys, targets, arc_outputs, final_outputs, pool.offsets, pool.values)

    def to_bytes(self) -> bytes:
        """Serialize the array lengths followed by the arrays, as little-endian 64-bit integers."""
        arrays = astuple(self)
        return (
            np.concatenate([list(map(len, arrays)), *arrays])
            .astype(_INT64_DTYPE)
            .tobytes()
        )

    @classmethod
    def map_file(cls, path: str) -> "Transducer":
        """Memory-map a file in ``to_bytes`` format. All processes on a host share its pages."""
        data = np.asarray(np.memmap(path, _INT64_DTYPE, "r"))
        lengths, arrays = np.split(data, [len(fields(cls))])
        return cls(*np.split(arrays, lengths_to_offsets(lengths)[1:-1]))

    def look_up(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return a mask of known words and their token ids, using a vectorized traversal."""
        lengths = words.lengths
        offsets = lengths_to_offsets(lengths + 1)
        outputs = np.zeros(offsets[-1], np.int64)
        states = np.full(len(words), len(self.final_outputs) - 1)
        is_known = np.full(len(words), len(self.arc_keys) > 0)

        active, depth = np.flatnonzero(is_known), 0
        while len(active := active[lengths[active] > depth]):
            keys = states[active] * 256 + words.values[words.offsets[active] + depth]
            arcs = np.searchsorted(self.arc_keys, keys).clip(max=len(self.arc_keys) - 1)
            is_known[active] = has_arc = self.arc_keys[arcs] == keys
            active, arcs = active[has_arc], arcs[has_arc]
            states[active] = self.arc_targets[arcs]
            outputs[offsets[active] + depth] = self.arc_outputs[arcs]
            depth += 1

        outputs[offsets[1:] - 1] = final_outputs = self.final_outputs[states]
        is_known &= final_outputs != _NOT_FINAL
        paths = (
            Ragged(outputs, offsets).where(outputs > 0).take(np.flatnonzero(is_known))
        )
        ids = (
            Ragged(self.output_ids, self.output_offsets)
            .take(paths.values)
            .joined(paths.offsets)
        )
        return is_known, ids.with_values(ids.values.astype(np.int32))
