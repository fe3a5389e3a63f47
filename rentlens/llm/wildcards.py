"""Multi-pattern glob matching with a bit-parallel Shift-And automaton.

Each position of each pattern is one bit in a state vector of as many 64-bit words as needed.
Each input byte shifts the state by one and masks it with the positions that accept the byte.
Positions followed by a wildcard also have a self-loop. Each text is therefore scanned once, without
backtracking, at a cost of one word per 64 pattern positions for each byte.

``*`` matches any sequence without a slash, ``**`` any sequence, ``?`` one non-slash character, and
``[a-z0-9]`` one character from an ASCII character class. A backslash escapes the next character.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from rentlens.errors import InvalidInput
from rentlens.llm.ragged import Ragged, lengths_to_offsets

NO_MATCH = -1

_STATE_WORDS_PER_BATCH = 1 << 17
_GLOB_TOKEN_RE = re.compile(r"\*\*|\\.|\[[^\]]+\]|.", re.DOTALL)
_BYTES = np.arange(256)
_NOT_SLASH = _BYTES != ord("/")
_IS_UTF8_CONTINUATION = _BYTES >> 6 == 0b10


def escape(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", text)


def _members(char_class: str) -> np.ndarray:
    if not char_class.isascii():
        raise InvalidInput(f"The class {char_class} may hold only ASCII characters.")
    byte_mask = np.zeros(256, bool)
    for first, last in re.findall(r"(.)(?:-(.))?", char_class[1:-1], re.DOTALL):
        byte_mask[ord(first) : ord(last or first) + 1] = True
    return byte_mask


def _positions(pattern: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Build the incoming-transition and self-loop byte masks for each pattern position.

    The first position has no incoming transition, which also blocks the carry from the previous
    pattern's last bit.
    """
    empty_mask = np.zeros(256, bool)
    transitions = [empty_mask]
    self_loops = [empty_mask]
    for token in _GLOB_TOKEN_RE.findall(pattern):
        if token in ("*", "**"):
            self_loops[-1] = self_loops[-1] | (
                _NOT_SLASH if token == "*" else ~empty_mask
            )
        elif token == "?":
            transitions.append(_NOT_SLASH & ~_IS_UTF8_CONTINUATION)
            self_loops.append(_IS_UTF8_CONTINUATION)
        elif len(token) > 2:
            transitions.append(_members(token))
            self_loops.append(empty_mask)
        else:
            transitions += [_BYTES == byte for byte in token[-1].encode()]
            self_loops += [empty_mask] * len(token[-1].encode())
    return transitions, self_loops


def _set_bits(masks: np.ndarray, position: int, flags: np.ndarray | np.bool_) -> None:
    masks[..., position // 64] |= flags.astype(np.uint64) << np.uint64(position % 64)


@dataclass(frozen=True)
class WildcardAutomaton:
    """Glob patterns compiled to packed bitmasks, using 64 bytes per pattern position."""

    enter: np.ndarray
    stay: np.ndarray
    initial: np.ndarray
    accepting: np.ndarray
    last_positions: np.ndarray

    @classmethod
    def compile(cls, patterns: Sequence[str]) -> "WildcardAutomaton":
        offsets = lengths_to_offsets(
            [len(_positions(pattern)[0]) for pattern in patterns]
        )
        n_words = offsets[-1] // 64 + 1
        transitions, self_loops = np.zeros((2, 256, n_words), np.uint64)
        initial, accepting = np.zeros((2, n_words), np.uint64)
        for pattern, start, end in zip(patterns, offsets, offsets[1:]):
            for position, (transition, self_loop) in enumerate(
                zip(*_positions(pattern)), start
            ):
                _set_bits(transitions, position, transition)
                _set_bits(self_loops, position, self_loop)
            _set_bits(initial, start, np.True_)
            _set_bits(accepting, end - 1, np.True_)
        return cls(transitions, self_loops, initial, accepting, offsets[1:] - 1)

    def first_match(self, texts: Ragged) -> np.ndarray:
        """Return the index of the first pattern that fully matches each text, or ``NO_MATCH``."""
        longest_first = np.argsort(-texts.lengths)
        batch_size = max(_STATE_WORDS_PER_BATCH // len(self.initial), 1)
        matches = np.empty(len(texts), np.int64)
        for start in range(0, len(texts), batch_size):
            batch_indices = longest_first[start : start + batch_size]
            matches[batch_indices] = self._first_accepted(
                self._run(texts.take(batch_indices))
            )
        return matches

    def _run(self, texts: Ragged) -> np.ndarray:
        """Return the final automaton state for each text.

        ``texts`` must be sorted by descending length so that the active texts form a prefix.
        """
        states = np.tile(self.initial, (len(texts), 1))
        lengths = texts.lengths
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for step, count in enumerate(active_counts.tolist()):
            active_states = states[:count]
            input_bytes = texts.values[texts.offsets[:count] + step]
            shifted = active_states << np.uint64(1)
            shifted[:, 1:] |= active_states[:, :-1] >> np.uint64(63)
            active_states &= self.stay[input_bytes]
            active_states |= shifted & self.enter[input_bytes]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self.accepting
        word_index = (accepted != 0).argmax(axis=1)
        word = accepted[np.arange(len(states)), word_index]
        position = word_index * 64 + np.bitwise_count(~word & (word - np.uint64(1)))
        return np.where(
            word != 0, np.searchsorted(self.last_positions, position), NO_MATCH
        )
