"""Binary vector codes from iterative quantisation (ITQ), indexed with multi-index hashing.

Iterative quantisation (Gong and Lazebnik, 2011) rotates the principal components to minimise the
binary quantisation error, which spreads the variance evenly over balanced bits. Multi-index
hashing (Norouzi, Punjani and Fleet, 2012) splits a code into disjoint substrings and keeps one hash
table for each, since similar codes match on some substring. Here the code is split in as many ways
as needed to reach the target recall on synthetic pairs exactly at the similarity threshold.
"""

import math
from dataclasses import dataclass

import numpy as np

CODE_BITS = 256

_ROTATION_ITERATIONS = 30
_NUM_PROBES = 8192
_MAX_TABLES = 1024
_LEAST_KEY_BITS, _MOST_KEY_BITS = 8, 32
# Centring on a mean with a larger norm would turn small angles around that mean into large ones.
_MAX_CENTRE_NORM = 0.5


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero vectors in double precision, scaling first to avoid overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_rotation(components: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation by alternating binarisation and orthogonal Procrustes updates."""
    n_components = components.shape[1]
    rotation, _ = np.linalg.qr(rng.normal(size=(n_components, n_components)))
    for _ in range(_ROTATION_ITERATIONS):
        signs = np.copysign(1, components @ rotation)
        u, _, vt = np.linalg.svd(components.T @ signs)
        rotation = u @ vt
    return rotation


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


@dataclass(frozen=True)
class Quantiser:
    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> "Quantiser":
        """Fit PCA and ITQ, using several rotations if there are fewer dimensions than code bits."""
        mean = sample.mean(axis=0)
        centre = mean * _MAX_CENTRE_NORM / max(np.linalg.norm(mean), _MAX_CENTRE_NORM)
        centred = sample - centre
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
        components = centred @ axes
        n_rotations = math.ceil(CODE_BITS / axes.shape[1])
        rotated = [axes @ learn_rotation(components, rng) for _ in range(n_rotations)]
        return cls(centre, np.hstack(rotated)[:, :CODE_BITS])

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 64-bit words. The model is truncated or repeated if the
        vectors' dimension differs from the training sample's."""
        dim = unit_vectors.shape[1]
        centred = unit_vectors - np.resize(self.centre, dim)
        return _pack_bits(centred @ np.resize(self.projection, (dim, CODE_BITS)) >= 0)


def _sample_probe_pairs(
    sample: np.ndarray, threshold: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated to a cosine similarity of ``threshold``. Even rows
    rotate towards another sample vector, and odd rows in a random direction."""
    anchors, targets = sample[rng.integers(len(sample), size=(2, _NUM_PROBES))]
    if sample.shape[1] == 1:
        return anchors, anchors
    tangents = normalise_rows(rng.normal(size=anchors.shape))
    tangents[::2] = targets[::2] + 0.01 * tangents[::2]
    tangents = normalise_rows(
        tangents - anchors * (tangents * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, threshold * anchors + math.sqrt(1 - threshold**2) * tangents


def _build_masks(substrings: np.ndarray) -> np.ndarray:
    mask_bits = np.zeros((len(substrings), CODE_BITS), bool)
    np.put_along_axis(mask_bits, substrings, True, axis=1)
    return _pack_bits(mask_bits)


def _sample_substrings(key_bits: int, rng: np.random.Generator) -> np.ndarray:
    """Sample bit positions for ``_MAX_TABLES`` substrings, disjoint within each permutation."""
    tables_per_split = CODE_BITS // key_bits
    splits = [
        rng.permutation(CODE_BITS)[: tables_per_split * key_bits].reshape(
            tables_per_split, key_bits
        )
        for _ in range(math.ceil(_MAX_TABLES / tables_per_split))
    ]
    return np.concatenate(splits)[:_MAX_TABLES]


@dataclass(frozen=True)
class HammingIndex:
    """Index that pairs vectors whose codes match on one of the ``substrings`` and are within
    Hamming distance ``radius``. ``recall`` is the lower recall of the two kinds of probe pairs.
    """

    quantiser: Quantiser
    substrings: np.ndarray
    radius: int
    recall: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, threshold: float, target_recall: float, buckets: float
    ) -> "HammingIndex":
        """Fit an index with about ``buckets`` buckets per table, or fewer if needed for recall."""
        rng = np.random.default_rng(0)
        # ITQ pushes training rows away from the hyperplanes, so measure recall on held-out rows.
        train, held_out = np.array_split(sample, 2)
        quantiser = Quantiser.fit(train, rng)
        anchors, rotated = _sample_probe_pairs(
            held_out if len(held_out) else train, threshold, rng
        )
        diff_bits = quantiser.codes(anchors) ^ quantiser.codes(rotated)
        distances = np.bitwise_count(diff_bits).sum(axis=1)
        radius = math.ceil(np.quantile(distances, 1 - (1 - target_recall) / 10))

        max_key_bits = int(
            np.clip(math.ceil(math.log2(buckets)), _LEAST_KEY_BITS, _MOST_KEY_BITS)
        )
        for key_bits in range(max_key_bits, 0, -1):
            substrings = _sample_substrings(key_bits, rng)
            is_found = np.zeros(len(diff_bits), bool)
            for n_tables, mask in enumerate(_build_masks(substrings), 1):
                is_found |= ~(diff_bits & mask).any(axis=1) & (distances <= radius)
                measured_recall = min(is_found[::2].mean(), is_found[1::2].mean())
                if measured_recall >= target_recall:
                    return cls(
                        quantiser, substrings[:n_tables], radius, measured_recall
                    )
        return cls(quantiser, np.zeros((1, 0), np.int64), CODE_BITS, 1.0)

    def keys(self, codes: np.ndarray, dim: int) -> np.ndarray:
        """Return each code's bucket key per table. Keys never collide across vector dimensions."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1)
        table_ids = dim * _MAX_TABLES + np.arange(len(self.substrings))
        keys = np.tile(table_ids << _MOST_KEY_BITS, (len(codes), 1))
        for shift, positions in enumerate(self.substrings.T):
            keys |= bits[:, positions].astype(np.int64) << shift
        return keys

    def candidates(
        self, key: int, codes: np.ndarray, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs in one bucket, restricted to the matrix ``pair_mask``.

        To avoid duplicates, a pair is emitted only for the first table in which it collides.
        """
        distances = np.zeros(pair_mask.shape, np.uint16)
        for word in np.ascontiguousarray(codes.T):
            distances += np.bitwise_count(word[:, None] ^ word)
        left, right = np.nonzero(pair_mask & (distances <= self.radius))
        table_index = (key >> _MOST_KEY_BITS) % _MAX_TABLES
        for mask in _build_masks(self.substrings[: table_index if len(left) else 0]):
            is_new = ((codes[left] ^ codes[right]) & mask).any(axis=1)
            left, right = left[is_new], right[is_new]
        return left, right
