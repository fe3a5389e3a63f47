"""MinHash signatures, and the LSH band keys and odd sketches derived from them.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per signature value. Values shared
by two signatures cancel in the XOR of their sketches, so every bit measures the difference, and
the estimate is most precise for very similar sets, where precision matters most.
"""

import math
from dataclasses import dataclass

import numpy as np

from rentlens.errors import InvalidInput
from rentlens.llm.words import mix64

NUM_PERMUTATIONS = 512
SKETCH_BITS = 1024

# Error bounds for a pair exactly at the threshold: the probability of sharing no band, and the
# tolerated underestimate in standard deviations. More similar pairs are missed far less often.
_FALSE_NEGATIVE_RATE = 1e-6
_MARGIN_DEVIATIONS = 5
_MAX_BANDS = 48
_SHINGLES_PER_STEP = 256

_SEEDS = mix64(mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)))
_PERMUTATIONS = _SEEDS.astype(np.uint32) | np.uint32(1)


def compute_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under each of the ``NUM_PERMUTATIONS`` permutations."""
    odd_hashes = (mix64(shingles) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    signature = np.full(NUM_PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(odd_hashes), _SHINGLES_PER_STEP):
        permuted = odd_hashes[start : start + _SHINGLES_PER_STEP, None] * _PERMUTATIONS
        np.minimum(signature, permuted.min(axis=0), out=signature)
    return signature


def _hash_with_position(signatures: np.ndarray) -> np.ndarray:
    """Hash each signature value together with its position."""
    return mix64(mix64(signatures + _SEEDS[: signatures.shape[1]]))


def build_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build one parity bitmap per signature, packed into 64-bit words."""
    bit_indices = (_hash_with_position(signatures) % np.uint64(SKETCH_BITS)).astype(
        np.int64
    )
    bit_indices += np.arange(len(signatures))[:, None] * SKETCH_BITS
    flip_counts = np.bincount(
        bit_indices.ravel(), minlength=len(signatures) * SKETCH_BITS
    ).astype(np.uint8)
    return np.packbits(flip_counts & 1).view(np.uint64).reshape(len(signatures), -1)


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between each pair of sketches."""
    hamming_distance = np.bitwise_count(left ^ right).sum(axis=-1)
    parity_bias = np.maximum(1 - 2 * hamming_distance / SKETCH_BITS, 1e-9)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias), 0)


def min_similarity_estimate(threshold: float) -> float:
    """Return the estimate below which a pair is assumed not to reach ``threshold``."""
    load = 8 * NUM_PERMUTATIONS * (1 - threshold) / SKETCH_BITS
    sampling_variance = threshold * (1 - threshold) / NUM_PERMUTATIONS
    sketch_variance = (
        SKETCH_BITS * (math.expm1(load) - load) / (4 * NUM_PERMUTATIONS) ** 2
    )
    return threshold - _MARGIN_DEVIATIONS * math.sqrt(
        sampling_variance + sketch_variance
    )


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme: two sets are candidates if all ``rows`` values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float) -> "Banding":
        """Return the most selective banding that meets the recall target at ``threshold``."""
        if not 0.3 <= threshold <= 1:
            raise InvalidInput("The similarity threshold must lie between 0.3 and 1.")

        def build_banding(rows_per_band: int) -> "Banding":
            band_miss_rate = max(1 - threshold**rows_per_band, _FALSE_NEGATIVE_RATE)
            return cls(
                math.ceil(math.log(_FALSE_NEGATIVE_RATE, band_miss_rate)), rows_per_band
            )

        bandings = map(build_banding, range(NUM_PERMUTATIONS // _MAX_BANDS, 0, -1))
        return next(banding for banding in bandings if banding.bands <= _MAX_BANDS)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one bucket key per band for each signature."""
        hashes = _hash_with_position(signatures[:, : self.bands * self.rows])
        return (
            hashes.reshape(len(signatures), self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )
