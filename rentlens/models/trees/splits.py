"""Tree hyperparameters, row and feature sampling, and vectorised split finding."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rentlens.functions.targets import LOG_RENT, TargetTransform
from rentlens.operators.bins import Bins

# A split's reduction in squared error must exceed floating-point rounding error.
_MIN_GAIN = 1e-9


@dataclass(frozen=True, kw_only=True)
class TreeSettings:
    """Hyperparameters of a tree model.

    ``l1`` and ``l2`` regularise the leaf values, and ``cuts`` is the maximum number of split
    thresholds per feature.
    """

    trees: int
    max_depth: int
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    min_split_rows: int = 2
    row_share: float = 1.0
    tree_feature_share: float = 1.0
    split_feature_share: float = 1.0
    l1: float = 0.0
    l2: float = 0.0
    cuts: int = 256
    target_transform: TargetTransform = LOG_RENT

    @property
    def least_to_split(self) -> int:
        return max(self.min_split_rows, 2 * self.min_leaf_rows)

    def copies(self, row_keys: np.ndarray, tree_key: int) -> np.ndarray:
        """Return each row's count in a tree's sample, deterministic across passes and blocks."""
        return hash_rows(row_keys, tree_key) <= min(
            int(self.row_share * 2**32), 2**32 - 1
        )

    def shrunk(self, sums: np.ndarray) -> np.ndarray:
        """Apply L1 soft thresholding to residual sums."""
        return sums - sums.clip(-self.l1, self.l1) if self.l1 else sums


class Tallies(NamedTuple):
    """Sparse histograms: row counts and residual sums of non-empty bins, sorted by (node, bin)."""

    nodes: np.ndarray
    cells: np.ndarray
    counts: np.ndarray
    sums: np.ndarray


class Nodes(NamedTuple):
    """Nodes to evaluate for splitting. The root has path 1; path p has children 2p and 2p + 1."""

    tree_keys: np.ndarray
    paths: np.ndarray
    counts: np.ndarray
    sums: np.ndarray


class Splits(NamedTuple):
    """Node splits. A row goes right if its bin for the split feature is at least ``cells``."""

    nodes: np.ndarray
    gains: np.ndarray
    cells: np.ndarray
    right_counts: np.ndarray
    right_sums: np.ndarray


def tree_keys(seed: int, n_trees: int) -> list[int]:
    """Generate one random odd key per tree, which seeds all of that tree's sampling."""
    return (np.random.default_rng(seed).integers(1 << 63, size=n_trees) | 1).tolist()


def hash_rows(row_keys: np.ndarray, tree_key: int) -> np.ndarray:
    """Return a uniform 32-bit value per row, using multiplicative hashing."""
    return row_keys * np.uint32(tree_key & 0xFFFFFFFF)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.concatenate([starts[1:], [total]]) - starts


def _splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return keys ^ (keys >> 31)


def _sample_features(keys: np.ndarray, n_features: int, fraction: float) -> np.ndarray:
    """Return one mask per key that selects a random ``fraction`` of the features."""
    hashes = _splitmix64(
        _splitmix64(keys)[:, None] + np.arange(n_features, dtype=np.uint64)
    )
    kth = max(int(fraction * n_features), 1) - 1
    return hashes <= np.partition(hashes, kth)[:, kth, None]


def find_best_splits(
    histograms: Tallies, nodes: Nodes, bins: Bins, settings: TreeSettings
) -> Splits:
    """Find the split that most reduces the regularised squared error of each splittable node.

    Ties go to the first feature. The threshold is the midpoint of any gap between non-empty bins.
    """
    features = bins.features[histograms.cells]
    for keys, fraction in (
        (nodes.tree_keys, settings.tree_feature_share),
        (nodes.tree_keys + nodes.paths, settings.split_feature_share),
    ):
        if fraction < 1:
            feature_mask = _sample_features(keys, bins.width, fraction)
            sampled_idx = np.flatnonzero(feature_mask[histograms.nodes, features])
            histograms, features = (
                Tallies(*(column[sampled_idx] for column in histograms)),
                features[sampled_idx],
            )
    if not len(features):
        return Splits(*[np.empty(0, int)] * len(Splits._fields))

    starts = find_run_starts(histograms.nodes, features)
    lengths = run_lengths(starts, len(features))

    def reverse_cumsum(values: np.ndarray) -> np.ndarray:
        cumulative = values.cumsum()
        return cumulative[starts + lengths - 1].repeat(lengths) - cumulative + values

    def score_leaves(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.square(settings.shrunk(sums)) / (counts + settings.l2)

    right_counts = reverse_cumsum(histograms.counts)
    right_sums = reverse_cumsum(histograms.sums)
    left_counts = nodes.counts[histograms.nodes] - right_counts
    left_sums = nodes.sums[histograms.nodes] - right_sums
    with np.errstate(divide="ignore", invalid="ignore"):
        scores = score_leaves(left_sums, left_counts) + score_leaves(
            right_sums, right_counts
        )
    scores[np.minimum(left_counts, right_counts) < settings.min_leaf_rows] = -1

    node_starts = find_run_starts(histograms.nodes)
    max_scores = np.maximum.reduceat(scores, node_starts)
    max_score_idx = np.flatnonzero(
        scores == max_scores.repeat(run_lengths(node_starts, len(scores)))
    )
    best_idx = max_score_idx[max_score_idx.searchsorted(node_starts)]
    node_ids = histograms.nodes[best_idx]
    gains = max_scores - score_leaves(nodes.sums[node_ids], nodes.counts[node_ids])

    upper_bins = histograms.cells[best_idx].astype(int)
    has_previous_bin = (best_idx > node_starts) & (
        features[best_idx - 1] == features[best_idx]
    )
    first_bins = bins.features.searchsorted(features[best_idx])
    lower_bins = np.where(
        has_previous_bin, histograms.cells[best_idx - 1] + 1, first_bins
    )
    splits = Splits(
        node_ids,
        gains,
        (lower_bins + upper_bins) // 2,
        right_counts[best_idx],
        right_sums[best_idx],
    )
    is_valid = (gains > _MIN_GAIN) & (nodes.counts[node_ids] >= settings.least_to_split)
    return Splits(*(column[is_valid] for column in splits))
