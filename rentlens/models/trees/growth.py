"""Histogram-based tree growth, one step per pass over the blocks.

Each task builds histograms for the open leaves of every tree from its own rows. Splits are chosen
from the aggregated histograms, so rows never leave the executors.
"""

from collections.abc import Sequence
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np

from rentlens.models.trees.blocks import Block
from rentlens.models.trees.splits import Nodes, Tallies, TreeSettings, find_best_splits
from rentlens.models.trees.tallies import BundledFeatureColumns, unpack_tallies
from rentlens.operators.bins import Bins, FeatureColumns

# A tree's shape is a list of (leaf, feature, split bin). The tree starts as leaf 0; split i moves
# the leaf's rows whose bin is at least the split bin into the new leaf i + 1.
Shape = Sequence[tuple[int, int, int]]

# The tree state sent to a task: its shape and the leaves that need histograms.
Outline = tuple[Shape, Sequence[int]]

_MAX_MASK_SPLITS = 127
_LOOKUP_SPLIT_RANGE = range(2, 64)


@dataclass
class GrowingTree:
    """A partially grown tree. ``offers`` holds the best candidate splits of unsplit leaves."""

    key: int
    shape: list[tuple[int, int, int]] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)
    paths: list[int] = field(default_factory=lambda: [1])
    counts: list[float] = field(default_factory=lambda: [0.0])
    sums: list[float] = field(default_factory=lambda: [0.0])
    open_leaves: list[int] = field(default_factory=lambda: [0])
    offers: list[tuple] = field(default_factory=list)

    def take_offers(self, settings: TreeSettings, min_rows: float) -> None:
        """Apply candidate splits by descending gain, opening new leaves with at least ``min_rows``.

        If ``max_leaves`` is set, the remaining splits are deferred until the new leaves have been
        evaluated.
        """
        self.offers.sort()
        self.open_leaves = []
        max_leaves = settings.max_leaves or np.inf
        while self.offers and len(self.paths) < max_leaves:
            self.open_leaves += [
                leaf
                for leaf in self._split(*self.offers.pop())
                if self.counts[leaf] >= min_rows
                and self.paths[leaf].bit_length() <= settings.max_depth
                and len(self.paths) < max_leaves
            ]
            if settings.max_leaves and self.open_leaves:
                return

    def with_splits(self, splits: Sequence[tuple]) -> "GrowingTree":
        """Return the tree with ``splits`` applied, without modifying the original."""
        tree = deepcopy(self) if splits else self
        for split in splits:
            tree._split(*split)
        return tree

    def _split(
        self,
        gain: float,
        leaf: int,
        feature: int,
        split_bin: int,
        right_count: float,
        right_sum: float,
    ) -> tuple[int, int]:
        self.shape.append((leaf, feature, split_bin))
        self.gains.append(gain)
        self.paths[leaf] *= 2
        self.counts[leaf] -= right_count
        self.sums[leaf] -= right_sum
        self.paths.append(self.paths[leaf] + 1)
        self.counts.append(right_count)
        self.sums.append(right_sum)
        return leaf, len(self.shape)


def partition_rows_by_leaf(
    columns: FeatureColumns, rows_by_leaf: Sequence[np.ndarray], shape: Shape
) -> list[np.ndarray]:
    """Partition row indices by leaf, applying the splits not yet reflected in ``rows_by_leaf``."""
    rows_by_leaf = list(rows_by_leaf)
    for leaf, feature, split_bin in shape[len(rows_by_leaf) - 1 :]:
        goes_right = columns[feature].take(rows_by_leaf[leaf]) >= split_bin
        rows_by_leaf.append(rows_by_leaf[leaf].compress(goes_right))
        rows_by_leaf[leaf] = rows_by_leaf[leaf].compress(~goes_right)
    return rows_by_leaf


def leaf_numbers(columns: FeatureColumns, shape: Shape) -> np.ndarray:
    """Return the leaf index of each row.

    For small trees, masking whole columns is faster than partitioning the rows.
    """
    if isinstance(columns, BundledFeatureColumns) and len(shape) in _LOOKUP_SPLIT_RANGE:
        return columns.leaf_numbers(shape)
    n_rows = len(columns.cells)
    if len(shape) > _MAX_MASK_SPLITS:
        leaves = np.empty(n_rows, np.intp)
        for leaf, rows in enumerate(
            partition_rows_by_leaf(columns, [np.arange(n_rows)], shape)
        ):
            leaves[rows] = leaf
        return leaves
    leaves = np.zeros(n_rows, np.uint8)
    for new_leaf, (leaf, feature, split_bin) in enumerate(shape, 1):
        goes_right = (leaves == leaf) & (columns[feature] >= split_bin)
        leaves += goes_right.view(np.uint8) * (new_leaf - leaf)
    return leaves


def get_sampled_rows_by_leaf(
    columns: FeatureColumns,
    sample_mask: np.ndarray,
    shape: Shape,
    selected_leaves: Sequence[int],
) -> list[np.ndarray]:
    """Return the indices of the sampled rows in each of ``selected_leaves``."""
    if len(shape) > _MAX_MASK_SPLITS:
        rows_by_leaf = partition_rows_by_leaf(
            columns, [np.flatnonzero(sample_mask)], shape
        )
        return [rows_by_leaf[leaf] for leaf in selected_leaves]
    leaves = leaf_numbers(columns, shape)
    return [np.flatnonzero(sample_mask & (leaves == leaf)) for leaf in selected_leaves]


def tally(
    block: Block, rows_by_leaf: Sequence[np.ndarray], targets: np.ndarray, bins: Bins
) -> list[np.ndarray]:
    """Compute per-bin counts and sums of the packed ``targets`` for each leaf's rows."""
    by_code = block.bundles.tally(rows_by_leaf, targets)
    return [*unpack_tallies(block.bundles.by_cell(by_code, len(bins.features)))]


def grow_one_step(
    trees: Sequence[GrowingTree],
    counts: np.ndarray,
    sums: np.ndarray,
    bins: Bins,
    settings: TreeSettings,
    min_rows: float,
) -> None:
    """Grow each tree by one step, using the ``tally`` histograms summed over all blocks."""
    open_leaves = [(tree, leaf) for tree in trees for leaf in tree.open_leaves]
    nodes = Nodes(
        np.array([tree.key for tree, _ in open_leaves], np.uint64),
        np.array([tree.paths[leaf] for tree, leaf in open_leaves], np.uint64),
        counts[:, 0],
        sums[:, 0],
    )
    for (tree, leaf), count, total in zip(
        open_leaves, nodes.counts.tolist(), nodes.sums.tolist()
    ):
        tree.counts[leaf], tree.sums[leaf] = count, total

    is_nonempty = counts > 0
    is_nonempty[:, 0] = False
    nonempty_idx = np.flatnonzero(is_nonempty)
    node_ids, bin_ids = np.divmod(nonempty_idx, counts.shape[1])
    histograms = Tallies(
        node_ids, bin_ids, counts.take(nonempty_idx), sums.take(nonempty_idx)
    )
    best_splits = find_best_splits(histograms, nodes, bins, settings)
    features = bins.features[best_splits.cells].tolist()
    for feature, node, gain, *split_info in zip(
        features, *(column.tolist() for column in best_splits)
    ):
        tree, leaf = open_leaves[node]
        tree.offers.append((gain, leaf, feature, *split_info))
    for tree in trees:
        tree.take_offers(settings, min_rows)
