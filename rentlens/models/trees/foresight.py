"""Speculative tree growth, so that one pass can compute histograms for several levels.

Best-first growth mostly splits small groups off one large node, which barely changes that node's
histogram. Its next splits can therefore be predicted and their histograms precomputed. Speculation
only selects what to aggregate: the tree grows from exact histograms, and a miss costs one pass.
"""

from copy import deepcopy

import numpy as np

from rentlens.models.trees.growth import GrowingTree, Shape, grow_one_step
from rentlens.models.trees.splits import TreeSettings
from rentlens.operators.bins import Bins

# The split cells from the root to a node, negated for left children. Unlike a path, a route
# identifies the same rows regardless of the final tree structure.
Route = tuple[int, ...]
Histograms = dict[Route, np.ndarray]

_SPECULATIVE_SPLITS = 5


def get_leaf_routes(shape: Shape) -> list[Route]:
    """Return the route to each leaf."""
    routes = [()]
    for leaf, _, cell in shape:
        routes.append((*routes[leaf], cell))
        routes[leaf] += (-cell,)
    return routes


def _estimate_child_histogram(
    parent: np.ndarray, signed_cell: int, bins: Bins
) -> np.ndarray:
    """Estimate a child's histogram, assuming the split feature is independent of all others."""
    cell, (counts, sums) = abs(signed_cell), parent[:2]
    start, end = bins.features.searchsorted(
        [bins.features[cell], bins.features[cell] + 1]
    )
    right_totals = parent[:2, cell:end].sum(1)
    n_rows, total = right_totals if signed_cell > 0 else parent[:2, 0] - right_totals
    child_counts = np.rint(counts * (n_rows / counts[0]))
    means = sums / np.maximum(counts, 1) + total / n_rows - sums[0] / counts[0]
    child = np.array([child_counts, child_counts * means])
    child_cells = slice(cell, end) if signed_cell > 0 else slice(start, cell)
    child[:, start:end] = 0
    child[:, child_cells] = parent[:2, child_cells]
    return child


def grow_speculatively(
    tree: GrowingTree, histograms: Histograms, bins: Bins, settings: TreeSettings
) -> GrowingTree:
    """Return a copy of a leaf-limited tree extended with its likely next splits and with all
    pending splits that were derived from exact histograms."""
    speculative_tree = deepcopy(tree)
    estimates = dict(histograms)
    while (
        speculative_tree.open_leaves
        and len(speculative_tree.shape) < len(tree.shape) + _SPECULATIVE_SPLITS
    ):
        routes = get_leaf_routes(speculative_tree.shape)
        open_routes = [routes[leaf] for leaf in speculative_tree.open_leaves]
        for route in open_routes:
            if route not in estimates:
                estimates[route] = _estimate_child_histogram(
                    estimates[route[:-1]], route[-1], bins
                )
        counts, sums = np.stack([estimates[route][:2] for route in open_routes], 1)
        grow_one_step(
            [speculative_tree], counts, sums, bins, settings, settings.least_to_split
        )
    routes = get_leaf_routes(speculative_tree.shape)
    return speculative_tree.with_splits(
        [split for split in speculative_tree.offers if routes[split[1]] in histograms]
    )
