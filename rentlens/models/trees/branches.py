"""Branches of a deep tree: subtrees whose training rows fit in a single task.

A branch is stored level by level. ``cuts`` holds each node's split cell, or 0 for a leaf, and
``means`` holds each leaf's value. A level lists all left children and then all right children.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rentlens.models.trees.splits import Nodes, Tallies, TreeSettings, find_best_splits
from rentlens.models.trees.tallies import sum_by_group, unpack_counts, unpack_tallies
from rentlens.operators.bins import CELL_DTYPE, Bins

BRANCH_KEYS = ["fit", "candidate", "tree", "path"]
ROOT = 1


class Level(NamedTuple):
    """The split cell (0 for a leaf), mean and split gain of each node at one depth."""

    cuts: np.ndarray
    means: np.ndarray
    gains: np.ndarray


def branch_schema(**columns: pa.DataType) -> pa.Schema:
    """Build a schema with the branch key columns followed by ``columns``."""
    return pa.schema(
        {**dict.fromkeys(BRANCH_KEYS, pa.int32()), "path": pa.int64(), **columns}
    )


def _descend(
    cuts: np.ndarray, nodes: np.ndarray, rows: np.ndarray, cells: np.ndarray, bins: Bins
) -> tuple[np.ndarray, np.ndarray]:
    """Route ``rows`` down one level. Return those not already at a leaf and their child nodes."""
    is_split = cuts > 0
    active = is_split.take(nodes).nonzero()[0]
    rows = rows.take(active)
    nodes = nodes.take(active)
    goes_right = bins.reach(cells, rows, cuts.take(nodes))
    left_child = is_split.cumsum() - 1
    return rows, left_child.take(nodes) + goes_right * (left_child[-1] + 1)


def grow_levels(
    cells: np.ndarray,
    tallies: np.ndarray,
    tree_key: int,
    path: int,
    bins: Bins,
    settings: TreeSettings,
) -> list[Level]:
    """Grow the subtree rooted at ``path``, level by level.

    Deep nodes occupy few cells, so histograms are sparse: only occupied (node, cell) pairs are
    aggregated. Each pair yields a left and a right pair in the next level, which keeps them sorted.
    """
    rows = np.arange(len(cells))
    nodes = np.zeros(len(cells), np.intp)
    paths = np.array([path], np.uint64)
    pair_cells = np.arange(len(bins.features))
    pair_nodes = np.zeros_like(pair_cells)
    # An entry is one cell of one row.
    entry_rows = cells.nonzero()[0]
    entry_pairs = cells[cells > 0].astype(np.intp)
    levels = []

    while len(paths):
        counts, sums = unpack_tallies(
            sum_by_group(nodes, tallies.take(rows), len(paths))
        )
        totals = sum_by_group(entry_pairs, tallies.take(entry_rows), len(pair_cells))
        # A pair containing all of its node's rows cannot split them at this or any deeper level.
        pair_counts = unpack_counts(totals)
        splittable = (
            (pair_counts > 0) & (pair_counts < counts.take(pair_nodes))
        ).nonzero()[0]
        pair_nodes = pair_nodes.take(splittable)
        pair_cells = pair_cells.take(splittable)

        cuts = np.zeros(len(paths), CELL_DTYPE)
        gains = np.zeros(len(paths))
        if int(paths[0]).bit_length() <= settings.max_depth:
            histograms = Tallies(
                pair_nodes, pair_cells, *unpack_tallies(totals.take(splittable))
            )
            level = Nodes(np.full(len(paths), tree_key, np.uint64), paths, counts, sums)
            best = find_best_splits(histograms, level, bins, settings)
            cuts[best.nodes], gains[best.nodes] = best.cells, best.gains
        is_split = cuts > 0
        levels.append(Level(cuts, sums / counts, gains))

        rows, nodes = _descend(cuts, nodes, rows, cells, bins)
        left_paths = 2 * paths[is_split]
        paths = np.concatenate([left_paths, left_paths + 1])

        active_pairs = is_split.take(pair_nodes).nonzero()[0]
        left_nodes = (is_split.cumsum() - 1).take(pair_nodes.take(active_pairs))
        pair_nodes = np.concatenate([left_nodes, left_nodes + len(left_paths)])
        pair_cells = np.concatenate([pair_cells.take(active_pairs)] * 2)
        left_pair = np.full(len(totals), -1)
        left_pair[splittable.take(active_pairs)] = np.arange(len(active_pairs))
        pair_offsets = np.zeros(len(cells), np.intp)
        pair_offsets[rows] = (nodes >= len(left_paths)) * len(active_pairs)
        entry_pairs = left_pair.take(entry_pairs)
        active_entries = (entry_pairs >= 0).nonzero()[0]
        entry_rows = entry_rows.take(active_entries)
        entry_pairs = entry_pairs.take(active_entries) + pair_offsets.take(entry_rows)

    return levels


def serialize_branch(
    levels: Sequence[Level], bins: Bins
) -> tuple[bytes, bytes, dict[int, float]]:
    """Return a branch's cuts, leaf means and gains by feature. The last level becomes leaves."""
    cuts, means, gains = map(np.concatenate, zip(*levels))
    cuts[-len(levels[-1].cuts) :] = 0
    is_split = cuts > 0
    gains_by_feature = np.bincount(
        bins.features[cuts[is_split]], gains[is_split]
    ).tolist()
    nonzero_gains = {
        feature: gain for feature, gain in enumerate(gains_by_feature) if gain
    }
    return cuts.tobytes(), means[~is_split].astype(np.float32).tobytes(), nonzero_gains


def predict_branch(
    cuts: np.ndarray, means: np.ndarray, cells: np.ndarray, bins: Bins
) -> np.ndarray:
    """Return the value of the leaf that each row reaches."""
    rows = np.arange(len(cells))
    nodes = np.zeros(len(cells), np.intp)
    node_by_row = np.zeros(len(cells), np.intp)
    start, width = 0, 1
    while len(rows):
        node_by_row[rows] = start + nodes
        level = cuts[start : start + width]
        rows, nodes = _descend(level, nodes, rows, cells, bins)
        start = start + width
        width = 2 * np.count_nonzero(level)
    return means[(cuts == 0).cumsum()[node_by_row] - 1]
