"""A trained boosted model, in a compact form that is cheap to send to tasks."""

from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from rentlens.models.trees.growth import Shape, leaf_numbers
from rentlens.operators.bins import FeatureColumns

# One record per leaf: the split that created it, that split's gain, and its value and row count.
_LEAF_DTYPE = np.dtype(
    [("split", "<i4", 3), ("gain", "<f8"), ("value", "<f8"), ("count", "<f8")]
)
_NO_SPLIT = (-1, -1, -1)


class Tree(NamedTuple):
    """A trained tree, with each leaf's value and training row count, and each split's gain."""

    shape: Shape
    values: Sequence[float]
    counts: Sequence[float]
    gains: Sequence[float] = ()


def pack_leaves(trees: Iterable[Tree], unit: float) -> bytes:
    """Serialize trees as an ensemble's ``leaves``, scaling the leaf values by ``unit``."""
    records = [
        record
        for shape, values, counts, gains in trees
        for record in zip([_NO_SPLIT, *shape], [0, *gains], values, counts)
    ]
    leaves = np.array(records, _LEAF_DTYPE)
    leaves["value"] *= unit
    return leaves.tobytes()


class Ensemble(NamedTuple):
    """A boosted model that predicts ``mean`` plus the sum of a row's leaf values over all trees."""

    mean: float
    leaves: bytes

    def _records(self) -> tuple[np.ndarray, list[int]]:
        """Return the leaf records and the offsets that delimit each tree."""
        leaves = np.frombuffer(self.leaves, _LEAF_DTYPE)
        return leaves, [
            *np.flatnonzero(leaves["split"][:, 0] < 0).tolist(),
            len(leaves),
        ]

    @property
    def trees(self) -> list[Tree]:
        leaves, offsets = self._records()
        splits, gains, values, counts = (leaves[name] for name in _LEAF_DTYPE.names)
        return [
            Tree(
                splits[start + 1 : end].tolist(),
                values[start:end],
                counts[start:end],
                gains[start + 1 : end],
            )
            for start, end in pairwise(offsets)
        ]

    def first(self, n_trees: int) -> Self:
        """Return the ensemble truncated to its first ``n_trees`` trees."""
        _, offsets = self._records()
        return self._replace(
            leaves=self.leaves[: offsets[: n_trees + 1][-1] * _LEAF_DTYPE.itemsize]
        )

    def gains(self, n_features: int) -> list[float]:
        """Return the total split gain (reduction in squared error) for each feature."""
        leaves, _ = self._records()
        return np.bincount(leaves["split"][:, 1] + 1, leaves["gain"], n_features + 1)[
            1:
        ].tolist()


def sum_tree_predictions(columns: FeatureColumns, trees: Iterable[Tree]) -> np.ndarray:
    total = np.zeros(len(columns.cells))
    for tree in trees:
        total += np.take(tree.values, leaf_numbers(columns, tree.shape))
    return total
