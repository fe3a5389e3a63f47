"""Histograms of row counts and residual sums by leaf and bin. This is the hot path of training.

Residuals are quantised to fixed point, so their sums are exact and trees do not depend on row order
or partitioning. This also allows a count and a sum to be packed into one 64-bit integer and
aggregated together.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from rentlens.operators.bins import Bins, FeatureColumns
from rentlens.operators.features import RELATED_PAIRS

QUANTUM = 2.0**-16

# The low bits of a packed statistic hold the sum. They suffice for MAX_PACKED_ROWS of any target.
_SUM_BITS = 42
MAX_PACKED_ROWS = 1 << 19

_BUNDLE_OF_COLUMN = {
    column: n for n, columns in enumerate(RELATED_PAIRS) for column in columns
}


def quantise(values: np.ndarray | float, step: float = QUANTUM) -> np.ndarray:
    return np.rint(values / step) * step


def packed(values: np.ndarray) -> np.ndarray:
    """Encode each value as a packed (count, sum) statistic with a count of one."""
    return np.rint(values / QUANTUM).astype(np.int64) + (1 << _SUM_BITS)


def unpack_counts(stats: np.ndarray) -> np.ndarray:
    return (stats + (1 << (_SUM_BITS - 1))) >> _SUM_BITS


def unpack_tallies(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed statistics into counts and sums."""
    counts = unpack_counts(stats)
    return counts.astype(float), (stats - (counts << _SUM_BITS)) * QUANTUM


def sum_by_group(group_ids: np.ndarray, stats: np.ndarray, n_groups: int) -> np.ndarray:
    totals = np.zeros(n_groups, np.int64)
    np.add.at(totals, group_ids, stats)
    return totals


class Bundles(NamedTuple):
    """A block's binned rows, with each bundle of related features dictionary-encoded as one code.

    A few hundred combinations cover all rows, so a row is aggregated under four codes instead of
    twelve bins. ``sources`` lists, in bin order, the codes that contribute to each bin.
    """

    codes: np.ndarray
    n_codes: int
    cells: np.ndarray
    starts: np.ndarray
    sources: np.ndarray

    @classmethod
    def of(cls, bin_ids: np.ndarray) -> Self:
        codes = []
        entry_bins = []
        entry_codes = []
        n_codes = 0
        for columns in RELATED_PAIRS:
            code = np.zeros(len(bin_ids), np.int64)
            for column in columns:
                composite_key = code << 32 | bin_ids[:, column]
                _, unique_idx, code = np.unique(
                    composite_key, return_index=True, return_inverse=True
                )
            codes.append(n_codes + code)
            entry_bins.append(bin_ids[np.ix_(unique_idx, columns)].ravel())
            entry_codes.append(
                n_codes + np.arange(len(unique_idx)).repeat(len(columns))
            )
            n_codes += len(unique_idx)
        order = np.concatenate(entry_bins).argsort()
        nonempty_bins, starts = np.unique(
            np.concatenate(entry_bins)[order], return_index=True
        )
        sources = np.concatenate(entry_codes)[order]
        code_dtype = np.min_scalar_type(n_codes)
        return cls(
            np.array(codes, code_dtype),
            n_codes,
            nonempty_bins,
            starts,
            sources.astype(code_dtype),
        )

    def take(self, rows: np.ndarray) -> Self:
        """Select rows, casting their codes to ``intp`` to avoid a conversion on every lookup."""
        return self._replace(codes=self.codes.take(rows, 1).astype(np.intp))

    def line(self, column: int, start: int, end: int) -> np.ndarray:
        """Return each row's bin in ``column``, or 0 if it is outside ``[start, end)``."""
        low, high = self.cells.searchsorted([start, end])
        bounds = np.append(self.starts, len(self.sources))[low : high + 1]
        by_code = np.zeros(self.n_codes, np.min_scalar_type(end))
        by_code[self.sources[bounds[0] : bounds[-1]]] = self.cells[low:high].repeat(
            np.diff(bounds)
        )
        return by_code.take(self.codes[_BUNDLE_OF_COLUMN[column]])

    def codes_with(self, start: int, end: int) -> np.ndarray:
        """Return the codes that contain a bin in ``[start, end)``."""
        bounds = np.append(self.starts, len(self.sources))[
            self.cells.searchsorted([start, end])
        ]
        return self.sources[slice(*bounds)]

    def tally(
        self, rows_by_leaf: Sequence[np.ndarray], stats: np.ndarray
    ) -> np.ndarray:
        """Sum the packed statistics by code for each leaf's rows."""
        totals = np.zeros((len(rows_by_leaf), self.n_codes), np.int64)
        for histogram, rows in zip(totals, rows_by_leaf):
            leaf_stats = stats.take(rows)
            for codes in self.codes:
                np.add.at(histogram, codes.take(rows).astype(np.intp), leaf_stats)
        return totals

    def tally_runs(self, bounds: Sequence[int], stats: np.ndarray) -> np.ndarray:
        """Sum the packed statistics by code for each row range between consecutive ``bounds``."""
        totals = np.zeros((len(bounds) - 1, self.n_codes), np.int64)
        for histogram, (start, end) in zip(totals, pairwise(bounds)):
            for codes in self.codes:
                np.add.at(histogram, codes[start:end], stats[start:end])
        return totals

    def by_cell(self, by_code: np.ndarray, n_bins: int) -> np.ndarray:
        """Convert per-code histograms to per-bin histograms. Bin 0 holds the total of all rows."""
        totals = np.zeros((len(by_code), n_bins), np.int64)
        totals[:, self.cells] = np.add.reduceat(
            by_code.take(self.sources, 1), self.starts, 1
        )
        totals[:, 0] = by_code.sum(1) // len(self.codes)
        return totals


class BundledFeatureColumns(FeatureColumns):
    """``FeatureColumns`` decoded from bundle codes, so per-row bin indices need not be stored."""

    def __init__(self, bins: Bins, bundles: Bundles):
        super().__init__(bins, bundles.codes.T)
        self.bundles = bundles

    def _line(self, start: int, end: int) -> np.ndarray:
        [column] = self.bins.places(self.cells, end - 1)
        return self.bundles.line(column, start, end)

    def leaf_numbers(self, shape: Sequence[tuple[int, int, int]]) -> np.ndarray:
        """Return each row's leaf index in a tree of up to 64 leaves, using one lookup per bundle.

        Each split excludes the leaves on the side not taken, so every code has a bitmask of
        unreachable leaves. Combining a row's masks excludes all but one leaf (QuickScorer;
        Lucchese et al., SIGIR 2015).
        """
        subtree_masks = [1 << leaf for leaf in range(len(shape) + 1)]
        masks_by_bundle = {}
        mask_dtype = np.min_scalar_type(sum(subtree_masks))
        for new_leaf, (leaf, feature, split_bin) in reversed(list(enumerate(shape, 1))):
            end = self.bins.features.searchsorted(feature, "right")
            masks = np.full(self.bundles.n_codes, subtree_masks[new_leaf], mask_dtype)
            masks[self.bundles.codes_with(split_bin, end)] = subtree_masks[leaf]
            [column] = self.bins.places(self.cells, split_bin)
            bundle = _BUNDLE_OF_COLUMN[column]
            masks_by_bundle[bundle] = masks_by_bundle.get(bundle, 0) | masks
            subtree_masks[leaf] |= subtree_masks[new_leaf]
        reachable = np.full(len(self.cells), subtree_masks[0], mask_dtype)
        for bundle, masks in masks_by_bundle.items():
            reachable &= (~masks).take(self.bundles.codes[bundle])
        return np.bitwise_count(reachable - 1)
