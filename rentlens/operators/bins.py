"""Feature binning for histogram-based split finding in decision trees."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators.features import NO_SLOT, PREPARED, Vocabulary

CELL_DTYPE = np.uint32

# One in this many of a feature's cut points is equal-width, so that sparse tails get their own
# bins. The rest are equal-frequency over the rows where the feature is set.
_CUTS_PER_RANGE_CUT = 8

# Values are first quantised to integer ticks of ln(1 + value). This bounds the cardinality and
# makes the cut points exact, whereas approximate quantiles would depend on row order.
_TICKS_PER_UNIT = 4096
_TICK_BITS = 22

_MAX_CACHED_COLUMNS = 64


@dataclass(frozen=True)
class Bins:
    """Histogram bins (cells) for one fit, numbered consecutively across its ``width`` features.

    Features are non-negative. Bin 0 represents a value of 0; every other bin covers a range of one
    feature's positive values. ``starts`` packs each such bin's slot and lower-bound tick, and
    ``columns`` gives the sparse-row column in which it can appear.
    """

    width: int
    starts: list[int]
    columns: list[int]

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.array([NO_SLOT << _TICK_BITS, *self.starts])

    @cached_property
    def _columns(self) -> np.ndarray:
        return np.array([0, *self.columns])

    @cached_property
    def features(self) -> np.ndarray:
        """The feature index of each bin."""
        return self._starts >> _TICK_BITS

    @cached_property
    def _cells_from(self) -> np.ndarray:
        """For each bin, the number of bins of the same feature at or above it."""
        ends = self.features.searchsorted(self.features, "right")
        return (ends - np.arange(len(ends))).astype(CELL_DTYPE)

    def cells(self, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the bin ID of each (slot, value) pair in a batch of sparse rows."""
        ticks = np.ceil(np.log1p(np.nan_to_num(values).clip(0)) * _TICKS_PER_UNIT)
        keys = (slots.astype(np.int64) << _TICK_BITS) + ticks.astype(np.int64)
        bin_ids = self._starts.searchsorted(keys, "right") - 1
        return np.where(self.features[bin_ids] == slots, bin_ids, 0).astype(CELL_DTYPE)

    def places(self, bin_ids: np.ndarray, target_bins: np.ndarray | int) -> list:
        """Return the columns of ``bin_ids`` that can contain ``target_bins``. A row with a replaced
        feature stores that feature in an extra column."""
        return [
            self._columns.take(target_bins),
            *range(len(PREPARED.pairs), bin_ids.shape[1]),
        ]

    def reach(
        self, bin_ids: np.ndarray, row_indices: np.ndarray, cuts: np.ndarray
    ) -> np.ndarray:
        """Return whether each row's bin for the split feature is at or above that row's cut."""
        offsets = row_indices * bin_ids.shape[1]
        spans = self._cells_from.take(cuts)
        matches = [
            bin_ids.take(offsets + column) - cuts < spans
            for column in self.places(bin_ids, cuts)
        ]
        return matches[0] if len(matches) == 1 else np.any(matches, axis=0)


@dataclass
class FeatureColumns:
    """Columnar view of sparse rows: ``columns[feature]`` gives each row's bin ID for that feature.

    Columns are built on demand in a bounded cache, so memory does not grow with the feature count.
    """

    bins: Bins
    cells: np.ndarray
    _kept: dict[int, np.ndarray] = field(default_factory=dict)

    def __getitem__(self, feature: int) -> np.ndarray:
        if feature not in self._kept:
            if len(self._kept) == _MAX_CACHED_COLUMNS:
                self._kept.clear()
            start, end = self.bins.features.searchsorted([feature, feature + 1])
            self._kept[feature] = self._line(start, end)
        return self._kept[feature]

    def _line(self, start: int, end: int) -> np.ndarray:
        candidates = self.cells[:, self.bins.places(self.cells, end - 1)]
        return np.where((candidates >= start) & (candidates < end), candidates, 0).max(
            axis=1
        )


def learn_bins(
    train_df: DataFrame, vocabularies: Sequence[Vocabulary], max_bins: int
) -> list[Bins]:
    """Learn at most ``max_bins`` bins per feature from each fit's training rows."""
    pairs = ", ".join(
        f"{i}, {slot}, {value}" for i, (slot, value) in enumerate(PREPARED.pairs)
    )
    tick_counts_df = (
        train_df.selectExpr(
            "fit", f"stack({len(PREPARED.pairs)}, {pairs}) AS (pair, slot, value)"
        )
        .where(f"slot != {NO_SLOT} AND value > 0")
        .groupBy(
            "fit",
            "pair",
            "slot",
            F.expr(f"ceil(log1p(value) * {_TICKS_PER_UNIT}) AS tick"),
        )
        .count()
    )
    window = "PARTITION BY fit, slot"
    n_range_cuts = max_bins // _CUTS_PER_RANGE_CUT
    cuts_df = tick_counts_df.selectExpr(
        "fit",
        "pair",
        "slot",
        f"coalesce((lag(tick) OVER ({window} ORDER BY tick) + tick + 1) div 2, 1) AS start",
        f"""if(count(*) OVER ({window}) <= {max_bins}, tick,
               {max_bins - n_range_cuts} * (sum(count) OVER ({window} ORDER BY tick) - count div 2 - 1)
               div sum(count) OVER ({window})) AS count_cut""",
        f"""{n_range_cuts} * (tick - min(tick) OVER ({window}))
            div (max(tick) OVER ({window}) - min(tick) OVER ({window}) + 1) AS range_cut""",
    )
    bins_df = cuts_df.groupBy("fit", "pair", "slot", "count_cut", "range_cut").agg(
        F.expr(f"shiftleft(bigint(slot), {_TICK_BITS}) + min(start) AS start")
    )
    bins = [Bins(len(vocabulary.names), [], []) for vocabulary in vocabularies]
    bin_table = bins_df.select("fit", "start", "pair").toArrow().sort_by("start")
    for fit, start, column in zip(*bin_table.to_pydict().values()):
        bins[fit].starts.append(start)
        bins[fit].columns.append(column)
    return bins


def bin_rows_by_fit(
    fits: pa.Array, slots: pa.Array, values: pa.Array, bins: list[Bins]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the fit index, row indices and bin IDs for each fit in a batch of sparse rows."""
    if not len(fits):
        return
    fit_ids = fits.to_numpy()
    all_slots, all_values = (
        column.flatten().to_numpy(zero_copy_only=False).reshape(len(fits), -1)
        for column in (slots, values)
    )
    for fit in np.unique(fit_ids).tolist():
        row_indices = np.flatnonzero(fit_ids == fit)
        yield fit, row_indices, bins[fit].cells(
            all_slots[row_indices], all_values[row_indices]
        )
