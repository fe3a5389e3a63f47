"""Synthetic training blocks whose passes run in-process so that tests can inspect them."""

import pickle
from contextlib import nullcontext
from types import SimpleNamespace

import numpy as np

from rentlens.models.trees.blocks import Block, TargetStats
from rentlens.models.trees.boosting_training import _boost_whole_fit
from rentlens.models.trees.ensemble import pack_leaves
from rentlens.models.trees.tallies import Bundles, quantise
from rentlens.operators.bins import _TICK_BITS, CELL_DTYPE, Bins

N_ROWS, WIDTH, CELLS_PER_FEATURE = 20_000, 12, 3


class LocalBlocks(nullcontext):
    """In-memory data for one fit, where a rare high value of each feature increases the target."""

    def __init__(self):
        super().__init__()
        rng = np.random.default_rng(0)
        levels = rng.choice(CELLS_PER_FEATURE, (N_ROWS, WIDTH), p=[0.49, 0.49, 0.02])
        bin_ids = (1 + levels + CELLS_PER_FEATURE * np.arange(WIDTH)).astype(CELL_DTYPE)
        target = (levels == 2) @ np.linspace(0.5, 3, WIDTH) + rng.normal(0, 0.1, N_ROWS)
        sampling_keys = rng.integers(2**32, size=N_ROWS, dtype=np.uint32)
        self.first = Block(
            0,
            bin_ids,
            quantise(target - target.mean()),
            sampling_keys,
            Bundles.of(bin_ids),
        )
        self.block = self.first._replace(cells=None)
        self.bytes_by_pass = []
        feature_ids, bin_offsets = np.divmod(
            np.arange(WIDTH * CELLS_PER_FEATURE), CELLS_PER_FEATURE
        )
        self.bins = [
            Bins(
                WIDTH,
                ((feature_ids << _TICK_BITS) + bin_offsets + 1).tolist(),
                feature_ids.tolist(),
            )
        ]
        self.seeds = [42]
        self.targets = [TargetStats(N_ROWS)]
        self.context = SimpleNamespace(
            broadcast=lambda value: SimpleNamespace(value=value)
        )
        self.shared_bins = self.context.broadcast(self.bins)

    def update(self, update_fn) -> None:
        self.block = pickle.loads(pickle.dumps(update_fn(self.block)))

    def total(self, stats_fn) -> dict:
        self.bytes_by_pass.append(len(pickle.dumps(self.block)))
        return stats_fn(self.block)

    def in_one_task(self, candidates) -> dict[tuple[int, int], bytes]:
        return {
            (0, index): pack_leaves(
                _boost_whole_fit(settings, *self.bins, 42, self.first), 1.0
            )
            for index, settings in enumerate(candidates)
        }
