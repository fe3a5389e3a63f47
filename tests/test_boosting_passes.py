"""Tests for the cost of distributed boosting, used when a fit is too large for a single task."""

import gc
import pickle
from dataclasses import replace

import numpy as np
import pytest

from rentlens.models.registry import MODELS
from rentlens.models.trees import boosting_training
from rentlens.models.trees.blocks import TrainingBlocks, _coalesce_blocks
from rentlens.operators.bins import CELL_DTYPE


def test_cached_row_uses_about_twenty_bytes():
    n_rows = 50_000
    bin_ids = (
        np.random.default_rng(0).integers(4, size=(n_rows, 12)) + 4 * np.arange(12) + 1
    )
    packed = (
        0,
        bin_ids.astype(CELL_DTYPE).tobytes(),
        bytes(8 * n_rows),
        bytes(4 * n_rows),
    )
    [block] = _coalesce_blocks([packed, packed])
    assert (
        len(block.residuals) == 2 * n_rows
        and len(pickle.dumps(block)) < 21 * 2 * n_rows
    )


@pytest.mark.parametrize(
    "key, passes_per_tree", [("gradient_boosting", 5.5), ("boost_leafy", 9)]
)
def test_distributed_boosting_matches_single_task_within_pass_limit(
    one_fit, key, passes_per_tree
):
    settings = replace(
        MODELS[key].settings,
        trees=2,
        min_leaf_rows=2,
        row_share=1.0,
        learning_rate=0.01,
    )
    blocks = TrainingBlocks(one_fit, [settings])
    passes = []
    single_task_result = boosting_training.train_ensembles(blocks, [settings])
    original_total = blocks.total
    blocks.fit_one_task = False
    blocks.total = lambda stats_fn: passes.append(stats_fn) or original_total(stats_fn)
    assert boosting_training.train_ensembles(blocks, [settings]) == single_task_result
    assert len(passes) <= passes_per_tree * settings.trees


def test_gc_does_not_scan_worker_modules_after_each_pass(one_fit):
    def count_tracked_modules(block):
        return {"modules": [sum(obj is np for obj in gc.get_objects())]}

    with TrainingBlocks(one_fit, [MODELS["boost_depth3"].settings]) as blocks:
        assert blocks.total(count_tracked_modules) == {"modules": [0]}


def test_huber_weights_need_no_extra_pass_and_survive_checkpointing(
    one_fit, monkeypatch
):
    monkeypatch.setattr("rentlens.models.trees.blocks._UPDATES_PER_CHECKPOINT", 1)
    huber_settings = MODELS["gradient_boosting"].settings
    settings = replace(
        huber_settings, trees=3, min_leaf_rows=2, row_share=1.0, learning_rate=0.01
    )
    blocks = TrainingBlocks(one_fit, [settings])
    checkpointed = []
    single_task_result = boosting_training.train_ensembles(blocks, [settings])
    original_total = blocks.total

    def aggregate_then_unpersist(stats_fn):
        sums = original_total(stats_fn)
        checkpointed.append(blocks._cached[-1].isCheckpointed())
        blocks.__exit__()
        return sums

    blocks.fit_one_task, blocks.total = False, aggregate_then_unpersist
    assert boosting_training.train_ensembles(blocks, [settings]) == single_task_result
    assert len(checkpointed) == 1 + (1 + settings.max_depth) * settings.trees and any(
        checkpointed
    )
