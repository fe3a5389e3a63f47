"""Tests for the pass count and serialized block size of boosting on a large fit."""

from dataclasses import replace

import numpy as np
import pytest

from rentlens.models.registry import MODELS
from rentlens.models.trees.boosting_training import _boost_in_passes
from rentlens.models.trees.growth import leaf_numbers
from rentlens.models.trees.tallies import BundledFeatureColumns
from rentlens.operators.bins import FeatureColumns
from tests.local_blocks import LocalBlocks


@pytest.mark.parametrize("quantile", [None, 0.99])
def test_chained_splits_match_single_task_trees_within_pass_limit(quantile):
    base_settings = MODELS["boost_leafy"].settings
    blocks = LocalBlocks()
    settings = replace(
        base_settings, trees=10, tree_feature_share=1.0, huber_quantile=quantile
    )
    assert _boost_in_passes(blocks, [settings]) == blocks.in_one_task([settings])
    assert len(blocks.bytes_by_pass) <= 6 * settings.trees


@pytest.mark.parametrize("n_splits", [2, 7, 8, 31, 63])
def test_leaf_assignment_does_not_materialize_per_feature_columns(n_splits):
    blocks = LocalBlocks()
    rng = np.random.default_rng(n_splits)
    [bins] = blocks.bins
    bin_ids = rng.integers(1, len(bins.features), n_splits).tolist()
    splits = [
        (int(rng.integers(n + 1)), bins.features[b], b) for n, b in enumerate(bin_ids)
    ]
    bundled = BundledFeatureColumns(bins, blocks.first.bundles)
    unbundled = FeatureColumns(bins, blocks.first.cells)
    assert np.array_equal(
        leaf_numbers(bundled, splits), leaf_numbers(unbundled, splits)
    )
    assert not bundled._kept


def test_residuals_of_finished_models_are_released():
    base_settings = MODELS["boost_depth3"].settings
    blocks = LocalBlocks()
    candidates = [
        replace(base_settings, trees=n_trees, learning_rate=1 / n_trees)
        for n_trees in (2, 9, 3, 4)
    ]
    assert _boost_in_passes(blocks, candidates) == blocks.in_one_task(candidates)
    assert blocks.bytes_by_pass[-1] < 1.01 * blocks.bytes_by_pass[0]


def test_cache_size_does_not_grow_with_candidate_count():
    def measure_peak_bytes(n_candidates):
        stump_settings = replace(MODELS["boost_depth3"].settings, max_depth=1)
        blocks = LocalBlocks()
        candidates = [
            replace(stump_settings, trees=7, l2=float(l2)) for l2 in range(n_candidates)
        ]
        assert _boost_in_passes(blocks, candidates) == blocks.in_one_task(candidates)
        return max(blocks.bytes_by_pass)

    assert measure_peak_bytes(60) < 1.01 * measure_peak_bytes(20)
