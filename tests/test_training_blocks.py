"""Tests for building tree training blocks from prepared rows, and reusing and checkpointing them."""

from collections import Counter

from rentlens.functions.targets import PLAIN_RENT
from rentlens.models.registry import MODELS
from rentlens.models.trees.blocks import TrainingBlocks, unpack_rows
from rentlens.models.trees.forest import Forest
from rentlens.sources.files import Location
from tests.test_large_preparation import shuffled_columns


def test_rows_are_binned_before_shuffle_without_data_loss(experiment):
    blocks = TrainingBlocks(experiment, [Forest(trees=1)])
    row_counts = Counter()
    assert shuffled_columns(blocks.packed) == {
        "fit",
        "cells",
        "residuals",
        "tickets",
        "partition",
    }
    for row in blocks.packed.collect():
        fit_index, binned_features, residuals, sampling_keys = unpack_rows(*row)
        assert len(binned_features) == len(residuals) == len(sampling_keys)
        row_counts[fit_index] += len(binned_features)
    assert row_counts == {
        fit_index: target.n_rows for fit_index, target in enumerate(blocks.targets)
    }


def test_models_with_same_target_share_binned_rows(one_fit):
    def get_input_files(spec):
        return set(TrainingBlocks(one_fit, [spec.settings]).packed.inputFiles())

    forest_spec = MODELS["random_forest"]
    boosting_spec = MODELS["gradient_boosting"]
    assert get_input_files(forest_spec) == get_input_files(boosting_spec)
    assert get_input_files(forest_spec).isdisjoint(one_fit.prepared.inputFiles())
    assert get_input_files(forest_spec).isdisjoint(
        get_input_files(boosting_spec.fitted_to(PLAIN_RENT))
    )


def test_only_latest_checkpoint_is_retained_and_restores_evicted_blocks(
    one_fit, monkeypatch
):
    def sum_residuals(block):
        return {"residuals": [block.residuals.sum()]}

    monkeypatch.setattr("rentlens.models.trees.blocks._UPDATES_PER_CHECKPOINT", 1)
    with TrainingBlocks(one_fit, [Forest(trees=1)]) as blocks:
        [initial_sum], checkpoint_dirs = blocks.total(sum_residuals)["residuals"], []
        for update_count in range(1, 4):
            blocks.update(lambda block: block._replace(residuals=block.residuals + 1))
            assert blocks.total(sum_residuals)["residuals"] == [
                initial_sum + update_count * blocks.targets[0].n_rows
            ]
            checkpoint_dirs.append(
                Location(one_fit.spark, blocks._cached[-1].getCheckpointFile())
            )
            blocks._cached[-1].unpersist(blocking=True)
    assert [checkpoint_dir.exists() for checkpoint_dir in checkpoint_dirs] == [
        False,
        False,
        True,
    ]
