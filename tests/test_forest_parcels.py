"""Tests for the per-tree shuffle payloads used in forest training and scoring."""

import numpy as np
import pyarrow as pa
import pytest

from rentlens.models.trees import forest_scoring, forest_training
from rentlens.models.trees.blocks import TrainingBlocks
from rentlens.models.trees.forest import Forest
from rentlens.models.trees.growth import GrowingTree
from rentlens.models.trees.parcels import restored, compress_array


@pytest.mark.parametrize(
    "values",
    [
        np.array([[0, 2**32 - 1, 7], [70_000, 0, 7]], np.uint32),
        np.array([-(2**63), -1, 0, 2**63 - 1]),
        np.array([-1.5, 0.0, np.inf, 1e-30], np.float32),
        np.array([5]),
    ],
)
def test_array_compression_is_lossless(values):
    decompressed = restored(compress_array(values), values.dtype)
    assert (
        len(decompressed) == len(values) and decompressed.tobytes() == values.tobytes()
    )


def test_shuffled_training_rows_are_compressed_to_quarter_size(one_fit):
    settings = Forest(trees=1, resample=False)
    blocks = TrainingBlocks(one_fit, [settings])
    builder = forest_training._TreeBuilder([settings], blocks.shared_bins, [[1]])
    partial_trees = blocks.context.broadcast({(0, 0, 0): GrowingTree(1)})
    batches = list(builder.parcels(partial_trees, blocks.packed.toArrow().to_batches()))
    assert sum(batch.nbytes for batch in batches) < 14 * blocks.targets[0].n_rows


def test_outputs_are_averaged_across_payloads_and_chunks(monkeypatch):
    home_ids = np.array([2**33 + 1, 0, forest_scoring._HOMES_PER_CHUNK, 3])
    values = np.array([1, 2, 3, -4], np.float32)
    outputs = [
        (1, home_ids, values),
        (0, home_ids[::-1], values),
        (1, home_ids, 3 * values),
    ]
    monkeypatch.setattr(forest_scoring, "_outputs", lambda *_: iter(outputs))
    monkeypatch.setattr(forest_scoring, "_GATHERED_OUTPUTS", 5)
    payloads = pa.Table.from_batches(forest_scoring._pack_outputs_by_chunk(None, None))
    means = pa.Table.from_batches(
        forest_scoring._average_outputs(2, payloads.sort_by("stretch").to_batches())
    )
    actual = {
        row["_home"]: [out["_out"] for out in row["_outputs"]]
        for row in means.to_pylist()
    }
    assert actual == dict(zip(home_ids.tolist(), [[-4, 2], [3, 4], [2, 6], [1, -8]]))
