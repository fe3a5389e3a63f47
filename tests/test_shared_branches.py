"""Trees that differ only in depth share computation, even when a fit is too large for one task."""

from pytest import approx

from rentlens.models.trees import blocks, forest, forest_training
from rentlens.models.trees.forest import Forest, ForestRegressor
from tests.test_models import rents


def test_depth_candidates_share_one_tree_and_one_scored_row_per_listing(
    one_fit, monkeypatch
):
    candidates = [
        Forest(trees=1, resample=False, max_depth=depth) for depth in (1, 3, 5, 30)
    ]
    baseline = ForestRegressor.fit(one_fit, candidates)
    expected = rents(baseline, one_fit, "test")

    original_shared_trees = forest_training._shared_trees
    original_lookup = forest.lookup
    captured = {}
    monkeypatch.setattr(blocks, "MAX_PACKED_ROWS", baseline.targets[0]["n_rows"] // 4)
    monkeypatch.setattr(
        forest_training,
        "_shared_trees",
        lambda *args: captured.setdefault("grown", original_shared_trees(*args)),
    )
    monkeypatch.setattr(
        forest,
        "lookup",
        lambda df, lookup_df, on: original_lookup(
            df, captured.setdefault("scored", lookup_df), on
        ),
    )
    partitioned = ForestRegressor.fit(one_fit, candidates)
    assert partitioned.fork_levels == 0 and captured["grown"] == {(0, 3, 0): [2, 1, 0]}
    assert rents(partitioned, one_fit, "test") == approx(expected)
    assert partitioned.gains(0, 1) == approx(baseline.gains(0, 1))
    assert captured["scored"].count() <= expected.shape[1]
