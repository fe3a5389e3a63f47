"""Small trees use a SHAP lookup table instead of recomputing the values for every row."""

import numpy as np

from rentlens.models.trees import shapley
from rentlens.models.trees.ensemble import Tree


def make_chain_tree(n_splits: int) -> Tree:
    shape = [(i // 2, i % 3, 1 + i % 4) for i in range(n_splits)]
    return Tree(shape, np.cos(np.arange(n_splits + 1)), np.arange(n_splits + 1) + 2.0)


def test_shap_table_lookup_matches_per_row_computation(monkeypatch):
    tree = make_chain_tree(8)
    binned_features = np.indices((5, 5, 5)).reshape(3, -1)
    expected, actual = np.zeros((2, *binned_features.shape))
    shapley.add_tree_shap(expected, binned_features, tree)
    shap_table = shapley.build_shap_table(tree)
    monkeypatch.delattr(shapley, "_shares")
    shapley.add_tree_shap(actual, binned_features, tree, shap_table)
    assert expected.any() and np.allclose(actual, expected, rtol=0, atol=1e-14)


def test_shap_table_is_none_for_large_tree_and_empty_for_single_leaf():
    assert (
        shapley.build_shap_table(make_chain_tree(9)) is None
        and shapley.build_shap_table(make_chain_tree(0)) == {}
    )
