"""Exact path-dependent SHAP values for boosted trees (Lundberg et al., 2018)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rentlens.models.trees.boosting import BoostedRegressor
from rentlens.models.trees.ensemble import Tree
from rentlens.models.trees.growth import Shape
from rentlens.operators.bins import FeatureColumns, bin_rows_by_fit
from rentlens.operators.features import PREPARED
from rentlens.session import ship_package

# Trees with up to this many splits have SHAP values precomputed for every decision pattern.
_MAX_SHAP_TABLE_SPLITS = 8

# The contributions of each feature that a tree splits on.
ShapValues = dict[int, np.ndarray]


def compute_boosted_shap(
    spark: SparkSession, regressor: BoostedRegressor, member: int
) -> tuple[float, Column]:
    """Return an ensemble member's expected value and a column of per-feature SHAP values."""
    ship_package(spark)
    ensemble = regressor.models[member][0]
    bins = regressor.bins
    trees = [tree for tree in ensemble.trees if any(tree.counts)]
    broadcast_trees = spark.sparkContext.broadcast(
        [(tree, build_shap_table(tree)) for tree in trees]
    )

    @F.arrow_udf("array<double>")
    def shap_udf(fits: pa.Array, slots: pa.Array, values: pa.Array) -> pa.Array:
        totals = np.zeros((bins[member].width, len(fits)))
        for _, _, bin_ids in bin_rows_by_fit(fits, slots, values, bins):
            columns = FeatureColumns(bins[member], bin_ids)
            for tree, table in broadcast_trees.value:
                add_tree_shap(totals, columns, tree, table)
        offsets = np.arange(0, totals.size + 1, len(totals), np.int32)
        return pa.ListArray.from_arrays(offsets, totals.T.ravel())

    mean_output = sum(np.average(tree.values, weights=tree.counts) for tree in trees)
    shap_col = shap_udf("fit", F.expr(PREPARED.slots), F.expr(PREPARED.values))
    return ensemble.mean + float(mean_output), shap_col


def _sum_subtrees(
    shape: Shape, leaf_values: Sequence[float]
) -> Iterator[tuple[int, float, float]]:
    """Yield (split index, left sum, right sum) of ``leaf_values`` for each split, last to first."""
    subtree_sums = list(leaf_values)
    for split_idx in reversed(range(len(shape))):
        leaf = shape[split_idx][0]
        yield split_idx, subtree_sums[leaf], subtree_sums[split_idx + 1]
        subtree_sums[leaf] = subtree_sums[leaf] + subtree_sums[split_idx + 1]


def build_shap_table(tree: Tree) -> ShapValues | None:
    """Precompute SHAP values by decision pattern, or return None if the tree is too large.

    Bit i of a pattern is set if the row goes right at split i.
    """
    if len(tree.shape) > _MAX_SHAP_TABLE_SPLITS:
        return None
    patterns = np.arange(1 << len(tree.shape))
    return _shares(
        tree, [patterns >> split_idx & 1 == 1 for split_idx in range(len(tree.shape))]
    )


def add_tree_shap(
    totals: np.ndarray,
    columns: FeatureColumns,
    tree: Tree,
    table: ShapValues | None = None,
) -> None:
    """Add one tree's SHAP values to ``totals``, which has one row per feature.

    Uses the lookup ``table`` from ``build_shap_table`` if one is given.
    """
    decisions = [columns[feature] >= split_bin for _, feature, split_bin in tree.shape]
    if table:
        bits = [
            goes_right.view(np.uint8) << split_idx
            for split_idx, goes_right in enumerate(decisions)
        ]
        patterns = sum(bits).astype(np.intp)
        shap_values = {
            feature: values.take(patterns) for feature, values in table.items()
        }
    else:
        shap_values = _shares(tree, decisions)
    for feature, values in shap_values.items():
        totals[feature] += values


def _shares(tree: Tree, decisions: Sequence[np.ndarray]) -> ShapValues:
    """Compute per-row SHAP values, given whether each row would go right at each split.

    A leaf's weight is the product of one factor per feature on its path: whether the row satisfies
    that feature's splits if the feature is known, and otherwise the fraction of training rows that
    do. The Shapley value of this product is the integral of a polynomial, which Gauss-Legendre
    quadrature evaluates exactly.
    """
    child_counts = {
        split_idx: counts
        for split_idx, *counts in _sum_subtrees(tree.shape, tree.counts)
    }
    paths: list[dict] = [{}]
    for split_idx, (leaf, feature, _) in enumerate(tree.shape):
        on_path, fraction = paths[leaf].get(feature, (True, 1.0))
        goes_right = decisions[split_idx]
        right_fraction = child_counts[split_idx][1] / sum(child_counts[split_idx])
        paths.append(
            {**paths[leaf], feature: (on_path & goes_right, fraction * right_fraction)}
        )
        paths[leaf][feature] = (on_path & ~goes_right, fraction * (1 - right_fraction))

    points, weights = np.polynomial.legendre.leggauss(max(map(len, paths)) // 2 + 1)
    p_known = (points[:, None] + 1) / 2
    shap_values = defaultdict(float)
    for path, value in zip(paths, tree.values):
        factors = {
            f: p_known * on_path + (1 - p_known) * fraction
            for f, (on_path, fraction) in path.items()
        }
        product = np.prod(list(factors.values()), axis=0)
        for feature, (on_path, fraction) in path.items():
            integral = weights @ (product / factors[feature]) / 2
            shap_values[feature] += value * (on_path - fraction) * integral
    return dict(shap_values)
