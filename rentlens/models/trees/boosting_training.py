"""Gradient boosting: each tree is trained on the residuals of all previous trees.

Training is a sequence of queries whose results are sums over rows. If a fit's rows are few
enough for one task, that task evaluates all its queries, and Spark runs the fits and candidates in
parallel. Otherwise each pass over the blocks evaluates one query for every fit and candidate. The
sums are exact, so both strategies produce the same trees.
"""

import math
from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from rentlens.models.trees.blocks import (
    MAX_TALLIES_PER_PASS,
    Block,
    Sums,
    TrainingBlocks,
)
from rentlens.models.trees.ensemble import (
    Ensemble,
    Tree,
    pack_leaves,
    sum_tree_predictions,
)
from rentlens.models.trees.foresight import (
    Histograms,
    Route,
    grow_speculatively,
    get_leaf_routes,
)
from rentlens.models.trees.growth import (
    GrowingTree,
    Shape,
    grow_one_step,
    get_sampled_rows_by_leaf,
    partition_rows_by_leaf,
)
from rentlens.models.trees.splits import TreeSettings, tree_keys
from rentlens.models.trees.tallies import (
    QUANTUM,
    BundledFeatureColumns,
    Bundles,
    packed,
    quantise,
    unpack_tallies,
)
from rentlens.operators.bins import Bins

# The cached residuals are updated after this many passes. In between, tasks subtract the
# predictions of newer trees on the fly.
_PASSES_PER_UPDATE = 6

# Each candidate in training adds eight bytes to every cached row, so any beyond this are queued.
_MAX_CONCURRENT_CANDIDATES = 16

# Leaf values are multiples of this, so that their sum is the same in any order.
_LEAF_QUANTUM = 2.0**-32

# A quantised absolute residual has two digits in this base; see ``blocks.TargetStats``.
_RADIX = 4096

_ENSEMBLE_SCHEMA = pa.schema(
    {"fit": pa.int32(), "candidate": pa.int32(), "leaves": pa.binary()}
)


@dataclass(frozen=True, kw_only=True)
class Boosting(TreeSettings):
    """Boosting hyperparameters. ``huber_quantile`` clips residual magnitudes at that quantile."""

    learning_rate: float
    huber_quantile: float | None = None


class _StatsQuery(NamedTuple):
    """A ``_Sample`` method call to evaluate on leaves of the tree with the given key and shape."""

    key: int
    shape: Shape
    leaves: Sequence[int]
    method: Callable
    arguments: tuple


class _Sample:
    """A block's sampled rows in selected leaves of a tree, ordered by leaf.

    Predictions of the ``newest`` trees are subtracted from the residuals of these rows only.
    """

    def __init__(
        self,
        columns: BundledFeatureColumns,
        residuals: np.ndarray,
        rows_by_leaf: list,
        newest: Sequence[Tree] = (),
    ):
        rows = np.concatenate(rows_by_leaf)
        self.bounds = [0, *accumulate(map(len, rows_by_leaf))]
        self.bundles = columns.bundles.take(rows)
        self.n_cells = len(columns.bins.features)
        self.residuals = residuals.take(rows)
        if newest:
            self.residuals -= sum_tree_predictions(
                BundledFeatureColumns(columns.bins, self.bundles), newest
            )

    def answer(self, query: _StatsQuery) -> list[np.ndarray]:
        return query.method(self, *query.arguments)

    def spread(self, lower_bound: int, step: int) -> list[np.ndarray]:
        """Count absolute residuals per bucket, clipping out-of-range values to the end buckets."""
        quanta = np.rint(np.abs(self.residuals) / QUANTUM).astype(np.intp)
        return [
            np.bincount(
                ((quanta - lower_bound) // step).clip(0, _RADIX - 1), minlength=_RADIX
            )
        ]

    def histograms(self, threshold: float) -> list[np.ndarray]:
        """Return each leaf's counts and sums by cell. With a finite ``threshold``, also sum the
        weights that turn squared loss into Huber loss, which are 1 within the threshold.
        """

        def aggregate_by_cell(
            bundles: Bundles, bounds: Sequence[int], values: np.ndarray
        ) -> tuple:
            by_code = bundles.tally_runs(bounds, packed(values))
            return unpack_tallies(bundles.by_cell(by_code, self.n_cells))

        if threshold == math.inf:
            return [*aggregate_by_cell(self.bundles, self.bounds, self.residuals)]
        clipped = self.residuals.clip(-threshold, threshold)
        counts, sums = aggregate_by_cell(self.bundles, self.bounds, clipped)
        outliers = np.flatnonzero(clipped != self.residuals)
        weights = quantise(1 / (np.abs(self.residuals.take(outliers)) / threshold))
        n_outliers, outlier_weights = aggregate_by_cell(
            self.bundles.take(outliers), outliers.searchsorted(self.bounds), weights
        )
        return [counts, sums, counts - n_outliers + outlier_weights]


def _leaf_weights(shape: Shape, histograms: Histograms, bins: Bins) -> list[float]:
    """Compute each leaf's sum of Huber weights from the histograms of the internal nodes."""
    weights = [histograms[()][2, 0]]
    for split_index, (leaf, feature, cell) in enumerate(shape):
        end = bins.features.searchsorted(feature, "right")
        weights.append(
            histograms[get_leaf_routes(shape[:split_index])[leaf]][2, cell:end].sum()
        )
        weights[leaf] -= weights[-1]
    return weights


def _compute_subtree_histograms(
    tree: GrowingTree, roots: set[Route], histograms: Histograms, threshold: float
) -> Generator[_StatsQuery, list, None]:
    """Add all descendants of ``roots`` to ``histograms``, which must already contain the roots.

    The largest leaf of each subtree is derived by histogram subtraction instead of being scanned.
    """
    routes = get_leaf_routes(tree.shape)
    leaves = np.argsort(tree.counts, kind="stable").tolist()
    leaves_by_root = {
        root: [leaf for leaf in leaves if routes[leaf][: len(root)] == root]
        for root in roots
    }
    queried_leaves = [
        leaf
        for subtree_leaves in leaves_by_root.values()
        for leaf in subtree_leaves[:-1]
    ]
    result = yield _StatsQuery(
        tree.key, tree.shape, queried_leaves, _Sample.histograms, (threshold,)
    )
    leaf_histograms = dict(zip(queried_leaves, np.stack(result, 1)))
    for root, (*smaller, largest) in leaves_by_root.items():
        leaf_histograms[largest] = histograms[root] - sum(
            leaf_histograms[leaf] for leaf in smaller
        )
        for leaf in (*smaller, largest):
            for depth in range(len(root), len(routes[leaf])):
                route = routes[leaf][: depth + 1]
                histograms[route] = histograms.get(route, 0) + leaf_histograms[leaf]


def _find_huber_threshold(
    key: int, quantile: float, estimate: float
) -> Generator[_StatsQuery, list, float]:
    """Return the exact quantile of the sample's absolute residuals.

    Search near ``estimate`` first if it is finite, then fall back to radix selection.
    """

    def find_quantile_bucket(
        lower_bound: int, step: int
    ) -> Generator[_StatsQuery, list, int]:
        [counts] = yield _StatsQuery(key, (), [0], _Sample.spread, (lower_bound, step))
        return int(counts.cumsum().searchsorted(quantile * counts.sum()))

    if estimate < math.inf:
        lower_bound = round(estimate / QUANTUM) - _RADIX // 2
        if (
            0
            < (bucket := (yield from find_quantile_bucket(lower_bound, 1)))
            < _RADIX - 1
        ):
            return max(lower_bound + bucket, 1) * QUANTUM
    quanta = 0
    for step in (_RADIX, 1):
        quanta += step * (yield from find_quantile_bucket(quanta, step))
    return max(quanta, 1) * QUANTUM


class _Booster:
    """Training state of one fit and candidate: finished ``trees`` and next query (``question``).

    With ``looks_ahead`` and a leaf limit, it issues fewer, larger queries: each also covers the
    pending splits and those that are likely to follow.
    """

    def __init__(
        self, settings: Boosting, bins: Bins, seed: int, looks_ahead: bool = False
    ):
        self.settings = settings
        self.bins = bins
        self.looks_ahead = looks_ahead
        self.trees = []
        self._steps = self._boost(seed)
        self.question: _StatsQuery | None = next(self._steps)

    def take(self, result: list[np.ndarray]) -> None:
        self.question = self._steps.send(result)

    def _histograms(
        self, tree: GrowingTree, histograms: Histograms, threshold: float
    ) -> Generator[_StatsQuery, list, np.ndarray]:
        """Return the histograms of the open leaves, caching reusable ones in ``histograms``."""
        settings = self.settings
        routes = get_leaf_routes(tree.shape)
        open_routes = [routes[leaf] for leaf in tree.open_leaves]
        parents = {route[:-1] for route in open_routes if route not in histograms}
        if not tree.shape:
            result = yield _StatsQuery(
                tree.key, (), [0], _Sample.histograms, (threshold,)
            )
            histograms[()] = np.concatenate(result)
        elif parents and self.looks_ahead and settings.max_leaves:
            speculative_tree = grow_speculatively(tree, histograms, self.bins, settings)
            nodes = {
                route[: depth + 1]
                for route in get_leaf_routes(speculative_tree.shape)
                for depth in range(len(route))
            }
            roots = {
                route[:-1] for route in nodes - histograms.keys()
            } & histograms.keys()
            yield from _compute_subtree_histograms(
                speculative_tree, roots, histograms, threshold
            )
        elif parents:
            yield from _compute_subtree_histograms(tree, parents, histograms, threshold)
            if not settings.huber_quantile:
                for parent in parents:
                    del histograms[parent]
        return np.stack([histograms[route] for route in open_routes], 1)

    def _boost(self, seed: int) -> Generator[_StatsQuery | None, list, None]:
        settings = self.settings
        quantile = self.settings.huber_quantile
        threshold = estimate = math.inf
        for key in tree_keys(seed, settings.trees):
            tree, histograms = GrowingTree(key), {}
            if quantile:
                new_threshold = yield from _find_huber_threshold(
                    key, quantile, estimate
                )
                threshold, estimate = new_threshold, (
                    2 * new_threshold - threshold if self.trees else new_threshold
                )
            while tree.open_leaves:
                counts, sums, *_ = yield from self._histograms(
                    tree, histograms, threshold
                )
                grow_one_step(
                    [tree], counts, sums, self.bins, settings, settings.least_to_split
                )
            # Leaf values use the weighted mean residual: one reweighting step on the Huber loss.
            weights = (
                _leaf_weights(tree.shape, histograms, self.bins)
                if quantile
                else tree.counts
            )
            divisors = np.maximum(np.add(weights, settings.l2), QUANTUM)
            values = (
                settings.learning_rate * settings.shrunk(np.array(tree.sums)) / divisors
            )
            self.trees.append(
                Tree(
                    tree.shape, quantise(values, _LEAF_QUANTUM), tree.counts, tree.gains
                )
            )
        yield None


def _boost_whole_fit(
    settings: Boosting, bins: Bins, seed: int, block: Block
) -> list[Tree]:
    booster = _Booster(settings, bins, seed)
    columns = BundledFeatureColumns(bins, block.bundles)
    residuals = block.residuals
    while booster.question:
        key = booster.question.key
        rows_by_leaf = [np.flatnonzero(settings.copies(block.tickets, key))]
        while (query := booster.question) and query.key == key:
            rows_by_leaf = partition_rows_by_leaf(columns, rows_by_leaf, query.shape)
            sample = _Sample(
                columns, residuals, [rows_by_leaf[leaf] for leaf in query.leaves]
            )
            booster.take(sample.answer(query))
        residuals = residuals - sum_tree_predictions(columns, booster.trees[-1:])
    return booster.trees


def _boost_in_tasks(
    blocks: TrainingBlocks, candidates: Sequence[Boosting]
) -> dict[tuple[int, int], bytes]:
    broadcast_bins = blocks.shared_bins
    seeds = blocks.seeds
    targets = blocks.targets

    def train_candidate(candidate: int, block: Block) -> Iterator[tuple]:
        fit, target = block.fit, targets[block.fit]
        trees = _boost_whole_fit(
            candidates[candidate], broadcast_bins.value[fit], seeds[fit], block
        )
        yield fit, candidate, pack_leaves(trees, target.unit)

    results = (
        blocks.in_tasks(len(candidates), train_candidate, _ENSEMBLE_SCHEMA)
        .toArrow()
        .to_pylist()
    )
    return {(row["fit"], row["candidate"]): row["leaves"] for row in results}


def _get_residuals(block: Block, candidate: int) -> np.ndarray:
    """Return a candidate's residuals. All candidates share one array until the first update."""
    return (
        block.residuals[candidate]
        if isinstance(block.residuals, dict)
        else block.residuals
    )


def _evaluate_queries(
    bins: Broadcast, orders: dict[tuple[int, int], tuple], block: Block
) -> Sums:
    columns = BundledFeatureColumns(bins.value[block.fit], block.bundles)
    results = {}
    for (fit, candidate), (settings, new_trees, query) in orders.items():
        if fit == block.fit:
            sample_counts = settings.copies(block.tickets, query.key)
            rows_by_leaf = get_sampled_rows_by_leaf(
                columns, sample_counts, query.shape, query.leaves
            )
            sample = _Sample(
                columns, _get_residuals(block, candidate), rows_by_leaf, new_trees
            )
            results[fit, candidate] = sample.answer(query)
    return results


def _update_residuals(bins: Broadcast, newest: Broadcast, block: Block) -> Block:
    """Subtract the ``newest`` trees' predictions from the residuals, dropping unlisted models."""
    columns = BundledFeatureColumns(bins.value[block.fit], block.bundles)
    residuals = {}
    for (fit, candidate), trees in newest.value.items():
        if fit == block.fit:
            current = _get_residuals(block, candidate)
            residuals[candidate] = (
                current - sum_tree_predictions(columns, trees) if trees else current
            )
    return block._replace(residuals=residuals)


def _boost_in_passes(
    blocks: TrainingBlocks, candidates: Sequence[Boosting]
) -> dict[tuple[int, int], bytes]:
    boosters = {
        (fit, candidate): _Booster(
            settings, blocks.bins[fit], blocks.seeds[fit], looks_ahead=True
        )
        for candidate, settings in enumerate(candidates)
        for fit, target in enumerate(blocks.targets)
        if target.n_rows
    }
    n_applied_trees = dict.fromkeys(boosters, 0)

    def get_new_trees(model: tuple[int, int]) -> list[Tree]:
        return boosters[model].trees[n_applied_trees[model] :]

    with blocks:
        for pass_number in count(1):
            queries, budget = {}, MAX_TALLIES_PER_PASS
            pending_candidates = sorted(
                {model[1] for model, booster in boosters.items() if booster.question}
            )
            for model, booster in boosters.items():
                if (
                    booster.question
                    and budget > 0
                    and model[1] in pending_candidates[:_MAX_CONCURRENT_CANDIDATES]
                ):
                    queries[model] = (
                        booster.settings,
                        get_new_trees(model),
                        booster.question,
                    )
                    budget -= (len(booster.question.shape) + 1) * len(
                        booster.bins.features
                    )
            if not queries:
                break
            for model, result in blocks.total(
                partial(_evaluate_queries, blocks.shared_bins, queries)
            ).items():
                boosters[model].take(result)
            if pass_number % _PASSES_PER_UPDATE == 0:
                unfinished = [
                    model for model, booster in boosters.items() if booster.question
                ]
                broadcast_trees = blocks.context.broadcast(
                    {model: get_new_trees(model) for model in unfinished}
                )
                blocks.update(
                    partial(_update_residuals, blocks.shared_bins, broadcast_trees)
                )
                n_applied_trees = {
                    model: len(booster.trees) for model, booster in boosters.items()
                }
    return {
        (fit, candidate): pack_leaves(booster.trees, blocks.targets[fit].unit)
        for (fit, candidate), booster in boosters.items()
    }


def train_ensembles(
    blocks: TrainingBlocks, candidates: Sequence[Boosting]
) -> list[list[Ensemble]]:
    """Train an ensemble for every fit and candidate. A fit without rows gets no trees."""
    leaves_by_model = (_boost_in_tasks if blocks.fit_one_task else _boost_in_passes)(
        blocks, candidates
    )
    return [
        [
            Ensemble(target.mean, leaves_by_model.get((fit, candidate), b""))
            for candidate in range(len(candidates))
        ]
        for fit, target in enumerate(blocks.targets)
    ]
