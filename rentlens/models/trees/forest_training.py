"""Distributed forest training in three stages: trunks, forks and branches.

A trunk is the top of a tree, down to a fixed depth, and a branch is a subtree whose rows fit in one
task. Only trunks are broadcast, and their size does not depend on the row count. A node below the
trunk that is still too large for one task becomes a fork: it is split using aggregated histograms,
like the trunk, but its split is stored in the same table as the branches.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentlens.models.trees.blocks import (
    MAX_TALLIES_PER_PASS,
    Block,
    Sums,
    TrainingBlocks,
    to_record_batch,
    concat_by_fit,
    records,
    unpack_rows,
)
from rentlens.models.trees.branches import (
    BRANCH_KEYS,
    ROOT,
    branch_schema,
    grow_levels,
    serialize_branch,
)
from rentlens.models.trees.growth import (
    GrowingTree,
    Outline,
    Shape,
    grow_one_step,
    partition_rows_by_leaf,
    tally,
)
from rentlens.models.trees.parcels import DIVIDED_ROWS, restored, compress_array
from rentlens.models.trees.splits import TreeSettings, tree_keys
from rentlens.models.trees.tallies import (
    BundledFeatureColumns,
    sum_by_group,
    packed,
    unpack_tallies,
)
from rentlens.operators.bins import CELL_DTYPE, FeatureColumns
from rentlens.operators.skew import lookup
from rentlens.sources.scratch import COMPACT, stage

TRUNK_DEPTH = 10

# Trees are trained in batches, sized to send at most roughly this many rows to a shuffle partition.
_ROWS_PER_PARTITION = 1 << 24
_WHOLE_TREES_PER_TASK = 25

_BRANCH_ROWS_SCHEMA = branch_schema(
    n_rows=pa.int64(), cells=pa.binary(), tallies=pa.binary()
)
_HISTOGRAM_TYPE = pa.list_(
    pa.struct({"cell": pa.int64(), "count": pa.float64(), "sum": pa.float64()})
)
_CHUNK_SCHEMA = _BRANCH_ROWS_SCHEMA.append(pa.field("histogram", _HISTOGRAM_TYPE))
_NODE_SCHEMA = branch_schema(
    cuts=pa.binary(),
    means=pa.binary(),
    gains=pa.map_(pa.int32(), pa.float64()),
    fork=pa.int64(),
    right_rows=pa.int64(),
)

# (fit index, candidate index, tree index)
TreeId = tuple[int, int, int]


class TrainedForests(NamedTuple):
    """The trunks that have splits, the table of forks and branches, and the maximum fork depth."""

    trunks: dict[TreeId, Shape]
    nodes: DataFrame
    fork_levels: int


def _to_arrow_table(row: tuple, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches([to_record_batch([row], schema)])


def _get_branch_key(group: pa.Table) -> list[int]:
    return [group[key][0].as_py() for key in BRANCH_KEYS]


def _unpack_branch_rows(branch_rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    bin_ids = [
        restored(payload, CELL_DTYPE) for payload in branch_rows["cells"].to_pylist()
    ]
    stats = [
        restored(payload, np.int64) for payload in branch_rows["tallies"].to_pylist()
    ]
    return np.concatenate(bin_ids), np.concatenate(stats).ravel()


def _build_sorted_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Yield large blocks, sorted so that similar rows are adjacent.

    Histogram sums are exact, so row order does not affect the result.
    """
    parts = (unpack_rows(**record) for record in records(batches))
    for fit, bin_ids, residuals, row_keys in concat_by_fit(parts, DIVIDED_ROWS):
        order = np.lexsort(
            sorted(bin_ids.T, key=lambda column: -len(np.unique(column)))
        )
        yield Block(fit, bin_ids[order], residuals[order], row_keys[order])


@dataclass(frozen=True)
class _TreeBuilder:
    """Training steps that run on executors. ``keys`` holds the random key of each tree, by fit."""

    candidates: Sequence[TreeSettings]
    bins: Broadcast
    keys: list[list[int]]

    def whole_trees(
        self, jobs: Sequence[tuple], job_idx: int, block: Block
    ) -> Iterator[tuple]:
        """Grow each tree once and truncate it to the depth of each candidate that shares it."""
        residuals = packed(block.residuals)
        bins = self.bins.value[block.fit]
        for tree_idx, candidate_ids in jobs[job_idx]:
            deepest = max(
                (self.candidates[c] for c in candidate_ids), key=lambda c: c.max_depth
            )
            key = self.keys[block.fit][tree_idx]
            sample_weights = deepest.copies(block.tickets, key)
            if len(rows := np.flatnonzero(sample_weights)):
                stats = residuals.take(rows) * sample_weights.take(rows)
                levels = grow_levels(
                    block.cells.take(rows, 0), stats, key, ROOT, bins, deepest
                )
                for candidate in candidate_ids:
                    branch = serialize_branch(
                        levels[: self.candidates[candidate].max_depth + 1], bins
                    )
                    yield block.fit, candidate, tree_idx, ROOT, *branch

    def can_grow(self, candidate: int, path: int) -> bool:
        return path.bit_length() <= self.candidates[candidate].max_depth

    def _members(
        self, block: Block, columns: FeatureColumns, tree: TreeId, shape: Shape
    ) -> tuple:
        """Return the packed statistics of a tree's sample of a block, and its row indices by leaf."""
        fit, candidate, tree_idx = tree
        sample_weights = self.candidates[candidate].copies(
            block.tickets, self.keys[fit][tree_idx]
        )
        rows_by_leaf = partition_rows_by_leaf(
            columns, [np.flatnonzero(sample_weights)], shape
        )
        return packed(block.residuals) * sample_weights, rows_by_leaf

    def tally_trunks(self, outlines: dict[TreeId, Outline], block: Block) -> Sums:
        columns = BundledFeatureColumns(self.bins.value[block.fit], block.bundles)
        histograms = {}
        for tree, (shape, leaves) in outlines.items():
            if tree[0] == block.fit:
                stats, rows_by_leaf = self._members(block, columns, tree, shape)
                histograms[tree] = tally(
                    block, [rows_by_leaf[leaf] for leaf in leaves], stats, columns.bins
                )
        return histograms

    def parcels(self, trunks: Broadcast, batches: Iterator) -> Iterator[pa.RecordBatch]:
        """Partition each block by trunk leaf and yield compressed rows for the splittable leaves."""
        for block in _build_sorted_blocks(batches):
            columns = FeatureColumns(self.bins.value[block.fit], block.cells)
            for tree, trunk in trunks.value.items():
                if tree[0] == block.fit:
                    stats, rows_by_leaf = self._members(
                        block, columns, tree, trunk.shape
                    )
                    branch_rows = [
                        (
                            *tree,
                            path,
                            int(n),
                            compress_array(block.cells[rows]),
                            compress_array(stats[rows]),
                        )
                        for path, n, rows in zip(
                            trunk.paths, trunk.counts, rows_by_leaf
                        )
                        if len(rows) and self.can_grow(tree[1], path)
                    ]
                    yield to_record_batch(branch_rows, _BRANCH_ROWS_SCHEMA)

    def branch(
        self, shared_trees: dict[TreeId, list[int]], branch_rows: pa.Table
    ) -> pa.Table:
        """Grow a branch once and truncate it to the depth of each candidate that shares it."""
        fit, candidate, tree_idx, path = _get_branch_key(branch_rows)
        bins = self.bins.value[fit]
        key = self.keys[fit][tree_idx]
        levels = grow_levels(
            *_unpack_branch_rows(branch_rows),
            key,
            path,
            bins,
            self.candidates[candidate],
        )
        rows = [(fit, candidate, tree_idx, path, *serialize_branch(levels, bins))]
        for other in shared_trees[fit, candidate, tree_idx]:
            if self.can_grow(other, path):
                remaining_depth = self.candidates[other].max_depth - (
                    path.bit_length() - 1
                )
                rows.append(
                    (
                        fit,
                        other,
                        tree_idx,
                        path,
                        *serialize_branch(levels[: remaining_depth + 1], bins),
                    )
                )
        return pa.Table.from_batches([to_record_batch(rows, _NODE_SCHEMA)])

    def chunk(self, branch_rows: pa.Table) -> pa.Table:
        """Merge part of a large node's rows into a chunk with a histogram. Bin 0 holds the total."""
        branch_key, (bin_ids, stats) = _get_branch_key(
            branch_rows
        ), _unpack_branch_rows(branch_rows)
        totals = sum_by_group(
            bin_ids.ravel(), stats.repeat(bin_ids.shape[1]), int(bin_ids.max()) + 1
        )
        totals[0] = stats.sum()
        nonempty_bins = np.flatnonzero(totals)
        histogram = list(zip(nonempty_bins, *unpack_tallies(totals[nonempty_bins])))
        n_rows = branch_rows["n_rows"][0].as_py()
        return _to_arrow_table(
            (
                *branch_key,
                n_rows,
                compress_array(bin_ids),
                compress_array(stats),
                histogram,
            ),
            _CHUNK_SCHEMA,
        )

    def fork(self, histogram: pa.Table) -> pa.Table:
        """Return the best split of a large node, or a single-leaf branch if it cannot be split."""
        fit, candidate, tree_idx, path = branch_key = _get_branch_key(histogram)
        bins = self.bins.value[fit]
        settings = self.candidates[candidate]
        counts, sums = np.zeros((2, 1, len(bins.features)))
        nonempty_bins = histogram["cell"].to_numpy()
        counts[0, nonempty_bins], sums[0, nonempty_bins] = (
            histogram["count"],
            histogram["sum"],
        )
        node = GrowingTree(self.keys[fit][tree_idx], paths=[path])
        if path.bit_length() <= settings.max_depth:
            grow_one_step([node], counts, sums, bins, settings, math.inf)
        if not node.shape:
            leaf = (
                CELL_DTYPE(0).tobytes(),
                np.float32(sums[0, 0] / counts[0, 0]).tobytes(),
                {},
            )
            return _to_arrow_table((*branch_key, *leaf), _NODE_SCHEMA)
        [(_, feature, split_bin)], [gain] = node.shape, node.gains
        return _to_arrow_table(
            (*branch_key, None, None, {feature: gain}, split_bin, int(node.counts[1])),
            _NODE_SCHEMA,
        )

    def divide(self, batches: Iterator) -> Iterator[pa.RecordBatch]:
        """Partition each chunk's rows between the left and right children of its fork."""
        for chunk in records(batches):
            *tree, path = (chunk[key] for key in BRANCH_KEYS)
            bin_ids, stats = restored(chunk["cells"], CELL_DTYPE), restored(
                chunk["tallies"], np.int64
            )
            goes_right = self.bins.value[tree[0]].reach(
                bin_ids, np.arange(len(bin_ids)), chunk["fork"]
            )
            sizes = chunk["n_rows"] - chunk["right_rows"], chunk["right_rows"]
            child_rows = [
                (
                    *tree,
                    child,
                    size,
                    compress_array(bin_ids[mask]),
                    compress_array(stats[mask]),
                )
                for child, size, mask in zip(
                    (2 * path, 2 * path + 1), sizes, (~goes_right, goes_right)
                )
                if mask.any()
            ]
            yield to_record_batch(child_rows, _BRANCH_ROWS_SCHEMA)


def _grow_whole_trees(blocks: TrainingBlocks, grower: _TreeBuilder) -> TrainedForests:
    """Train every tree as a single branch. Each fit must be small enough for one task."""
    shared_trees: dict[tuple, list[int]] = {}
    for candidate, settings in enumerate(grower.candidates):
        base_settings = replace(settings, trees=0, max_depth=0)
        for tree_idx in range(settings.trees):
            shared_trees.setdefault((base_settings, tree_idx), []).append(candidate)
    trees = [
        (tree_idx, candidates) for (_, tree_idx), candidates in shared_trees.items()
    ]
    trees_per_core = math.ceil(
        len(trees) * len(blocks.targets) / blocks.context.defaultParallelism
    )
    jobs = list(batched(trees, min(trees_per_core, _WHOLE_TREES_PER_TASK)))
    nodes_df = blocks.in_tasks(
        len(jobs), partial(grower.whole_trees, jobs), _NODE_SCHEMA
    )
    return TrainedForests({}, stage(nodes_df, COMPACT), 0)


def _grow_trunks(
    blocks: TrainingBlocks, grower: _TreeBuilder, tree_ids: Sequence[TreeId]
) -> dict[TreeId, GrowingTree]:
    trunks = {tree: GrowingTree(grower.keys[tree[0]][tree[2]]) for tree in tree_ids}
    trunk_settings = [
        replace(c, max_depth=min(c.max_depth, TRUNK_DEPTH)) for c in grower.candidates
    ]
    while True:
        outlines, bin_budget = {}, MAX_TALLIES_PER_PASS
        for tree, trunk in trunks.items():
            if trunk.open_leaves and bin_budget > 0:
                outlines[tree] = trunk.shape, trunk.open_leaves
                bin_budget -= len(trunk.open_leaves) * len(
                    blocks.bins[tree[0]].features
                )
        if not outlines:
            return trunks
        for tree, totals in blocks.total(
            partial(grower.tally_trunks, outlines)
        ).items():
            bins = blocks.bins[tree[0]]
            settings = trunk_settings[tree[1]]
            grow_one_step([trunks[tree]], *totals, bins, settings, blocks.task_rows + 1)


def _build_trunk_rows(
    blocks: TrainingBlocks, grower: _TreeBuilder, trunks: dict[TreeId, GrowingTree]
) -> DataFrame:
    """Build a gains-only row for each trunk, plus a row for each trunk leaf at maximum depth."""
    rows = []
    for tree, trunk in trunks.items():
        rows += [
            (
                *tree,
                path,
                CELL_DTYPE(0).tobytes(),
                np.float32(total / n_rows).tobytes(),
                {},
            )
            for path, n_rows, total in zip(trunk.paths, trunk.counts, trunk.sums)
            if n_rows and not grower.can_grow(tree[1], path)
        ]
        gains: dict[int, float] = {}
        for (_, feature, _), gain in zip(trunk.shape, trunk.gains):
            gains[feature] = gains.get(feature, 0) + gain
        rows.append((*tree, ROOT, None, None, gains))
    table = pa.Table.from_batches([to_record_batch(rows, _NODE_SCHEMA)])
    return blocks.packed.sparkSession.createDataFrame(table)


def _max_splittable_leaf_rows(
    grower: _TreeBuilder, candidate: int, trunk: GrowingTree
) -> float:
    return max(
        n * grower.can_grow(candidate, path)
        for path, n in zip(trunk.paths, trunk.counts)
    )


def _shared_trees(
    grower: _TreeBuilder, trunks: dict[TreeId, GrowingTree], task_rows: int
) -> dict[TreeId, list[int]]:
    """Map each tree whose branches must be grown to the shallower candidates that reuse them.

    Trees that need forks are not shared.
    """
    shared_trees, deepest = {}, {}
    for tree in sorted(trunks, key=lambda tree: -grower.candidates[tree[1]].max_depth):
        fit, candidate, tree_idx = tree
        base_settings = replace(grower.candidates[candidate], trees=0, max_depth=0)
        if (fit, base_settings, tree_idx) in deepest:
            shared_trees[deepest[fit, base_settings, tree_idx]].append(candidate)
            continue
        shared_trees[tree] = []
        has_forks = (
            _max_splittable_leaf_rows(grower, candidate, trunks[tree]) > task_rows
        )
        if not has_forks and not base_settings.max_leaves:
            deepest[fit, base_settings, tree_idx] = tree
    return shared_trees


def _grow_tree_batch(
    blocks: TrainingBlocks, grower: _TreeBuilder, tree_ids: Sequence[TreeId]
) -> TrainedForests:
    def apply_per_node(
        df: DataFrame, func, schema: pa.Schema, *extra_keys: str
    ) -> DataFrame:
        grouped = df.groupBy(*BRANCH_KEYS, *extra_keys)
        return grouped.applyInArrow(
            lambda group: func(group), from_arrow_schema(schema)
        )

    trunks = _grow_trunks(blocks, grower, tree_ids)
    shared_trees = _shared_trees(grower, trunks, blocks.task_rows)
    active_trunks = {tree: trunks[tree] for tree in shared_trees}
    grow_branch = partial(grower.branch, shared_trees)
    partition_rows = partial(grower.parcels, blocks.context.broadcast(active_trunks))
    rows_df = blocks.packed.mapInArrow(
        partition_rows, from_arrow_schema(_BRANCH_ROWS_SCHEMA)
    )
    is_large = F.col("n_rows") > blocks.task_rows
    node_dfs = [_build_trunk_rows(blocks, grower, trunks)]
    fork_levels = 0
    max_node_rows = max(
        _max_splittable_leaf_rows(grower, tree[1], trunk)
        for tree, trunk in active_trunks.items()
    )
    while max_node_rows > blocks.task_rows:
        rows_df = stage(rows_df.withColumn("parcel", F.monotonically_increasing_id()))
        node_dfs.append(
            apply_per_node(rows_df.where(~is_large), grow_branch, _NODE_SCHEMA)
        )
        salt = F.pmod(F.xxhash64("parcel"), F.ceil(F.col("n_rows") / blocks.task_rows))
        salted_df = rows_df.where(is_large).withColumn("part", salt)
        chunks_df = stage(
            apply_per_node(salted_df, grower.chunk, _CHUNK_SCHEMA, "part")
        )
        grouped_bins = chunks_df.select(*BRANCH_KEYS, F.inline("histogram")).groupBy(
            *BRANCH_KEYS, "cell"
        )
        histograms_df = grouped_bins.agg(
            F.sum("count").alias("count"), F.sum("sum").alias("sum")
        )
        node_dfs.append(stage(apply_per_node(histograms_df, grower.fork, _NODE_SCHEMA)))
        forks_df = (
            node_dfs[-1]
            .where("fork IS NOT NULL")
            .select(*BRANCH_KEYS, "fork", "right_rows")
        )
        joined_df = lookup(chunks_df.drop("histogram"), forks_df, BRANCH_KEYS, "inner")
        rows_df = joined_df.mapInArrow(
            grower.divide, from_arrow_schema(_BRANCH_ROWS_SCHEMA)
        )
        max_child_rows = F.greatest("right_rows", F.col("n_rows") - F.col("right_rows"))
        max_node_rows = joined_df.agg(F.max(max_child_rows)).first()[0] or 0
        fork_levels += 1
    node_dfs.append(apply_per_node(rows_df, grow_branch, _NODE_SCHEMA))
    shapes = {tree: trunk.shape for tree, trunk in trunks.items()}
    return TrainedForests(
        shapes, stage(reduce(DataFrame.union, node_dfs), COMPACT), fork_levels
    )


def grow_forests(
    blocks: TrainingBlocks, candidates: Sequence[TreeSettings]
) -> TrainedForests:
    """Train a forest for every candidate on each non-empty fit."""
    max_trees = max(settings.trees for settings in candidates)
    grower = _TreeBuilder(
        candidates, blocks.shared_bins, [tree_keys(s, max_trees) for s in blocks.seeds]
    )
    if blocks.fit_one_task:
        return _grow_whole_trees(blocks, grower)

    fits = [fit for fit, target in enumerate(blocks.targets) if target.n_rows]
    tree_ids = [
        (fit, candidate, tree_idx)
        for candidate, settings in enumerate(candidates)
        for tree_idx in range(settings.trees)
        for fit in fits
    ]
    n_partitions = int(
        blocks.packed.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    trees_per_fit = (
        n_partitions
        * _ROWS_PER_PARTITION
        // sum(target.n_rows for target in blocks.targets)
    )
    with blocks:
        results = [
            _grow_tree_batch(blocks, grower, batch)
            for batch in batched(tree_ids, max(trees_per_fit, 1) * len(fits))
        ]
    return TrainedForests(
        {tree: shape for result in results for tree, shape in result.trunks.items()},
        reduce(DataFrame.union, [result.nodes for result in results]),
        max(result.fork_levels for result in results),
    )
