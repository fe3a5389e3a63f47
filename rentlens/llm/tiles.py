"""Pairwise comparison within groups of any size, tiled to keep the task size bounded.

A member is a row with a ``group``, an ``id`` and a ``weight``, its share of a task's capacity.
Pairs are generated inside the tasks and never materialised as rows.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.components import union_components
from rentlens.llm.tasks import map_groups, find_run_bounds
from rentlens.operators.skew import lookup
from rentlens.sources.scratch import stage

TILE_KEYS = ("group", "low_block", "high_block")

# Takes a batch of members and returns a predicate that tests which pairs of its rows match.
PairPredicateFactory = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def _hash_to_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(block_count_col))


def assign_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Replicate members so that each differently labelled pair in a group is compared in one tile.

    Members with the same ``label`` need no comparison; null labels never match. A group whose
    weight exceeds ``capacity`` is split into blocks, and a tile holds one or two blocks. The label
    with the largest weight (the core) gets dedicated blocks that are never paired with each other,
    so a group dominated by one label has linear cost. Adds ``block``, ``low_block`` and
    ``high_block``.
    """
    label_weights = members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    core = F.max(F.when(F.col("label").isNotNull(), F.struct("weight", "label")))
    groups = label_weights.groupBy("group").agg(
        F.sum("weight").alias("total"), core.alias("core")
    )
    core_weight = F.coalesce("core.weight", F.lit(0))
    layout = groups.where(F.col("total") > capacity).select(
        "group",
        F.col("core.label").alias("core_label"),
        F.ceil(core_weight / capacity).alias("core_blocks"),
        F.ceil((F.col("total") - core_weight) / capacity).alias("other_blocks"),
    )

    is_unsplit = F.col("other_blocks").isNull()
    in_core = F.col("label") == F.col("core_label")
    block = (
        F.when(is_unsplit, 0)
        .when(in_core, F.col("other_blocks") + _hash_to_block("core_blocks"))
        .otherwise(_hash_to_block("other_blocks"))
    )
    n_replicas = (
        F.when(is_unsplit, 1)
        .when(in_core, F.col("other_blocks"))
        .otherwise(F.col("other_blocks") + F.col("core_blocks"))
    )
    with_layout = lookup(members, stage(layout), ["group"]).where(n_replicas > 0)
    paired_block = F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias("partner")
    return with_layout.select(
        *members.columns, block.alias("block"), paired_block
    ).select(
        *members.columns,
        "block",
        F.least("block", "partner").alias("low_block"),
        F.greatest("block", "partner").alias("high_block"),
    )


def _group_start_indices(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(bounds[:-1], np.diff(bounds))


def _label_tiles(
    test: PairPredicateFactory, batch: pa.RecordBatch, bounds: np.ndarray
) -> dict:
    """Label each member with the first id in its connected component within the tile.

    Members are compared with the first row of their tile, then with the rows at offset 1, 2 and so
    on. Pairs already in the same component are skipped.
    """
    ids, labels, blocks = (batch[name].to_numpy() for name in ("id", "label", "block"))
    in_diagonal_tile = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    starts = _group_start_indices(bounds)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    roots = _group_start_indices(find_run_bounds(starts, labels))
    is_match = test(batch)

    def union_matches(left: np.ndarray, right: np.ndarray) -> None:
        is_eligible = in_diagonal_tile[left] | (blocks[left] != blocks[right])
        candidates = np.flatnonzero(is_eligible & (roots[left] != roots[right]))
        if len(candidates):
            matches = candidates[is_match(left[candidates], right[candidates])]
            union_components(roots, left[matches], right[matches])

    rows = np.arange(len(ids))
    union_matches(starts, rows)
    for offset in range(1, np.diff(bounds).max()):
        rows = rows[rows + offset < ends[rows]]
        union_matches(rows, rows + offset)
    return {"group": batch["group"], "id": ids, "label": ids[roots]}


def _compute_labels(
    tiles: DataFrame, test: PairPredicateFactory, *order_by: Column | str
) -> DataFrame:
    schema = "group long, id long, label long"
    return map_groups(tiles, TILE_KEYS, partial(_label_tiles, test), schema, order_by)


def _blocks_to_tiles(blocks: DataFrame) -> DataFrame:
    block = F.col("block")
    return blocks.withColumns(
        {"label": F.col("id"), "low_block": block, "high_block": block}
    )


def _labels_to_edges(labels: DataFrame) -> DataFrame:
    return labels.where("id != label").select("id", "label")


def link_small_groups(members: DataFrame, test: PairPredicateFactory) -> DataFrame:
    """Return edges connecting the members matched by ``test``. Each group must fit in one task."""
    return _labels_to_edges(
        _compute_labels(
            _blocks_to_tiles(members.withColumn("block", F.lit(0))), test, "id"
        )
    )


def link_groups(
    members: DataFrame, test: PairPredicateFactory, capacity: int
) -> DataFrame:
    """Return edges connecting the members matched by ``test`` within groups of any size.

    An oversized group is first split into blocks, and its pivot (the member with the highest
    ``centrality``) is replicated to each. That gives most of a near-duplicate cluster one label in
    a single pass. Only members with different labels are then compared in tiles, which preserves
    connectivity.
    """
    groups = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / capacity).alias("blocks"),
        F.max(F.struct("centrality", "id"))["id"].alias("pivot"),
    )
    oversized = stage(groups.where("blocks > 1"))
    block_ids = (
        F.when(F.col("blocks").isNull(), F.array(F.lit(0)))
        .when(F.col("id") == F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1))
        .otherwise(F.array(_hash_to_block("blocks")))
    )
    blocks = lookup(members, oversized, ["group"]).withColumn(
        "block", F.explode(block_ids)
    )
    labels = _compute_labels(
        _blocks_to_tiles(blocks), test, F.desc("centrality"), F.desc("id")
    )
    if oversized.isEmpty():
        return _labels_to_edges(labels)

    labels = stage(labels)
    oversized_labels = lookup(labels, oversized.select("group"), ["group"], "inner")
    deduped_labels = oversized_labels.groupBy("group", "id").agg(
        F.max("label").alias("label")
    )
    tiles = assign_tiles(
        lookup(members, stage(deduped_labels), ["group", "id"], "inner"), capacity
    )
    return _labels_to_edges(labels.union(_compute_labels(tiles, test, "label", "id")))
