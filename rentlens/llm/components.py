"""Local (union-find) and distributed connected components."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.operators.skew import lookup
from rentlens.sources.scratch import stage


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs of rows in place. ``roots`` maps each row to the first row of its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _stage_edges(
    pairs: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return stage(
        pairs.where(src != dst).groupBy(*endpoints).agg(F.max(changed).alias("moved"))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable id) for each non-isolated vertex.

    ``links`` is an edge list with two id columns. In each iteration, every vertex takes its
    smallest neighbour as its parent and is repointed to its grandparent, and its other edges are
    rewired to the parents of their endpoints. Path lengths halve, the edge count never grows, and
    the loop converges when every component is a star. Each iteration is materialised to shared
    storage, and the hot keys of large components are salted in the joins.
    """
    edges = _stage_edges(links, links[0], links[1], F.lit(True))
    while not edges.where("moved").isEmpty():
        parents = stage(edges.groupBy("high").agg(F.min("low").alias("parent")))
        with_parents = lookup(edges, parents, ["high"])
        with_parents = lookup(with_parents, parents.toDF("low", "low_parent"), ["low"])
        is_parent_edge = F.col("low") == F.col("parent")
        edges = _stage_edges(
            with_parents,
            F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent")),
            F.coalesce("low_parent", "low"),
            ~is_parent_edge | F.col("low_parent").isNotNull(),
        )
    members = edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return members.union(
        members.select("component").distinct().select("component", "component")
    )
