"""Deep regression trees and random forests.

A fully grown tree has about as many nodes as it has training rows, so unlike in MLlib it is never
collected on one machine. Following PLANET (Panda et al., VLDB 2009), nodes are split from
aggregated histograms only until each node's rows fit in one task. The rows are then shuffled by
tree and node, and each task grows one subtree, or *branch*. All but the top few levels are stored
as a table. Scoring routes rows to their branches in the same way.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.experiment import Experiment
from rentlens.functions.literals import constant
from rentlens.functions.targets import TargetTransform, to_rent
from rentlens.models.base import Regressor
from rentlens.models.trees.blocks import TrainingBlocks
from rentlens.models.trees.forest_scoring import predict_mean_outputs
from rentlens.models.trees.forest_training import grow_forests
from rentlens.models.trees.growth import Shape
from rentlens.models.trees.splits import TreeSettings, hash_rows
from rentlens.operators.bins import Bins
from rentlens.operators.features import PREPARED, FeatureVector
from rentlens.operators.skew import lookup, settle
from rentlens.session import ship_package
from rentlens.sources.scratch import stage
from rentlens.sources.store import Journal

# A row's bootstrap count exceeds this with a probability of about 1e-8.
_MAX_REPLICAS = 10

# Branches get one extra salted replica for every this many homes to score per training row.
_HOMES_PER_TRAINING_ROW = 4


@dataclass(frozen=True, kw_only=True)
class Forest(TreeSettings):
    """Forest hyperparameters. ``resample`` bootstraps a ``row_share`` fraction of rows per tree."""

    max_depth: int = 30
    resample: bool = True

    def copies(self, tickets: np.ndarray, tree_key: int) -> np.ndarray:
        if not self.resample:
            return super().copies(tickets, tree_key)
        # The Poisson bootstrap lets each block be sampled independently.
        poisson_weights = [
            self.row_share**k / math.factorial(k) for k in range(_MAX_REPLICAS)
        ]
        thresholds = (
            np.cumsum(poisson_weights) * math.exp(-self.row_share) * (2**32 - 1)
        )
        return (
            hash_rows(tickets, tree_key) > thresholds.astype(np.uint32)[:, None]
        ).sum(0, np.uint8)


@dataclass(frozen=True)
class ForestRegressor(Regressor):
    """Trained forests: ``trunks`` by fit, candidate and tree, and a table of deeper ``nodes``.

    ``targets`` holds the fields of each fit's ``blocks.TargetStats``.
    """

    bins: list[Bins]
    targets: list[dict]
    trunks: list[list[list[Shape]]]
    nodes: DataFrame
    fork_levels: int
    target_transform: TargetTransform

    @classmethod
    def fit(cls, data: Experiment, candidates: Sequence[Forest]) -> Self:
        blocks = TrainingBlocks(data, candidates)
        shapes, nodes, fork_levels = grow_forests(blocks, candidates)
        trunks = [
            [
                [
                    shapes.get((fit, candidate, tree_index), [])
                    for tree_index in range(settings.trees)
                ]
                for candidate, settings in enumerate(candidates)
            ]
            for fit in range(len(data.fits))
        ]
        targets = [target._asdict() for target in blocks.targets]
        return cls(
            blocks.bins, targets, trunks, nodes, fork_levels, blocks.target_transform
        )

    def predict(self, df: DataFrame, vector: FeatureVector = PREPARED) -> DataFrame:
        """Predict rents, deduplicating feature vectors first so duplicates cannot cause skew."""
        ship_package(df.sparkSession)
        join_keys = ["fit", "_slots", "_values"]
        df = settle(
            df.selectExpr(
                "*", f"{vector.slots} AS _slots", f"{vector.values} AS _values"
            )
        )
        distinct_df = df.select(*join_keys).distinct().sortWithinPartitions("fit")
        homes_df = stage(
            distinct_df.withColumn("_home", F.monotonically_increasing_id())
        )
        n_train = sum(target["n_rows"] for target in self.targets)
        n_salts = 1 + homes_df.count() // (_HOMES_PER_TRAINING_ROW * n_train)
        outputs_df = predict_mean_outputs(
            homes_df, self.bins, self.trunks, self.nodes, self.fork_levels, n_salts
        )

        fields = "mean: double, unit: double, least: double, most: double"
        targets = constant(self.targets, f"array<struct<{fields}>>")
        raw_rent = to_rent(self.target_transform, "_target.mean + _target.unit * _out")
        clipped_rent = f"least(greatest({raw_rent}, _target.least), _target.most)"
        scored_df = stage(
            homes_df.join(outputs_df.hint("merge"), "_home").drop("_home")
        )
        return (
            lookup(df, scored_df, join_keys)
            .withColumn("_target", targets[F.expr("fit")])
            .selectExpr(
                "* EXCEPT (_slots, _values, _outputs)", "inline_outer(_outputs)"
            )
            .withColumn(
                "predicted_rent", F.expr(f"if(_out IS NULL, NULL, {clipped_rent})")
            )
            .drop("_target", "_out")
        )

    def gains(self, fit: int, candidate: int) -> list[float]:
        """Return the total split gain (reduction in squared error) for each feature."""
        model_nodes = self.nodes.where(f"fit = {fit} AND candidate = {candidate}")
        gains_by_feature = dict(
            model_nodes.select(F.explode("gains")).groupBy("key").sum("value").collect()
        )
        return [
            gains_by_feature.get(feature, 0.0)
            for feature in range(self.bins[fit].width)
        ]

    def select(self, candidate: int, n_fits: int) -> Self:
        nodes = self.nodes.where(f"candidate = {candidate} AND fit < {n_fits}")
        return replace(
            self,
            bins=self.bins[:n_fits],
            targets=self.targets[:n_fits],
            trunks=[[forests[candidate]] for forests in self.trunks[:n_fits]],
            nodes=nodes.withColumn("candidate", F.lit(0)),
        )

    def save(self, journal: Journal) -> dict:
        bins = [astuple(bins) for bins in self.bins]
        return vars(self) | {"bins": bins, "nodes": journal.write_rows(self.nodes)}

    @classmethod
    def load(cls, journal: Journal, state: dict) -> Self:
        bins = [Bins(*saved) for saved in state["bins"]]
        return cls(**state | {"bins": bins, "nodes": journal.read_rows(state["nodes"])})
