"""Gradient-boosted trees with Huber loss, leaf limits and leaf regularisation.

MLlib's implementation supports none of these, and it runs a Spark job per tree level for every
tree, fit and candidate.
"""

import base64
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.experiment import Experiment
from rentlens.functions.targets import TargetTransform, to_rent
from rentlens.models.base import Regressor, quote_columns
from rentlens.models.trees.blocks import TrainingBlocks
from rentlens.models.trees.boosting_training import Boosting, train_ensembles
from rentlens.models.trees.ensemble import Ensemble, sum_tree_predictions
from rentlens.operators.bins import Bins, FeatureColumns, bin_rows_by_fit
from rentlens.operators.features import PREPARED, FeatureVector
from rentlens.session import ship_package
from rentlens.sources.store import Journal


def _request_struct_sql(vector: FeatureVector) -> str:
    return f"struct(fit, {vector.slots} AS slots, {vector.values} AS amounts)"


@dataclass(frozen=True)
class BoostedRegressor(Regressor):
    """One ``Ensemble`` per fit and candidate. Model size depends on the settings, not the data."""

    bins: list[Bins]
    models: list[list[Ensemble]]
    target_transform: TargetTransform

    @classmethod
    def fit(cls, data: Experiment, candidates: Sequence[Boosting]) -> Self:
        """Train the candidates. Those differing only in tree count are truncated from one run."""
        by_tree_count = sorted(candidates, key=lambda settings: settings.trees)
        longest_runs = {
            replace(settings, trees=0): settings for settings in by_tree_count
        }
        run_ids = [
            list(longest_runs).index(replace(settings, trees=0))
            for settings in candidates
        ]
        blocks = TrainingBlocks(data, candidates)
        models = [
            [
                ensembles[run_id].first(settings.trees)
                for run_id, settings in zip(run_ids, candidates)
            ]
            for ensembles in train_ensembles(blocks, list(longest_runs.values()))
        ]
        return cls(blocks.bins, models, blocks.target_transform)

    def _outputs(self, spark: SparkSession, requests_expr: str) -> Column:
        """Return every candidate's raw prediction for each request (a fit and its features) in an
        array. Null arrays are not scored."""
        ship_package(spark)
        broadcast = spark.sparkContext.broadcast(self)

        @F.arrow_udf("array<double>")
        def predict_udf(batch: pa.Array) -> pa.Array:
            bins = broadcast.value.bins
            models = broadcast.value.models
            requests = batch.flatten()
            predictions = np.empty((len(requests), len(models[0])))
            for fit, rows, cells in bin_rows_by_fit(*requests.flatten(), bins):
                features = FeatureColumns(bins[fit], cells)
                for candidate, model in enumerate(models[fit]):
                    predictions[rows, candidate] = model.mean + sum_tree_predictions(
                        features, model.trees
                    )
            offsets = (
                batch.value_lengths().fill_null(0).to_numpy().cumsum()
                * predictions.shape[1]
            )
            return pa.ListArray.from_arrays(
                np.append(0, offsets).astype(np.int32), predictions.ravel()
            )

        # Mark as nondeterministic so Spark does not inline the call everywhere its result is used.
        return predict_udf.asNondeterministic()(F.expr(requests_expr))

    def predict(self, df: DataFrame, vector: FeatureVector = PREPARED) -> DataFrame:
        predictions = self._outputs(
            df.sparkSession, f"array({_request_struct_sql(vector)})"
        )
        rent_expr = to_rent(self.target_transform, "_out")
        # Sort by fit, because a batch traverses all trees once for each fit it contains.
        return (
            df.sortWithinPartitions("fit")
            .withColumn("_outputs", predictions)
            .selectExpr("*", "posexplode_outer(_outputs) AS (candidate, _out)")
            .selectExpr("* EXCEPT (_outputs, _out)", f"{rent_expr} AS predicted_rent")
        )

    def price_members(
        self,
        df: DataFrame,
        prepare: Callable[[DataFrame], DataFrame],
        output_cols: Sequence[str],
        condition: str,
    ) -> DataFrame:
        """Score all member models in one UDF call, only for rows matching ``condition``."""
        input_cols = quote_columns(df.columns)
        request_cols = [f"_request_{fit}" for fit in range(len(output_cols))]
        for fit, request_col in enumerate(request_cols):
            prepared_df = prepare(df.selectExpr("*", f"{fit} AS fit"))
            df = prepared_df.selectExpr(
                *quote_columns(df.columns),
                f"{_request_struct_sql(PREPARED)} AS {request_col}",
            )
        requests_expr = f"if({condition}, array({', '.join(request_cols)}), NULL)"
        rent_exprs = [
            f"{to_rent(self.target_transform, f'get(_outputs, {fit})')} AS {column}"
            for fit, column in enumerate(output_cols)
        ]
        scored_df = df.withColumn(
            "_outputs", self._outputs(df.sparkSession, requests_expr)
        )
        return scored_df.selectExpr(*input_cols, *rent_exprs)

    def gains(self, fit: int, candidate: int) -> list[float]:
        return self.models[fit][candidate].gains(self.bins[fit].width)

    def select(self, candidate: int, n_fits: int) -> Self:
        members = [[ensembles[candidate]] for ensembles in self.models[:n_fits]]
        return replace(self, bins=self.bins[:n_fits], models=members)

    def save(self, journal: Journal) -> dict:
        return {
            "bins": [astuple(bins) for bins in self.bins],
            "models": [
                [
                    (mean, base64.b64encode(leaves).decode())
                    for mean, leaves in ensembles
                ]
                for ensembles in self.models
            ],
            "target_transform": self.target_transform,
        }

    @classmethod
    def load(cls, journal: Journal, state: dict) -> Self:
        models = [
            [Ensemble(mean, base64.b64decode(leaves)) for mean, leaves in ensembles]
            for ensembles in state["models"]
        ]
        return cls(
            [Bins(*bins) for bins in state["bins"]], models, state["target_transform"]
        )
