"""The common interface for all model families."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar, Self

from pyspark.sql import DataFrame

from rentlens.errors import InvalidInput
from rentlens.experiment import Experiment
from rentlens.functions.targets import LOG_RENT, TargetTransform
from rentlens.operators.features import PREPARED, FeatureVector
from rentlens.operators.metrics import compute_error_metrics
from rentlens.sources.store import Journal


def get_shared_param(candidates: Sequence, name: str):
    """Return a parameter that all candidates must share because it affects the training data."""
    values = {getattr(params, name) for params in candidates}
    if len(values) != 1:
        raise InvalidInput(
            f"Models that are trained together need one and the same {name}."
        )
    return values.pop()


def quote_columns(columns: Sequence[str]) -> list[str]:
    return [f"`{name}`" for name in columns]


class Regressor(ABC):
    """Base class for a model family, with one model per experiment fit and hyperparameter set."""

    # True if the models take preprocessed features, False if they use cleaned listings directly.
    uses_features: ClassVar[bool] = True

    target_transform: TargetTransform = LOG_RENT

    @classmethod
    @abstractmethod
    def fit(cls, data: Experiment, candidates: Sequence) -> Self:
        """Train every candidate on the training rows of every fit."""

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the lookup tables needed by ``predict``, once for all fits."""
        return df

    @abstractmethod
    def predict(self, df: DataFrame, vector: FeatureVector = PREPARED) -> DataFrame:
        """Repeat each row per ``candidate``, with the ``predicted_rent`` of its ``fit``'s model."""

    def rmse(self, df: DataFrame) -> DataFrame:
        """Compute ``rmse`` against ``actual_rent`` for each ``fit`` and ``candidate``."""
        return compute_error_metrics(self.predict(df), ["fit", "candidate"], ["rmse"])

    def price_members(
        self,
        df: DataFrame,
        preprocess: Callable[[DataFrame], DataFrame],
        output_cols: Sequence[str],
        condition: str,
    ) -> DataFrame:
        """Add one prediction column per fit, which is null unless ``condition`` is true.

        Expects a single candidate per fit.
        """
        for fit, output_col in enumerate(output_cols):
            predictions_df = self.predict(
                preprocess(df.selectExpr("*", f"{fit} AS fit"))
            )
            rent_expr = f"if({condition}, predicted_rent, NULL) AS {output_col}"
            df = predictions_df.selectExpr(*quote_columns(df.columns), rent_expr)
        return df

    @abstractmethod
    def select(self, candidate: int, n_fits: int) -> Self:
        """Return one candidate's models for the first ``n_fits`` fits."""

    @abstractmethod
    def save(self, journal: Journal) -> dict:
        """Write any tables to the journal's directory and return the state for its entry."""

    @classmethod
    @abstractmethod
    def load(cls, journal: Journal, state: dict) -> Self:
        """Restore a regressor from the state returned by ``save``."""
