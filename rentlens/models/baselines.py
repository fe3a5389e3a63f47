"""Baseline models: a constant rent and a median rent-per-square-foot heuristic."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.experiment import Experiment
from rentlens.functions.literals import constant
from rentlens.models.base import Regressor
from rentlens.operators.encoding import pivot_by_fit
from rentlens.operators.features import PREPARED, FeatureVector
from rentlens.operators.localities import (
    is_bucketed,
    lookup_locality,
    aggregate_within_buckets,
)
from rentlens.operators.quantiles import MEDIAN
from rentlens.operators.skew import lookup
from rentlens.settings import MIN_LOCALITY_ROWS
from rentlens.sources.scratch import COMPACT, stage
from rentlens.sources.store import Journal


@dataclass(frozen=True)
class ConstantParams:
    statistic: Literal["mean", "median"]


@dataclass(frozen=True)
class RuleParams:
    min_listings: int = MIN_LOCALITY_ROWS


@dataclass(frozen=True)
class ConstantRegressor(Regressor):
    """Predicts the mean or median training rent for every listing."""

    rents: list[list[float | None]]

    uses_features = False

    @classmethod
    def fit(cls, data: Experiment, candidates: Sequence[ConstantParams]) -> Self:
        def aggregate_rent_by_fit(statistic: str) -> dict[int, float]:
            if statistic == "mean":
                train_df = data.per_fit(data.training).where("split_name = 'train'")
                return dict(train_df.groupBy("fit").agg(F.avg("rent")).collect())
            medians_df = data.quantiles_per_fit(data.training, [], "rent", MEDIAN)
            return dict(medians_df.selectExpr("fit", "quantiles[0]").collect())

        candidate_rents = [
            aggregate_rent_by_fit(candidate.statistic) for candidate in candidates
        ]
        return cls(
            [
                [rents.get(fit) for rents in candidate_rents]
                for fit in range(len(data.fits))
            ]
        )

    def predict(self, df: DataFrame, vector: FeatureVector = PREPARED) -> DataFrame:
        rents = constant(self.rents, "array<array<double>>")[F.expr("fit")]
        return df.select("*", F.posexplode(rents).alias("candidate", "predicted_rent"))

    def select(self, candidate: int, n_fits: int) -> Self:
        return type(self)([[rents[candidate]] for rents in self.rents[:n_fits]])

    def save(self, journal: Journal) -> dict:
        return {"rents": self.rents}

    @classmethod
    def load(cls, journal: Journal, state: dict) -> Self:
        return cls(state["rents"])


def _compute_median_rates(data: Experiment) -> DataFrame:
    """Compute the median rent per square foot by ``fit``, ``rate_level`` and ``rate_key``.

    Bucketed localities are aggregated without a shuffle.
    """
    rate_expr = "rent / size_sqft"

    def aggregate_all_levels(train_df: DataFrame) -> DataFrame:
        levels_expr = "explode(array('overall', 'city', 'locality'))"
        exploded_df = (
            train_df.selectExpr("*", f"{levels_expr} AS rate_level")
            .selectExpr(
                "*",
                """CASE rate_level WHEN 'locality' THEN locality_key
                               WHEN 'city' THEN city ELSE '*' END AS rate_key""",
            )
            .where("rate_key IS NOT NULL")
        )
        return data.quantiles_per_fit(
            exploded_df, ["rate_level", "rate_key"], rate_expr, MEDIAN
        )

    def aggregate_localities(train_df: DataFrame, keys: list[str]) -> DataFrame:
        medians_df = data.quantiles_per_fit(
            train_df, keys, rate_expr, MEDIAN, gathered=True
        )
        key_exprs = "'locality' AS rate_level", "locality_key AS rate_key"
        return medians_df.selectExpr("* EXCEPT (locality_key)", *key_exprs)

    if not is_bucketed(data.training):
        return aggregate_all_levels(data.training)
    locality_rates_df, remaining_df = aggregate_within_buckets(
        data.training, aggregate_localities
    )
    return aggregate_all_levels(remaining_df).unionByName(locality_rates_df)


@dataclass(frozen=True)
class RuleRegressor(Regressor):
    """Predicts size times the locality's median rate, falling back to the city, then overall rate.

    ``rates`` has one row per ``fit``, ``rate_level`` and ``rate_key``. It grows with the number of
    localities, so it is kept as a DataFrame. ``overall_rates`` is a driver-side copy of each fit's
    overall rate.
    """

    rates: DataFrame
    overall_rates: list[float | None]
    min_listings: list[int]

    uses_features = False

    @classmethod
    def fit(cls, data: Experiment, candidates: Sequence[RuleParams]) -> Self:
        min_listings = [candidate.min_listings for candidate in candidates]
        medians_df = _compute_median_rates(data).where(
            f"rate_level != 'locality' OR n >= {min(min_listings)}"
        )
        select_exprs = (
            "* EXCEPT (n, quantiles)",
            "n AS n_train",
            "quantiles[0] AS median_rate",
        )
        rates = stage(medians_df.selectExpr(*select_exprs), COMPACT)
        overall = dict(
            rates.where("rate_level = 'overall'").select("fit", "median_rate").collect()
        )
        return cls(
            rates, [overall.get(fit) for fit in range(len(data.fits))], min_listings
        )

    def attach(self, df: DataFrame) -> DataFrame:
        def pivot_rates(level: str, key: str, **value_cols: str) -> DataFrame:
            rates = self.rates.where(f"rate_level = '{level}'").withColumnRenamed(
                "rate_key", key
            )
            return pivot_by_fit(rates, [key], len(self.overall_rates), **value_cols)

        locality_rates_df = pivot_rates(
            "locality", "locality_key", _sizes="n_train", _rates="median_rate"
        )
        city_rates_df = pivot_rates("city", "city", _city_rates="median_rate")
        df = lookup(lookup_locality(df, locality_rates_df), city_rates_df, ["city"])
        return df.withColumn(
            "_overall_rates", constant(self.overall_rates, "array<double>")
        )

    def predict(self, df: DataFrame, vector: FeatureVector = PREPARED) -> DataFrame:
        """Predict the rent for each candidate and add the ``rate_level`` that was used."""
        thresholds = ", ".join(map(str, self.min_listings))
        exploded_df = df.selectExpr(
            "*", f"posexplode(array({thresholds})) AS (candidate, _least)"
        )
        return exploded_df.selectExpr(
            "* EXCEPT (_least)",
            """CASE WHEN _sizes[fit] >= _least THEN 'locality'
                    WHEN _city_rates[fit] IS NOT NULL THEN 'city'
                    ELSE 'overall' END AS rate_level""",
            """size_sqft * CASE rate_level WHEN 'locality' THEN _rates[fit]
                                           WHEN 'city' THEN _city_rates[fit]
                                           ELSE _overall_rates[fit] END AS predicted_rent""",
        )

    def select(self, candidate: int, n_fits: int) -> Self:
        rates = self.rates.where(f"fit < {n_fits}")
        return type(self)(
            rates, self.overall_rates[:n_fits], [self.min_listings[candidate]]
        )

    def save(self, journal: Journal) -> dict:
        return {
            "rates": journal.write_rows(self.rates),
            "overall_rates": self.overall_rates,
            "min_listings": self.min_listings,
        }

    @classmethod
    def load(cls, journal: Journal, state: dict) -> Self:
        return cls(
            journal.read_rows(state["rates"]),
            state["overall_rates"],
            state["min_listings"],
        )
