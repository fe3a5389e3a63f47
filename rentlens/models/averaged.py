"""The ensemble saved for inference: one member per seed, each with its own preprocessing."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.errors import DataMismatchError, MissingInputError
from rentlens.experiment import NO_HOLDOUT, Experiment
from rentlens.functions.literals import constant
from rentlens.functions.numbers import is_finite
from rentlens.models.base import Regressor
from rentlens.models.registry import FAMILIES, ModelSpec, fit_family
from rentlens.operators import features
from rentlens.operators.encoding import ALL_FOLDS, pivot_by_fit
from rentlens.operators.skew import lookup
from rentlens.operators.splitting import seed_index_sql
from rentlens.sources.store import Journal, Store

# Small, zero and negative sizes are scorable because they are clipped to the lower size fence.
IS_SCORABLE = f"({is_finite('size_sqft')} AND bhk >= 0 AND bathroom >= 0) IS TRUE"


@dataclass(frozen=True)
class Preprocessor:
    """Preprocessing state fitted on each seed's training set, used to transform unseen listings.
    The locality ``encodings`` grow with the data, so they are kept as a DataFrame."""

    vocabularies: list[features.Vocabulary]
    size_fences: list[float]
    mean_log_rents: list[float]
    encodings: DataFrame

    @classmethod
    def of(cls, data: Experiment) -> Self:
        n_members = len(data.seeds)
        return cls(
            data.vocabularies[:n_members],
            data.size_fences[:n_members],
            [
                stats_by_fold[ALL_FOLDS]["mean"]
                for stats_by_fold in data.overall[:n_members]
            ],
            data.encoding_table,
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Join every ensemble member's locality encoding onto ``df``."""
        n_members = len(self.vocabularies)
        encodings = pivot_by_fit(
            self.encodings, ["locality_key"], n_members, _encodings="encoding"
        )
        return lookup(df, encodings, ["locality_key"])

    def transform(self, joined_df: DataFrame) -> DataFrame:
        """Add feature columns using the ensemble member indexed by each row's ``fit`` column."""
        fallback = constant(self.mean_log_rents, "array<double>")[F.expr("fit")]
        encoded_df = joined_df.withColumn(
            features.LOCALITY_FEATURE, F.coalesce(F.expr("_encodings[fit]"), fallback)
        )
        features_df = features.with_numeric_features(encoded_df, self.size_fences)
        return features.with_slots(features_df, self.vocabularies)

    def save(self, journal: Journal) -> dict:
        return {
            "vocabularies": [asdict(vocabulary) for vocabulary in self.vocabularies],
            "size_fences": self.size_fences,
            "mean_log_rents": self.mean_log_rents,
            "encodings": journal.write_rows(self.encodings),
        }

    @classmethod
    def load(cls, journal: Journal, state: dict) -> Self:
        return cls(
            [
                features.Vocabulary(**vocab_state)
                for vocab_state in state["vocabularies"]
            ],
            state["size_fences"],
            state["mean_log_rents"],
            journal.read_rows(state["encodings"]),
        )


@dataclass(frozen=True)
class AveragedModel:
    """An ensemble that averages the rent predictions of its per-seed members.

    Nearly every listing is in some seed's training set, so never evaluate the average on a split.
    Use ``test_predictions`` to avoid data leakage. ``profile`` holds the error bands for prediction
    intervals, and ``results`` holds the model's values in the results table.
    """

    spec: ModelSpec
    seeds: list[int]
    regressor: Regressor
    preprocessor: Preprocessor | None
    profile: list[dict] | None = None
    results: dict[str, str] | None = None

    @classmethod
    def of(
        cls, data: Experiment, spec: ModelSpec, regressor: Regressor, candidate: int
    ) -> Self:
        """Build the ensemble for one candidate from a regressor fitted on ``data``."""
        if NO_HOLDOUT not in data.holdouts:
            raise ValueError(
                "Members need an experiment with fits that hold no fold out."
            )
        preprocessor = Preprocessor.of(data) if regressor.uses_features else None
        members = regressor.select(candidate, len(data.seeds))
        return cls(spec, list(data.seeds), members, preprocessor)

    @classmethod
    def fit(cls, data: Experiment, spec: ModelSpec) -> Self:
        return cls.of(data, spec, fit_family(data, [spec]), 0)

    @property
    def rent_columns(self) -> list[str]:
        return [f"rent_{seed}" for seed in self.seeds]

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the lookup tables needed for scoring, once for all ensemble members."""
        encoded_df = self.preprocessor.attach(df) if self.preprocessor else df
        return self.regressor.attach(encoded_df)

    def prepare(self, joined_df: DataFrame) -> DataFrame:
        """Preprocess each row for the ensemble member indexed by its ``fit`` column."""
        return (
            self.preprocessor.transform(joined_df) if self.preprocessor else joined_df
        )

    def price(self, df: DataFrame) -> DataFrame:
        """Score cleaned listings, adding each member's ``rent_<seed>`` and their mean, min and max
        (``predicted_rent``, ``seed_low``, ``seed_high``). All are null for unscorable rows.
        """
        joined_df = self.attach(df)
        return self.price_attached(joined_df).drop(
            *set(joined_df.columns) - set(df.columns)
        )

    def price_attached(self, df: DataFrame) -> DataFrame:
        """Like ``price``, but for a DataFrame already joined by ``attach``."""
        rent_cols = self.rent_columns
        return self.regressor.price_members(
            df, self.prepare, rent_cols, IS_SCORABLE
        ).selectExpr(
            "*",
            f"({' + '.join(rent_cols)}) / {len(rent_cols)} AS predicted_rent",
            f"array_min(array({', '.join(rent_cols)})) AS seed_low",
            f"array_max(array({', '.join(rent_cols)})) AS seed_high",
        )

    def split_rows(self, data: Experiment, split_name: str) -> DataFrame:
        """Return a held-out split for each seed in ``data``, preprocessed by that seed's member.

        Raises ``DataMismatchError`` if a seed has no member, or if its current features differ from
        those the member was trained on.
        """
        for index, seed in enumerate(data.seeds):
            if seed not in self.seeds:
                raise DataMismatchError(
                    f"The model '{self.spec.key}' has no member for seed {seed}."
                )
            if (
                self.preprocessor
                and self.feature_names(seed) != data.vocabularies[index].names
            ):
                raise DataMismatchError(
                    f"Seed {seed}: the model '{self.spec.key}' was trained on other features than "
                    "these listings give. Train it again."
                )
        split_df = data.kept.where(f"split_name = '{split_name}'").selectExpr(
            "*", "rent AS actual_rent", f"{seed_index_sql(self.seeds)} AS fit"
        )
        return self.prepare(self.attach(split_df))

    def feature_names(self, seed: int) -> list[str]:
        return self.preprocessor.vocabularies[self.seeds.index(seed)].names

    def test_predictions(self, data: Experiment) -> DataFrame:
        """Predict rents for each seed's test set using only that seed's member."""
        return self.regressor.predict(self.split_rows(data, "test"))

    def save(self, store: Store) -> None:
        journal = store.journal(f"models/{self.spec.key}")
        journal.record(
            {
                **asdict(self.spec),
                "family": self.spec.family,
                "seeds": self.seeds,
                "profile": self.profile,
                "results": self.results,
                "preprocessor": self.preprocessor and self.preprocessor.save(journal),
                "regressor": self.regressor.save(journal),
            }
        )

    @classmethod
    def load(cls, store: Store, key: str, version: int | None = None) -> Self:
        """Load the model saved under ``key``, defaulting to the latest version."""
        journal = store.journal(f"models/{key}")
        state = journal.entry(version)
        if state is None:
            raise MissingInputError(
                f"No model '{key}' is saved in {store.folder.path}. Train it first."
            )
        params_cls, regressor_cls = FAMILIES[state["family"]]
        return cls(
            ModelSpec(
                key, state["name"], params_cls(**state["settings"]), state["source"]
            ),
            state["seeds"],
            regressor_cls.load(journal, state["regressor"]),
            state["preprocessor"] and Preprocessor.load(journal, state["preprocessor"]),
            state["profile"],
            state["results"],
        )
