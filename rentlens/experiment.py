"""Data shared by all models in a study: splits, folds and prepared features."""

from collections.abc import Callable, Hashable, Sequence
from fractions import Fraction
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.errors import InvalidInput
from rentlens.functions.barriers import pushdown_barrier
from rentlens.functions.targets import LOG_RENT, PLAIN_RENT, TargetTransform, to_target
from rentlens.operators import cleaning, encoding, features, localities, splitting
from rentlens.operators.bins import Bins, learn_bins
from rentlens.operators.quantiles import QUARTILES, compute_subset_quantiles
from rentlens.operators.skew import Step, reduce_by_key, tasks_and_hot_keys
from rentlens.session import concurrently, locked_cached_property
from rentlens.settings import CATEGORY_FIELDS, FOLDS, NUMBER_FIELDS, SEEDS
from rentlens.sources.scratch import COMPACT, stage

# The fold held out by each of a seed's fits. The full fit (no holdout) comes first.
NO_HOLDOUT = -1
FULL_FIT = (NO_HOLDOUT,)
FOLD_FITS = tuple(range(FOLDS))
FULL_AND_FOLD_FITS = FULL_FIT + FOLD_FITS

MODEL_INPUTS = ("listing_id", "rent", *NUMBER_FIELDS, *CATEGORY_FIELDS, "locality_key")

_LOCALITY_KEYS = ("seed", "locality_key")
_OUTLIER_COLUMNS = ("rate_lower", "rate_upper", "kept")
_SPLIT_COLUMNS = ("seed", *MODEL_INPUTS, "rent_bin", "split_name", *_OUTLIER_COLUMNS)


class Fit(NamedTuple):
    seed: int
    holdout: int


class Encodings(NamedTuple):
    """Log-rent moments over each fit's training rows, and the per-locality encoding table."""

    overall: encoding.Moments
    localities: DataFrame


class Experiment:
    """Lazily computed, memoized splits, folds and features for multiple seeds.

    A *fit* is one training set: a seed's training rows, optionally with one fold held out. Instead
    of looping over the fits, each row is replicated once per fit it belongs to and tagged with the
    ``fit`` index, so a single ``groupBy("fit")`` computes a statistic for all fits. Since
    everything is learned per fit, cross-validation refits the preprocessing along with the model.

    With ``training_only``, validation and test rows are not prepared. That is sufficient for
    scoring folds and for training models, which do their own preprocessing at prediction time.
    """

    def __init__(
        self,
        clean: DataFrame,
        seeds: Sequence[int] = SEEDS,
        holdouts: Sequence[int] = FULL_FIT,
        training_only: bool = False,
    ):
        self.spark = clean.sparkSession
        self.clean = clean
        self.seeds = tuple(seeds)
        self.holdouts = tuple(sorted(holdouts))
        self.training_only = training_only or NO_HOLDOUT not in self.holdouts
        self.fits = [
            Fit(seed, holdout) for holdout in self.holdouts for seed in self.seeds
        ]
        self.target_transform: TargetTransform = LOG_RENT
        self._shared: dict[Hashable, object] = {}
        self._locks: dict[Hashable, Lock] = {}

    @classmethod
    def from_listings(
        cls,
        listings: DataFrame,
        seeds: Sequence[int] = SEEDS,
        holdouts: Sequence[int] = FULL_FIT,
        training_only: bool = False,
    ) -> "Experiment":
        """Clean and stage the listings once, keeping the columns for models and market stats."""
        clean = cleaning.clean(listings).selectExpr(*MODEL_INPUTS, "area_locality")
        # Cluster similar listings so that downstream shuffles compress better.
        clustered = clean.sortWithinPartitions(
            F.xxhash64(*CATEGORY_FIELDS, "bhk", "bathroom")
        )
        staged = stage(splitting.with_digest_prefixes(clustered, seeds), COMPACT)
        return cls(staged, seeds, holdouts, training_only)

    def of_first_seed(self, holdouts: Sequence[int] = FULL_FIT) -> "Experiment":
        """Return an experiment for the first seed only, reusing the existing splits and folds."""
        single_seed = Experiment(self.clean, self.seeds[:1], holdouts)
        single_seed.splits = self.splits.where(f"seed = {self.seeds[0]}")
        has_required_rows = single_seed.training_only or not self.training_only
        if self.has_folds and single_seed.has_folds and has_required_rows:
            single_seed.by_locality = self.by_locality.where(f"seed = {self.seeds[0]}")
        return single_seed

    def for_target(self, transform: TargetTransform) -> "Experiment":
        """Return the variant of this experiment for the given target transform.

        Full fits always target-encode localities on log rent. Cross-validation fits refit the
        encoding on their own model's target.
        """
        can_reuse = transform == self.target_transform or not self.has_folds
        return self if can_reuse else self._for_plain_rent

    @locked_cached_property
    def _for_plain_rent(self) -> "Experiment":
        variant = Experiment(self.clean, self.seeds, self.holdouts, self.training_only)
        variant.target_transform = PLAIN_RENT
        variant.splits, variant.by_locality = self.splits, self.by_locality
        variant.size_fences, variant.vocabularies = self.size_fences, self.vocabularies
        return variant

    @locked_cached_property
    def for_constants(self) -> "Experiment":
        """The variant of this experiment for models trained on the target (rent) only.

        Its ``levels`` cover only the full fits, and are needed to validate the run reference.
        """
        full_fit = Experiment(self.clean, self.seeds)
        full_fit.kept = self.kept
        target_only = _TargetOnlyExperiment(self.clean, self.seeds, self.holdouts)
        target_only.levels = full_fit.levels
        target_only.kept = self.kept.select(
            "seed", "split_name", "city", "rent", "listing_id"
        )
        return target_only

    @locked_cached_property
    def _judge(self) -> Step:
        """A transform that replicates clean listings per seed and adds splits and outlier flags."""
        assign_splits = splitting.learn_stratified_split(self.clean, self.seeds)
        fences = splitting.compute_outlier_fences(assign_splits(self.clean))
        if not fences:
            raise InvalidInput(
                "There are too few clean listings to leave any for training."
            )
        return lambda listings: splitting.with_outlier_filter_flag(
            assign_splits(listings), fences
        )

    @locked_cached_property
    def splits(self) -> DataFrame:
        """One row per clean listing and seed, with its split and outlier filter flag."""
        return self._judge(self.clean).selectExpr(*_SPLIT_COLUMNS)

    @locked_cached_property
    def kept(self) -> DataFrame:
        """Each seed's training, validation and test rows after outlier filtering."""
        return self.splits.where("kept").selectExpr("seed", "split_name", *MODEL_INPUTS)

    def expected_listings(self, seed: int) -> DataFrame:
        """Return the ids expected in a seed's prepared data: clean listings minus outliers."""
        outliers = self.splits.where(f"seed = {seed} AND NOT kept").select("listing_id")
        return self.clean.select("listing_id").join(outliers, "listing_id", "left_anti")

    @locked_cached_property
    def by_locality(self) -> DataFrame:
        """The rows to prepare, staged by locality, with folds assigned to the training rows."""
        if len(self.seeds) > 1 and not self.training_only:
            return localities.store_listings_once(
                self.kept,
                self.clean,
                self.seeds,
                lambda df: self._judge(df).where("kept"),
            )
        df = (
            self.kept.where("split_name = 'train'") if self.training_only else self.kept
        )
        return localities.store_with_folds(df, self.clean)

    @locked_cached_property
    def folded(self) -> DataFrame:
        """Each seed's training rows with their shuffled ``position`` and their ``fold_no``."""
        return self.by_locality.where("split_name = 'train'")

    @property
    def has_folds(self) -> bool:
        return self.holdouts != FULL_FIT

    @property
    def training(self) -> DataFrame:
        """Each seed's training rows, with folds assigned only if some fit holds out a fold."""
        return (
            self.folded if self.has_folds else self.kept.where("split_name = 'train'")
        )

    @property
    def rows(self) -> DataFrame:
        """All rows used to train or evaluate any fit, once per seed."""
        return self._stored_rows if self.has_folds else self.kept

    @property
    def _stored_rows(self) -> DataFrame:
        return self.by_locality if NO_HOLDOUT in self.holdouts else self.folded

    def _fit_number(self, holdout_index: str) -> str:
        """Return SQL for the fit index of a row's seed and ``holdouts[holdout_index]``."""
        return f"{holdout_index} * {len(self.seeds)} + {splitting.seed_index_sql(self.seeds)}"

    def per_fit(self, df: DataFrame) -> DataFrame:
        """Replicate each seed's rows once per fit, adding ``fit`` and ``holdout`` columns.

        A fit's held-out fold gets the split name 'cv'. Validation and test rows are included only
        in the full fit.
        """
        holdouts_sql = ", ".join(map(str, self.holdouts))
        exploded = (
            df.selectExpr("*", f"posexplode(array({holdouts_sql})) AS (_turn, holdout)")
            .where(f"holdout = {NO_HOLDOUT} OR split_name = 'train'")
            .selectExpr("* EXCEPT (_turn)", f"{self._fit_number('_turn')} AS fit")
        )
        if not self.has_folds:
            return exploded
        return exploded.withColumn(
            "split_name", F.expr("if(fold_no = holdout, 'cv', split_name)")
        )

    def quantiles_per_fit(
        self,
        train_df: DataFrame,
        keys: Sequence[str],
        value: str,
        probabilities: Sequence[Fraction],
        gathered: bool = False,
    ) -> DataFrame:
        """Compute exact quantiles over the training rows of each ``fit``, sorting once per seed."""
        subsets = [
            "true" if fold == NO_HOLDOUT else f"fold_no != {fold}"
            for fold in self.holdouts
        ]
        quantiles_df = compute_subset_quantiles(
            train_df,
            ["seed", *keys],
            value,
            probabilities,
            subsets,
            gathered,
            repeated_by="seed",
        )
        return quantiles_df.selectExpr(
            f"{self._fit_number('subset')} AS fit", "* EXCEPT (subset)"
        )

    @locked_cached_property
    def levels(self) -> DataFrame:
        """The features selected for cities and category levels, per fit."""
        keys = ["seed", "split_name", *(["fold_no"] if self.has_folds else [])]
        counts = self.per_fit(features.count_categories(self.training, keys))
        return stage(
            features.select_level_features(counts.where("split_name = 'train'"))
        )

    @locked_cached_property
    def vocabularies(self) -> list[features.Vocabulary]:
        return features.collect_vocabularies(self.levels, len(self.fits))

    @locked_cached_property
    def size_fences(self) -> list[float | None]:
        quartiles = self.quantiles_per_fit(
            self.training, [], "log1p(size_sqft)", QUARTILES
        )
        return features.size_fences(quartiles, len(self.fits))

    def _sums(self, folds_df: DataFrame, *keys: str) -> DataFrame:
        train_df = self.per_fit(folds_df).where("split_name = 'train'")
        inner_folds_df = train_df.withColumn(
            "inner_fold", F.expr(pushdown_barrier(_inner_fold_expr("holdout")))
        )
        model_target, log_rent = (
            to_target(name, "rent") for name in (self.target_transform, LOG_RENT)
        )
        target = f"if(holdout = {NO_HOLDOUT}, {log_rent}, {model_target})"
        return encoding.aggregate_version_sums(inner_folds_df, ["fit", *keys], target)

    @locked_cached_property
    def overall(self) -> encoding.Moments:
        """The moments of log rent over each fit's training rows."""
        return encoding.compute_overall_moments(self._sums(self.folded), len(self.fits))

    def _shrunk(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return encoding.with_smoothed_encodings(self._sums(df, *keys), self.overall)

    @locked_cached_property
    def encodings(self) -> Encodings:
        """Full target encoding statistics for each locality. Rows are shuffled once per seed,
        before being replicated per fit."""

        def aggregate(df: DataFrame) -> DataFrame:
            folds_df = df.selectExpr(
                "*", "'train' AS split_name", f"position % {FOLDS} AS fold_no"
            )
            return self._shrunk(folds_df, _LOCALITY_KEYS)

        with_locality = self.folded.where(
            "split_name = 'train' AND locality_key IS NOT NULL"
        )
        projected = with_locality.select(*_LOCALITY_KEYS, "rent", "position")
        return Encodings(
            self.overall, reduce_by_key(projected, _LOCALITY_KEYS, aggregate)
        )

    @locked_cached_property
    def encoding_table(self) -> DataFrame:
        """Inference-time lookup of ``encoding`` by ``locality_key`` for each seed's first fit."""

        def aggregate(df: DataFrame, keys: list[str]) -> DataFrame:
            first_fits = self._shrunk(df, keys).where(f"fit < {len(self.seeds)}")
            return first_fits.selectExpr(
                "fit", *keys, f"encoding_{encoding.ALL_FOLDS} AS encoding"
            )

        return stage(localities.aggregate_by_locality(self.folded, aggregate), COMPACT)

    def _encoded(self) -> DataFrame:
        """Return each seed's rows with an ``encodings`` array of one locality encoding per fit."""
        version_columns = ", ".join(f"encoding_{k}" for k in encoding.VERSIONS)
        by_fit = F.expr(
            f"map_from_entries(collect_list((fit, array({version_columns})))) AS encodings"
        )

        def aggregate(df: DataFrame, keys: list[str]) -> DataFrame:
            return self._shrunk(df, keys).groupBy(keys).agg(by_fit)

        lookups_sql = ", ".join(
            f"encodings[{self._fit_number(str(holdout_index))}][{_inner_fold_expr(holdout)}]"
            for holdout_index, holdout in enumerate(self.holdouts)
        )
        joined = localities.with_locality_value(
            self._stored_rows, aggregate, "encodings"
        )
        encoded = joined.withColumn("encodings", F.expr(f"array({lookups_sql})"))
        return encoded.drop("locality_key")

    @locked_cached_property
    def prepared(self) -> DataFrame:
        """The rows of every fit with their features; training rows have cross-fitted encodings.

        Only the joined encodings are materialized, once per seed. All other features are cheaper
        to recompute on read than to write for every fit.
        """
        return self._with_features(lambda: stage(self._encoded(), COMPACT))

    def prepared_for_one_read(self) -> DataFrame:
        """Return ``prepared`` if cached; otherwise build it without materializing the encodings."""
        return (
            self.prepared
            if "prepared" in vars(self)
            else self._with_features(self._encoded)
        )

    def _with_features(self, encode: Callable[[], DataFrame]) -> DataFrame:
        encoded, size_fences, vocabularies = concurrently(
            self.spark, encode, lambda: self.size_fences, lambda: self.vocabularies
        )
        fit_encoding = f"encodings[fit div {len(self.seeds)}]"
        fallback = f"get(overall, {_inner_fold_expr('holdout')}).mean"
        df = encoding.with_overall_moments(self.per_fit(encoded), self.overall)
        df = df.withColumn(
            features.LOCALITY_FEATURE, F.expr(f"coalesce({fit_encoding}, {fallback})")
        )
        df = features.with_slots(
            features.with_numeric_features(df, size_fences), vocabularies
        )
        base_columns = [
            "fit",
            "seed",
            "holdout",
            "listing_id",
            "split_name",
            "city",
            "rent",
        ]
        return df.selectExpr(*base_columns, *features.FEATURE_COLUMNS)

    def bins(self, cuts: int) -> list[Bins]:
        """Return the histogram bins for each fit, at most ``cuts`` per feature."""
        train_df = self.prepared.where("split_name = 'train'")
        return self.shared(
            (Bins, cuts), lambda: learn_bins(train_df, self.vocabularies, cuts)
        )

    def shared[T](self, key: Hashable, factory: Callable[[], T]) -> T:
        """Return the result of ``factory``, computed once per ``key`` and shared across models."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._shared:
                self._shared[key] = factory()
        return self._shared[key]


class _TargetOnlyExperiment(Experiment):
    """An experiment with rows narrow enough to assign folds directly, avoiding a second shuffle."""

    @locked_cached_property
    def folded(self) -> DataFrame:
        num_tasks, _ = tasks_and_hot_keys(self.clean, ["listing_id"])
        train_df = self.kept.where("split_name = 'train'").drop("split_name")
        staged = stage(
            splitting.with_folds(train_df, num_tasks).drop("position"), COMPACT
        )
        return staged.withColumn("split_name", F.lit("train"))

    @property
    def _stored_rows(self) -> DataFrame:
        held_out = self.kept.where("split_name != 'train'")
        return self.folded.unionByName(held_out, allowMissingColumns=True)


def _inner_fold_expr(holdout: int | str) -> str:
    """Return SQL for a row's inner fold, reassigned after excluding the ``holdout`` fold.

    The shuffled order is preserved, so the new position is the old one minus the number of
    preceding held-out rows, and no re-sort is needed. Rows outside the fit's training set get
    ``ALL_FOLDS``.
    """
    skipped = f"if({holdout} = {NO_HOLDOUT}, 0, (position + {FOLDS - 1} - {holdout}) div {FOLDS})"
    return f"if(fold_no != {holdout}, int((position - {skipped}) % {FOLDS}), {encoding.ALL_FOLDS})"
