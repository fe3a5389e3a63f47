"""Feature engineering for listings, fitted on training rows only.

Rows carry a ``fit`` index, one per seed and fold, and all fits are learned in the same pass. In
order, the features are: bedrooms, bathrooms, the logarithms of size, bedrooms and bathrooms; a
log-size interaction per city; one-hot category levels; and the locality target encoding.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.literals import constant
from rentlens.operators.skew import lookup
from rentlens.settings import CATEGORY_FIELDS, MIN_LEVEL_ROWS, SIZE_CLIP_IQR_MULTIPLIER
from rentlens.sources.scratch import stage

NUMERIC_FEATURES = ("bhk", "bathroom", "log_size", "log_bhk", "log_bath")
LOCALITY_FEATURE = "locality_target_enc"

# Fields with up to this many levels use a map literal. Higher-cardinality fields use a join.
_MAX_LITERAL_LEVELS = 64

NO_SLOT = -1


@dataclass(frozen=True)
class FeatureVector:
    """A sparse vector of (slot, value) SQL expressions, where a slot is a feature index.

    A listing sets at most twelve features regardless of the total, so the sparse form keeps plans
    and shuffles the same size for any number of cities and levels. Pairs whose slot is
    ``NO_SLOT`` are ignored, and unset features are 0.
    """

    pairs: tuple[tuple[str, str], ...]

    @property
    def slots(self) -> str:
        return f"array({', '.join(slot for slot, _ in self.pairs)})"

    @property
    def values(self) -> str:
        return f"array({', '.join(value for _, value in self.pairs)})"

    @property
    def stacked(self) -> str:
        """A SQL ``stack`` expression that generates one row per pair."""
        return f"stack({len(self.pairs)}, {', '.join(', '.join(pair) for pair in self.pairs)})"

    def at(self, target_slot: str) -> str:
        """Return SQL for the feature value at ``target_slot``."""
        cases = " ".join(f"WHEN {slot} THEN {value}" for slot, value in self.pairs)
        return f"CASE {target_slot} {cases} ELSE 0D END"

    @property
    def dense(self) -> str:
        """SQL for the dense feature array. Slots must be ascending and end at the last feature."""
        segments, previous_slots = [], [str(NO_SLOT)] * 2
        for slot, value in self.pairs:
            zeros = (
                f"array_repeat(0D, {slot} - greatest({', '.join(previous_slots)}) - 1)"
            )
            segments.append(f"{zeros}, array_repeat({value}, int({slot} != {NO_SLOT}))")
            previous_slots.append(slot)
        return f"concat({', '.join(segments)})"

    def dot(self, weights: str) -> str:
        """Return SQL for the dot product with the array ``weights``."""
        return " + ".join(
            f"if({slot} = {NO_SLOT}, 0D, {weights}[{slot}] * {value})"
            for slot, value in self.pairs
        )

    def replacing(self, target_slot: str, value: str) -> "FeatureVector":
        """Return a copy with the feature at ``target_slot`` set to ``value``."""
        masked_pairs = [
            (f"if({slot} = {target_slot}, {NO_SLOT}, {slot})", old)
            for slot, old in self.pairs
        ]
        return FeatureVector((*masked_pairs, (target_slot, value)))


# The feature vector of a prepared table, and its underlying columns.
PREPARED = FeatureVector(
    (
        *[(str(slot), f"double({name})") for slot, name in enumerate(NUMERIC_FEATURES)],
        ("size_slot", "double(log_size)"),
        *[(f"{field}_slot", "1D") for field in CATEGORY_FIELDS],
        ("locality_slot", LOCALITY_FEATURE),
    )
)
SLOT_COLUMNS = (
    "size_slot",
    *[f"{field}_slot" for field in CATEGORY_FIELDS],
    "locality_slot",
)
FEATURE_COLUMNS = (*NUMERIC_FEATURES, *SLOT_COLUMNS, LOCALITY_FEATURE)

# Indices of correlated pairs in PREPARED: rooms, size and city, other categories, locality.
RELATED_PAIRS = ((0, 1, 3, 4), (2, 5, 6), (7, 8, 9, 10), (11,))


@dataclass(frozen=True)
class Vocabulary:
    """The cities and category levels encoded as features, learned from one fit's training rows.

    ``pooled`` lists the fields with infrequent levels. These levels share one feature, which also
    covers unseen and null values; in other fields such values are encoded as all zeros.
    """

    cities: list[str]
    levels: dict[str, list[str]]
    pooled: list[str]

    @property
    def names(self) -> list[str]:
        """All feature names, in slot order."""
        names = [*NUMERIC_FEATURES, *[f"logsize_x_{city}" for city in self.cities]]
        for field in CATEGORY_FIELDS:
            names += [f"{field}={level}" for level in self.levels[field]]
            if field in self.pooled:
                names.append(f"{field}_infrequent")
        return [*names, LOCALITY_FEATURE]

    def slot_lookups(self) -> dict[str, dict]:
        """Return the value-to-slot mapping and the fallback slot for each field's slot column."""
        slot_by_name = {name: index for index, name in enumerate(self.names)}
        lookups = {
            f"{field}_slot": {
                "known": {
                    level: slot_by_name[f"{field}={level}"]
                    for level in self.levels[field]
                },
                "other": slot_by_name.get(f"{field}_infrequent", NO_SLOT),
            }
            for field in CATEGORY_FIELDS
        }
        size_slots = {city: slot_by_name[f"logsize_x_{city}"] for city in self.cities}
        lookups["size_slot"] = {"known": size_slots, "other": NO_SLOT}
        return lookups


def safe_column_name(feature: str) -> str:
    """Sanitise a feature name to ASCII letters, digits and underscores."""
    return re.sub(r"\W+", "_", feature, flags=re.ASCII).strip("_")


def count_categories(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows for each combination of category levels."""
    return df.groupBy(*keys, *CATEGORY_FIELDS).count()


def count_levels(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum ``count_categories`` output as ``n``, per ``field_name`` and non-null ``level_name``."""
    return (
        counts_df.unpivot(
            [*keys, "count"], list(CATEGORY_FIELDS), "field_name", "level_name"
        )
        .where("level_name IS NOT NULL")
        .groupBy(*keys, "field_name", "level_name")
        .agg(F.expr("sum(count) AS n"))
    )


def select_level_features(counts_df: DataFrame) -> DataFrame:
    """Select the levels to encode for each ``fit``, from ``count_categories`` of its training rows.

    Returns every city and every other ``level`` flagged ``is_common``. A field's remaining
    infrequent levels are pooled into one row with an empty level.
    """
    return (
        count_levels(counts_df, ["fit"])
        .selectExpr(
            "fit",
            "field_name",
            f"n >= {MIN_LEVEL_ROWS} AS is_common",
            "if(is_common OR field_name = 'city', level_name, '') AS level",
        )
        .distinct()
    )


def feature_names(levels_df: DataFrame, n_fits: int) -> DataFrame:
    """List each fit's features from ``select_level_features`` output. Names determine order."""
    level_names_df = levels_df.selectExpr(
        "fit",
        """stack(2, if(field_name = 'city', 'logsize_x_' || level, NULL),
                    field_name || if(is_common, '=' || level, '_infrequent')) AS feature""",
    )
    fixed_names = constant([*NUMERIC_FEATURES, LOCALITY_FEATURE], "array<string>")
    fixed_df = levels_df.sparkSession.range(0, n_fits, 1, 1).select(
        F.expr("int(id)"), F.explode(fixed_names)
    )
    return (
        level_names_df.where(f"feature IS NOT NULL AND fit < {n_fits}")
        .distinct()
        .union(fixed_df)
    )


def collect_vocabularies(levels_df: DataFrame, n_fits: int) -> list[Vocabulary]:
    """Collect ``select_level_features`` output into per-fit vocabularies, kept with each model."""
    vocabularies = [
        Vocabulary([], {f: [] for f in CATEGORY_FIELDS}, []) for _ in range(n_fits)
    ]
    for fit, field, is_common, level in sorted(
        levels_df.collect(), key=lambda row: row.level
    ):
        vocabulary = vocabularies[fit]
        if field == "city":
            vocabulary.cities.append(level)
        if is_common:
            vocabulary.levels[field].append(level)
        elif field not in vocabulary.pooled:
            vocabulary.pooled.append(field)
    return vocabularies


def size_fences(quartiles_df: DataFrame, n_fits: int) -> list[float | None]:
    """Return each fit's lower Tukey fence on log size, in sq ft. Smaller sizes have lost digits."""
    fences_df = quartiles_df.selectExpr(
        "fit",
        f"expm1(quantiles[0] - {SIZE_CLIP_IQR_MULTIPLIER}D * (quantiles[1] - quantiles[0]))",
    )
    fence_by_fit = dict(fences_df.collect())
    return [fence_by_fit.get(fit) for fit in range(n_fits)]


def with_numeric_features(df: DataFrame, fences: Sequence[float | None]) -> DataFrame:
    """Clip sizes to the lower fence of the row's fit and add the log-transformed features."""
    with_fence_df = df.withColumn(
        "size_fence", constant(fences, "array<double>")[F.expr("fit")]
    )
    clipped_size = "greatest(size_sqft, size_fence)"
    return with_fence_df.withColumns(
        {
            "clipped_size": F.expr(clipped_size),
            "log_size": F.expr(f"log1p({clipped_size})"),
            "log_bhk": F.expr("log1p(bhk)"),
            "log_bath": F.expr("log1p(bathroom)"),
        }
    )


def _with_slot(
    df: DataFrame, name: str, field: str, lookups: Sequence[dict]
) -> DataFrame:
    fit = F.col("fit")
    slot_maps = [entry["known"] for entry in lookups]
    default_slot = constant([entry["other"] for entry in lookups], "array<int>")[fit]
    if max(map(len, slot_maps)) <= _MAX_LITERAL_LEVELS:
        slot = constant(slot_maps, "array<map<string,int>>")[fit][F.col(field)]
        return df.withColumn(name, F.coalesce(slot, default_slot))
    levels = sorted(set().union(*slot_maps))
    slots = [[slot_map.get(level) for slot_map in slot_maps] for level in levels]
    table = pa.table({field: levels, "_slots": pa.array(slots, pa.list_(pa.int32()))})
    joined_df = lookup(df, stage(df.sparkSession.createDataFrame(table)), [field])
    return joined_df.withColumn(
        name, F.coalesce(F.col("_slots")[fit], default_slot)
    ).drop("_slots")


def with_slots(df: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Add the ``SLOT_COLUMNS`` using the vocabulary of each row's fit."""
    lookups = [vocabulary.slot_lookups() for vocabulary in vocabularies]
    source_fields = {
        "size_slot": "city",
        **{f"{field}_slot": field for field in CATEGORY_FIELDS},
    }
    for name, field in source_fields.items():
        df = _with_slot(df, name, field, [fit_lookups[name] for fit_lookups in lookups])
    last_slots = constant(
        [len(vocabulary.names) - 1 for vocabulary in vocabularies], "array<int>"
    )
    return df.withColumn("locality_slot", last_slots[F.col("fit")])


def one_hot_levels(df: DataFrame) -> DataFrame:
    """Return the training count, held-out count and one-hot feature for each level in one fit."""
    levels_df = stage(
        count_levels(count_categories(df, ["split_name"]), ["split_name"])
        .groupBy("field_name", "level_name")
        .agg(
            F.expr("sum(if(split_name = 'train', n, 0)) AS n_train"),
            F.expr("sum(if(split_name = 'train', 0, n)) AS n_held_out"),
        )
    )
    level_feature = F.when(
        F.expr(f"n_train >= {MIN_LEVEL_ROWS}"),
        F.expr("field_name || '=' || level_name"),
    )
    infrequent_df = levels_df.where(f"n_train BETWEEN 1 AND {MIN_LEVEL_ROWS - 1}")
    pooled_fields = infrequent_df.agg(F.collect_set("field_name")).scalar()
    is_pooled = F.array_contains(pooled_fields, F.col("field_name"))
    return levels_df.withColumn(
        "feature", level_feature.when(is_pooled, F.expr("field_name || '_infrequent'"))
    )
