"""Bucket split listings by locality, so per-locality aggregations and joins avoid reshuffling them.

``_lane`` is the salt. A locality's rows normally share one bucket, with salt 0. Rows with a hot key
(a locality too large for one task) or a null key are salted across all buckets.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.operators.skew import Step, has_small_sources, lookup, tasks_and_hot_keys
from rentlens.operators.splitting import seed_index_sql, with_folds
from rentlens.settings import FOLDS
from rentlens.sources.scratch import COMPACT, stage, stage_bucketed

_KEY = ["locality_key"]
_SALTED_KEY = [*_KEY, "_lane"]
_ROW_BUCKET_KEYS = ["listing_id", "seed", "_bucket"]

_SALTS_PER_BUCKET = 8
_SMALL_TABLE_BUCKETS = 4
_MAX_BUCKETS = 100_000

# During the shuffle, ``_mark`` encodes a row's split as a 1-based index into this array. Higher
# values encode training row positions.
_SPLITS = "array('train', 'val', 'test')"
_FIRST_POSITION = 4

# Aggregates bucketed rows by the given key columns and keeps those columns in the result.
Reduce = Callable[[DataFrame, list[str]], DataFrame]


def _plan_buckets(clean: DataFrame) -> tuple[Step, int]:
    """Return a transform that adds ``_lane`` and ``_bucket``, and the number of buckets."""
    needs_salt, buckets = F.isnull("locality_key"), _SMALL_TABLE_BUCKETS
    if not has_small_sources(clean):
        n_tasks, is_hot = tasks_and_hot_keys(clean, _KEY)
        needs_salt = needs_salt if is_hot is None else needs_salt | is_hot
        buckets = min(n_tasks, _MAX_BUCKETS)
    salt = F.expr(f"1 + pmod(hash(listing_id), {_SALTS_PER_BUCKET * buckets})")

    def with_bucket(df: DataFrame) -> DataFrame:
        salted_df = df.withColumn("_lane", F.when(needs_salt, salt).otherwise(0))
        return salted_df.withColumn(
            "_bucket", F.pmod(F.hash(*_SALTED_KEY), F.lit(buckets))
        )

    return with_bucket, buckets


def _positions(bucketed_df: DataFrame, buckets: int) -> DataFrame:
    """Return each training row's ``_ROW_BUCKET_KEYS``, with its position encoded in ``_mark``."""
    folds_df = with_folds(
        bucketed_df.where("split_name = 'train'").select(_ROW_BUCKET_KEYS), buckets
    )
    # Both outer and inner fold assignments repeat every FOLDS**2 positions.
    return folds_df.selectExpr(
        *_ROW_BUCKET_KEYS, f"int({_FIRST_POSITION} + position % {FOLDS**2}) AS _mark"
    )


def _stage_by_locality(partitioned_df: DataFrame, buckets: int) -> DataFrame:
    folds_df = partitioned_df.selectExpr("*", f"position % {FOLDS} AS fold_no")
    return stage_bucketed(folds_df, buckets, _SALTED_KEY, [*_KEY, "listing_id", "seed"])


def store_with_folds(df: DataFrame, clean: DataFrame) -> DataFrame:
    """Stage ``df``, the per-seed rows of the ``clean`` listings, with ``position`` and ``fold_no``
    set on training rows.

    Folds are assigned using only the IDs. The other columns are shuffled once, with a listing's
    rows for all seeds adjacent, so they compress to little more than a single row.
    """
    with_bucket, buckets = _plan_buckets(clean)
    bucketed_df = with_bucket(df)
    # A listing's rows now differ only in two leading numbers, so their string offsets match.
    data_columns = [
        name
        for name in bucketed_df.columns
        if name not in ("seed", "split_name", "_bucket")
    ]
    split_code = f"int(array_position({_SPLITS}, split_name)) AS _mark"
    encoded_df = bucketed_df.selectExpr("seed", split_code, *data_columns, "_bucket")
    position = F.expr(
        f"max(if(_mark >= {_FIRST_POSITION}, _mark - {_FIRST_POSITION}, NULL))"
    )
    # A join would partition both sides by listing and require a second shuffle into buckets.
    partitioned_df = (
        encoded_df.unionByName(
            _positions(bucketed_df, buckets), allowMissingColumns=True
        )
        .repartitionById(buckets, "_bucket")
        .withColumn("position", position.over(Window.partitionBy(_ROW_BUCKET_KEYS)))
        .where(f"_mark < {_FIRST_POSITION}")
        .selectExpr(
            "seed",
            f"element_at({_SPLITS}, _mark) AS split_name",
            *data_columns,
            "position",
        )
    )
    return _stage_by_locality(partitioned_df, buckets)


def store_listings_once(
    df: DataFrame, clean: DataFrame, seeds: Sequence[int], expand_by_seed: Step
) -> DataFrame:
    """Variant of ``store_with_folds`` for when ``df`` has nearly every listing for every seed.

    ``expand_by_seed`` generates the per-seed rows after the listings are shuffled into buckets.
    Expanding before the shuffle would multiply each task's data and cause spills.
    """
    with_bucket, buckets = _plan_buckets(clean)
    columns = [name for name in df.columns if name not in ("seed", "split_name")]
    # Pack seed and position into one integer, which compresses better than two in the shuffle.
    packed_position = (
        f"(_mark - {_FIRST_POSITION}) * {len(seeds)} + {seed_index_sql(seeds)} AS _mark"
    )
    positions_df = _positions(with_bucket(df), buckets).selectExpr(
        packed_position, "listing_id", "_bucket"
    )
    listing_window = Window.partitionBy("listing_id", "_bucket")
    seed_positions = [
        F.expr(
            f"max(if(_mark % {len(seeds)} = {i}, int(_mark div {len(seeds)}), NULL))"
        )
        for i in range(len(seeds))
    ]
    listings_df = (
        positions_df.unionByName(
            with_bucket(clean.select(columns)), allowMissingColumns=True
        )
        .repartitionById(buckets, "_bucket")
        .withColumn(
            "_positions",
            F.array(*[position.over(listing_window) for position in seed_positions]),
        )
        .where("_mark IS NULL")
    )
    position = f"_positions[{seed_index_sql(seeds)}] AS position"
    partitioned_df = expand_by_seed(listings_df).selectExpr(
        "seed", "split_name", *columns, "_lane", position
    )
    return _stage_by_locality(partitioned_df, buckets)


def _reduce_localities(
    bucketed_df: DataFrame, reduce: Reduce
) -> tuple[DataFrame, DataFrame]:
    """Return separate aggregates for unsalted and salted localities."""
    salted_df = bucketed_df.where("_lane > 0 AND locality_key IS NOT NULL")
    return reduce(bucketed_df.where("_lane = 0"), _SALTED_KEY), reduce(salted_df, _KEY)


def aggregate_by_locality(bucketed_df: DataFrame, reduce: Reduce) -> DataFrame:
    """Aggregate the bucketed rows of each locality with ``reduce``."""
    unsalted_agg_df, salted_agg_df = _reduce_localities(bucketed_df, reduce)
    return unsalted_agg_df.drop("_lane").unionByName(salted_agg_df)


def is_bucketed(df: DataFrame) -> bool:
    """Return whether ``df`` is bucketed by locality and large enough to make shuffles costly."""
    return "_lane" in df.columns and not has_small_sources(df)


def aggregate_within_buckets(
    bucketed_df: DataFrame, reduce: Reduce
) -> tuple[DataFrame, DataFrame]:
    """Return the aggregates of unsalted localities, along with all input rows, where
    ``locality_key`` is set to null for the localities already aggregated."""
    masked_df = bucketed_df.withColumn(
        "locality_key", F.expr("if(_lane > 0, locality_key, NULL)")
    )
    return reduce(bucketed_df.where("_lane = 0"), _SALTED_KEY).drop("_lane"), masked_df


def with_locality_value(bucketed_df: DataFrame, reduce: Reduce, name: str) -> DataFrame:
    """Add the column ``name`` from each row's locality aggregate, or null if there is none.
    ``reduce`` must return at most one row per locality."""
    unsalted_agg_df, salted_agg_df = _reduce_localities(bucketed_df, reduce)
    joined_df = bucketed_df.join(
        unsalted_agg_df.hint("shuffle_hash"), _SALTED_KEY, "left"
    )
    combined_df = lookup(
        joined_df, salted_agg_df.withColumnRenamed(name, "_of_spread"), _KEY
    )
    return combined_df.withColumn(name, F.coalesce(name, "_of_spread")).drop(
        "_of_spread", "_lane"
    )


def lookup_locality(df: DataFrame, table: DataFrame) -> DataFrame:
    """Run ``lookup`` on ``locality_key`` without reshuffling rows already bucketed by locality."""
    if not is_bucketed(df):
        return lookup(df, table, _KEY)
    lookup_df = stage(table.withColumn("_lane", F.lit(0)), COMPACT)
    unsalted_df = df.where("_lane = 0").join(
        lookup_df.hint("shuffle_hash"), _SALTED_KEY, "left"
    )
    return unsalted_df.unionByName(
        lookup(df.where("_lane > 0"), lookup_df.drop("_lane"), _KEY)
    )
