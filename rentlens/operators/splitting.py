"""Reproducible train/validation/test splits, outlier filtering, and cross-validation folds.

All randomness comes from hashing the seed and the listing id, so results do not depend on row
order or file layout.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, combinations, groupby, pairwise, product
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.barriers import pushdown_barrier
from rentlens.functions.literals import constant, create_literal_df
from rentlens.functions.numbers import count_true
from rentlens.operators.ordering import with_running_aggregates, with_shuffled_position
from rentlens.operators.quantiles import QUARTILES, quantiles
from rentlens.operators.skew import Step, lookup, max_group_rows
from rentlens.settings import (
    OUTLIER_IQR_MULTIPLIER,
    FOLDS,
    RENT_BINS,
    SIZE_CLIP_IQR_MULTIPLIER,
    TEST_SHARE,
    VAL_SHARE_OF_REST,
)
from rentlens.sources.scratch import stage

ROLES = ("train", "val", "test", "dropped")

_LOG_RATE = "ln(rent / size_sqft)"

# A cutoff is a listing's sort key within its bin. The prefix is the digest's first byte.
_PREFIXES = 256
_CUT_TYPE = "struct<prefix: int, digest: string, listing_id: bigint>"


def seed_index_sql(seeds: Sequence[int]) -> str:
    """Return a SQL expression for the 0-based index of the ``seed`` column's value in ``seeds``."""
    return f"CASE seed {' '.join(f'WHEN {seed} THEN {i}' for i, seed in enumerate(seeds))} END"


def compute_rent_edges(listings: DataFrame) -> list[float]:
    """Return the rent bin edges: the distinct deciles, or the same rent twice if all are equal."""
    probabilities = [Fraction(i, RENT_BINS) for i in range(RENT_BINS + 1)]
    quantile_rows = quantiles(listings, [], "rent", probabilities).collect()
    edges = sorted(set(quantile_rows[0].quantiles)) if quantile_rows else []
    return edges * 2 if len(edges) == 1 else edges


def _with_rent_bin(listings: DataFrame, edges: Sequence[float]) -> DataFrame:
    """Add ``rent_bin``. A rent on a bin edge falls in the lower bin."""
    return listings.withColumn(
        "rent_bin", F.expr(count_true(f"rent > {e!r}D" for e in edges[1:-1]))
    )


def compute_rent_bins(listings: DataFrame) -> DataFrame:
    """Return the rent bins used for stratification, with their edges and listing counts."""
    edges = compute_rent_edges(listings)
    bins = create_literal_df(
        listings.sparkSession,
        [(rent_bin, *bounds) for rent_bin, bounds in enumerate(pairwise(edges))],
        "rent_bin int, lower_edge double, upper_edge double",
    )
    counts = (
        _with_rent_bin(listings, edges)
        .groupBy("rent_bin")
        .agg(F.expr("count(*) AS n_listings"))
    )
    return bins.join(counts, "rent_bin", "left").fillna({"n_listings": 0})


def _digest_sql(seed: int | str) -> str:
    return f"md5(concat({seed}, '|', listing_id))"


def with_digest_prefixes(listings: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """Add a column with the first byte of each seed's digest, unless it already exists.

    That byte determines the split of nearly every listing, so storing it avoids most rehashing.
    """
    prefixes = {
        f"_prefix_{seed}": f"int(conv(left({_digest_sql(seed)}, 2), 16, 10))"
        for seed in seeds
    }
    return listings.withColumns(
        {
            name: F.expr(prefix)
            for name, prefix in prefixes.items()
            if name not in listings.columns
        }
    )


def _replicate_per_seed(df: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """Replicate each row once per ``seed``. Unlike ``stack``, this allocates no object per row."""
    return df.select(F.explode(constant(list(seeds), "array<int>")).alias("seed"), "*")


def stratified_split(listings: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """Return one row per listing and ``seed``, with its ``rent_bin`` and ``split_name``."""
    return learn_stratified_split(listings, seeds)(listings)


def learn_stratified_split(listings: DataFrame, seeds: Sequence[int]) -> Step:
    """Fit a ``stratified_split`` and return it as a transform for any table of the same listings.

    Each bin is divided into test, validation and training rows in digest order. Only the listings
    at the two cutoffs are located. Each row is then compared with those cutoffs, which avoids
    sorting or shuffling the full table.
    """
    edges = compute_rent_edges(listings)

    def bin_and_replicate(df: DataFrame) -> DataFrame:
        binned = _with_rent_bin(with_digest_prefixes(df, seeds), edges)
        columns = [
            f"`{name}`" for name in binned.columns if not name.startswith("_prefix_")
        ]
        prefix_cases = " ".join(f"WHEN {seed} THEN `_prefix_{seed}`" for seed in seeds)
        prefix = f"CASE seed {prefix_cases} END AS prefix"
        return _replicate_per_seed(binned, seeds).selectExpr("seed", prefix, *columns)

    def is_after(cutoff: str) -> str:
        return f"""if(prefix != {cutoff}.prefix, prefix > {cutoff}.prefix,
                      ({_digest_sql("seed")}, listing_id) > ({cutoff}.digest, {cutoff}.listing_id))"""

    cutoffs = constant(
        _cuts(bin_and_replicate(listings), seeds), f"array<array<array<{_CUT_TYPE}>>>"
    )
    bin_cutoffs = cutoffs[F.expr(seed_index_sql(seeds))][F.expr("rent_bin")]
    split_name = f"""CASE WHEN {is_after("_cuts[1]")} THEN 'train'
                          WHEN {is_after("_cuts[0]")} THEN 'val' ELSE 'test' END"""

    def apply_split(df: DataFrame) -> DataFrame:
        with_cutoffs = bin_and_replicate(df).withColumn("_cuts", bin_cutoffs)
        return with_cutoffs.selectExpr(
            "* EXCEPT (prefix, _cuts)", f"{pushdown_barrier(split_name)} AS split_name"
        )

    return apply_split


def _cuts(df: DataFrame, seeds: Sequence[int]) -> list[list[list[dict]]]:
    """Return the last test row and last held-out row per seed and bin, each as a ``_CUT_TYPE``.

    Row counts per ``prefix`` identify which of a bin's 256 chunks contains each cutoff. Only those
    chunks are ranked.
    """
    counts = sorted(df.groupBy("seed", "rent_bin", "prefix").count().collect())
    cutoff_positions = {}
    for (seed, rent_bin), chunks in groupby(counts, itemgetter(0, 1)):
        *_, prefixes, sizes = zip(*chunks)
        offsets = [0, *accumulate(sizes)]
        n_test = math.ceil(TEST_SHARE * offsets[-1])
        n_val = math.ceil(VAL_SHARE_OF_REST * (offsets[-1] - n_test))
        for cutoff_index, rank in enumerate((n_test, n_test + n_val)):
            chunk_index = bisect_left(offsets, rank) - 1
            chunk = (seeds.index(seed) * RENT_BINS + rent_bin) * _PREFIXES + prefixes[
                chunk_index
            ]
            cutoff_positions[seed, rent_bin, cutoff_index] = (
                chunk,
                rank - offsets[chunk_index],
            )

    cutoff_chunks = df.selectExpr(
        f"({seed_index_sql(seeds)} * {RENT_BINS} + rent_bin) * {_PREFIXES} + prefix AS chunk",
        "prefix",
        f"{_digest_sql('seed')} AS digest",
        "listing_id",
    ).where(F.col("chunk").isin({chunk for chunk, _ in cutoff_positions.values()}))
    all_chunks_small = max((size for *_, size in counts), default=0) <= max_group_rows(
        df.sparkSession
    )
    order_by = ["digest", "listing_id"]
    ranked = with_running_aggregates(
        cutoff_chunks,
        ["chunk"],
        order_by,
        sums={"rank": "1"},
        small_groups=all_chunks_small,
    )
    candidates = ranked.where(
        F.col("rank").isin({rank for _, rank in cutoff_positions.values()})
    ).collect()
    rows_by_position = {(row.chunk, row.rank): row.asDict() for row in candidates}
    return [
        [
            [
                rows_by_position.get(
                    cutoff_positions.get((seed, rent_bin, cutoff_index))
                )
                for cutoff_index in range(2)
            ]
            for rent_bin in range(RENT_BINS)
        ]
        for seed in seeds
    ]


def stable_split(listings: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """Split by hash alone in roughly the same proportions; new listings never reassign old ones."""
    bucket = f"pmod(xxhash64(seed, listing_id), {TEST_SHARE.denominator})"
    split_name = f"""CASE WHEN {bucket} < {TEST_SHARE.numerator} THEN 'test'
                          WHEN {bucket} < {2 * TEST_SHARE.numerator} THEN 'val' ELSE 'train' END"""
    return _replicate_per_seed(listings, seeds).withColumn(
        "split_name", F.expr(split_name)
    )


def tukey_fences(
    quartiles: Sequence[float], iqr_multiplier: float
) -> tuple[float, float]:
    q1, q3 = quartiles
    return q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)


def compute_outlier_fences(splits: DataFrame) -> dict[int, tuple[float, float]]:
    """Compute each seed's Tukey fences on log rent per square foot, using only its train split."""
    quartiles = quantiles(
        splits.where("split_name = 'train'"), ["seed"], _LOG_RATE, QUARTILES
    )
    return {
        row.seed: tukey_fences(row.quantiles, OUTLIER_IQR_MULTIPLIER)
        for row in quartiles.collect()
    }


def with_outlier_filter_flag(
    splits: DataFrame, fences: dict[int, tuple[float, float]]
) -> DataFrame:
    """Add the fences in rent per square foot, and ``kept``, false only for training outliers."""
    fences_by_seed = constant(list(fences.values()), "array<array<double>>")
    with_fences = splits.withColumn(
        "_fences", fences_by_seed[F.expr(seed_index_sql(list(fences)))]
    )
    return with_fences.selectExpr(
        "*",
        "exp(_fences[0]) AS rate_lower",
        "exp(_fences[1]) AS rate_upper",
        f"split_name != 'train' OR {_LOG_RATE} BETWEEN _fences[0] AND _fences[1] AS kept",
    ).drop("_fences")


def approx_fences(splits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate each seed's rate fences and lower size clip from approximate quartiles in two scans.

    The relative rank error of each quartile is at most 1 / ``accuracy``.
    """

    def estimate_fences(
        df: DataFrame, measure: str, value: str, lower: str, upper: str
    ) -> DataFrame:
        stats = df.groupBy("seed").agg(
            F.expr(f"'{measure}' AS measure"),
            F.expr("count(*) AS n_rows"),
            F.expr(f"percentile_approx({value}, array(0.25, 0.75), {accuracy}) AS q"),
        )
        quartiles = stats.selectExpr("* EXCEPT (q)", "q[0] AS q1", "q[1] AS q3")
        return quartiles.selectExpr(
            "*", f"{lower} AS lower_fence", f"{upper} AS upper_fence"
        )

    train = splits.where("split_name = 'train'")
    margin = f"{OUTLIER_IQR_MULTIPLIER}D * (q3 - q1)"
    rate_fences = stage(
        estimate_fences(
            train, "rate", _LOG_RATE, f"exp(q1 - {margin})", f"exp(q3 + {margin})"
        )
    )
    inliers = lookup(train, rate_fences, ["seed"]).where(
        "rent / size_sqft BETWEEN lower_fence AND upper_fence"
    )
    lower_clip = f"expm1(q1 - {SIZE_CLIP_IQR_MULTIPLIER}D * (q3 - q1))"
    return rate_fences.unionByName(
        estimate_fences(inliers, "size", "log1p(size_sqft)", lower_clip, "double(NULL)")
    )


def with_folds(train: DataFrame, n_tasks: int = 0) -> DataFrame:
    """Add a shuffled ``position`` and a round-robin ``fold_no`` to each seed's training rows."""
    shuffled = with_shuffled_position(
        train, ["seed"], "concat(seed, '|fold|', listing_id)", "listing_id", n_tasks
    )
    return shuffled.withColumn("fold_no", F.expr(f"int(position % {FOLDS})"))


def count_role_overlap(assignments: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """Cross-tabulate listing roles for every pair of seeds."""
    role_to_id = constant({role: i for i, role in enumerate(ROLES)}, "map<string,int>")
    seed_pairs = list(combinations(sorted(seeds), 2))
    stack_args = ", ".join(f"{a}, {b}, role_{a}, role_{b}" for a, b in seed_pairs)
    keys = ["seed_a", "seed_b", "role_no_a", "role_no_b"]
    counts = (
        assignments.withColumn(
            "role", role_to_id[F.expr("if(kept, split_name, 'dropped')")]
        )
        .groupBy("listing_id")
        .agg(
            *[
                F.expr(f"max(if(seed = {seed}, role, NULL)) AS role_{seed}")
                for seed in seeds
            ]
        )
        .selectExpr(f"stack({len(seed_pairs)}, {stack_args}) AS ({', '.join(keys)})")
        .groupBy(*keys)
        .agg(F.expr("count(*) AS n_listings"))
    )
    role_ids = range(len(ROLES))
    all_combinations = create_literal_df(
        assignments.sparkSession,
        [
            (*pair, a, b, ROLES[a], ROLES[b])
            for pair, a, b in product(seed_pairs, role_ids, role_ids)
        ],
        "seed_a int, seed_b int, role_no_a int, role_no_b int, role_a string, role_b string",
    )
    role_a_total = F.sum("n_listings").over(
        Window.partitionBy("seed_a", "seed_b", "role_a")
    )
    return (
        all_combinations.join(counts, keys, "left")
        .fillna({"n_listings": 0})
        .withColumn("share_of_a", F.try_divide("n_listings", role_a_total))
        .drop("role_no_a", "role_no_b")
    )
