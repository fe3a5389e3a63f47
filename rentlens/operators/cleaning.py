"""The five cleaning rules for raw listings.

In order: normalise text, drop physically invalid rows, drop implausible rents, deduplicate
postings, and parse the floor. None of the rules is fitted to the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.floors import parse_floors
from rentlens.functions.numbers import is_positive
from rentlens.functions.text import locality_key, normalise_locality, strip_whitespace
from rentlens.operators.shorthand import CODE_COLUMN, DictionaryEncoder
from rentlens.operators.skew import has_small_sources, reduce_by_key, settle
from rentlens.settings import CATEGORY_FIELDS, MAX_RATE
from rentlens.sources.tables import LISTING_FIELDS, require_columns

# Deduplication key: postings that match on all of these columns describe the same home.
HOME_COLUMNS = [name for name in LISTING_FIELDS if name != "posted_on"]

_IS_VALID = f"rent > 0 AND {is_positive('size_sqft')} AND bhk >= 1 AND bathroom >= 1"
_IS_PLAUSIBLE = f"try_divide(rent, size_sqft) <= {MAX_RATE}"


def normalise_text(df: DataFrame) -> DataFrame:
    """Strip whitespace from the listing text columns in ``df`` and normalise the locality."""
    normalised_columns = {
        name: (
            normalise_locality(name)
            if name == "area_locality"
            else strip_whitespace(name)
        )
        for name in df.columns
        if LISTING_FIELDS.get(name) == "string"
    }
    return df.withColumns(normalised_columns)


def with_locality_key(normalised_df: DataFrame) -> DataFrame:
    return normalised_df.withColumn(
        "locality_key", locality_key("city", "area_locality")
    )


def with_failed_rule(df: DataFrame) -> DataFrame:
    """Add ``failed_rule``: 'validity', 'rent_per_sqft', or null for a row that passes both."""
    return df.selectExpr(
        "*",
        f"""CASE WHEN ({_IS_VALID}) IS NOT TRUE THEN 'validity'
                 WHEN NOT {_IS_PLAUSIBLE} THEN 'rent_per_sqft' END AS failed_rule""",
    )


def _filter_valid_listings(listings_df: DataFrame) -> DataFrame:
    require_columns(listings_df, ["listing_id", *LISTING_FIELDS], "listings")
    valid_df = listings_df.where(f"{_IS_VALID} AND {_IS_PLAUSIBLE}")
    return valid_df.selectExpr("listing_id", *LISTING_FIELDS, "1L AS n_postings")


def get_valid_postings(listings_df: DataFrame) -> DataFrame:
    """Return valid, plausible rows with normalised text, including re-listings."""
    return normalise_text(_filter_valid_listings(listings_df))


def deduplicate_postings(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the posting with the lowest ``listing_id`` for each home and sum ``n_postings``.

    Uses an aggregation rather than a window, so a heavily duplicated home is reduced to one row
    per task before the shuffle. Safe to reapply to a union of its own results.
    """
    deduplicated_df = df.groupBy(*HOME_COLUMNS, *extra_keys).agg(
        F.expr("min(listing_id) AS listing_id"),
        F.expr("min_by(posted_on, listing_id) AS posted_on"),
        F.expr("sum(n_postings) AS n_postings"),
    )
    return deduplicated_df.select(
        "listing_id", *LISTING_FIELDS, "n_postings", *extra_keys
    )


def _normalise_and_deduplicate(valid_df: DataFrame) -> DataFrame:
    """Normalise text, then apply ``deduplicate_postings``. For large tables, categories are
    dictionary-encoded during the shuffle and comparison."""
    if valid_df.isStreaming or has_small_sources(valid_df):
        return deduplicate_postings(normalise_text(valid_df))
    valid_df = settle(valid_df)
    encoder = DictionaryEncoder.of(normalise_text(valid_df), CATEGORY_FIELDS)
    deduplicated_df = reduce_by_key(
        valid_df,
        [*HOME_COLUMNS, CODE_COLUMN],
        lambda df: deduplicate_postings(df, CODE_COLUMN),
        prepare=lambda df: encoder.shortened(normalise_text(df)),
    )
    return encoder.restored(deduplicated_df)


def with_derived_columns(normalised_df: DataFrame) -> DataFrame:
    """Add ``current_floor``, ``total_floors`` and ``locality_key``."""
    return with_locality_key(parse_floors(normalised_df).drop("total_raised"))


def clean(listings_df: DataFrame) -> DataFrame:
    """Apply all five cleaning rules. This operation is idempotent."""
    return with_derived_columns(
        _normalise_and_deduplicate(_filter_valid_listings(listings_df)).drop(
            "n_postings"
        )
    )


def build_audit_log(listings_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Count rows before and after each rule, attributing removals to the first rule that fails."""
    outcomes_df = (
        with_failed_rule(listings_df)
        .selectExpr("coalesce(failed_rule, 'sound') AS outcome")
        .unionByName(clean_df.selectExpr("'kept' AS outcome"))
    )
    counts_df = outcomes_df.selectExpr(
        "count_if(outcome != 'kept') AS raw",
        "count_if(outcome IN ('sound', 'rent_per_sqft')) AS valid",
        "count_if(outcome = 'sound') AS sound",
        "count_if(outcome = 'kept') AS kept",
    )
    return counts_df.selectExpr("""stack(5,
                 1, 'strip_text', raw, raw,
                 2, 'validity', raw, valid,
                 3, 'rent_per_sqft', valid, sound,
                 4, 'dedup_relisted', sound, kept,
                 5, 'parse_floor', kept, kept
           ) AS (rule_no, rule_name, rows_before, rows_after)""").selectExpr(
        "*", "rows_before - rows_after AS rows_removed"
    )


def relisting_groups(listings_df: DataFrame) -> DataFrame:
    """Return the posting count and date range for each home posted more than once."""
    groups_df = (
        get_valid_postings(listings_df)
        .groupBy(*HOME_COLUMNS)
        .agg(
            F.expr("min(listing_id) AS listing_id"),
            F.expr("max(listing_id) AS last_listing_id"),
            F.expr("count(*) AS n_postings"),
            F.expr("count(DISTINCT posted_on) AS n_dates"),
            F.expr("min(posted_on) AS first_posted"),
            F.expr("max(posted_on) AS last_posted"),
        )
    )
    return groups_df.where("n_postings > 1").drop(*HOME_COLUMNS)
