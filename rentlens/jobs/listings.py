"""Jobs that write listings to a store: table cleaning, feed ingestion and feed merging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.operators import cleaning
from rentlens.operators.ordering import with_rank
from rentlens.operators.skew import lookup
from rentlens.session import concurrently
from rentlens.sources.feed import LINE_COLUMNS, LINE_DIGEST, LINE_IDENTITY, parse_lines
from rentlens.sources.scratch import stage
from rentlens.sources.store import Store, Table
from rentlens.sources.tables import LISTING_FIELDS

RAW_LISTINGS = "listings"
CLEAN_LISTINGS = "clean_listings"
MALFORMED_LINES = "malformed_lines"
REJECTED_LINES = "rejected_lines"


def clean_with_audit(store: Store, listings: DataFrame) -> DataFrame:
    """Clean the listings and account for every removed row in the 'cleaning_audit_log' report."""
    cleaned = stage(cleaning.clean(listings))
    store.write_report(
        "cleaning_audit_log", cleaning.build_audit_log(listings, cleaned)
    )
    return cleaned


def _max_listing_id(table: Table) -> Column:
    if not table.exists():
        return F.lit(0)
    return table.read().selectExpr("coalesce(max(listing_id), 0)").scalar()


def ingest_feed(store: Store, lines: DataFrame) -> DataFrame:
    """Load well-formed lines into the raw listing table and quarantine malformed ones.

    New listing ids continue from the current maximum, in line id order. Previously loaded lines
    are skipped. Returns all parsed lines.
    """
    table = store.table(RAW_LISTINGS)
    parsed = stage(parse_lines(lines))
    listing_id = (_max_listing_id(table) + F.col("line_id")).alias("listing_id")
    with_digest = parsed.selectExpr("*", LINE_DIGEST)
    valid = with_digest.where("status = 'ok'").select(
        listing_id, *LISTING_FIELDS, *LINE_IDENTITY
    )
    malformed = with_digest.where("status != 'ok'").selectExpr(
        *LINE_COLUMNS, "line_digest", "problem"
    )
    concurrently(
        store.spark,
        lambda: table.add_new(valid, LINE_IDENTITY),
        lambda: store.table(MALFORMED_LINES).add_new(malformed, LINE_IDENTITY),
    )
    return parsed


def init_clean_table(store: Store, listings: DataFrame) -> None:
    """Create the clean listings table, the target of feed merges, if it does not exist."""
    table = store.table(CLEAN_LISTINGS)
    if not table.exists():
        lineage_columns = ["string(NULL) AS file_name", "bigint(NULL) AS line_no"]
        table.add(cleaning.clean(listings).selectExpr("*", *lineage_columns))


def merge_feed(store: Store, lines: DataFrame) -> DataFrame:
    """Insert a feed's new, plausible homes into the clean listings table with new listing ids.

    Returns each well-formed line's ``outcome``: 'invalid', 'implausible', 'known' (with the
    matching ``listing_id``), 'repeat' (a duplicate of an earlier line), or 'inserted'. Rejected
    lines are quarantined with the reason. The merge is insert-only and idempotent: an inserted
    line is 'known' on the next run.
    """
    table = store.table(CLEAN_LISTINGS)
    existing = table.read()
    validated = stage(_with_rejection_reason(parse_lines(lines)))
    outcomes = stage(_with_merge_outcome(validated.where("status = 'ok'"), existing))

    inserted = with_rank(
        outcomes.where("outcome = 'inserted'"), [], ["line_id"], "place", "bigint"
    )
    new_rows = cleaning.with_derived_columns(inserted).withColumns(
        {
            "listing_id": _max_listing_id(table) + F.col("place"),
            "line_no": F.expr("bigint(line_no)"),
        }
    )
    failed = validated.where("reason IS NOT NULL")
    rejected = failed.selectExpr(*LINE_COLUMNS, LINE_DIGEST, "reason", "problem")
    concurrently(
        store.spark,
        lambda: table.add(new_rows.selectExpr(*existing.columns)),
        lambda: store.table(REJECTED_LINES).add_new(rejected, LINE_IDENTITY),
    )
    return outcomes.select("line_id", "outcome", "listing_id", "first_line_id")


def _with_rejection_reason(parsed: DataFrame) -> DataFrame:
    """Normalise parsed lines and add a rejection ``reason``, which is null for valid lines."""
    return cleaning.with_failed_rule(cleaning.normalise_text(parsed)).selectExpr(
        "*",
        """CASE WHEN status != 'ok' THEN status
                WHEN failed_rule = 'validity' THEN 'invalid'
                WHEN failed_rule IS NOT NULL THEN 'implausible' END AS reason""",
    )


def _with_merge_outcome(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Add each line's ``outcome`` by matching its home to ``existing`` listings and other lines."""
    # Use a struct as the join key so that null fields compare equal.
    home_key = F.struct(*cleaning.HOME_COLUMNS).alias("home")
    homes = (
        validated.where("reason IS NULL")
        .groupBy(home_key)
        .agg(F.expr("min(line_id) AS first_line_id"))
        .join(existing.select(home_key, "listing_id"), "home", "left")
        .withColumn(
            "first_line_id", F.expr("if(listing_id IS NULL, first_line_id, NULL)")
        )
    )
    return lookup(validated.select("*", home_key), homes, ["home"]).selectExpr(
        "* EXCEPT (home)",
        """CASE WHEN reason IS NOT NULL THEN reason
                WHEN listing_id IS NOT NULL THEN 'known'
                WHEN line_id > first_line_id THEN 'repeat'
                ELSE 'inserted' END AS outcome""",
    )
