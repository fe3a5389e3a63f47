"""Read and parse listing feeds: CSV files with one listing per line.

Each line is parsed independently, so a malformed line does not affect the others and can be
reported by file name and line number.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.barriers import pushdown_barrier
from rentlens.functions.numbers import finite_or_null
from rentlens.functions.text import strip_to_null
from rentlens.operators.ordering import with_rank
from rentlens.sources.scratch import stage
from rentlens.sources.tables import LISTING_FIELDS, require_columns, require_path

LINE_COLUMNS = ("line_id", "file_name", "line_no", "raw_line")

LINE_ORIGIN = ["file_name", "line_no"]

# Deduplication key for lines that were already loaded. It includes a content hash because a sender
# may reuse a file name, so file name and line number alone are not unique.
LINE_IDENTITY = [*LINE_ORIGIN, "line_digest"]
LINE_DIGEST = "xxhash64(raw_line) AS line_digest"

_HEADER_PATTERN = r'\A(Posted On|"Posted On")(,|\z)'

# Spark's CSV parser accepts unclosed quotes and missing fields, so validate the structure separately.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(LISTING_FIELDS) - 1}}}\z"
)

# Required format for each data type; casts alone are too permissive.
_TYPE_PATTERNS = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?[0-9]+(\.[0-9]+)?",
}


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines at ``path``, numbered within each file and globally in arrival order."""
    lines = spark.read.text(
        require_path(spark, path, "listing files"), lineSep="\n"
    ).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_modification_time AS arrived_at",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS read_order",
        "value AS raw_line",
    )
    line_order = ["block_start", "read_order"]
    numbered = with_rank(stage(lines), ["file_name"], line_order, "line_no", "bigint")
    ordered = with_rank(numbered, [], ["arrived_at", *LINE_ORIGIN], "line_id", "bigint")
    return ordered.select(*LINE_COLUMNS)


def _cast_field_sql(name: str, data_type: str) -> str:
    if data_type == "string":
        return f"fields.{name}"
    cast_sql = f"try_cast(fields.{name} AS {data_type})"
    cast_sql = finite_or_null(cast_sql) if data_type == "double" else cast_sql
    return (
        rf"if(fields.{name} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z', {cast_sql}, NULL)"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop blank and header lines, then add ``status`` and the typed listing fields.

    A line is 'malformed' if it has an unclosed quote, a field count other than twelve, or a value
    in the wrong format for its type. Such lines get a ``problem`` and null fields; the rest are 'ok'.
    """
    require_columns(lines, LINE_COLUMNS, "feed lines")
    string_schema = ", ".join(f"{name} string" for name in LISTING_FIELDS)
    casts = ", ".join(
        f"{_cast_field_sql(name, dtype)} AS {name}"
        for name, dtype in LISTING_FIELDS.items()
    )
    type_checks = " ".join(
        f"WHEN fields.{name} IS NOT NULL AND typed.{name} IS NULL THEN 'unreadable {name}'"
        for name, data_type in LISTING_FIELDS.items()
        if data_type in _TYPE_PATTERNS
    )
    structure_check = f"WHEN record NOT RLIKE r'{_RECORD_PATTERN}' THEN 'not {len(LISTING_FIELDS)} CSV fields'"
    return (
        lines.withColumn("record", F.regexp_replace("raw_line", r"\A\x{FEFF}|\r\z", ""))
        .where(
            strip_to_null("record").isNotNull()
            & ~F.col("record").rlike(_HEADER_PATTERN)
        )
        .withColumn("fields", F.from_csv("record", string_schema, {"escape": '"'}))
        .selectExpr("*", pushdown_barrier(f"struct({casts})") + " AS typed")
        .selectExpr(
            "*",
            pushdown_barrier(f"CASE {structure_check} {type_checks} END")
            + " AS problem",
        )
        .selectExpr(
            *LINE_COLUMNS,
            "problem",
            "if(problem IS NULL, 'ok', 'malformed') AS status",
            *[
                f"if(problem IS NULL, typed.{name}, NULL) AS {name}"
                for name in LISTING_FIELDS
            ],
        )
    )
