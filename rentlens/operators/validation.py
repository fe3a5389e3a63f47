"""Validate raw estimate requests. Invalid requests get a list of errors and do not fail the job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.barriers import pushdown_barrier
from rentlens.functions.numbers import is_finite
from rentlens.functions.text import strip_to_null, locality_key, normalise_locality
from rentlens.input_schema import Fields
from rentlens.operators.skew import lookup
from rentlens.settings import CATEGORY_FIELDS, NUMBER_FIELDS
from rentlens.sources.tables import REQUEST_LABELS, require_columns

OPTIONAL_CHOICES = tuple(field for field in CATEGORY_FIELDS if field != "city")

# Warning thresholds: minimum area per bedroom, and maximum bathrooms above the bedroom count.
MIN_SQFT_PER_BEDROOM = 100
MAX_EXTRA_BATHROOMS = 2

NOT_AN_OBJECT = "payload:not_object"

_NUMBER_PATTERN = r"\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_NOT_FINITE_PATTERN = r"(?i)\A[+-]?(nan|inf|infinity)\z"


def _number_error_sql(field: str) -> str:
    text_col = f"_{field}_digits"
    value_col = f"_{field}"
    if field == "size_sqft":
        value_checks = f"WHEN {value_col} <= 0 THEN 'too_small'"
    else:
        value_checks = f"""WHEN {value_col} != rint({value_col}) THEN 'not_whole'
                       WHEN {value_col} < 1 THEN 'too_small'"""
    return f"""CASE WHEN {field} IS NULL THEN 'required'
                    WHEN {text_col} NOT RLIKE r'{_NUMBER_PATTERN}'
                        THEN if({text_col} RLIKE r'{_NOT_FINITE_PATTERN}', 'not_finite', 'not_number')
                    WHEN NOT {is_finite(value_col)} THEN 'not_finite'
                    {value_checks} END"""


def _choice_error_sql(field: str) -> str:
    missing_error = "NULL" if field in OPTIONAL_CHOICES else "'required'"
    return f"CASE WHEN {field} IS NULL THEN {missing_error} WHEN _{field} IS NULL THEN 'unknown' END"


def _code_array_sql(code_exprs: list[str]) -> str:
    """Build SQL for a sorted array of the non-null values of ``code_exprs``."""
    elements = ", ".join(f"coalesce({expr}, '')" for expr in code_exprs)
    return f"sort_array(array_remove(array({elements}), ''))"


def validate(requests: DataFrame, fields: Fields) -> DataFrame:
    """Validate the nine string fields of each request and replace them with normalised values.

    Categories match case-insensitively, numbers may contain commas, and a missing optional category
    defaults to the most frequent value. Other columns pass through. Adds ``errors`` (every failed
    check as 'column:reason'), ``typed`` (the raw input fields) and ``locality_key``. All nine
    fields are null for invalid requests.
    """
    require_columns(requests, REQUEST_LABELS, "requests")
    passthrough_cols = [name for name in requests.columns if name not in REQUEST_LABELS]
    df = requests.withColumn(
        "typed", F.expr(pushdown_barrier(f"struct({', '.join(REQUEST_LABELS)})"))
    )
    df = df.withColumns({field: strip_to_null(field) for field in REQUEST_LABELS})

    for field in CATEGORY_FIELDS:
        canonical_choices = (
            fields.table.where(f"field_name = '{field}'")
            .groupBy(F.expr("lower(choice) AS _lower"))
            .agg(F.expr("min_by(choice, choice_rank) AS _match"))
        )
        default = F.lit(fields.default_choice(field))
        df = lookup(
            df.withColumn("_lower", F.lower(field)), canonical_choices, ["_lower"]
        )
        value = F.when(F.isnull(field), default).otherwise(F.expr("_match"))
        df = df.withColumn(f"_{field}", value).drop("_lower", "_match")

    error_exprs = {
        **{field: _choice_error_sql(field) for field in CATEGORY_FIELDS},
        **{field: _number_error_sql(field) for field in NUMBER_FIELDS},
    }
    errors = _code_array_sql(
        [f"'{field}:' || {expr}" for field, expr in error_exprs.items()]
    )
    validated = (
        df.selectExpr(
            "*", *[f"replace({f}, ',') AS _{f}_digits" for f in NUMBER_FIELDS]
        )
        .selectExpr(
            "*", *[f"try_cast(_{f}_digits AS double) AS _{f}" for f in NUMBER_FIELDS]
        )
        .selectExpr(
            "*",
            "area_locality AS _area_locality",
            f"{pushdown_barrier(errors)} AS errors",
        )
    )
    value_exprs = [
        f"if(size(errors) = 0, _{field}, NULL) AS {field}" for field in REQUEST_LABELS
    ]
    return validated.selectExpr(
        *passthrough_cols, "errors", *value_exprs, "typed"
    ).withColumn(
        "locality_key", locality_key("city", normalise_locality("area_locality"))
    )


def validate_payloads(decoded: DataFrame, fields: Fields) -> DataFrame:
    """Run ``validate`` on decoded JSON. Non-object payloads get only the ``NOT_AN_OBJECT`` error."""
    errors = F.expr(f"if(is_object, errors, array('{NOT_AN_OBJECT}'))")
    return validate(decoded, fields).withColumn("errors", errors).drop("is_object")


def with_warnings(
    validated: DataFrame, fields: Fields, localities: DataFrame
) -> DataFrame:
    """Add ``warnings`` for defaulted fields, unusual layouts and values not covered by the listings.

    Warnings never invalidate a request. The column is null for invalid requests.
    """
    known_localities = localities.select(
        locality_key("city", "area_locality").alias("locality_key"),
        F.expr("true AS _is_known"),
    )
    input_choices = F.struct(
        *[strip_to_null(f"typed.{field}").alias(field) for field in OPTIONAL_CHOICES]
    )
    conditions = {
        **{
            f"{field}:defaulted": f"_stated.{field} IS NULL"
            for field in OPTIONAL_CHOICES
        },
        **{
            f"{field}:out_of_range": f"{field} NOT BETWEEN {low!r}D AND {high!r}D"
            for field, (low, high) in fields.ranges.items()
        },
        "size_sqft:cramped": f"size_sqft / bhk < {MIN_SQFT_PER_BEDROOM}",
        "bathroom:many": f"bathroom > bhk + {MAX_EXTRA_BATHROOMS}",
        "area_locality:missing": "area_locality IS NULL",
        "area_locality:unknown": "area_locality IS NOT NULL AND _is_known IS NULL",
    }
    warnings = _code_array_sql(
        [f"if({condition}, '{code}', NULL)" for code, condition in conditions.items()]
    )
    return (
        lookup(validated, known_localities, ["locality_key"])
        .withColumn("_stated", input_choices)
        .withColumn(
            "warnings",
            F.expr(pushdown_barrier(f"if(size(errors) = 0, {warnings}, NULL)")),
        )
        .select(*validated.columns, "warnings")
    )
