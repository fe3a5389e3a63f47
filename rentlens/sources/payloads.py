"""Parse estimate requests from JSON payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.sources.tables import REQUEST_LABELS, require_columns

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^"{}\[\],:]++|.'
# Matches the start of values that the JSON parser may reformat, such as numbers and nested values.
_MAYBE_REFORMATTED_PATTERN = r'\A[-0-9"{\[]'

# Split the object into top-level members. char(1) separates members and char(2) separates key from
# value; both are safe delimiters because valid JSON cannot contain them unescaped.
_MEMBERS = rf"""split(aggregate(
    regexp_extract_all(payload, r'{_TOKEN_PATTERN}', 0),
    struct(0 AS depth, '' AS text),
    (so_far, token) -> struct(
        so_far.depth + int(token IN ('{{', '[')) - int(token IN ('}}', ']')) AS depth,
        so_far.text || CASE WHEN so_far.depth > 1 THEN token
                            WHEN so_far.depth = 0 OR token = '}}' THEN ''
                            WHEN token = ',' THEN char(1)
                            WHEN token = ':' THEN char(2)
                            ELSE token END AS text),
    whole -> whole.text), char(1))"""


def _raw_value_sql(label: str) -> str:
    """Build SQL for the raw JSON text of the last value under ``label``; null if it is a string."""
    key_sql = "get_json_object(substring_index(member, char(2), 1), '$')"
    member_sql = (
        f"try_element_at(filter({_MEMBERS}, member -> {key_sql} = '{label}'), -1)"
    )
    return rf"""nullif(regexp_extract({member_sql}, r'(?s)\x02\s*+([^"](.*\S)?)', 1), '')"""


def _field_sql(name: str, label: str) -> str:
    """Build SQL for one field, rescanning the payload only if the value may have been reformatted."""
    parsed = f"get(_parsed, 0).`{label}`"
    is_plain_int = rf"{parsed} RLIKE r'\A[1-9][0-9]*\z'"
    raw = f"if({parsed} RLIKE r'{_MAYBE_REFORMATTED_PATTERN}' AND NOT {is_plain_int}, {_raw_value_sql(label)}, NULL)"
    return f"if(is_object, coalesce({raw}, {parsed}), NULL) AS {name}"


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Parse the ``payload`` column, adding ``is_object`` and the nine request fields as strings.

    Strings are decoded and other values keep their raw JSON text. The parser stops after the first
    value and ignores trailing content. To detect such content, the payload is wrapped in an array
    followed by its own digest, and counts as a single object only if that digest is the second
    element.
    """
    require_columns(messages, ["payload"], "messages")
    fields_ddl = ", ".join(
        f"`{label}`: string" for label in [*REQUEST_LABELS.values(), "digest"]
    )
    wrapped = F.expr("""concat('[', payload, ',{"digest":"', md5(payload), '"}]')""")
    is_object = r"payload RLIKE r'\A\s*\{' AND get(_parsed, 1).digest = md5(payload)"
    return (
        messages.withColumn(
            "_parsed",
            F.from_json(wrapped, f"array<struct<{fields_ddl}>>", _STRICT_JSON),
        )
        .withColumn("is_object", F.expr(f"({is_object}) IS TRUE"))
        .selectExpr(
            "* EXCEPT (_parsed)",
            *[_field_sql(*field) for field in REQUEST_LABELS.items()],
        )
    )
