"""Test helpers to run SQL on input tables, inspect query plans and compare rows in any order."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rentlens.operators.skew import MAX_GROUP_ROWS, SMALL_TABLE_BYTES


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return pa.table(connection.sql(statement))


def create_low_threshold_session(
    spark: SparkSession, small_table_bytes: int
) -> SparkSession:
    """Create a session that plans small tables as large ones, with a skew threshold of 40 rows."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES, small_table_bytes)
    session.conf.set(MAX_GROUP_ROWS, 40)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        # The absolute tolerance allows for rounding differences in the sixth decimal place.
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1.01e-6) or (a != a and b != b)
    return a == b


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equality ignoring row order. The non-float columns must uniquely identify each row."""
    assert actual.column_names == expected.column_names, actual.column_names
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    key_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(), key=lambda row: repr([row[name] for name in key_cols])
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatched = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ: got {actual_row}, expected {expected_row}"
