"""Embed small Python values in a query plan as literals."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def constant(value: list | dict, data_type: str) -> Column:
    """Convert nested lists and dicts to one ``data_type`` literal, parsed once at planning time."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        F.inline(constant(records, f"array<{struct_type.simpleString()}>"))
    )
