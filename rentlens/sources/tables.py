"""Input table readers, validation helpers, and listing and request field definitions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rentlens.errors import InvalidInput, MissingInputError
from rentlens.sources.files import Location

# The twelve listing fields and their data types, in CSV column order.
LISTING_FIELDS = {
    "posted_on": "date",
    "bhk": "int",
    "rent": "bigint",
    "size_sqft": "double",
    "floor_text": "string",
    "area_type": "string",
    "area_locality": "string",
    "city": "string",
    "furnishing_status": "string",
    "tenant_preferred": "string",
    "bathroom": "int",
    "point_of_contact": "string",
}

# Maps each estimate request field to its display label, which is also its key in JSON payloads.
REQUEST_LABELS = {
    "city": "City",
    "area_locality": "Area Locality",
    "bhk": "BHK",
    "size_sqft": "Size",
    "bathroom": "Bathroom",
    "furnishing_status": "Furnishing Status",
    "area_type": "Area Type",
    "tenant_preferred": "Tenant Preferred",
    "point_of_contact": "Point of Contact",
}


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path``, or raise ``MissingInputError`` if it does not exist."""
    if not Location(spark, path).exists():
        raise MissingInputError(f"Cannot find {description} at {path}.")
    return path


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``InvalidInput`` listing any ``columns`` that are missing from ``df``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise InvalidInput(
            f"The {description} lack these columns: {', '.join(missing)}."
        )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = require_path(spark, table_path(data_dir, name), f"the table '{name}'")
    return spark.read.parquet(path)
