"""Persistent storage for tables, models and reports across job runs.

Spark cannot overwrite files that it is reading, and a job may fail partway through a write. Data
is therefore always written to a new directory and then committed with a small JSON log entry.
Nothing is overwritten or deleted. A store supports only one writer at a time.
"""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlens.errors import MissingInputError
from rentlens.sources.files import Location
from rentlens.sources.scratch import scratch_location

BYTE_ORDER_MARK = "\ufeff"

# Tiered compaction: this many parts of one tier are compacted into a single part of the next. This
# keeps the part count low while rewriting each row only a few times.
PARTS_PER_REWRITE = 16

BUCKETS = 16


@dataclass
class Journal:
    """A commit log of versioned JSON entries and the data they reference. The latest is current."""

    folder: Location
    _seen: int = 0

    def _file(self, version: int) -> Location:
        return self.folder / f"log/{version:010d}.json"

    def version(self) -> int:
        """Return the latest version, or 0 if there is none. A non-empty log is listed only once."""
        if not self._seen:
            names = filter(
                re.compile(r"\d+\.json").fullmatch, (self.folder / "log").names()
            )
            self._seen = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        version = self._seen
        while self._file(version + 1).exists():
            version += 1
        self._seen = version
        return version

    def entry(self, version: int | None = None) -> dict | None:
        """Return the entry for ``version`` (default: latest), or None if the journal is empty."""
        version = version or self.version()
        return json.loads(self._file(version).read()) if version else None

    def record(self, entry: dict) -> None:
        self._file(self.version() + 1).create(
            json.dumps(entry, ensure_ascii=False).encode()
        )

    def write_rows(self, df: DataFrame, bucket: Column | None = None) -> dict:
        """Write ``df`` to a new directory, partitioned by ``bucket`` if given, and return a
        manifest to include in a log entry."""
        part, writer = f"data/{uuid4().hex}", df.write
        if bucket is not None:
            bucketed = df.withColumn("bucket", bucket).hint("rebalance", "bucket")
            writer = bucketed.write.partitionBy("bucket")
        writer.parquet((self.folder / part).path)
        return {"parts": [part], "schema": df.schema.jsonValue()}

    def read_rows(self, manifest: dict) -> DataFrame:
        reader = self.folder.spark.read.schema(StructType.fromJson(manifest["schema"]))
        paths = [(self.folder / part).path for part in manifest["parts"]]
        return reader.parquet(*paths, recursiveFileLookup=True)

    def read_buckets(self, manifest: dict, buckets: list[int]) -> DataFrame:
        """Read only the given ``buckets``, using partition pruning on each part."""
        schema = StructType.fromJson(manifest["schema"]).add("bucket", "integer")
        reader = self.folder.spark.read.schema(schema)
        parts = [
            reader.parquet((self.folder / part).path) for part in manifest["parts"]
        ]
        return (
            reduce(DataFrame.union, parts)
            .where(F.col("bucket").isin(buckets))
            .drop("bucket")
        )


@dataclass(frozen=True)
class Table:
    """A persistent Parquet table to which each write appends a part.

    With a ``merge`` function, which reduces rows to one per key, adding rows is a merge-on-read
    upsert, so write cost scales with the new rows rather than the table size. With an integer
    ``bucket_key``, specific keys can be looked up without a full table scan.
    """

    name: str
    journal: Journal
    merge: Callable[[DataFrame], DataFrame] | None = None
    bucket_key: str | None = None

    def _bucket(self) -> Column | None:
        return self.bucket_key and F.expr(
            f"pmod(hash(bigint({self.bucket_key})), {BUCKETS})"
        )

    def exists(self) -> bool:
        return self.journal.version() > 0

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read all rows, or those whose bucket key is in ``keys``, scanning only their buckets."""
        entry = self.journal.entry()
        if entry is None:
            raise MissingInputError(
                f"No table '{self.name}' is stored at {self.journal.folder.path}."
            )
        df = (
            self.journal.read_rows(entry)
            if keys is None
            else self._read_keys(entry, keys)
        )
        return self.merge(df) if self.merge and len(entry["parts"]) > 1 else df

    def _read_keys(self, entry: dict, keys: DataFrame) -> DataFrame:
        [buckets] = keys.agg(F.collect_set(self._bucket())).first()
        return self.journal.read_buckets(entry, buckets).join(
            keys, self.bucket_key, "left_semi"
        )

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append or upsert ``df``, creating the table if needed. Skip batches already committed."""
        entry = self.journal.entry() or {"parts": [], "batch_id": -1}
        if batch_id is not None and batch_id <= entry["batch_id"]:
            return
        merge = self.merge or (lambda x: x)
        df, retained_parts = merge(df), entry["parts"]
        if num_to_compact := _count_parts_to_compact(self.journal.version() + 1):
            recent_df = self.journal.read_rows(
                {**entry, "parts": retained_parts[-num_to_compact:]}
            )
            df = merge(recent_df.unionByName(df))
            retained_parts = retained_parts[:-num_to_compact]
        manifest = self.journal.write_rows(df, self._bucket())
        last_batch_id = entry["batch_id"] if batch_id is None else batch_id
        self.journal.record(
            {
                **manifest,
                "parts": retained_parts + manifest["parts"],
                "batch_id": last_batch_id,
            }
        )

    def add_new(self, df: DataFrame, keys: list[str]) -> None:
        """Insert only the rows whose ``keys`` are not already stored, so reruns are idempotent."""
        if self.exists():
            existing_keys = self.read().select(*keys)
            df = df.join(existing_keys, keys, "left_anti").select(*df.columns)
        self.add(df)


def _count_parts_to_compact(version: int) -> int:
    """Return how many of the most recent parts to compact together with the rows of ``version``."""
    if version % PARTS_PER_REWRITE:
        return 0
    return PARTS_PER_REWRITE - 1 + _count_parts_to_compact(version // PARTS_PER_REWRITE)


class Store:
    """A directory of named tables, journals and CSV reports."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, str(path))
        # Cache journals so that a stream does not list each table's log again on every batch.
        self._table_journals: dict[str, Journal] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty temporary store that is deleted when the application exits."""
        return cls(spark, scratch_location(spark, "store").path)

    def journal(self, name: str) -> Journal:
        return Journal(self.folder / name)

    def table(
        self,
        name: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        bucket_key: str | None = None,
    ) -> Table:
        journal = self._table_journals.setdefault(name, self.journal(f"tables/{name}"))
        return Table(name, journal, merge, bucket_key)

    def write_report(self, name: str, df: DataFrame) -> None:
        """Write UTF-8 CSV files, each with a header and the byte-order mark spreadsheets need."""
        journal = self.journal(f"reports/{name}")
        part = f"{journal.version() + 1:05d}-{uuid4().hex[:8]}"
        first_col = df.columns[0]
        df.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col).write.csv(
            (journal.folder / part).path,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        journal.record({"part": part, "schema": df.schema.jsonValue()})

    def read_report(self, name: str) -> DataFrame:
        """Read the latest version of a report with its original schema."""
        journal = self.journal(f"reports/{name}")
        entry = journal.entry()
        if entry is None:
            raise MissingInputError(
                f"No report '{name}' is stored at {journal.folder.path}."
            )
        return self.spark.read.csv(
            (journal.folder / entry["part"]).path,
            StructType.fromJson(entry["schema"]),
            header=True,
            escape='"',
            multiLine=True,
        )
