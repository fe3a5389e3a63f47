"""Write pages to WARC archives and read archives as DataFrames, one file per task."""

import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentlens.llm import task_files
from rentlens.llm.tasks import BATCH_BYTES, prepare_tasks
from rentlens.llm.warc_format import OK, Record, encode_record, read_records
from rentlens.operators.skew import lookup
from rentlens.sources.scratch import stage
from rentlens.sources.tables import require_path

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_URL_CHAR_RE = re.compile(r"[\x00-\x20\x7f]")

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "status": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from page id and digest, so a revisit can derive its target's id."""
    digest = F.md5(F.concat_ws(" ", page_id_col, "digest"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per record to write. Grouping only digests avoids skew from hot payloads."""
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumns({"size": F.length("payload"), "digest": F.sha2("payload", 256)})
    by_digest = payloads.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")
    )
    is_revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("first_id")
    )
    return lookup(payloads, stage(digest_stats.where("copies > 1")), ["digest"]).select(
        *("page_id", "url", "size", "digest"),
        _record_id("page_id").alias("record_id"),
        F.when(is_revisit, _record_id("first_id")).alias("refers_to"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def _encode_page(page: dict, date: str) -> bytes:
    url = _UNSAFE_URL_CHAR_RE.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": _REVISIT_PROFILE if page["refers_to"] else None,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(fields, _HTTP_HEADER % page["size"] + (page["payload"] or b""))


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new or
    empty ``folder``, and return each ``file`` with its number of ``records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as a response record and the rest as revisit records referencing it.
    Rows tied on that id are all responses, and a null id is never a revisit target. Payloads are
    never truncated, null html is treated as empty, and a null URL becomes about:blank. Other
    columns are ignored, and empty input produces no files. Records are timestamped with
    ``captured_at``, which defaults to the current time.
    """
    spark = pages.sparkSession
    prepare_tasks(spark)
    output_dir = task_files.create_output_dir(spark, folder).path
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        if (first_row := next(rows, None)) is None:
            return
        file_name = task_files.partition_file_name(".warc.gz")
        count = 0
        with task_files.new_file(output_dir, file_name) as stream:
            for page in chain([first_row], rows):
                stream.write(_encode_page(page, date))
                count += 1
        yield pa.record_batch({"file": [file_name], "records": [count]})

    records = _plan_records(pages, min_revisit_bytes)
    return stage(records.mapInArrow(write_partition, "file string, records long"))


def _batch_records(file: str, records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for record in records:
        rows.append(vars(record) | {"file": file})
        size += (
            len(file)
            + len(record.payload or b"")
            + sum(map(len, record.fields.values()))
        )
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with task_files.open_file(file, buffered=True) as stream:
            yield from _batch_records(file, read_records(stream))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files at ``path`` (a file, folder or glob).

    Each file is streamed by one task, which holds one record and one batch in memory at a time.
    Returns ``file``, ``offset``, ``status``, all header ``fields``, ``payload`` (the content block
    without any HTTP header), and the main header fields as columns. The status is 'ok',
    'bad_block_digest', 'bad_payload_digest', or 'damaged' for an unreadable byte range, which has
    no header fields. Empty files and folders produce no rows.
    """
    prepare_tasks(spark)
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    files = reader.load(require_path(spark, str(path), "the archives")).select("path")

    def get_header(name: str) -> Column:
        return F.try_element_at("fields", F.lit(name))

    return files.mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA)).withColumns(
        {
            "record_type": get_header("warc-type"),
            "record_id": get_header("warc-record-id"),
            "refers_to": get_header("warc-refers-to"),
            "url": get_header("warc-target-uri"),
            "captured_at": get_header("warc-date").try_cast("timestamp"),
            "page_id": get_header("page-id").try_cast("long"),
        }
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Index each record's location and capture metadata, resolving revisits to their responses.

    Returns ``page_id``, ``url``, ``record_type``, ``status``, ``file``, ``offset``,
    ``payload_bytes`` and ``payload_digest`` (both computed from the full payload as read), and
    ``refers_to`` (the response's page id). The last three are null for a revisit whose response is
    missing or corrupt.
    """
    payload = F.when(F.col("record_type") != "revisit", F.col("payload"))
    index_cols = ["page_id", "url", "record_type", "status", "file", "offset"]
    stat_cols = F.length(payload).cast("long").alias("bytes"), F.sha2(
        payload, 256
    ).alias("digest")
    captures = stage(records.select(*index_cols, "record_id", "refers_to", *stat_cols))

    referenced_ids = captures.select(F.col("refers_to").alias("record_id")).distinct()
    responses = captures.where(F.col("status") == OK).join(
        referenced_ids, "record_id", "left_semi"
    )
    targets = responses.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.min(F.struct("page_id", "bytes", "digest")).alias("target")
    )
    return lookup(captures, stage(targets), ["refers_to"]).select(
        *index_cols,
        F.coalesce("bytes", "target.bytes").alias("payload_bytes"),
        F.coalesce("digest", "target.digest").alias("payload_digest"),
        F.col("target.page_id").alias("refers_to"),
    )
