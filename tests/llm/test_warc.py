import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest

from rentlens.errors import InvalidInput
from rentlens.llm import queries, statements, task_files, warc
from rentlens.llm.warc_format import encode_record, read_records
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import pages

VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"sound")


def make_gzip_member(headers: str, block: bytes) -> bytes:
    return gzip.compress(
        f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def read_statuses(archive: bytes) -> list[str]:
    return [record.status for record in read_records(io.BytesIO(archive))]


def test_content_length_delimits_blocks_that_resemble_records():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        VALID_RECORD,
        random.Random(0).randbytes(300_000),
    ]
    blocks.append(bytes(3_000_000))
    members = [encode_record({"WARC-Type": "resource"}, block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [(record.status, record.payload) for record in records] == [
        ("ok", b) for b in blocks
    ]
    assert [record.offset for record in records] == [
        sum(map(len, members[:n])) for n in range(5)
    ]


def test_reads_third_party_record_with_base32_digest_and_folded_header():
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    headers = (
        f"content-type: application/http\r\nWARC-Payload-Digest:\r\n sha1:{digest}"
    )
    for body, status in [(b"body", "ok"), (b"bodY", "bad_payload_digest")]:
        archive = make_gzip_member(
            f"{headers}\r\nContent-Length: 23", b"HTTP/1.1 200 OK\r\n\r\n" + body
        )
        (record,) = read_records(io.BytesIO(archive))
        assert (record.status, record.payload) == (status, body)


# These gzip members are intentionally corrupted.
@pytest.mark.parametrize(
    ("broken", "status"),
    [
        (
            make_gzip_member("Content-Length: 2\r\nWARC-Block-Digest: md5:00", b"ab"),
            "bad_block_digest",
        ),
        (make_gzip_member("Content-Length: 1", b"ab"), "damaged"),
        (make_gzip_member("Content-Length: 3", b"ab"), "damaged"),
        (make_gzip_member("Content-Length: two", b"ab"), "damaged"),
        (gzip.compress(b"no record"), "damaged"),
        (VALID_RECORD[:-12], "damaged"),
        (VALID_RECORD[:-8] + bytes(8), "damaged"),
        (b"junk" * 10_000, "damaged"),
    ],
    ids=range(8),
)
def test_corrupt_member_is_reported_without_losing_other_records(broken, status):
    assert read_statuses(VALID_RECORD + broken + VALID_RECORD) == ["ok", status, "ok"]
    assert read_statuses(VALID_RECORD + broken) == ["ok", status]


def test_retried_and_failed_writes_leave_one_complete_file(tmp_path):
    for _ in range(2):
        with task_files.new_file(f"file:{tmp_path}", "part") as stream:
            stream.write(b"whole")
    with pytest.raises(InterruptedError), task_files.new_file(
        f"file:{tmp_path}", "part"
    ) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]


def test_round_trip_with_revisits_and_edge_case_rows(either, tmp_path):
    hot_html = "é" * 50
    short_html = "x" * 99
    long_html = "long page " * 500_000
    rows = [(n, f"http://a/{n}", hot_html) for n in (*range(10, 90), 10, None)]
    rows += [(1, None, None), (2, "a\r\n\r\nb", "")]
    rows += [(3, "u", short_html), (4, "u", short_html), (5, "", long_html)]
    output_dir = tmp_path / "new archives"
    files = warc.write_archives(pages(either, rows), output_dir).collect()
    assert {file.file for file in files} == {path.name for path in output_dir.iterdir()}
    assert gzip.decompress((output_dir / files[0].file).read_bytes()).startswith(
        b"WARC/1.1\r\n"
    )

    def build_expected_capture(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        is_revisit = html == hot_html and page_id != 10
        type_and_ref = ("revisit", 10) if is_revisit else ("response", None)
        return (
            page_id,
            "ok",
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_ref,
        )

    captures_df = warc.index_captures(warc.read_archives(either, output_dir))
    columns = (
        "page_id status payload_bytes payload_digest record_type refers_to".split()
    )
    actual = Counter(map(tuple, captures_df.select(columns).collect()))
    assert actual == Counter(
        build_expected_capture(page_id, html) for page_id, _, html in rows
    )
    with pytest.raises(InvalidInput, match="not empty"):
        warc.write_archives(pages(either, rows), output_dir)


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.write_archives(pages(spark, []), tmp_path).isEmpty()
    assert warc.index_captures(warc.read_archives(spark, tmp_path)).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, statements.ARCHIVED_PAGES)
    assert_same_rows(queries.archived_pages(spark, data_dir).toArrow(), expected)
