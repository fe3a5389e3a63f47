"""Read and write WARC records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

OK, DAMAGED = "ok", "damaged"
BAD_BLOCK_DIGEST = "bad_block_digest"
BAD_PAYLOAD_DIGEST = "bad_payload_digest"

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 4
_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 26
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_HEADER_FOLD_RE = re.compile(r"\r\n[ \t]+")
_HTTP_HEADER_END_RE = re.compile(rb"\r?\n\r?\n|\Z")


class _MalformedRecordError(Exception):
    """Raised when a gzip member does not contain exactly one complete record."""


@dataclass
class Record:
    """A WARC record with its byte ``offset`` in the file. Header field names are lowercased."""

    offset: int
    status: str
    fields: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None


def encode_record(fields: dict[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, omitting None fields and adding length and block digest."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = fields | {"WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header + _DOUBLE_CRLF + block + _DOUBLE_CRLF, _GZIP_LEVEL, _GZIP_WBITS
    )


def _decompress_member(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress the current gzip member in bounded chunks, leaving the stream just past it."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        compressed = decompressor.unconsumed_tail or stream.read(_CHUNK_BYTES)
        chunk = decompressor.decompress(compressed, 16 * _CHUNK_BYTES)
        if not compressed and not chunk:
            raise _MalformedRecordError
        yield chunk
    stream.seek(-len(decompressor.unused_data), 1)


def _parse_fields(header: bytes) -> dict[str, str]:
    version, *lines = _HEADER_FOLD_RE.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )
    pairs = (line.partition(":") for line in lines)
    fields = {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}
    length = fields.get("content-length", "")
    if not version.startswith("WARC/") or not re.fullmatch("[0-9]{1,18}", length):
        raise _MalformedRecordError
    return fields


def _read_member(stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    """Read one record's fields and block. Abort decompression if it exceeds the declared length."""
    chunks = _decompress_member(stream)
    buffer = bytearray()
    search_start = 0
    while (header_end := buffer.find(_DOUBLE_CRLF, search_start)) < 0:
        chunk = next(chunks, None)
        search_start = max(len(buffer) - len(_DOUBLE_CRLF), 0)
        if chunk is None or len(buffer) > _MAX_HEADER_BYTES:
            raise _MalformedRecordError
        buffer += chunk
    fields = _parse_fields(buffer[:header_end])
    start = header_end + len(_DOUBLE_CRLF)
    end = start + int(fields["content-length"])
    for chunk in chunks:
        buffer += chunk
        if len(buffer) > end + len(_DOUBLE_CRLF):
            raise _MalformedRecordError
    if buffer[end:] != _DOUBLE_CRLF:
        raise _MalformedRecordError
    return fields, bytes(buffer[start:end])


def _is_digest_mismatch(declared_digest: str, content: bytes) -> bool:
    """Return whether a hex or Base32 digest mismatches. Missing or unsupported ones are ignored."""
    algorithm, _, value = declared_digest.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    if value == digest.hex():
        return False
    return value.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip("=")


def _verify_record(offset: int, fields: dict[str, str], block: bytes) -> Record:
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block[_HTTP_HEADER_END_RE.search(block).end() :] if is_http else block
    has_full_payload = (
        fields.get("warc-type") != "revisit" and "warc-segment-number" not in fields
    )
    if _is_digest_mismatch(fields.get("warc-block-digest", ""), block):
        return Record(offset, BAD_BLOCK_DIGEST, fields, payload)
    if has_full_payload and _is_digest_mismatch(
        fields.get("warc-payload-digest", ""), payload
    ):
        return Record(offset, BAD_PAYLOAD_DIGEST, fields, payload)
    return Record(offset, OK, fields, payload)


def _seek_member(stream: BinaryIO, position: int) -> None:
    """Seek to the first gzip magic number at or after ``position``, or to EOF if there is none."""
    stream.seek(position)
    while len(chunk := stream.read(_CHUNK_BYTES)) >= len(_GZIP_MAGIC):
        magic_index = chunk.find(_GZIP_MAGIC)
        stream.seek(
            magic_index - len(chunk) if magic_index >= 0 else 1 - len(_GZIP_MAGIC), 1
        )
        if magic_index >= 0:
            return


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, keeping one in memory at a time.

    Each contiguous byte range that cannot be decompressed or parsed yields a single ``DAMAGED``
    record, and reading resumes at the next valid gzip member.
    """
    in_corrupt_range = False
    while stream.read(1):
        offset = stream.seek(-1, 1)
        try:
            fields, block = _read_member(stream)
        except (_MalformedRecordError, zlib.error):
            if not in_corrupt_range:
                yield Record(offset, DAMAGED)
            in_corrupt_range = True
            _seek_member(stream, offset + 1)
        else:
            in_corrupt_range = False
            yield _verify_record(offset, fields, block)
