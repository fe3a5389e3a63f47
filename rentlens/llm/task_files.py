"""Streaming file I/O from Spark tasks on shared storage: local mounts, HDFS, S3 and GCS."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from rentlens.errors import InvalidInput
from rentlens.sources.files import Location

_BUFFER_BYTES = 1 << 20
_URI_RE = re.compile(r"(\w+):(?://([^/]*))?(/.*)", re.DOTALL)


def create_output_dir(spark: SparkSession, folder: str) -> Location:
    """Create a job's output directory. A non-empty one raises an error and is never cleared."""
    location = Location(spark, str(folder))
    if location.names():
        raise InvalidInput(f"The output folder {folder} is not empty.")
    return location.make_folder()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, host, path = _URI_RE.fullmatch(uri).groups("")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}{quote(path)}"
    )


def open_file(uri: str, buffered: bool) -> BinaryIO:
    """Open a file for reading: ``buffered`` for sequential scans, unbuffered for range reads."""
    filesystem, path = _resolve_filesystem(uri)
    stream = filesystem.open_input_file(path)
    return io.BufferedReader(stream, _BUFFER_BYTES) if buffered else stream


def partition_file_name(suffix: str) -> str:
    """Return the current partition's file name, which is stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def new_file(folder: str, name: str) -> Iterator[BinaryIO]:
    """Write a file atomically.

    Each attempt writes its own hidden temporary file and renames it on success, so retried or
    speculative tasks produce exactly one complete file.
    """
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_{name}.{uuid4().hex}"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, f"{path}/{name}")
