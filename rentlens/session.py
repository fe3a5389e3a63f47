"""SparkSession setup and concurrency helpers."""

import io
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import Context, copy_context
from functools import cached_property
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from rentlens.sources.scratch import scratch_location

_MAX_CONCURRENT_STEPS = 16

_shipped_to: set[str] = set()
_shipping_lock = Lock()


def start_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with this library's defaults; ``options`` override them."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A study reruns the same plans and generates far more classes than the default cache size of 100.
        "spark.sql.codegen.cache.maxEntries": "5000",
        # The JVM does not JIT-compile larger methods, so skip whole-stage codegen for those stages.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    builder = SparkSession.builder.appName("rentlens").config(
        map=defaults | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks on executors where it is not installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _shipping_lock:
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        # Executors added later also fetch the archive, so it must outlive any scratch scope.
        target = Context().run(scratch_location, spark, "package", suffix=".zip")
        target.create(buffer.getvalue())
        sc.addPyFile(target.path)
        _shipped_to.add(sc.applicationId)


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[[Callable], Future]]:
    """Yield a function that submits a step to a thread pool, so that Spark jobs run concurrently.

    On exit, cancel the Spark jobs of any steps that are still running.
    """
    sc = spark.sparkContext
    job_tag = f"rentlens-{uuid4().hex}"
    futures = []

    def run_with_job_tag(step: Callable, context: Context) -> object:
        sc.addJobTag(job_tag)
        return context.run(step)

    def submit(step: Callable) -> Future:
        futures.append(
            pool.submit(
                inheritable_thread_target(spark)(run_with_job_tag), step, copy_context()
            )
        )
        return futures[-1]

    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        try:
            yield submit
        finally:
            while wait(futures, timeout=0.2).not_done:
                sc.cancelJobsWithTag(job_tag)


def concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in input order."""
    with background(spark) as submit:
        return [future.result() for future in [submit(step) for step in steps]]


class locked_cached_property(cached_property):
    """A thread-safe cached property: one thread computes the value while the others block."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
