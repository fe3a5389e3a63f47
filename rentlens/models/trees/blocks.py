"""Binned training rows stored as array blocks for multi-pass tree training.

Passes run on an RDD of blocks: each takes only a few milliseconds of array operations per block, so
planning a query per pass would cost more than the computation. A small enough fit skips the
distributed passes and is sent to each task in full.
"""

import gc
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import starmap
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentlens.experiment import Experiment
from rentlens.functions.targets import TargetTransform, to_target
from rentlens.models.base import get_shared_param
from rentlens.models.trees.parcels import restored, compress_array
from rentlens.models.trees.splits import TreeSettings, find_run_starts
from rentlens.models.trees.tallies import MAX_PACKED_ROWS, Bundles, quantise
from rentlens.operators.bins import CELL_DTYPE, Bins, bin_rows_by_fit
from rentlens.operators.features import PREPARED
from rentlens.operators.skew import max_group_rows
from rentlens.session import concurrently, ship_package
from rentlens.sources.files import Checkpoint
from rentlens.sources.scratch import stage

BLOCK_ROWS = 1 << 15
MAX_PARTITION_ROWS = 64 * BLOCK_ROWS
MIN_PARTITION_ROWS = 8192
_BLOCKS_PER_CACHED_BLOCK = 4

# Approximate limit on histogram entries per pass; remaining trees are deferred to a later pass.
MAX_TALLIES_PER_PASS = 4_000_000

# Partial sums are merged on the executors until at most about this many are left to collect.
_FAN_IN = 32

# Bounds the lineage, so recomputing a lost block replays at most this many updates.
_UPDATES_PER_CHECKPOINT = 10

_PACKED_SCHEMA = pa.schema(
    {
        "fit": pa.int32(),
        "cells": pa.binary(),
        "residuals": pa.binary(),
        "tickets": pa.binary(),
    }
)
# A fragment holds the compressed rows of a block that are assigned to one partition.
_FRAGMENT_SCHEMA = _PACKED_SCHEMA.append(pa.field("partition", pa.int32()))

# Arrays summed element-wise across blocks, grouped by arbitrary keys.
Sums = dict[object, list[np.ndarray]]

_MAX_TARGET_RANGE = 32


class TargetStats(NamedTuple):
    """Row count, mean target, and minimum and maximum rent of a fit's training rows.

    Residuals are divided by ``unit``, a power of two that scales the target range to within
    ``_MAX_TARGET_RANGE`` so that histogram sums cannot overflow. It is 1 for log rents.
    """

    n_rows: int = 0
    mean: float = 0.0
    unit: float = 1.0
    least: int = 0
    most: int = 0

    @classmethod
    def of(
        cls, n_rows: int, mean: float, target_range: float, min_rent: int, max_rent: int
    ) -> Self:
        unit = 2.0 ** math.ceil(math.log2(max(target_range / _MAX_TARGET_RANGE, 1)))
        return cls(
            n_rows, float(quantise(mean / unit)) * unit, unit, min_rent, max_rent
        )


class Block(NamedTuple):
    """A batch of training rows from one fit.

    ``residuals`` is the target minus the current prediction, which starts at the fit's mean.
    ``tickets`` holds hashes of the seed and listing ID, which each tree uses for row sampling.
    Cached blocks omit ``cells`` because ``bundles`` encodes the same data in a sixth of the space.
    Boosting stores its residuals keyed by candidate.
    """

    fit: int
    cells: np.ndarray | None
    residuals: np.ndarray | dict[int, np.ndarray]
    tickets: np.ndarray
    bundles: Bundles | None = None

    @classmethod
    def unpack(cls, fit: int, cells: bytes, residuals: bytes, tickets: bytes) -> Self:
        block = cls(*unpack_rows(fit, cells, residuals, tickets))
        return block._replace(bundles=Bundles.of(block.cells))


def unpack_rows(fit: int, cells: bytes, residuals: bytes, tickets: bytes) -> tuple:
    return (
        fit,
        np.frombuffer(cells, CELL_DTYPE).reshape(-1, len(PREPARED.pairs)),
        np.frombuffer(residuals, np.float64),
        np.frombuffer(tickets, np.uint32),
    )


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )


def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


class _BinnedRows(NamedTuple):
    """An experiment's binned training rows, staged as fragments tagged with a partition ID."""

    bins: list[Bins]
    shared_bins: Broadcast
    targets: list[TargetStats]
    partitions: int
    pieces: DataFrame

    @classmethod
    def of(cls, data: Experiment, transform: TargetTransform, cuts: int) -> Self:
        train_df = data.prepared.where("split_name = 'train'")
        train_df = train_df.withColumn("target", F.expr(to_target(transform, "rent")))
        stats_df = train_df.groupBy("fit").agg(
            F.expr(
                "struct(count(*), avg(target), max(target) - min(target), min(rent), max(rent))"
            )
        )
        bins, stats_by_fit = concurrently(
            data.spark,
            lambda: data.bins(cuts),
            lambda: {fit: TargetStats.of(*stats) for fit, stats in stats_df.collect()},
        )
        targets = [
            stats_by_fit.get(fit, TargetStats()) for fit in range(len(data.fits))
        ]
        sc = data.spark.sparkContext
        total_rows = sum(target.n_rows for target in targets)
        parallelism = min(sc.defaultParallelism, total_rows // MIN_PARTITION_ROWS)
        partitions = max(parallelism, math.ceil(total_rows / MAX_PARTITION_ROWS), 2)
        broadcast_bins = sc.broadcast(bins)
        fragments_df = train_df.selectExpr(
            "fit",
            f"{PREPARED.slots} AS slots",
            f"{PREPARED.values} AS amounts",
            "target",
            "xxhash64(seed, listing_id) AS ticket",
        ).mapInArrow(
            partial(_bin_and_partition, broadcast_bins, targets, partitions),
            from_arrow_schema(_FRAGMENT_SCHEMA),
        )
        return cls(bins, broadcast_bins, targets, partitions, stage(fragments_df))


class TrainingBlocks:
    """Training blocks for every fit of an experiment, cached while used as a context manager.

    A lost block is recomputed from the last checkpoint, or from the experiment's staged rows.
    """

    def __init__(self, data: Experiment, candidates: Sequence[TreeSettings]):
        ship_package(data.spark)
        self.context = data.spark.sparkContext
        self.seeds = [fit.seed for fit in data.fits]
        self.target_transform = get_shared_param(candidates, "target_transform")
        data = data.for_target(self.target_transform)
        binning_params = self.target_transform, get_shared_param(candidates, "cuts")
        binned = data.shared(
            (_BinnedRows, *binning_params),
            lambda: _BinnedRows.of(data, *binning_params),
        )
        self.bins, self.shared_bins, self.targets, self.partitions, fragments_df = (
            binned
        )
        self.task_rows = min(max_group_rows(data.spark), MAX_PACKED_ROWS)
        self.fit_one_task = all(
            target.n_rows <= self.task_rows for target in self.targets
        )
        partitioned_df = fragments_df.repartitionById(self.partitions, "partition")
        self.packed = partitioned_df.mapInArrow(
            _pack_blocks, from_arrow_schema(_PACKED_SCHEMA)
        )
        self._cached: list[RDD] = []
        self._checkpoints: list[Checkpoint] = []
        self._updates = 0

    def in_tasks(
        self,
        n_jobs: int,
        task_fn: Callable[[int, Block], Iterable[tuple]],
        schema: pa.Schema,
    ) -> DataFrame:
        """Run ``task_fn`` in one task per job and fit, and return its output rows. Each task
        receives the whole fit as one block, so ``fit_one_task`` must be true."""

        def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if parts := list(records(batches)):
                buffers = (
                    b"".join(part[name] for part in parts)
                    for name in _PACKED_SCHEMA.names[1:]
                )
                for row in task_fn(
                    parts[0]["job"], Block.unpack(parts[0]["fit"], *buffers)
                ):
                    yield to_record_batch([row], schema)

        n_fits = len(self.targets)
        return (
            self.packed.selectExpr("*", f"explode(sequence(0, {n_jobs - 1})) AS job")
            .repartitionById(n_jobs * n_fits, F.expr(f"job * {n_fits} + fit"))
            .mapInArrow(run_task, from_arrow_schema(schema))
        )

    def __enter__(self) -> Self:
        self._keep(self.packed.rdd.mapPartitions(_coalesce_blocks))
        return self

    def __exit__(self, *exc_info) -> None:
        for rdd in self._cached:
            rdd.unpersist()

    def _keep(self, rdd: RDD) -> None:
        self._cached.append(rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))

    def update(self, update_fn: Callable[[Block], Block]) -> None:
        """Lazily apply ``update_fn`` to every block. The next pass materialises the result."""
        rdd = self._cached[-1]
        step = partial(_apply_to_block, update_fn)
        self._updates += 1
        if self._updates % _UPDATES_PER_CHECKPOINT:
            self._keep(rdd.map(step))
        else:
            self._checkpoints.append(Checkpoint(self.packed.sparkSession, rdd, step))
            self._keep(self._checkpoints[-1].rows)

    def total(self, map_fn: Callable[[Block], Sums]) -> Sums:
        """Run one pass that applies ``map_fn`` to every block and sums the results."""
        depth = math.ceil(math.log(self.partitions, _FAN_IN))
        sums = (
            self._cached[-1]
            .map(partial(_apply_to_block, map_fn))
            .treeReduce(_merge_sums, depth)
        )
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        while (
            len(self._checkpoints) > 1 and self._checkpoints[-1].rows.isCheckpointed()
        ):
            self._checkpoints.pop(0).discard()
        return sums


def concat_by_fit(parts: Iterable[tuple], n_rows: int) -> Iterator[tuple]:
    """Concatenate ``(fit, *arrays)`` parts by fit, flushing at ``n_rows`` or the end of input."""
    buffers = defaultdict(list)
    row_counts = defaultdict(int)

    def flush(fit: int) -> tuple:
        del row_counts[fit]
        return fit, *map(np.concatenate, zip(*buffers.pop(fit)))

    for fit, *arrays in parts:
        buffers[fit].append(arrays)
        row_counts[fit] += len(arrays[0])
        if row_counts[fit] >= n_rows:
            yield flush(fit)
    yield from map(flush, list(buffers))


def _coalesce_blocks(rows: Iterable[tuple]) -> Iterator[Block]:
    """Merge packed blocks of the same fit, since every pass builds one histogram per block."""
    merged = concat_by_fit(
        starmap(unpack_rows, rows), _BLOCKS_PER_CACHED_BLOCK * BLOCK_ROWS
    )
    for fit, cells, residuals, row_hashes in merged:
        yield Block(fit, None, residuals, row_hashes, Bundles.of(cells))


@cache
def _freeze_imports() -> None:
    """Exclude imported modules from garbage collection, once per worker. A reused Python worker
    runs GC after every task, and traversing the modules takes longer than a pass."""
    gc.collect()
    gc.freeze()


def _apply_to_block[T](step: Callable[[Block], T], block: Block) -> T:
    _freeze_imports()
    return step(block)


def _merge_sums(sums: Sums, more: Sums) -> Sums:
    for key, arrays in more.items():
        sums[key] = (
            [a + b for a, b in zip(sums[key], arrays)] if key in sums else arrays
        )
    return sums


def _bin_and_partition(
    bins: Broadcast,
    targets: list[TargetStats],
    partitions: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bin rows map-side and assign partition IDs. Each partition covers an equal, contiguous range
    of the fits, so it emits histograms for one or two fits rather than all of them."""

    def bin_batches() -> Iterator[tuple]:
        for batch in batches:
            *sparse_cols, target_values, row_hashes = batch.columns
            for fit, rows, cells in bin_rows_by_fit(*sparse_cols, bins.value):
                centred = target_values.to_numpy()[rows] - targets[fit].mean
                residuals = quantise(centred / targets[fit].unit)
                yield fit, cells, residuals, row_hashes.to_numpy()[rows].astype(
                    np.uint32
                )

    for fit, cells, residuals, row_hashes in concat_by_fit(bin_batches(), BLOCK_ROWS):
        partition_ids = (
            fit * partitions + row_hashes.astype(np.int64) % partitions
        ) // len(targets)
        order = partition_ids.argsort(kind="stable")
        fragments = []
        for rows in np.split(order, find_run_starts(partition_ids[order])[1:]):
            compressed = [
                compress_array(array[rows]) for array in (cells, residuals, row_hashes)
            ]
            fragments.append((fit, *compressed, int(partition_ids[rows[0]])))
        yield to_record_batch(fragments, _FRAGMENT_SCHEMA)


def _pack_blocks(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def decompress_fragments() -> Iterator[tuple]:
        for fragment in records(pieces):
            residuals = restored(fragment["residuals"], np.float64).ravel()
            row_hashes = restored(fragment["tickets"], np.uint32).ravel()
            yield fragment["fit"], restored(
                fragment["cells"], CELL_DTYPE
            ), residuals, row_hashes

    for fit, *arrays in concat_by_fit(decompress_fragments(), BLOCK_ROWS):
        yield pa.record_batch(
            [[fit], *[[array.tobytes()] for array in arrays]], schema=_PACKED_SCHEMA
        )
