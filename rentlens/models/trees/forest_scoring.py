"""Forest scoring: route rows through the trunks and forks, then shuffle them to their branches."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentlens.models.trees.blocks import (
    BLOCK_ROWS,
    to_record_batch,
    concat_by_fit,
    records,
)
from rentlens.models.trees.branches import (
    BRANCH_KEYS,
    ROOT,
    branch_schema,
    predict_branch,
)
from rentlens.models.trees.growth import Shape, partition_rows_by_leaf
from rentlens.models.trees.parcels import DIVIDED_ROWS, restored, compress_array
from rentlens.models.trees.splits import find_run_starts
from rentlens.operators.bins import CELL_DTYPE, Bins, FeatureColumns, bin_rows_by_fit
from rentlens.operators.skew import lookup
from rentlens.sources.scratch import stage

_SALTED_BRANCH_KEYS = [*BRANCH_KEYS, "salt"]
_ROUTED_ROWS_SCHEMA = branch_schema(
    salt=pa.int32(), cells=pa.binary(), homes=pa.binary()
)
_OUTPUTS_SCHEMA = pa.schema(
    {
        "stretch": pa.int64(),
        "candidate": pa.int32(),
        "gaps": pa.binary(),
        "values": pa.binary(),
    }
)
_MEANS_SCHEMA = "_home bigint, _outputs array<struct<candidate: int, _out: double>>"

_BATCH_BYTES = 8 << 20

# A task buffers this many per-tree predictions before emitting them. They are averaged one chunk
# of consecutive home IDs at a time.
_GATHERED_OUTPUTS = 1 << 21
_HOMES_PER_CHUNK = 1 << 14


def predict_mean_outputs(
    homes: DataFrame,
    bins: list[Bins],
    trunks: list[list[list[Shape]]],
    nodes: DataFrame,
    fork_levels: int,
    salts: int,
) -> DataFrame:
    """Return ``_outputs`` per ``_home``: each ``candidate`` and its mean tree output, ``_out``.

    ``homes`` holds the fit index, feature indices, feature values and home ID. Each branch is
    replicated across ``salts`` salted keys, and the rows routed to it are distributed among them.
    """
    shared = homes.sparkSession.sparkContext.broadcast((bins, trunks))
    routed_df = homes.mapInArrow(
        partial(_route_through_trunks, shared, salts),
        from_arrow_schema(_ROUTED_ROWS_SCHEMA),
    )
    forks_df = nodes.where("fork IS NOT NULL").select(*BRANCH_KEYS, "fork")
    for _ in range(fork_levels):
        joined_df = lookup(stage(routed_df), forks_df, BRANCH_KEYS)
        routed_df = joined_df.mapInArrow(
            partial(_route_through_forks, shared),
            from_arrow_schema(_ROUTED_ROWS_SCHEMA),
        )
    branches_df = nodes.where("cuts IS NOT NULL").select(*BRANCH_KEYS, "cuts", "means")
    return (
        branches_df.selectExpr("*", f"explode(sequence(0, {salts - 1})) AS salt")
        .unionByName(routed_df, allowMissingColumns=True)
        .repartition(*_SALTED_BRANCH_KEYS)
        .sortWithinPartitions(*_SALTED_BRANCH_KEYS, F.isnotnull("homes"))
        .mapInArrow(
            partial(_pack_outputs_by_chunk, shared), from_arrow_schema(_OUTPUTS_SCHEMA)
        )
        .repartition("stretch")
        .sortWithinPartitions("stretch")
        .mapInArrow(partial(_average_outputs, len(trunks[0])), _MEANS_SCHEMA)
    )


def _route_through_trunks(
    shared: Broadcast, salts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route rows through every trunk and emit each leaf's rows with their salted branch key."""
    bins, trunks = shared.value

    def bin_batches() -> Iterator[tuple]:
        for batch in batches:
            *sparse_columns, home_ids = batch.columns
            for fit, in_fit, cells in bin_rows_by_fit(*sparse_columns, bins):
                yield fit, cells, home_ids.to_numpy()[in_fit]

    def route_rows() -> Iterator[tuple]:
        for fit, cells, home_ids in concat_by_fit(bin_batches(), DIVIDED_ROWS):
            columns = FeatureColumns(bins[fit], cells)
            full_payload = (compress_array(cells), compress_array(home_ids))
            salt = hash((int(home_ids[0]),)) % salts
            root_rows = [np.arange(len(home_ids))]
            for candidate, shapes in enumerate(trunks[fit]):
                for tree, shape in enumerate(shapes):
                    for path, rows in zip(
                        _get_leaf_paths(shape),
                        partition_rows_by_leaf(columns, root_rows, shape),
                    ):
                        if len(rows):
                            payload = (
                                (
                                    compress_array(cells[rows]),
                                    compress_array(home_ids[rows]),
                                )
                                if shape
                                else full_payload
                            )
                            yield fit, candidate, tree, path, salt, *payload

    for buffered in _batch_by_size(
        route_rows(), lambda visit: sum(map(len, visit[-2:])), _BATCH_BYTES
    ):
        yield to_record_batch(buffered, _ROUTED_ROWS_SCHEMA)


def _get_leaf_paths(shape: Shape) -> list[int]:
    paths = [ROOT]
    for leaf, _, _ in shape:
        paths[leaf] *= 2
        paths.append(paths[leaf] + 1)
    return paths


def _route_through_forks(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each group of rows at a fork between the fork's left and right children."""
    bins, _ = shared.value

    def split_at_fork(visit: dict) -> list[dict]:
        if visit["fork"] is None:
            return [visit]
        cells, home_ids = _unpack_routed_rows(visit)
        goes_right = bins[visit["fit"]].reach(
            cells, np.arange(len(home_ids)), visit["fork"]
        )
        return [
            visit
            | {
                "path": path,
                "cells": compress_array(cells[mask]),
                "homes": compress_array(home_ids[mask]),
            }
            for path, mask in enumerate((~goes_right, goes_right), 2 * visit["path"])
            if mask.any()
        ]

    for batch in batches:
        routed = [
            child for record in batch.to_pylist() for child in split_at_fork(record)
        ]
        yield pa.RecordBatch.from_pylist(routed, _ROUTED_ROWS_SCHEMA)


def _outputs(shared: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield predictions with one branch in memory at a time. Each branch must precede its rows."""
    bins, _ = shared.value
    for (fit, candidate, *_), branch_records in groupby(
        records(batches), itemgetter(*_SALTED_BRANCH_KEYS)
    ):
        branch = next(branch_records)
        cuts = np.frombuffer(branch["cuts"], CELL_DTYPE)
        means = np.frombuffer(branch["means"], np.float32)
        for groups in _batch_by_size(
            map(_unpack_routed_rows, branch_records),
            lambda group: len(group[0]),
            BLOCK_ROWS,
        ):
            cells, home_ids = map(np.concatenate, zip(*groups))
            yield candidate, home_ids, predict_branch(cuts, means, cells, bins[fit])


def _unpack_routed_rows(visit: dict) -> tuple[np.ndarray, np.ndarray]:
    return (
        restored(visit["cells"], CELL_DTYPE),
        restored(visit["homes"], np.int64).ravel(),
    )


def _pack_outputs_by_chunk(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk's predictions (``values``) by home ID, delta-encoding the IDs as ``gaps``."""
    for buffered in _batch_by_size(
        _outputs(shared, batches), lambda output: len(output[1]), _GATHERED_OUTPUTS
    ):
        for candidate, outputs in groupby(
            sorted(buffered, key=itemgetter(0)), itemgetter(0)
        ):
            home_ids, values = map(
                np.concatenate, zip(*(output[1:] for output in outputs))
            )
            order, chunk_records = home_ids.argsort(), []
            for rows in np.split(
                order, find_run_starts(home_ids[order] // _HOMES_PER_CHUNK)[1:]
            ):
                chunk_id = int(home_ids[rows[0]]) // _HOMES_PER_CHUNK
                id_deltas = np.diff(home_ids[rows], prepend=chunk_id * _HOMES_PER_CHUNK)
                chunk_records.append(
                    (
                        chunk_id,
                        candidate,
                        compress_array(id_deltas),
                        compress_array(values[rows]),
                    )
                )
            yield to_record_batch(chunk_records, _OUTPUTS_SCHEMA)


def _average_outputs(
    n_candidates: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Average each home's predictions by candidate, with one chunk in memory at a time."""
    for chunk_id, chunk_records in groupby(records(batches), itemgetter("stretch")):
        sums, counts = np.zeros((2, n_candidates, _HOMES_PER_CHUNK))
        for record in chunk_records:
            positions = restored(record["gaps"], np.int64).cumsum()
            values = restored(record["values"], np.float32).ravel().astype(float)
            np.add.at(sums[record["candidate"]], positions, values)
            np.add.at(counts[record["candidate"]], positions, 1.0)
        positions, candidates = counts.T.nonzero()
        means = sums[candidates, positions] / counts[candidates, positions]
        pairs = pa.record_batch(
            {"candidate": candidates.astype(np.int32), "_out": means}
        )
        starts = find_run_starts(positions)
        offsets = np.append(starts, len(positions)).astype(np.int32)
        yield pa.record_batch(
            {
                "_home": chunk_id * _HOMES_PER_CHUNK + positions[starts],
                "_outputs": pa.ListArray.from_arrays(offsets, pairs.to_struct_array()),
            }
        )


def _batch_by_size(
    items: Iterator, size: Callable[..., int], limit: int
) -> Iterator[list]:
    """Batch consecutive items, flushing each batch once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
