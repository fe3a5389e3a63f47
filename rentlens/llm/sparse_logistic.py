"""Out-of-core logistic regression on sparse counts, with memory use independent of the row count.

MLlib caches twelve bytes for every feature of every example, which for n-grams is many times the
size of the texts. Here the examples stay compressed in storage and each pass streams through them.
"""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rentlens.llm.logistic import (
    MAX_ITERATIONS,
    LinearModel,
    fit_logistic,
    build_prior_model,
)
from rentlens.llm.ragged import Ragged
from rentlens.llm.tasks import map_batches, prepare_tasks
from rentlens.operators.skew import has_small_sources
from rentlens.sources.scratch import stage

# Above this many tasks, partial sums are merged on the executors before they are collected.
_FAN_IN = 32

_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_STEPS = 30
_TOLERANCE = 1e-8


def _gap_dtype(n_features: int) -> np.dtype:
    return np.min_scalar_type(max(n_features - 1, 0))


def pack_counts(
    rows: Iterable[tuple[np.ndarray, np.ndarray]], n_features: int
) -> dict[str, pa.Array]:
    """Delta-encode each row's ascending feature indices as ``gaps``, with ``counts`` up to 255.

    A final gap with a count of 0 wraps around to index 0, so one cumulative sum decodes a batch.
    """
    gaps, counts = [], []
    for indices, row_counts in rows:
        gaps.append(
            np.diff(indices, prepend=0, append=0)
            .astype(_gap_dtype(n_features))
            .tobytes()
        )
        counts.append(row_counts.astype(np.uint8).tobytes() + b"\0")
    return {
        "gaps": pa.array(gaps, pa.binary()),
        "counts": pa.array(counts, pa.binary()),
    }


def _unpack_counts(batch: pa.RecordBatch, n_features: int) -> tuple[np.ndarray, Ragged]:
    gaps = Ragged.of_bytes(batch["gaps"]).values.view(_gap_dtype(n_features))
    return gaps.cumsum(dtype=gaps.dtype).astype(np.intp), Ragged.of_bytes(
        batch["counts"]
    )


def _to_sparse_vectors(scales: np.ndarray, batch: pa.RecordBatch) -> dict:
    """Convert a batch of examples to labels and MLlib sparse vectors of scaled counts."""
    indices, counts = _unpack_counts(batch, len(scales))
    is_nonzero = counts.values > 0
    fields = [
        np.zeros(len(batch), np.int8),
        np.full(len(batch), len(scales), np.int32),
        counts.with_values(indices.astype(np.int32)).where(is_nonzero).to_lists(),
        counts.with_values(counts.values * scales[indices])
        .where(is_nonzero)
        .to_lists(),
    ]
    vector_type = to_arrow_type(VectorUDT())
    vectors = pa.StructArray.from_arrays(fields, vector_type.names).cast(vector_type)
    return {"label": batch["label"], "features": vectors}


def _sum_gradients_and_loss(
    model: LinearModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one task's summed weight gradients, intercept gradient and log loss, in that order."""
    n_features = len(model.weights)
    sums = np.zeros(n_features + 2)
    for batch in filter(len, batches):
        (indices, counts), labels = (
            _unpack_counts(batch, n_features),
            batch["label"].to_numpy(),
        )
        terms = model.weights.take(indices) * counts.values
        log_odds = model.intercept + np.add.reduceat(terms, counts.offsets[:-1])
        errors = np.exp(-np.logaddexp(0, -log_odds)) - labels
        sums[:n_features] += np.bincount(
            indices, errors.repeat(counts.lengths) * counts.values, n_features
        )
        sums[n_features:] += (
            errors.sum(),
            np.logaddexp(0, (1 - 2 * labels) * log_odds).sum(),
        )
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _sum_batches(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    return sum(
        np.frombuffer(sums) for batch in batches for sums in batch["sums"].to_pylist()
    )


def _merge_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if np.ndim(sums := _sum_batches(batches)):
        yield pa.record_batch({"sums": [sums.tobytes()]})


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex ``objective``, which returns (loss, gradient), with L-BFGS."""
    loss, grad = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    scale = 1 / max(np.linalg.norm(grad), 1)
    for _ in range(MAX_ITERATIONS):
        step, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        step *= scale
        for param_delta, grad_delta in history:
            step += (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            if -(grad @ step) <= _TOLERANCE * loss:
                return params
            new_loss, new_grad = objective(params + step)
            if new_loss <= loss + 1e-4 * (grad @ step):
                break
            step /= 2
        else:
            return params
        grad_delta = new_grad - grad
        history.append((step, grad_delta))
        scale = step @ grad_delta / (grad_delta @ grad_delta)
        params = params + step
        loss = new_loss
        grad = new_grad
    return params


def fit_sparse_logistic(
    examples: DataFrame, scales: np.ndarray, l2_penalty: float
) -> LinearModel:
    """Fit logistic regression like ``fit_logistic``, on count features multiplied by ``scales``.

    ``examples`` has a ``label`` column and the columns from ``pack_counts``. Datasets small enough
    to cache are fitted with MLlib.
    """
    examples, n_features = stage(examples, compression="zstd"), len(scales)
    n_examples, n_positive = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    prior = build_prior_model(n_features, n_examples, n_positive)
    if not n_features or n_positive in (0, n_examples):
        return prior
    if has_small_sources(examples):
        schema = StructType().add("label", "integer").add("features", VectorUDT())
        vectors = map_batches(examples, partial(_to_sparse_vectors, scales), schema)
        return fit_logistic(vectors, n_features, l2_penalty)

    prepare_tasks(examples.sparkSession)
    n_tasks = examples.sparkSession.sparkContext.defaultParallelism

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        sum_partition = partial(
            _sum_gradients_and_loss, LinearModel(weights * scales, params[-1])
        )
        partial_sums = examples.coalesce(n_tasks).mapInArrow(
            sum_partition, "sums binary"
        )
        if n_tasks > _FAN_IN:
            partial_sums = partial_sums.repartition(math.isqrt(n_tasks))
            partial_sums = partial_sums.mapInArrow(_merge_sums, "sums binary")
        sums = _sum_batches(partial_sums.toArrow().to_batches())
        grad = np.append(
            sums[:n_features] * scales + l2_penalty * weights, sums[n_features]
        )
        return sums[-1] + l2_penalty * (weights @ weights) / 2, grad

    solution = _minimise_lbfgs(objective, np.append(prior.weights, prior.intercept))
    return LinearModel(solution[:-1], float(solution[-1]))
