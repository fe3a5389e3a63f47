"""Least squares, ridge, lasso and elastic net.

All four depend on the data only through the means and covariances of the features and target. One
aggregation computes these for every fit. The remaining optimisation scales only with the number of
features, so a search over any number of penalties scans the training data once.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.experiment import Experiment
from rentlens.functions.literals import constant
from rentlens.functions.targets import LOG_RENT, TargetTransform, to_rent, to_target
from rentlens.models.base import Regressor, get_shared_param
from rentlens.operators.features import NO_SLOT, PREPARED, SLOT_COLUMNS, FeatureVector
from rentlens.session import ship_package
from rentlens.sources.store import Journal

# Slots for the target and the constant 1, indexed from the end of the Gram matrix.
_TARGET, _ONE = -3, -2

# Relative tolerance below which a variance is treated as rounding error.
_TOLERANCE = 1e-10

# Invert the matrix directly up to this many features; use an iterative solver above it.
_MAX_DIRECT_SOLVE_FEATURES = 512

# Rows scored by all candidates at once, sized so that the predictions stay in the CPU cache.
_SCORING_BATCH_ROWS = 512


@dataclass(frozen=True)
class Linear:
    """Regularisation parameters for the weights of the standardised features.

    Ridge adds ``alpha`` times the squared weights to the *sum* of squared residuals. Lasso and
    elastic net add their penalty to half the *mean* of squared residuals.
    """

    penalty: Literal["none", "ridge", "lasso", "elastic_net"]
    alpha: float = 1.0
    l1_ratio: float | None = None
    target_transform: TargetTransform = LOG_RENT

    def strengths(self, n_rows: float) -> tuple[float, float]:
        """Return the L1 and L2 strengths, both relative to half the mean squared residual."""
        if self.penalty == "none":
            return 0.0, 0.0
        if self.penalty == "ridge":
            return 0.0, self.alpha / n_rows
        l1_ratio = 1.0 if self.penalty == "lasso" else self.l1_ratio
        return self.alpha * l1_ratio, self.alpha * (1 - l1_ratio)


@dataclass(frozen=True)
class FeatureMoments:
    """Sufficient statistics of one fit's training rows, for regression on standardised features.

    Most features never co-occur, so ``products`` stores the mean product only for the ``pairs``
    that do. ``scales`` is the inverse standard deviation, or 0 for a constant feature.
    """

    n_rows: float
    means: np.ndarray
    deviations: np.ndarray
    scales: np.ndarray
    pairs: np.ndarray
    products: np.ndarray
    target_mean: float
    target_covariances: np.ndarray

    @classmethod
    def from_sums(cls, n_features: int, pairs: np.ndarray, sums: np.ndarray) -> Self:
        """Build from each slot pair's sum of products. Constant features get a deviation of 1."""
        off_diag = pairs[0] != pairs[1]
        pairs, sums = np.hstack([pairs, pairs[::-1, off_diag]]), np.append(
            sums, sums[off_diag]
        )

        def to_dense(mask: np.ndarray) -> np.ndarray:
            dense = np.zeros(n_features - _TARGET)
            dense[pairs[1, mask]] = sums[mask]
            return dense

        n_rows = max(to_dense(pairs[0] == _ONE)[_ONE], 1.0)
        means = to_dense(pairs[0] == _ONE) / n_rows
        target_covariances = (
            to_dense(pairs[0] == _TARGET) / n_rows - means * means[_TARGET]
        )
        variances = (to_dense(pairs[0] == pairs[1]) / n_rows - means**2)[:n_features]
        has_variance = variances > _TOLERANCE * means[:n_features] ** 2
        deviations = np.sqrt(np.where(has_variance, variances, 1.0))
        scales = has_variance / deviations
        is_feature_pair = pairs.min(axis=0) >= 0
        return cls(
            n_rows,
            means[:n_features],
            deviations,
            scales,
            pairs[:, is_feature_pair],
            sums[is_feature_pair] / n_rows,
            means[_TARGET],
            target_covariances[:n_features] * scales,
        )

    def correlations(self, mask: np.ndarray) -> np.ndarray:
        """Return the correlation matrix of the features selected by ``mask``."""
        indices = mask.cumsum() - 1
        is_selected = mask[self.pairs].all(axis=0)
        means = self.means[mask]
        scales = self.scales[mask]
        covariances = -np.outer(means, means)
        covariances[*indices[self.pairs[:, is_selected]]] += self.products[is_selected]
        return covariances * np.outer(scales, scales)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the full correlation matrix by ``weights`` without materialising the matrix."""
        raw_weights, (rows, columns) = self.scales * weights, self.pairs
        products = np.bincount(
            rows, self.products * raw_weights[columns], len(raw_weights)
        )
        return self.scales * (products - self.means * (self.means @ raw_weights))


def compute_feature_moments(
    data: Experiment, transform: TargetTransform = LOG_RENT
) -> list[FeatureMoments]:
    """Compute the feature moments of every fit in one scan of the training data.

    Rows with the same active slots are pre-aggregated, so the products are exploded into matrix
    entries once per combination of categories rather than once per row.
    """
    vector = FeatureVector(
        (*PREPARED.pairs, (str(_TARGET), "target"), (str(_ONE), "1D"))
    )
    values = list(dict.fromkeys(value for _, value in vector.pairs))
    product_exprs = [f"sum({min(a, b)} * {max(a, b)})" for a in values for b in values]
    entries_sql = ", ".join(
        f"struct({slot} AS slot, {values.index(value)} AS value_no)"
        for slot, value in vector.pairs
    )
    gram_df = (
        data.for_target(transform)
        .prepared.where("split_name = 'train'")
        .selectExpr("*", f"{to_target(transform, 'rent')} AS target")
        .groupBy("fit", *SLOT_COLUMNS)
        .agg(F.expr(f"array({', '.join(product_exprs)}) AS sums"))
        .selectExpr("*", f"inline(array({entries_sql})) AS (i, a)")
        .selectExpr("*", f"inline(array({entries_sql})) AS (j, b)")
        .where(f"i <= j AND {NO_SLOT} NOT IN (i, j)")
        .groupBy("fit", "i", "j")
        .agg(F.expr(f"sum(sums[a * {len(values)} + b]) AS total"))
    )
    fits, *slots, sums = (column.to_numpy() for column in gram_df.toArrow().columns)
    pairs = np.array(slots)
    return [
        FeatureMoments.from_sums(
            len(vocabulary.names), pairs[:, fits == fit], sums[fits == fit]
        )
        for fit, vocabulary in enumerate(data.vocabularies)
    ]


def _solve_conjugate_gradient(matvec: Callable, rhs: np.ndarray) -> np.ndarray:
    """Solve ``matvec(weights) = rhs``. Starting from zero gives the minimum-norm solution."""
    weights, resid = np.zeros(len(rhs)), rhs
    direction, sq_norm = resid, resid @ resid
    for _ in range(10 * len(rhs)):
        if sq_norm <= _TOLERANCE**2 * (rhs @ rhs):
            break
        product = matvec(direction)
        step = sq_norm / (direction @ product)
        weights = weights + step * direction
        resid = resid - step * product
        direction = resid + (resid @ resid) / sq_norm * direction
        sq_norm = resid @ resid
    return weights


def _solve_ridge(
    moments: FeatureMoments, active: np.ndarray, l2: float, rhs: np.ndarray
) -> np.ndarray:
    """Return the minimum-norm minimiser of w'(C + l2)w / 2 - rhs'w on the ``active`` features."""
    if active.sum() > _MAX_DIRECT_SOLVE_FEATURES:
        return _solve_conjugate_gradient(
            lambda w: active * (moments.times(w) + l2 * w), active * rhs
        )
    weights = np.zeros(len(rhs))
    hessian = moments.correlations(active)
    hessian += l2 * np.eye(len(hessian))
    weights[active] = np.linalg.pinv(hessian, _TOLERANCE, hermitian=True) @ rhs[active]
    return weights


def solve_weights(moments: FeatureMoments, settings: Linear) -> np.ndarray:
    """Return the optimal standardised weights, breaking ties by minimum L2 norm.

    A field's one-hot features can sum to one, so the optimum is often not unique.
    """
    l1, l2 = settings.strengths(moments.n_rows)
    target_cov = moments.target_covariances
    if l1 == 0:
        return _solve_ridge(moments, np.ones(len(target_cov), bool), l2, target_cov)

    # A tiny L2 penalty keeps the solution unique during the active-set search.
    weights = _solve_active_set(moments, l1, l2 + _TOLERANCE)
    signs = np.sign(weights)
    exact_weights = _solve_ridge(moments, signs != 0, l2, target_cov - l1 * signs)
    return exact_weights if np.array_equal(np.sign(exact_weights), signs) else weights


def _solve_active_set(moments: FeatureMoments, l1: float, l2: float) -> np.ndarray:
    """Minimise w'(C + l2)w / 2 - p'w + l1 |w| by feature-sign search (Lee et al., NIPS 2006).

    C is the correlation matrix and p holds the target covariances. The search terminates in
    finitely many steps. Coordinate descent would converge slowly here because a city's one-hot
    feature and its size feature are nearly collinear.
    """
    target_cov = moments.target_covariances
    weights = np.zeros(len(target_cov))
    visited = set()
    while (signs := np.sign(weights)).tobytes() not in visited:
        visited.add(signs.tobytes())
        neg_gradient = np.where(signs == 0, target_cov - moments.times(weights), 0)
        entering = np.abs(neg_gradient).argmax()
        if abs(neg_gradient[entering]) <= l1:
            break
        signs[entering] = np.sign(neg_gradient[entering])
        while True:
            active = signs != 0
            solution = np.zeros(len(target_cov))
            hessian = moments.correlations(active) + l2 * np.eye(active.sum())
            solution[active] = np.linalg.solve(
                hessian, (target_cov - l1 * signs)[active]
            )
            sign_flips = np.flatnonzero(solution * signs < 0)
            if not len(sign_flips):
                break
            steps = weights[sign_flips] / (weights - solution)[sign_flips]
            weights += steps.min() * (solution - weights)
            leaving = sign_flips[steps.argmin()]
            weights[leaving] = signs[leaving] = 0
        weights = solution
    return weights


def _sum_squared_errors(
    tables: Sequence[np.ndarray], is_log: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the row count and each candidate's sum of squared errors for every fit in a partition.

    Each input row holds the fit, the actual rent, and a slot and value for each active feature.
    A fit's table has one column per candidate: the weights, the intercept, and a 0 for ``NO_SLOT``.
    All columns use the same arithmetic, so identical models produce exactly equal sums.
    """
    counts = np.zeros(len(tables), np.int64)
    sums = np.zeros((len(tables), tables[0].shape[1]))
    for batch in batches:
        fits, actual, *feature_cols = (
            column.to_numpy() for column in batch.drop_null().columns
        )
        for fit in np.unique(fits):
            table = tables[fit]
            fit_rows = np.flatnonzero(fits == fit)
            counts[fit] += len(fit_rows)
            for rows in np.split(
                fit_rows, range(_SCORING_BATCH_ROWS, len(fit_rows), _SCORING_BATCH_ROWS)
            ):
                predictions = np.zeros((len(rows), table.shape[1]))
                for slots, values in zip(feature_cols[::2], feature_cols[1::2]):
                    terms = table[slots[rows]]
                    predictions += np.multiply(terms, values[rows, None], out=terms)
                predictions += table[NO_SLOT - 1]
                errors = (
                    np.expm1(predictions, out=predictions) if is_log else predictions
                )
                errors -= actual[rows, None]
                sums[fit] += np.square(errors, out=errors).sum(axis=0)
    for fit in np.flatnonzero(counts):
        yield pa.record_batch(
            {"fit": [np.int32(fit)], "n": [counts[fit]], "sums": [sums[fit]]}
        )


@dataclass(frozen=True)
class LinearRegressor(Regressor):
    """One linear model per fit and candidate: an ``intercept``, ``weights`` for the unscaled
    features, and the equivalent standardised ``coefficients``."""

    models: list[list[dict]]
    target_transform: TargetTransform

    @classmethod
    def fit(cls, data: Experiment, candidates: Sequence[Linear]) -> Self:
        def fit_model(moments: FeatureMoments, settings: Linear) -> dict:
            coefficients = solve_weights(moments, settings)
            weights = coefficients / moments.deviations
            return {
                "intercept": float(moments.target_mean - weights @ moments.means),
                "weights": weights.tolist(),
                "coefficients": coefficients.tolist(),
            }

        transform = get_shared_param(candidates, "target_transform")
        fit_moments = compute_feature_moments(data, transform)
        return cls(
            [[fit_model(moments, c) for c in candidates] for moments in fit_moments],
            transform,
        )

    def predict(self, df: DataFrame, vector: FeatureVector = PREPARED) -> DataFrame:
        models = constant(
            self.models,
            "array<array<struct<intercept: double, weights: array<double>>>>",
        )
        candidate_models = F.posexplode(models[F.expr("fit")]).alias(
            "candidate", "_model"
        )
        rent_expr = to_rent(
            self.target_transform, f"_model.intercept + {vector.dot('_model.weights')}"
        )
        exploded_df = df.select("*", candidate_models)
        return exploded_df.selectExpr(
            "* EXCEPT (_model)", f"{rent_expr} AS predicted_rent"
        )

    def rmse(self, df: DataFrame) -> DataFrame:
        """Compute the RMSE of each fit and candidate without exploding rows by candidate."""
        ship_package(df.sparkSession)
        tables = [
            np.column_stack(
                [[*model["weights"], model["intercept"], 0.0] for model in models]
            )
            for models in self.models
        ]
        exprs = ["fit", "double(actual_rent)"]
        for slot, value in PREPARED.pairs:
            exprs += [slot, f"if({slot} = {NO_SLOT}, 0D, {value})"]
        inputs_df = df.selectExpr(
            *[f"{expr} AS _part_{i}" for i, expr in enumerate(exprs)]
        )
        partial_sums_df = inputs_df.mapInArrow(
            partial(_sum_squared_errors, tables, self.target_transform == LOG_RENT),
            "fit int, n bigint, sums array<double>",
        )
        # Sum in a deterministic order so that identical models stay tied.
        total_expr = "aggregate(array_sort(collect_list(total)), 0D, (a, b) -> a + b)"
        return (
            partial_sums_df.selectExpr(
                "fit", "n", "posexplode(sums) AS (candidate, total)"
            )
            .groupBy("fit", "candidate")
            .agg(F.expr(f"sqrt({total_expr} / sum(n)) AS rmse"))
        )

    def select(self, candidate: int, n_fits: int) -> Self:
        return replace(
            self, models=[[models[candidate]] for models in self.models[:n_fits]]
        )

    def save(self, journal: Journal) -> dict:
        return dict(vars(self))

    @classmethod
    def load(cls, journal: Journal, state: dict) -> Self:
        return cls(**state)
