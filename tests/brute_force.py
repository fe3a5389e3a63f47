"""Brute-force, in-memory reference implementations of preprocessing and model fitting."""

import hashlib
from functools import cache

import numpy as np
import pandas as pd

from rentlens.models.linear import Linear
from rentlens.models.trees.boosting_training import Boosting
from rentlens.plans import sql
from rentlens.settings import CATEGORY_FIELDS
from tests.comparison import run_sql


def assign_folds(df: pd.DataFrame, seed: int) -> np.ndarray:
    digests = [
        hashlib.md5(f"{seed}|fold|{i}".encode()).hexdigest() for i in df.listing_id
    ]
    return np.argsort(np.argsort(digests)) % 5


def encoded(
    train: pd.DataFrame, df: pd.DataFrame, target_transform=np.log1p
) -> np.ndarray:
    y = target_transform(train.rent)
    encodings = {}
    for key, group_y in y.groupby(train.locality_key):
        group_y = group_y.to_numpy()
        weight = (
            len(group_y)
            * y.var(ddof=0)
            / (len(group_y) * y.var(ddof=0) + group_y.var())
        )
        encodings[key] = weight * group_y.mean() + (1 - weight) * y.mean()
    return np.array([encodings.get(key, y.mean()) for key in df.locality_key])


def errors(actual, predicted) -> dict[str, float]:
    actual = np.asarray(actual, float)
    residuals = actual - np.asarray(predicted)
    return {
        "rmse": np.sqrt(np.mean(residuals**2)),
        "mae": np.mean(abs(residuals)),
        "r2": 1 - np.mean(residuals**2) / actual.var(),
        "mdape": 100 * np.median(abs(residuals) / actual),
    }


def tree_outputs(
    features: np.ndarray,
    y: np.ndarray,
    depth: int,
    min_leaf: int,
    l1: float = 0,
    l2: float = 0,
) -> np.ndarray:
    """Grow a tree by exhaustive split search and return the prediction for each training row."""

    def leaf_value(targets: np.ndarray) -> float:
        return (
            np.sign(targets.sum())
            * max(abs(targets.sum()) - l1, 0)
            / (len(targets) + l2)
        )

    def leaf_score(targets: np.ndarray) -> float:
        return leaf_value(targets) ** 2 * (len(targets) + l2)

    splits = (
        [
            feature >= threshold
            for feature in features
            for threshold in np.unique(feature)
        ]
        if depth
        else []
    )
    splits = [right for right in splits if min_leaf <= right.sum() <= len(y) - min_leaf]
    gains = [
        leaf_score(y[right]) + leaf_score(y[~right]) - leaf_score(y) for right in splits
    ]
    predictions = np.full(len(y), leaf_value(y))
    if max(gains, default=0) > 1e-9:
        right = splits[np.argmax(gains)]
        for side in (right, ~right):
            predictions[side] = tree_outputs(
                features[:, side], y[side], depth - 1, min_leaf, l1, l2
            )
    return predictions


def best_first_leaves(
    features: np.ndarray, y: np.ndarray, settings: Boosting
) -> list[np.ndarray]:
    """Grow a tree leaf-wise, highest-gain split first, and return each leaf's row mask."""

    def leaf_score(mask: np.ndarray) -> float:
        return y[mask].sum() ** 2 / mask.sum()

    splits = [
        feature >= threshold for feature in features for threshold in np.unique(feature)
    ]
    leaves = [(np.ones(len(y), bool), 0)]
    while len(leaves) < (settings.max_leaves or np.inf):
        candidates = [
            (
                leaf_score(mask & right) + leaf_score(mask & ~right) - leaf_score(mask),
                leaf_idx,
                right,
            )
            for leaf_idx, (mask, depth) in enumerate(leaves)
            if depth < settings.max_depth
            for right in splits
            if min((mask & side).sum() for side in (right, ~right))
            >= settings.min_leaf_rows
        ]
        if not candidates:
            break
        _, leaf_idx, right = max(candidates, key=lambda candidate: candidate[0])
        mask, depth = leaves.pop(leaf_idx)
        leaves += [(mask & right, depth + 1), (mask & ~right, depth + 1)]
    return [mask for mask, _ in leaves]


class Fit:
    """Preprocessing and linear models fitted on one training set."""

    def __init__(self, train: pd.DataFrame, seed: int, target_transform=np.log1p):
        self.train = train
        self.encoded_target = target_transform
        self.y = np.log1p(train.rent.to_numpy(float))
        self.targets = {"log1p": self.y, "none": train.rent.to_numpy(float)}
        self.x = self.features(train)
        folds = assign_folds(train, seed)
        for fold in range(5):
            in_fold = folds == fold
            encodings = encoded(train[~in_fold], train[in_fold], target_transform)
            self.x.loc[in_fold, "locality_target_enc"] = encodings
        self.mean = self.x.mean()
        self.deviation = self.x.std(ddof=0).where(self.x.nunique() > 1, 1.0)

    def features(self, df: pd.DataFrame) -> pd.DataFrame:
        q1, q3 = np.quantile(np.log1p(self.train.size_sqft), [0.25, 0.75])
        log_size = np.log1p(np.maximum(df.size_sqft, np.expm1(q1 - 1.5 * (q3 - q1))))
        columns = {"bhk": df.bhk, "bathroom": df.bathroom, "log_size": log_size}
        columns |= {"log_bhk": np.log1p(df.bhk), "log_bath": np.log1p(df.bathroom)}
        for city in sorted(self.train.city.dropna().unique()):
            columns[f"logsize_x_{city}"] = log_size * (df.city == city)
        for field in CATEGORY_FIELDS:
            counts = self.train[field].value_counts()
            frequent_levels = sorted(counts.index[counts >= 10])
            columns |= {
                f"{field}={level}": df[field] == level for level in frequent_levels
            }
            if len(frequent_levels) < len(counts):
                columns[f"{field}_infrequent"] = ~df[field].isin(frequent_levels)
        columns["locality_target_enc"] = encoded(self.train, df, self.encoded_target)
        return pd.DataFrame(columns).astype(float)

    @cache
    def weights(self, settings: Linear) -> np.ndarray:
        target = self.targets[settings.target_transform]
        z = ((self.x - self.mean) / self.deviation).to_numpy()
        y = target - target.mean()
        identity = np.eye(z.shape[1])
        if settings.penalty == "none":
            return np.linalg.lstsq(z, y, rcond=1e-8)[0]
        if settings.penalty == "ridge":
            return np.linalg.solve(z.T @ z + settings.alpha * identity, z.T @ y)
        # Solve with ADMM, which treats interchangeable features symmetrically.
        l1 = settings.alpha * (settings.l1_ratio or 1.0)
        rho = max(l1, 1e-3)
        inverse = np.linalg.inv(
            z.T @ z / len(y) + (settings.alpha - l1 + rho) * identity
        )
        cov_zy = z.T @ y / len(y)
        sparse = np.zeros(len(identity))
        dual = np.zeros(len(identity))
        for _ in range(200_000):
            dense = inverse @ (cov_zy + rho * (sparse - dual))
            prev_sparse = sparse
            sparse = np.sign(dense + dual) * np.maximum(abs(dense + dual) - l1 / rho, 0)
            dual += dense - sparse
            if max(abs(dense - sparse).max(), abs(sparse - prev_sparse).max()) < 1e-11:
                break
        return sparse

    def rents(self, settings: Linear, df: pd.DataFrame | None = None) -> np.ndarray:
        """Predict rents for ``df``, or by default for the training rows with out-of-fold encodings."""
        x = self.x if df is None else self.features(df)
        z = ((x - self.mean) / self.deviation).to_numpy()
        predictions = self.targets[settings.target_transform].mean() + z @ self.weights(
            settings
        )
        return (
            np.expm1(predictions)
            if settings.target_transform == "log1p"
            else predictions
        )


class Study:
    """Reference fits for the listings in a data directory, using the splits defined in SQL."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    @cache
    def table(self, name: str) -> pd.DataFrame:
        return run_sql(self.data_dir, sql.build_statement(name)).to_pandas()

    def rows(self, seed: int, *roles: str) -> pd.DataFrame:
        listings = self.table("listing_roles").sort_values("listing_id")
        return listings[
            (listings.seed == seed) & listings.role.isin(roles)
        ].reset_index(drop=True)

    @cache
    def fit(
        self, seed: int, holdout_fold: int | None = None, target_transform=np.log1p
    ) -> Fit:
        train = self.rows(seed, "train")
        return Fit(
            train[assign_folds(train, seed) != holdout_fold], seed, target_transform
        )

    def fold_errors(self, settings: Linear, seed: int) -> pd.DataFrame:
        train, fold_metrics = self.rows(seed, "train"), []
        target_transform = (
            np.log1p if settings.target_transform == "log1p" else np.positive
        )
        for fold in range(5):
            held_out = train[assign_folds(train, seed) == fold]
            predictions = self.fit(seed, fold, target_transform).rents(
                settings, held_out
            )
            fold_metrics.append(
                {"n_rows": len(held_out), **errors(held_out.rent, predictions)}
            )
        return pd.DataFrame(fold_metrics)

    @cache
    def scores(self, settings: Linear, seed: int) -> dict[str, float]:
        fit = self.fit(seed)
        val = self.rows(seed, "val")
        test = self.rows(seed, "test")
        test_metrics = errors(test.rent, fit.rents(settings, test))
        return {
            "train_rmse": errors(fit.train.rent, fit.rents(settings))["rmse"],
            "cv_rmse": self.fold_errors(settings, seed).rmse.mean(),
            "val_rmse": errors(val.rent, fit.rents(settings, val))["rmse"],
            **{f"test_{name}": value for name, value in test_metrics.items()},
        }
