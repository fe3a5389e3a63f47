"""Registry of a study's thirteen models, in report order, with their final hyperparameters."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from rentlens.errors import InvalidInput
from rentlens.experiment import Experiment
from rentlens.functions.literals import create_literal_df
from rentlens.functions.targets import TargetTransform
from rentlens.models.base import Regressor
from rentlens.models.baselines import (
    ConstantParams,
    ConstantRegressor,
    RuleParams,
    RuleRegressor,
)
from rentlens.models.linear import Linear, LinearRegressor
from rentlens.models.trees.boosting import BoostedRegressor
from rentlens.models.trees.boosting_training import Boosting
from rentlens.models.trees.forest import Forest, ForestRegressor
from rentlens.settings import RULE_KEY

Settings = ConstantParams | RuleParams | Linear | Forest | Boosting

FAMILIES: dict[str, tuple[type, type[Regressor]]] = {
    "constant": (ConstantParams, ConstantRegressor),
    "rule": (RuleParams, RuleRegressor),
    "linear": (Linear, LinearRegressor),
    "tree": (Forest, ForestRegressor),
    "boosted": (Boosting, BoostedRegressor),
}


@dataclass(frozen=True)
class ModelSpec:
    """A model's key, display name and settings. ``source`` records how the settings were chosen."""

    key: str
    name: str
    settings: Settings
    source: str = "defaults"

    @property
    def family(self) -> str:
        return next(
            name
            for name, (settings_cls, _) in FAMILIES.items()
            if type(self.settings) is settings_cls
        )

    def fitted_to(self, target_transform: TargetTransform) -> "ModelSpec":
        """Return this spec with the given transform. Baselines work in rupees and are unchanged."""
        if not hasattr(self.settings, "target_transform"):
            return self
        return replace(
            self, settings=replace(self.settings, target_transform=target_transform)
        )


_SPECS = (
    ModelSpec("baseline_mean", "Mean rent", ConstantParams("mean")),
    ModelSpec("baseline_median", "Median rent", ConstantParams("median")),
    ModelSpec(RULE_KEY, "Locality rate × size", RuleParams()),
    ModelSpec("linear_regression", "Least squares", Linear("none")),
    ModelSpec("ridge_regression", "Ridge", Linear("ridge", 31.6227766), "grid search"),
    ModelSpec(
        "lasso_regression", "Lasso", Linear("lasso", 0.00207506), "narrowed search"
    ),
    ModelSpec(
        "elastic_net",
        "Elastic net",
        Linear("elastic_net", 0.00246589, 0.92879478),
        "narrowed search",
    ),
    ModelSpec(
        "decision_tree",
        "Single tree",
        Forest(trees=1, resample=False, min_leaf_rows=10),
        "grid search",
    ),
    ModelSpec("random_forest", "Forest", Forest(trees=100)),
    ModelSpec(
        "gradient_boosting",
        "Boosted trees, robust",
        Boosting(
            trees=282,
            max_depth=3,
            min_leaf_rows=20,
            row_share=0.54,
            split_feature_share=0.45,
            learning_rate=0.0592,
            huber_quantile=0.9,
        ),
        "narrowed search",
    ),
    ModelSpec(
        "boost_depth3",
        "Boosted trees, shallow",
        Boosting(
            trees=600,
            max_depth=3,
            row_share=0.7,
            tree_feature_share=0.7,
            l1=0.0001,
            l2=1.0,
            learning_rate=0.03,
        ),
        "narrowed search",
    ),
    ModelSpec(
        "boost_leafy",
        "Boosted trees, leafy",
        Boosting(
            trees=922,
            max_depth=30,
            max_leaves=13,
            min_leaf_rows=41,
            row_share=0.84,
            tree_feature_share=0.5,
            l1=0.00029,
            l2=0.1715,
            learning_rate=0.057,
        ),
        "narrowed search",
    ),
    ModelSpec(
        "boost_default",
        "Boosted trees, untuned",
        Boosting(trees=100, max_depth=5, l2=3.0, learning_rate=0.1),
    ),
)

MODELS = {spec.key: spec for spec in _SPECS}


def get_model_spec(key: str) -> ModelSpec:
    if key not in MODELS:
        raise InvalidInput(
            f"There is no model '{key}'. The models are: {', '.join(MODELS)}."
        )
    return MODELS[key]


def group_by_family(specs: Iterable[ModelSpec]) -> list[list[ModelSpec]]:
    """Group models that can share training passes, preserving their order."""
    groups: dict[tuple, list[ModelSpec]] = {}
    for spec in specs:
        shared_params = [
            getattr(spec.settings, name, None) for name in ("target_transform", "cuts")
        ]
        groups.setdefault((spec.family, *shared_params), []).append(spec)
    return list(groups.values())


def fit_family(data: Experiment, specs: Sequence[ModelSpec]) -> Regressor:
    """Train models of one family. Each model's candidate index is its position in ``specs``."""
    _, regressor_cls = FAMILIES[specs[0].family]
    return regressor_cls.fit(data, [spec.settings for spec in specs])


def build_registry_table(spark: SparkSession) -> DataFrame:
    return create_literal_df(
        spark,
        [
            (spec.key, spec.name, position, spec.family)
            for position, spec in enumerate(_SPECS, 1)
        ],
        "model_key string, model_name string, registry_position int, model_family string",
    )
