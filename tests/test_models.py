"""Test models against brute-force references and verify save/load round trips."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from rentlens import cli
from rentlens.experiment import Experiment
from rentlens.functions.literals import create_literal_df
from rentlens.models.averaged import AveragedModel
from rentlens.models.baselines import RuleParams, RuleRegressor
from rentlens.models.registry import MODELS
from rentlens.models.trees import forest_training
from rentlens.models.trees.blocks import TrainingBlocks
from rentlens.models.trees.boosting import BoostedRegressor
from rentlens.models.trees.boosting_training import Boosting
from rentlens.models.trees.ensemble import Tree
from rentlens.models.trees.forest import Forest, ForestRegressor
from rentlens.models.trees.shapley import add_tree_shap
from rentlens.models.trees.splits import tree_keys
from rentlens.operators.bins import FeatureColumns
from rentlens.operators.features import PREPARED
from rentlens.settings import RULE_KEY
from rentlens.sources.store import Store
from rentlens.sources.tables import read_table
from tests.brute_force import best_first_leaves, errors, tree_outputs
from tests.comparison import get_query_plan

SHORT_BOOSTING_SETTINGS = replace(MODELS["gradient_boosting"].settings, trees=40)


def rents(regressor, data, split_name) -> np.ndarray:
    """Return predicted rents with one row per candidate and columns ordered by listing ID."""
    predictions_pdf = regressor.predict(
        data.prepared.where(f"split_name = '{split_name}'")
    ).toPandas()
    return predictions_pdf.pivot(
        index="candidate", columns="listing_id", values="predicted_rent"
    ).values


def binned_training_rows(regressor, data) -> tuple[np.ndarray, np.ndarray]:
    train_df = data.prepared.where("split_name = 'train'").orderBy("listing_id")
    rows = train_df.selectExpr(PREPARED.slots, PREPARED.values, "log1p(rent)").collect()
    slots, values, log_rents = map(np.array, zip(*rows))
    [bins] = regressor.bins
    binned_features = FeatureColumns(bins, bins.cells(slots, values))
    return (
        np.array([binned_features[feature] for feature in range(bins.width)]),
        log_rents,
    )


@pytest.fixture(scope="module")
def cramped_fit(cramped, made_up_dir):
    return Experiment.from_listings(read_table(cramped, made_up_dir, "listings"), [42])


def test_rule_falls_back_from_locality_to_city_to_global_rate(spark):
    schema = "city string, locality_key string, size_sqft double"
    train_rows = [
        ("A", "A | x", 1000, 10_000),
        ("A", "A | x", 1000, 12_000),
        ("A", "A | x", 500, 7_000),
    ]
    train_rows += [("A", "A | y", 1000, 40_000), ("B", "B | z", 1000, 9_000)]
    data = Experiment(
        create_literal_df(spark, train_rows, f"{schema}, rent bigint"), [42]
    )
    data.kept = data.clean.selectExpr("*", "42 AS seed", "'train' AS split_name")
    rule = RuleRegressor.fit(data, [RuleParams()])

    expected = {"A | x": 1200, "A | y": 1300, "B | new": 900, "C | q": 1200, None: 1200}
    listings_df = create_literal_df(
        spark, [(key and key[0], key, 100) for key in expected], schema
    )
    predictions_df = rule.predict(rule.attach(listings_df).withColumn("fit", F.lit(0)))
    assert (
        dict(predictions_df.select("locality_key", "predicted_rent").collect())
        == expected
    )


@pytest.mark.parametrize("data", ["one_fit", "cramped_fit"])
def test_combined_trunk_and_subtrees_match_brute_force(data, request):
    data = request.getfixturevalue(data)
    tree_limits = [(3, 1), (7, 5), (30, 10)]
    candidates = [
        Forest(trees=1, resample=False, max_depth=d, min_leaf_rows=m)
        for d, m in tree_limits
    ]
    regressor = ForestRegressor.fit(data, candidates)
    binned_features, log_rents = binned_training_rows(regressor, data)
    for (depth, min_leaf), actual in zip(
        tree_limits, rents(regressor, data, "train"), strict=True
    ):
        assert np.log1p(actual) == approx(
            tree_outputs(binned_features, log_rents, depth, min_leaf), abs=1e-4
        )


def test_fork_levels_do_not_change_forest_at_fixed_trunk_depth(
    one_fit, cramped_fit, monkeypatch
):
    monkeypatch.setattr(forest_training, "TRUNK_DEPTH", 2)
    candidates = [Forest(trees=2, max_depth=4, split_feature_share=0.6)]
    baseline, partitioned = (
        ForestRegressor.fit(data, candidates) for data in (one_fit, cramped_fit)
    )
    assert partitioned.fork_levels > 1 and [
        len(shape) for shape in partitioned.trunks[0][0]
    ] == [3, 3]
    assert rents(partitioned, cramped_fit, "test") == approx(
        rents(baseline, one_fit, "test")
    )
    assert partitioned.gains(0, 0) == approx(baseline.gains(0, 0))


def test_bin_limit_applies_per_feature(one_fit):
    feature_names = one_fit.vocabularies[0].names
    fine_counts, coarse_counts = (
        np.bincount(one_fit.bins(max_cuts)[0].features[1:]) for max_cuts in (256, 16)
    )
    assert coarse_counts.max() <= 16 and 80 < fine_counts.max() <= 256
    assert all(
        coarse_counts[slot] >= 12
        for slot, name in enumerate(feature_names)
        if "size" in name
    )


def test_boosting_with_leaf_regularization_matches_brute_force(one_fit):
    settings = Boosting(
        trees=5, max_depth=2, min_leaf_rows=5, l1=0.5, l2=3.0, learning_rate=0.5
    )
    regressor = BoostedRegressor.fit(one_fit, [settings])
    binned_features, log_rents = binned_training_rows(regressor, one_fit)
    predictions = np.full(len(log_rents), log_rents.mean())
    for _ in range(settings.trees):
        predictions += 0.5 * tree_outputs(
            binned_features, log_rents - predictions, 2, 5, l1=0.5, l2=3.0
        )
    assert np.log1p(rents(regressor, one_fit, "train")[0]) == approx(
        predictions, abs=1e-4
    )


@pytest.mark.parametrize(
    "limits", [{"max_depth": 2, "huber_quantile": 0.9}, {"max_leaves": 6}]
)
def test_huber_loss_and_leaf_limit_match_brute_force(one_fit, limits):
    settings = Boosting(
        trees=4, min_leaf_rows=5, learning_rate=0.5, **{"max_depth": 30} | limits
    )
    regressor = BoostedRegressor.fit(one_fit, [settings, replace(settings, trees=2)])
    binned_features, log_rents = binned_training_rows(regressor, one_fit)
    staged_predictions = [np.full(len(log_rents), log_rents.mean())]
    for _ in range(settings.trees):
        residuals = log_rents - staged_predictions[-1]
        threshold = np.quantile(
            abs(residuals), settings.huber_quantile or 1, method="inverted_cdf"
        )
        pseudo_residuals = residuals.clip(-threshold, threshold)
        step = np.zeros(len(residuals))
        for leaf_rows in best_first_leaves(binned_features, pseudo_residuals, settings):
            step[leaf_rows] = (
                pseudo_residuals[leaf_rows].sum()
                / (pseudo_residuals / residuals)[leaf_rows].sum()
            )
        staged_predictions.append(staged_predictions[-1] + 0.5 * step)
    actual = np.log1p(rents(regressor, one_fit, "train"))
    assert actual == approx(
        np.array([staged_predictions[4], staged_predictions[2]]), abs=1e-4
    )


def test_boosted_ensemble_members_are_scored_in_one_udf_call(experiment):
    data = Experiment(experiment.clean)
    model = AveragedModel.fit(
        data, replace(MODELS["gradient_boosting"], settings=SHORT_BOOSTING_SETTINGS)
    )
    assert get_query_plan(model.price(data.clean)).count(") ArrowEvalPython") == 1
    test_predictions_df = (
        model.test_predictions(data)
        .where("seed = 43")
        .select("listing_id", "predicted_rent")
    )
    predictions_by_id = dict(
        model.price(data.clean).select("listing_id", "rent_43").collect()
    )
    assert predictions_by_id.items() >= dict(test_predictions_df.collect()).items()


@pytest.mark.parametrize(
    "key", ["ridge_regression", "decision_tree", "gradient_boosting"]
)
def test_saved_model_without_target_transform_predicts_rupees(key, one_fit, store):
    AveragedModel.fit(one_fit, MODELS[key].fitted_to("none")).save(store)
    loaded = AveragedModel.load(store, key)
    predictions_pdf = (
        loaded.test_predictions(one_fit)
        .select("actual_rent", "predicted_rent")
        .toPandas()
    )
    assert loaded.spec.settings.target_transform == "none"
    assert (
        errors(predictions_pdf.actual_rent, predictions_pdf.predicted_rent)["r2"] > 0.5
    )
    assert MODELS[RULE_KEY].fitted_to("none") == MODELS[RULE_KEY]


def test_huber_loss_is_robust_to_training_outliers(one_fit, expected):
    # Inject synthetic outliers into the training rents.
    rent_with_outliers = F.expr(
        "if(split_name = 'train' AND listing_id % 20 = 0, 1000 * rent, rent)"
    )
    corrupted = Experiment(one_fit.clean, one_fit.seeds)
    corrupted.splits = one_fit.splits.withColumn("rent", rent_with_outliers)
    candidates = [
        SHORT_BOOSTING_SETTINGS,
        replace(SHORT_BOOSTING_SETTINGS, huber_quantile=None),
    ]
    predictions = rents(BoostedRegressor.fit(corrupted, candidates), corrupted, "test")
    huber_mdape, squared_loss_mdape = (
        errors(expected.rows(42, "test").rent, row)["mdape"] for row in predictions
    )
    assert huber_mdape < 0.7 * squared_loss_mdape


def test_boosted_trees_respect_configured_limits(one_fit):
    settings = replace(MODELS["boost_leafy"].settings, trees=30, min_leaf_rows=15)
    [[model]] = BoostedRegressor.fit(one_fit, [settings]).models
    assert len(model.trees) == 30
    assert max(len(tree.values) for tree in model.trees) == settings.max_leaves
    assert min(min(tree.counts) for tree in model.trees) >= 15
    sampled_fraction = (
        np.mean([sum(tree.counts) for tree in model.trees]) / one_fit.training.count()
    )
    assert sampled_fraction == approx(settings.row_share, abs=0.01)


def test_distributed_boosting_matches_single_task_despite_block_eviction(
    one_fit, cramped_fit, monkeypatch
):
    # Run enough passes to checkpoint the blocks during training.
    candidates = [
        replace(SHORT_BOOSTING_SETTINGS, trees=12),
        replace(MODELS["boost_leafy"].settings, trees=6),
    ]
    baseline = BoostedRegressor.fit(one_fit, candidates)
    original_total = TrainingBlocks.total

    def aggregate_then_evict_blocks(blocks, measure):
        sums = original_total(blocks, measure)
        blocks.__exit__()
        return sums

    monkeypatch.setattr(TrainingBlocks, "total", aggregate_then_evict_blocks)
    assert BoostedRegressor.fit(cramped_fit, candidates).models == baseline.models


def test_forest_trees_draw_independent_bootstrap_samples():
    row_hashes = np.random.default_rng(0).integers(2**32, size=200_000, dtype=np.uint32)
    first_weights, second_weights = (
        Forest(trees=2).copies(row_hashes, key) for key in tree_keys(42, 2)
    )
    assert (
        first_weights.mean(),
        first_weights.var(),
        (first_weights == 0).mean(),
    ) == approx((1, 1, 1 / math.e), abs=0.01)
    assert abs(np.corrcoef(first_weights, second_weights)[0, 1]) < 0.01


def test_tree_shap_matches_brute_force_shapley_values():
    shape = [(0, 0, 2), (0, 1, 1), (1, 0, 3), (3, 2, 2)]
    tree = Tree(shape, [1.0, -2.0, 0.5, 4.0, -1.0], [10.0, 5.0, 20.0, 3.0, 12.0])
    root = (0, 2, (1, 1, 0, 2), (0, 3, 1, (2, 2, 3, 4)))

    def count_samples(node):
        return (
            tree.counts[node]
            if isinstance(node, int)
            else count_samples(node[2]) + count_samples(node[3])
        )

    def compute_expectation(node, row, coalition):
        if isinstance(node, int):
            return tree.values[node]
        feature, threshold, *children = node
        if feature in coalition:
            return compute_expectation(
                children[int(row[feature] >= threshold)], row, coalition
            )
        return sum(
            count_samples(child) * compute_expectation(child, row, coalition)
            for child in children
        ) / count_samples(node)

    def compute_shapley_value(feature, row):
        other_features = {0, 1, 2} - {feature}
        return sum(
            (
                compute_expectation(root, row, {*coalition, feature})
                - compute_expectation(root, row, coalition)
            )
            / math.comb(2, n)
            / 3
            for n in range(3)
            for coalition in combinations(other_features, n)
        )

    binned_features = np.indices((4, 2, 3)).reshape(3, -1)
    shap_values = np.zeros(binned_features.shape)
    add_tree_shap(shap_values, binned_features, tree)
    assert shap_values == approx(
        np.array(
            [
                [compute_shapley_value(f, row) for row in binned_features.T]
                for f in range(3)
            ]
        )
    )


@pytest.mark.parametrize(
    "key",
    ["baseline_median", RULE_KEY, "elastic_net", "decision_tree", "boost_default"],
)
def test_saved_model_gives_same_predictions_in_new_session(key, one_fit, store):
    model = AveragedModel.fit(one_fit, MODELS[key])
    model.save(store)
    store.table("homes").add(one_fit.clean)
    new_session_store = Store(store.spark.newSession(), store.folder.path)
    loaded = AveragedModel.load(new_session_store, key)

    def collect_predictions(model, store):
        predictions_df = model.price(store.table("homes").read())
        return dict(predictions_df.select("listing_id", "predicted_rent").collect())

    assert loaded.spec == model.spec
    assert collect_predictions(loaded, new_session_store) == collect_predictions(
        model, store
    )
    exit_code = cli.main(["features", "--store", store.folder.path, "--model", key])
    assert exit_code == (0 if model.preprocessor else 1)
