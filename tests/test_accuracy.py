"""Tree models against the rule of thumb, on the held-out rows of the sample tables."""

import pytest

from tests.brute_force import Study, errors

# Maximum median absolute percentage error (MdAPE) per model, as a multiple of the baseline's.
TOLERANCE_FACTORS = {
    "decision_tree": 1.3,
    "random_forest": 1.15,
    "boost_depth3": 1.1,
    "boost_leafy": 1.1,
    "boost_default": 1.15,
}


@pytest.fixture(scope="module")
def result(run_queries, data_dir):
    return run_queries([f"{key}_predictions" for key in TOLERANCE_FACTORS], data_dir)


@pytest.fixture(scope="module")
def rule_mdape(data_dir) -> float:
    predictions = Study(data_dir).table("rule_test_predictions").query("seed == 42")
    return errors(predictions.actual_rent, predictions.predicted_rent)["mdape"]


@pytest.mark.parametrize("key", TOLERANCE_FACTORS)
def test_tree_model_mdape_is_within_tolerance_of_baseline(key, result, rule_mdape):
    predictions = result(f"{key}_predictions").to_pandas().query("split_name == 'test'")
    assert (
        errors(predictions.actual_rent, predictions.predicted_rent)["mdape"]
        <= TOLERANCE_FACTORS[key] * rule_mdape
    )
