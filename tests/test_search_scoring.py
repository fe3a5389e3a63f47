"""A search scores its linear candidates without repeating the held-out rows for each of them."""

import pytest

from rentlens.experiment import FOLD_FITS
from rentlens.functions.targets import PLAIN_RENT
from rentlens.models import linear
from rentlens.models.linear import LinearRegressor
from rentlens.operators.features import NO_SLOT, NUMERIC_FEATURES, SLOT_COLUMNS
from rentlens.operators.metrics import compute_error_metrics
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def folds(experiment):
    return experiment.of_first_seed(FOLD_FITS)


def test_rmse_includes_rows_with_unset_slots_and_skips_null_predictions(spark):
    df = spark.range(0, 5 * linear._SCORING_BATCH_ROWS, 1, 2).selectExpr(
        "int(id % 2) AS fit",
        "id AS actual_rent",
        *[f"id % {3 + i} AS {name}" for i, name in enumerate(NUMERIC_FEATURES)],
        *[
            f"if(id % 7 = {i}, {NO_SLOT}, {5 + i}) AS {name}"
            for i, name in enumerate(SLOT_COLUMNS)
        ],
        "if(id % 100 = 0, NULL, id / 9) AS locality_target_enc",
    )
    models = [
        [
            {"intercept": 5.0 + c, "weights": [w - fit * c / 2 for w in range(12)]}
            for c in range(3)
        ]
        for fit in range(3)
    ]
    regressor = LinearRegressor(models, PLAIN_RENT)
    expected_df = compute_error_metrics(
        regressor.predict(df), ["fit", "candidate"], ["rmse"]
    )
    assert_same_rows(regressor.rmse(df).toArrow(), expected_df.toArrow())
