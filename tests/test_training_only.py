"""Tests that validation and test rows are prepared only when scored from the prepared table."""

import pytest

from rentlens.cli import get_named_queries
from rentlens.experiment import Experiment
from rentlens.models import evaluation
from rentlens.models.baselines import ConstantRegressor
from rentlens.operators import localities
from tests.comparison import assert_same_rows


class Stopped(Exception):
    pass


@pytest.fixture
def stored_splits(spark, made_up_dir, experiment, monkeypatch):
    """Return a function that reports which splits a named query would shuffle and store."""

    def capture_splits_and_abort(df, clean_df):
        raise Stopped({row.split_name for row in df.select("split_name").collect()})

    def run(query_name):
        monkeypatch.setattr(Experiment, "splits", experiment.splits)
        monkeypatch.setattr(localities, "store_with_folds", capture_splits_and_abort)
        with pytest.raises(Stopped) as exc_info:
            get_named_queries()[query_name](spark, made_up_dir)
        return exc_info.value.args[0]

    return run


def test_training_only_preparation_matches_train_split_of_full_run(one_fit):
    train_only_experiment = Experiment(one_fit.clean, one_fit.seeds, training_only=True)
    train_only_experiment.splits = one_fit.splits
    expected_df = one_fit.prepared.where("split_name = 'train'")
    assert_same_rows(train_only_experiment.prepared.toArrow(), expected_df.toArrow())
    with pytest.raises(ValueError, match="held-out rows"):
        evaluation.generate_predictions(
            train_only_experiment, ConstantRegressor([[1.0]])
        )


def test_cross_validation_prepares_only_training_rows(stored_splits):
    assert stored_splits("cross_validate_ridge") == {"train"}
