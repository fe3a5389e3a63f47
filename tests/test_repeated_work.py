"""Shared preprocessing steps run expensive computations only once per listing."""

from rentlens.operators import cleaning, skew
from rentlens.sources.tables import read_table
from tests.comparison import get_query_plan


def test_splits_read_precomputed_hash_prefixes(experiment):
    plan = get_query_plan(experiment.splits)
    assert all(f"_prefix_{seed}:int" in plan for seed in experiment.seeds)
    assert "conv(" not in plan


def test_hot_key_detection_normalizes_only_sampled_listings(
    cramped, made_up_dir, monkeypatch
):
    original_tasks_and_hot_keys = skew.tasks_and_hot_keys
    plans = []

    def capture_plan(df, *args):
        plans.append(get_query_plan(df))
        return original_tasks_and_hot_keys(df, *args)

    monkeypatch.setattr(skew, "tasks_and_hot_keys", capture_plan)
    cleaning.clean(read_table(cramped, made_up_dir, "listings"))
    assert plans and not any("regexp_replace" in plan for plan in plans)
