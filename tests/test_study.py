"""Tests for running a study and using its final model from Python and the CLI."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from rentlens import cli
from rentlens.models.registry import MODELS
from rentlens.settings import RULE_KEY
from rentlens.sources.store import Store
from rentlens.sources.tables import read_table
from tests import made_up


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> Store:
    """Return a store populated by running the CLI from CSV ingestion through model promotion."""
    study_dir = tmp_path_factory.mktemp("study")
    lines = [
        made_up.CSV_HEADER,
        *[made_up.csv_line(**home) for home in made_up.generate_homes(400, 5)],
    ]
    (study_dir / "homes.csv").write_text("\r\n".join(lines))
    store_args = ["--store", str(study_dir / "store")]
    assert cli.main(["ingest", str(study_dir / "homes.csv"), *store_args]) == 0
    stages = ["baseline_mean", RULE_KEY, "comparison", "promotion", "importance"]
    assert cli.main(["study", *store_args, "--only", *stages]) == 0
    return Store(spark, study_dir / "store")


@pytest.fixture
def output_of(root, tmp_path):
    def run(*args):
        output_path = tmp_path / args[0]
        assert (
            cli.main([*args, "--store", root.folder.path, "--output", str(output_path)])
            == 0
        )
        return pq.read_table(output_path).to_pandas()

    return run


def test_final_model_supports_all_inference_commands(
    root, output_of, made_up_dir, tmp_path
):
    requests_path = f"{made_up_dir}/estimate_requests.parquet"
    assert cli.main(["estimate", requests_path, "--store", root.folder.path]) == 0
    estimates_pdf = output_of("table", "estimates").set_index("request_id")
    rents = estimates_pdf.rent_estimate
    assert set(zip(estimates_pdf.model_name, estimates_pdf.coverage)) == {
        (MODELS[RULE_KEY].name, 0.8)
    }

    variants_pdf = output_of("what-if", requests_path)
    assert variants_pdf.base_rent.to_numpy() == approx(
        rents[variants_pdf.request_id].to_numpy()
    )

    pairs = pa.table({"pair_id": [1], "request_a": [1], "request_b": [2]})
    pq.write_table(pairs, tmp_path / "pairs.parquet")
    comparison_pdf = output_of(
        "compare", requests_path, str(tmp_path / "pairs.parquet")
    )
    assert comparison_pdf.gap.item() == approx(rents[2] - rents[1])

    check = {
        "check_id": 1,
        "session_id": 1,
        "checked_at": made_up.NOON,
        "rent_source": "estimate",
    }
    check |= {"own_rent": 0, "income": 100_000, "other_costs": 0}
    pq.write_table(pa.Table.from_pylist([check]), tmp_path / "checks.parquet")
    affordability_pdf = output_of(
        "afford", requests_path, str(tmp_path / "checks.parquet"), "--guideline", "0.25"
    )
    assert (affordability_pdf.rent.item(), affordability_pdf.max_rent.item()) == (
        rents[1_000],
        25_000,
    )

    assert set(output_of("grid").city) == set(made_up.CITY_RATES)
    scored_pdf = output_of("score", f"{made_up_dir}/unpriced_listings.parquet")
    assert scored_pdf.predicted_rent.notna().equals(scored_pdf.status == "ok")


def test_cli_lists_queries_and_prints_readable_errors(spark, tmp_path, capsys):
    assert cli.main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(cli.get_named_queries())
    assert cli.main(["query", "clean_listings", "--data", str(tmp_path)]) == 1
    assert capsys.readouterr().err.startswith(
        "rentlens: Cannot find the table 'listings'"
    )
