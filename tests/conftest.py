import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from rentlens.cli import get_named_queries
from rentlens.experiment import FULL_AND_FOLD_FITS, Experiment
from rentlens.session import start_session
from rentlens.sources.store import Store
from rentlens.sources.tables import read_table
from tests import made_up
from tests.brute_force import Study
from tests.comparison import create_low_threshold_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    options = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = start_session("local[*]", options)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session that treats every table as large and groups of 40 rows as skewed."""
    return create_low_threshold_session(spark, 0)


@pytest.fixture(params=["spark", "cramped"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the small-table and large-table query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def expected(made_up_dir: str) -> Study:
    return Study(made_up_dir)


@pytest.fixture(scope="session")
def experiment(spark: SparkSession, made_up_dir: str) -> Experiment:
    """Return an experiment covering all seeds and folds of the synthetic listings."""
    listings_df = read_table(spark, made_up_dir, "listings")
    return Experiment.from_listings(listings_df, holdouts=FULL_AND_FOLD_FITS)


@pytest.fixture(scope="session")
def one_fit(experiment: Experiment) -> Experiment:
    return experiment.of_first_seed()


@pytest.fixture(scope="module")
def run_queries(spark: SparkSession) -> Iterator[Callable]:
    """Yield a function that runs named queries concurrently and returns a blocking getter."""
    pool = ThreadPoolExecutor(4)

    def run_query(name: str, input_dir: str, session: SparkSession) -> pa.Table:
        return get_named_queries()[name](session, input_dir).toArrow()

    def submit_queries(
        names: list[str], input_dir: str, session: SparkSession = spark
    ) -> Callable:
        futures = {
            name: pool.submit(run_query, name, input_dir, session) for name in names
        }
        return lambda name: futures[name].result()

    yield submit_queries
    pool.shutdown(cancel_futures=True)
