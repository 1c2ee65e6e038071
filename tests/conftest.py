import os
from pathlib import Path

import pytest

from pitchwork.session import session_builder
from tests import made_up
from tests.support import as_if_large


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Disable the C2 JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    session = (
        session_builder("pitchwork-tests")
        .master("local[*,2]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def clean_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("clean")
    return made_up.write_tables(
        data_dir, players=made_up.make_clean_players(), official_models=made_up.models()
    )


@pytest.fixture
def large_plans(spark):
    with as_if_large(spark):
        yield


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from test rows: ``table("players", rows)``."""
    return lambda name, rows: made_up.make_df(spark, name, rows)
