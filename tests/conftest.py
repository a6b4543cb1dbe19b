"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.catalogues import AdversarialCatalogue, write_catalogue
from tests.support.frames import LARGE_SCALE_CONF
from trackmill.plans.catalogue import Catalogue
from trackmill.session import build_session, settings
from trackmill.sources.lake import Lake


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "trackmill tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample catalogues `sf0.001`, `sf0.01` and `sf0.1`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark: SparkSession, data_root: Path) -> Catalogue:
    """A sample catalogue large enough for accuracy measurements."""
    return Catalogue(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def hostile(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Catalogue:
    tables = AdversarialCatalogue(seed=1).tables()
    return Catalogue(
        spark, write_catalogue(tmp_path_factory.mktemp("hostile"), **tables)
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Catalogue:
    return Catalogue(spark, write_catalogue(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="module", params=["sample", "hostile"])
def catalogue(request: pytest.FixtureRequest) -> Catalogue:
    """Parametrize a test over realistic sample data and adversarial edge-case data."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_CONF):
        yield
