from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from quayside.session import build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with a non-UTC one.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        # Thousands of tiny query plans gain nothing from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def inputs(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given rows as input tables in a new temporary folder."""
    return lambda **tables: datasets.write_inputs(
        tmp_path_factory.mktemp("inputs"), **tables
    )


@pytest.fixture(scope="session")
def awkward_dir(inputs) -> str:
    return inputs(**datasets.make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(inputs) -> str:
    return inputs()


@pytest.fixture(scope="session")
def example_dir(inputs) -> str:
    return inputs(
        import_records=datasets.EXAMPLE_RECORDS, ncm_codes=datasets.EXAMPLE_CODES
    )


@pytest.fixture
def lake_dir(tmp_path) -> str:
    return str(tmp_path / "lake")
