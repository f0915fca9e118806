from __future__ import annotations

import os
from datetime import date
from uuid import uuid4

import pytest

from claimlake.datasets import Lakehouse
from claimlake.session import build_session
from tests.samples import write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session deliberately far from UTC, since results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    # Test jobs are too short to benefit from the optimizing JIT compiler.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = build_session(
        {
            "spark.claimlake.buckets": "3",
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {jvm_options}",
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    yield session
    session.stop()


def _sample_tables(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_tables("sf0.01")


@pytest.fixture
def extract(tmp_path):
    """Provide a factory that writes rows to a new extract and returns its path. Omitted tables are empty."""
    return lambda **tables: write_extract(tmp_path / uuid4().hex, **tables)


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"), date(2025, 1, 1))


@pytest.fixture
def prefix() -> str:
    """Return a unique prefix that isolates each test's catalog databases."""
    return f"test_{uuid4().hex[:8]}_"
