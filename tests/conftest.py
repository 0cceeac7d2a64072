"""Shared fixtures for the Spark session and test data directories."""

import pytest

from policylake.session import build_session
from policylake.sources.dataset import Dataset
from policylake.storage import Location
from policylake.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "policylake-tests",
        {
            # Allow two attempts per task so that a test can make the first one fail.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use a non-UTC zone with DST.
            "spark.sql.session.timeZone": "Australia/Sydney",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return complete data directories by name: typical data, edge cases and empty tables."""
    return {
        "usual": get_data_dir("sf0.001"),
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(Location(spark, str(tmp_path / "warehouse")))


@pytest.fixture
def inbox(spark, tmp_path) -> Dataset:
    """Return an empty input dataset for a test to populate."""
    return Dataset(spark, write_empty_tables(tmp_path / "inbox"))
