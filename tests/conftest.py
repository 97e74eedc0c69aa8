"""Fixtures for the shared Spark session, datasets, and settings that must not affect results."""

import os

import pytest
from pyspark.sql import SparkSession

from invoicemill.operators import skew
from invoicemill.session import SHARED_FOLDER_SETTING, with_settings
from tests.awkward_data import write_edge_case_dataset, write_empty_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    with SparkSession.builder.master("local[*]").config(
        map=settings
    ).getOrCreate() as session:
        session.sparkContext.setLogLevel("ERROR")
        if not session.conf.get(SHARED_FOLDER_SETTING, None):
            session.conf.set(SHARED_FOLDER_SETTING, str(base_dir / "shared"))
        yield session


@pytest.fixture(scope="session")
def small_dataset() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def large_dataset() -> str:
    """Return a dataset large enough to test the accuracy of approximate results."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory) -> str:
    return write_empty_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def own_shared_folder(tmp_path, monkeypatch):
    """Point the shared folder at a temporary directory isolated to this test."""
    monkeypatch.setattr(
        "invoicemill.session.shared_folder", lambda _: str(tmp_path / "shared")
    )
    return tmp_path / "shared"


@pytest.fixture
def foreign_session(spark):
    """Use a non-UTC session time zone and disable ANSI mode."""
    settings = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": "false",
    }
    with with_settings(spark, settings):
        yield


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths on small data: hot keys, multiple partitions, shuffle joins."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "4",
    }
    with with_settings(spark, settings):
        yield
