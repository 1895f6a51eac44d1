"""Shared fixtures for the Spark session and input directories."""

import os
import uuid
from pathlib import Path

import pytest

from lossbook.session import build_session
from tests.books import FIVE_POLICY_BOOK, generate_edge_case_book
from tests.support import LARGE_SCALE_SETTINGS, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def at_scale(configure):
    configure(LARGE_SCALE_SETTINGS)


@pytest.fixture
def inputs(spark, tmp_path_factory):
    """Return a function that writes the given rows for each table to a new input directory."""
    return lambda **tables: write_inputs(tmp_path_factory.mktemp("inputs"), **tables)


@pytest.fixture
def target(spark, tmp_path):
    """Yield a unique schema name and location. Reset the current database on teardown, since a job may change it."""
    yield {
        "schema": f"book_{uuid.uuid4().hex[:8]}",
        "location": str(tmp_path / "the schema's files"),
    }
    spark.catalog.setCurrentDatabase("default")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def five_policies_dir(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("five_policies"), **FIVE_POLICY_BOOK)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **generate_edge_case_book())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))
