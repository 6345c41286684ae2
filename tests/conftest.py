"""Shared Spark session and catalog fixtures."""

import os
from pathlib import Path

import pytest

from cataloom import build_session, read_catalog
from cataloom.plans.sizing import HOT_KEY_SETTING, SMALL_INPUT_SETTING
from tests.rough_catalog import generate_dirty_tables
from tests.support import to_next_catalog, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def large_plans(spark):
    """Force large-input plans, disable automatic broadcasts and treat keys with 6+ rows as hot."""
    settings = {
        SMALL_INPUT_SETTING: "0",
        HOT_KEY_SETTING: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_catalogs():
    """The folder that holds the sample catalogs sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_location(tmp_path_factory):
    next_tables = to_next_catalog(**generate_dirty_tables(seed=2))
    return write_tables(
        tmp_path_factory.mktemp("rough"), **generate_dirty_tables(seed=1), **next_tables
    )


@pytest.fixture
def location_of(tmp_path_factory):
    """Return a factory that writes the given catalog tables and leaves the rest empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("catalog"), **tables)


@pytest.fixture
def catalog_of(spark, location_of):
    return lambda **tables: read_catalog(spark, location_of(**tables))
