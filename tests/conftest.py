"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import pytest

from tests import samples
from tests.support import spark_settings, write_tables
from tillwise.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a zone with daylight saving time to expose accidental time zone dependencies.
            "spark.sql.session.timeZone": "America/Havana",
        }
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def many_tasks(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic large-input plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, settings):
        yield spark


@pytest.fixture(scope="session")
def small_chain(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("small"), **samples.make_small_chain())


@pytest.fixture(scope="session")
def messy_chain(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **samples.messy_chain())


@pytest.fixture(scope="session")
def empty_chain(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def chain_with(tmp_path_factory):
    """Return a factory that writes the small chain dataset with the given table overrides."""

    def write_dataset(**tables) -> str:
        return write_tables(
            tmp_path_factory.mktemp("chain"), **samples.make_small_chain() | tables
        )

    return write_dataset
