from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dockscore import build_session
from tests.builders import write_tables
from tests.compare import JobResultCache
from tests.hostile import generate_adversarial_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a non-UTC zone to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_options(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session options for one test and restore them afterwards."""
    original_options = {}

    def override_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_options.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_options
    for name, value in original_options.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(set_options) -> None:
    """Simulate large inputs: disable partition coalescing and automatic broadcast joins, and lower the skew threshold."""
    set_options(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.dockscore.maxGroupRows": "3",
        }
    )


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to sample tables with one year of realistic data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory) -> str:
    """Return the path to small adversarial tables with nulls, ties, duplicates and extreme values."""
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def results(spark) -> Iterator[JobResultCache]:
    with ThreadPoolExecutor(5) as pool:
        yield JobResultCache(spark, pool)
        pool.shutdown(cancel_futures=True)
