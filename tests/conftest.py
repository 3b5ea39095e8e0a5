"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from issuemill.operators.running import MIN_SLICE_ROWS_CONF
from issuemill.session import build_session
from issuemill.sources.schemas import INPUT_TABLES
from issuemill.sources.store import Store
from issuemill.sources.tables import Tables
from tests import awkward
from tests.builders import write_table
from tests.inbox import LandingFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        # The tests run many tiny queries, which do not benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("issuemill-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of small synthetic tables with many nulls, ties, duplicates and hot keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in awkward.tables().items():
        write_table(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of empty input tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        write_table(data_dir / f"{table}.parquet", table, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def samples(spark: SparkSession, sample_dir: str) -> Tables:
    return Tables(spark, sample_dir)


@pytest.fixture
def store(spark: SparkSession, awkward_dir: str, tmp_path: Path) -> Store:
    """Create a store seeded with the edge-case tables, most of which span several buckets."""
    return Store(
        spark, str(tmp_path / "store"), Tables(spark, awkward_dir), bucket_rows=100
    )


@pytest.fixture
def inbox(spark: SparkSession, tmp_path: Path) -> LandingFolder:
    return LandingFolder(spark, tmp_path / "inbox")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_slices(configure: Callable[[str, object], None]) -> None:
    """Lower the hot-key threshold so that small datasets exercise the skew-handling code paths."""
    configure(MIN_SLICE_ROWS_CONF, 4)
