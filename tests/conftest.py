"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shiftledger.session import build_session
from shiftledger.storage.scratch import temporary_scratch
from tests.roughening import write_empty_copy, write_fuzzed_copy


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # A time zone with daylight saving exposes any step that converts wall-clock times via the session time zone.
    session = build_session(
        os.cpu_count(), {"spark.sql.session.timeZone": "America/Los_Angeles"}
    )
    session.sparkContext.setLogLevel("ERROR")
    with temporary_scratch(session):
        yield session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf: dict[str, str] = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def rough_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_fuzzed_copy(small_tables, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_tables(tiny_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_copy(tiny_tables, tmp_path_factory.mktemp("empty"))
