"""Shared SparkSession and warehouse fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from paylens.runtime import build_session
from tests.builders import write_warehouse
from tests.odd_warehouse import make_edge_case_tables
from tests.settings import CLUSTER_LIKE_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_like(spark: SparkSession) -> Iterator[None]:
    """Simulate a large dataset by keeping many partitions and forcing shuffle joins."""
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    """A realistic warehouse of forty states, with its delivery log."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small edge-case warehouse with nulls, ties, zeros, duplicates and malformed files."""
    return write_warehouse(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A warehouse whose tables have no rows."""
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def warehouse(request: pytest.FixtureRequest) -> str:
    """Parametrize over all three warehouses. The edge-case one runs with cluster-like settings."""
    if request.param == "odd":
        request.getfixturevalue("cluster_like")
    return request.getfixturevalue(request.param)
