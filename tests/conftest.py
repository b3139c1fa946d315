from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import (
    SMALL_BLOCKS_CONF,
    create_session,
    with_fault_injection,
    write_source,
)
from wickwork.session import start_session
from wickwork.sources.folders import Folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a SparkSession at UTC+05:30; results must not depend on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.driver.memory": "4g",
        # On tables this small, the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Share Python workers and generated code across all test sessions.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.default.parallelism": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return start_session("local[*]", spark_conf)


@pytest.fixture(scope="session", autouse=True)
def writes_can_fail() -> Iterator[None]:
    with patch.object(Folder, "write", with_fault_injection(Folder.write)):
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **awkward.build_edge_case_tables()
    )


@pytest.fixture
def warehouse(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def small_blocks(spark: SparkSession) -> SparkSession:
    return create_session(spark, SMALL_BLOCKS_CONF)
