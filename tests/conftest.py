from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hazeline.plans.warehouse import Warehouse
from hazeline.session import build_session

JVM_OPTIONS = [
    # Cluster nodes often lack a UTF-8 locale, so results must not depend on one.
    "-Dfile.encoding=US-ASCII",
    # The optimising JIT compiler and concurrent GC are not worth their overhead for tiny jobs.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]

SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    "spark.buffer.pageSize": "1m",
    "spark.sql.shuffle.partitions": "8",
    # A large, fractional-hour UTC offset exposes code that depends on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.ui.showConsoleProgress": "false",
    # Rendering the full plan after every AQE update takes longer than running these queries.
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("hazeline-tests", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    for query in session.streams.active:
        query.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the parent of the ``sf0.001``, ``sf0.01`` and ``sf0.1`` landing directories."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
