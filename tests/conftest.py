"""Shared fixtures: one local Spark session, the data folders and small hand-built tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tablekit.plans.tables import SCHEMAS, table_path
from tablekit.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", app_name="tablekit-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="tablekit-tests-")
        session.conf.set("spark.checkpoint.dir", path)
        session.sparkContext.setCheckpointDir(path)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the data folders")
    return path


@pytest.fixture
def make_tables(spark, tmp_path):
    """Write hand-built rows as the named tables (declared schemas) and return the folder."""
    def make(tables: dict[str, list[tuple]]) -> str:
        folder = str(tmp_path / "tables")
        for name, rows in tables.items():
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(table_path(folder, name))
        return folder
    return make
