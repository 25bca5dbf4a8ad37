from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from fairstop.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so run the tests in one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("tests", "local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "Set TEST_DATA_DIR to the folder of sample data."
    )
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins for the duration of the test."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, original_threshold)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written with `DataFrameWriter.parquet`."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                writer._df._jdf.queryExecution(), "formatted"
            )
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
