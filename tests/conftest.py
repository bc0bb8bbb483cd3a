import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from inkshelf.session import build_session
from inkshelf.sources.warehouse import Warehouse
from tests.conditions import large_data_paths


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            # Tiny inputs don't benefit from large buffers or the optimizing JIT compiler.
            "spark.buffer.pageSize": "1m",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
                " -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m -Xms2g"
            ),
            "spark.driver.memory": "4g",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def as_if_large(spark):
    with large_data_paths():
        yield


@pytest.fixture
def writes(monkeypatch) -> list[DataFrame]:
    """Record every DataFrame written to Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs
