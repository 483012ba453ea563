"""Shared Spark session and fixtures for building small test inputs."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.rows import to_arrow_table
from tickloom.operators.series import SLICE_ROWS_SETTING
from tickloom.session import build_session
from tickloom.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Short test queries don't benefit from large memory pages, the optimising JIT or local file checksums.
        "spark.buffer.pageSize": "2m",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # A zone with daylight saving and a half-hour offset exposes any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def frame(spark):
    """Return a DataFrame factory that takes a DDL schema or input table name, and rows as tuples or dicts."""
    return lambda schema, rows: spark.createDataFrame(to_arrow_table(schema, rows))


@pytest.fixture
def deliver(spark):
    """Return a function that writes an input table's rows to a single Parquet file."""

    def write_parquet(path, table, rows):
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows if isinstance(rows, pa.Table) else to_arrow_table(table, rows), path
        )

    return write_parquet


@pytest.fixture
def warehouse_with(spark, tmp_path_factory, deliver):
    """Return a factory that builds a warehouse from input tables passed as keyword arguments."""

    def build_warehouse(**tables):
        base_dir = tmp_path_factory.mktemp("warehouse")
        for name, rows in tables.items():
            deliver(base_dir / "inputs" / f"{name}.parquet", name, rows)
        return Warehouse(
            spark,
            str(base_dir / "tables"),
            str(base_dir / "inputs") if tables else None,
        )

    return build_warehouse


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so that a key with a hundred rows is treated as a hot key."""
    spark.conf.set(SLICE_ROWS_SETTING, "8")
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture
def no_small_tables(spark):
    """Disable automatic broadcast joins and partition coalescing so Spark plans as it would for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def late_broadcasts(spark):
    """Allow automatic broadcast joins only through AQE, after both sides of the join have been shuffled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
