"""Spark session configuration and helpers for scratch storage, checkpointing and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
# Target number of rows per task for `repartition_by_size`.
ROWS_PER_TASK = 200_000

# Configuration for sessions created by this library. Results do not depend on it, and jobs never modify it.
SESSION_SETTINGS = {
    # Joins on ticker or account rely on adaptive query execution (AQE) to handle skewed keys.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Responses and time series compress so well that even a 1 MB partition takes seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # The JVM does not JIT-compile larger methods, so wide projections run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tickloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` on the same SparkContext and apply config ``overrides``, leaving the original unchanged."""
    new_session = spark.newSession()
    inherited_settings = spark.conf.getAll.items() - new_session.conf.getAll.items()
    for key, value in (*inherited_settings, *overrides.items()):
        new_session.conf.set(key, value)
    return new_session


def get_shared_dir(spark: SparkSession) -> str:
    """The folder all executors can reach: ``spark.checkpoint.dir``, or a temporary one in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_temp_dir().name


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tickloom-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tickloom-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint that survives executor loss.

    This also enables AQE skew join optimisation, which does not apply to a join directly above an aggregate.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def from_records(
    spark: SparkSession, schema: str, records: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from ``records`` and a DDL ``schema``. Missing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into exactly ``spark.sql.shuffle.partitions`` partitions.

    Without an explicit count, AQE coalesces partitions by compressed size, undoing the splitting of skewed keys.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_size(
    rows: DataFrame, estimated_row_count: int, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` to about `ROWS_PER_TASK` rows per task if the task count exceeds default parallelism.

    AQE never adds partitions for window operations, so task size would otherwise grow with the input.
    """
    num_partitions = estimated_row_count // ROWS_PER_TASK + 1
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > rows.sparkSession.sparkContext.defaultParallelism
        else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
