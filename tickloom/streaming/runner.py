"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import timestamp_literal
from tickloom.sources.catalog import INPUT_SCHEMAS
from tickloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger settings: run at interval ``every`` (e.g. '5 minutes') or, if unset, process available data and stop."""

    every: str | None = None
    max_files: int | None = None


def get_processing_time(as_of: datetime | None) -> Column:
    """Return a micro-batch's processing time: ``as_of`` in a replay, or the time of its first attempt when live."""
    return current_timestamp() if as_of is None else timestamp_literal(as_of)


def read_input_stream(
    warehouse: Warehouse, table: str, folder: str, trigger_config: Pace
) -> DataFrame:
    """Stream the Parquet files in ``folder`` and its subfolders, using the input table's declared schema."""
    reader = warehouse.spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    if trigger_config.max_files is not None:
        reader = reader.option("maxFilesPerTrigger", trigger_config.max_files)
    return reader.parquet(folder)


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row on every trigger and every query start, to drive time-based processing."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def get_checkpoint_path(warehouse: Warehouse, name: str) -> str:
    """Return the checkpoint location of the stream called ``name``."""
    return f"{warehouse.root}/stream_progress/{name}"


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    trigger_config: Pace,
) -> StreamingQuery:
    """Start an update-mode query that calls ``process_batch`` per micro-batch, resuming from checkpoint ``name``."""
    trigger = (
        {"availableNow": True}
        if trigger_config.every is None
        else {"processingTime": trigger_config.every}
    )
    # A stateful query's session disables adaptive query execution (AQE), which the writers need to size their files.
    # A union runs in the session of its left side, so this empty DataFrame moves each batch to the warehouse session.
    empty_df = warehouse.spark.range(0).limit(0).drop("id")
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", get_checkpoint_path(warehouse, name))
        .foreachBatch(
            lambda batch_df, _: process_batch(
                empty_df.unionByName(batch_df, allowMissingColumns=True)
            )
        )
        .trigger(**trigger)
        .start()
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all ``queries`` terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
