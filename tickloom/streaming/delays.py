"""Buffer streaming rows in keyed state until their release time.

Buffered rows are grouped by 15-minute release bucket and salted with a hash of their content, so a hot ticker or other
frequent value cannot cause skew. Each group sets a timeout for its earliest row. A micro-batch therefore reads and
writes only the groups that receive a row or time out, regardless of how many rows are buffered.

Timeouts follow the job's clock: processing time in a live stream and ``as_of`` in a replay. The clock is passed to
Spark as the watermark of a heartbeat stream. The data rows have no event time, so they are never dropped as late.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    explode,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tickloom.functions.times import MINUTE, as_utc, to_micros
from tickloom.sources.files import Folder
from tickloom.streaming.packing import serialize_row, deserialize_rows
from tickloom.streaming.runner import get_processing_time, create_heartbeat_stream

RELEASE_BUCKET_DURATION = 15 * MINUTE
# The rows of each release bucket are hashed into this many groups per shuffle partition.
GROUPS_PER_PARTITION = 4

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def buffer_until_due(
    stream_df: DataFrame, release_time: Column, as_of: datetime | None = None
) -> DataFrame:
    """Emit each row once the clock reaches its non-null ``release_time``, adding the clock value as ``released_at``.

    Rows that are due on arrival bypass the state store. Identical rows buffered together are deduplicated. Rows are
    never emitted early, but timeouts only fire when the clock advances to a new millisecond.
    """
    spark = stream_df.sparkSession
    now = get_processing_time(as_of)
    num_groups = GROUPS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    pending_df = stream_df.where(release_time > now).select(
        unix_micros(release_time).alias("release"), serialize_row()
    )
    pending_df = pending_df.selectExpr(
        "*",
        f"release div {to_micros(RELEASE_BUCKET_DURATION)} AS slot",
        f"pmod(xxhash64(row), {num_groups}) AS part",
    )
    # A timeout fires only after the watermark passes it, so heartbeats run one millisecond ahead.
    heartbeats = create_heartbeat_stream(spark).select(
        timestamp_millis(unix_millis(now) + 1).alias("clock")
    )
    released_df = (
        heartbeats.withWatermark("clock", "0 seconds")
        .unionByName(pending_df, allowMissingColumns=True)
        .groupBy("slot", "part")
        .applyInPandasWithState(
            partial(
                _release_due_rows,
                fixed_now=None if as_of is None else to_micros(as_utc(as_of) - _EPOCH),
            ),
            outputStructType="row string, now bigint",
            stateStructType="rows array<string>, releases array<bigint>",
            outputMode="update",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )
    released_df = deserialize_rows(
        released_df, stream_df.schema, timestamp_micros("now").alias("released_at")
    )
    return (
        stream_df.where(release_time <= now)
        .withColumn("released_at", now)
        .unionByName(released_df)
    )


def read_buffered_rows(
    spark: SparkSession, checkpoint_path: str, schema: StructType | str
) -> DataFrame:
    """Read the rows buffered by `buffer_until_due` as of the last micro-batch committed to ``checkpoint_path``."""
    if not any(
        name.isdigit() for name in Folder(spark, f"{checkpoint_path}/commits").names()
    ):
        return spark.createDataFrame([], schema)
    state_df = spark.read.format("statestore").load(checkpoint_path)
    return deserialize_rows(
        state_df.select(explode("value.groupState.rows").alias("row")), schema
    )


def _release_due_rows(
    key: tuple,
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
    fixed_now: int | None,
) -> Iterator[pd.DataFrame]:
    now = 1000 * state.getCurrentProcessingTimeMs() if fixed_now is None else fixed_now
    buffered = dict(zip(*state.get)) if state.exists else {}
    for pdf in arrivals:
        pdf = pdf.dropna(subset="row")
        buffered.update(zip(pdf["row"], pdf["release"].tolist()))
    pending = {
        row: release_time
        for row, release_time in buffered.items()
        if release_time > now
    }
    if pending:
        state.update((list(pending), list(pending.values())))
        state.setTimeoutTimestamp(
            max(min(pending.values()) // 1000, state.getCurrentWatermarkMs(), 1)
        )
    elif state.exists:
        state.remove()
    if len(pending) < len(buffered):
        yield pd.DataFrame(
            {"row": [row for row in buffered if row not in pending], "now": now}
        )
