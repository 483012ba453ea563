"""Aggregate bars into OHLCV candles per ticker and time bucket.

Open comes from the earliest bar and close from the latest, even if null. High, low and volume ignore nulls.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    struct,
)

from tickloom.functions.times import DAY, HOUR, MINUTE, bucket_start, to_micros
from tickloom.operators.series import running

TIMEFRAMES = {
    "1min": MINUTE,
    "5min": 5 * MINUTE,
    "15min": 15 * MINUTE,
    "30min": 30 * MINUTE,
    "1hour": HOUR,
    "4hour": 4 * HOUR,
    "1day": DAY,
}
# Timeframes materialized as tables, finest first.
STORED_TIMEFRAMES = ("15min", "1hour", "1day")
MAX_CHART_CANDLES = 1000
MAX_CUTOFFS = 500_000
# Target number of finest-timeframe candles per task, for both aggregation and chart building.
CANDLES_PER_TASK = 200_000
OHLCV = ("open", "high", "low", "close", "volume")


def width(timeframe: str) -> timedelta:
    """Return the bucket duration of a timeframe."""
    if timeframe not in TIMEFRAMES:
        raise ValueError(
            f"unknown timeframe {timeframe!r}; choose from {', '.join(TIMEFRAMES)}"
        )
    return TIMEFRAMES[timeframe]


def candle_aggregates(
    first_time: str = "time", last_time: str = "time", bar_count: str = "count(*)"
) -> list[Column]:
    """Return the aggregate expressions for a candle. They are mergeable, so they apply to both bars and candles."""
    aggregates = (
        f"min_by(open, {first_time}) AS open",
        "max(high) AS high",
        "min(low) AS low",
        f"max_by(close, {last_time}) AS close",
        "sum(volume) AS volume",
        f"{bar_count} AS bar_count",
        f"min({first_time}) AS first_time",
        f"max({last_time}) AS last_time",
    )
    return [expr(aggregate) for aggregate in aggregates]


def candles(bars: DataFrame, timeframe: str) -> DataFrame:
    """Build one candle per ticker and non-empty bucket. Buckets align to UTC midnight and are keyed by start time."""
    return bars.groupBy(
        "ticker", bucket_start("time", width(timeframe)).alias("bucket")
    ).agg(*candle_aggregates())


def build_candles_with_task_count(
    bars: DataFrame, timeframe: str
) -> tuple[DataFrame, int | None]:
    """Return `candles` and a task count based on `CANDLES_PER_TASK` (None unless it exceeds the default parallelism).

    A column-pruned scan estimates the candle count first, so larger inputs get more tasks rather than larger ones.
    """
    bucketed = bars.select(
        "ticker", "time", *OHLCV, bucket_start("time", width(timeframe)).alias("bucket")
    )
    bar_count, candle_count = bucketed.selectExpr(
        "count(*)", "approx_count_distinct(xxhash64(ticker, bucket))"
    ).first()
    task_count = candle_count // CANDLES_PER_TASK + 1
    exceeds_parallelism = task_count > bars.sparkSession.sparkContext.defaultParallelism
    # Repartitioning skips map-side aggregation, which saves little when buckets hold few bars.
    if exceeds_parallelism and bar_count < 2 * candle_count:
        bucketed = bucketed.repartition(task_count, "ticker", "bucket")
    return bucketed.groupBy("ticker", "bucket").agg(*candle_aggregates()), (
        task_count if exceeds_parallelism else None
    )


def merge_candles(partial_candles: DataFrame, timeframe: str) -> DataFrame:
    """Merge candles of this or a finer timeframe built from disjoint bars. Equivalent to `candles` over all the bars.

    Each candle carries its first and last bar times, so partial candles may cover the same bucket in any order.
    """
    buckets = partial_candles.groupBy(
        "ticker", bucket_start("bucket", width(timeframe)).alias("bucket")
    )
    return buckets.agg(*candle_aggregates("first_time", "last_time", "sum(bar_count)"))


def build_chart_candles(
    bars: DataFrame, timeframes: Sequence[str] = tuple(TIMEFRAMES), limit: int = 100
) -> DataFrame:
    """Build the latest ``limit`` candles per ticker and timeframe, numbered oldest first, with null volume set to 0.

    ``limit`` is clamped to 1..`MAX_CHART_CANDLES`. Bars are first aggregated to the finest timeframe. Every chart lies
    within the latest ``limit`` buckets of the coarsest timeframe, and Spark prunes each partition to those before
    shuffling by ticker, so task size does not grow with history length. One window pass in descending time order then
    ranks each candle by recency in every timeframe, so only displayed candles are built.

    That pass needs dozens of times more memory than the shuffle size, which adaptive query execution (AQE) uses to
    size tasks. A column-pruned scan therefore estimates the number of finest candles first, and large inputs are
    repartitioned to about `CANDLES_PER_TASK` candles per task.
    """
    if not timeframes:
        raise ValueError("name at least one timeframe")
    sorted_timeframes = sorted(set(timeframes), key=width)
    limit = min(max(limit, 1), MAX_CHART_CANDLES)
    base_candles, task_count = build_candles_with_task_count(bars, sorted_timeframes[0])
    base_candles = base_candles.withColumnRenamed("bucket", "time")
    recent = (
        base_candles.withColumn(
            "coarsest", bucket_start("time", width(sorted_timeframes[-1]))
        )
        .withColumn(
            "rank",
            expr("dense_rank() OVER (PARTITION BY ticker ORDER BY coarsest DESC)"),
        )
        .filter(f"rank <= {limit}")
    )
    if task_count:
        recent = recent.repartition(task_count, "ticker")
    desc_window = "PARTITION BY ticker ORDER BY time DESC"
    recency_ranks = {}
    bucket_structs = []
    for index, timeframe in enumerate(sorted_timeframes):
        next_candle_bucket = f"unix_micros(later) - pmod(unix_micros(later), {to_micros(width(timeframe))})"
        is_new_bucket = f"later IS NULL OR unix_micros(time) < {next_candle_bucket}"
        recency_ranks[f"age_{index}"] = expr(
            f"int(count_if({is_new_bucket}) OVER ({desc_window} ROWS UNBOUNDED PRECEDING))"
        )
        bucket = bucket_start("time", width(timeframe)).alias("bucket")
        bucket_structs.append(
            struct(lit(index).alias("frame"), bucket, col(f"age_{index}").alias("age"))
        )
    return (
        recent.withColumn("later", expr(f"lag(time) OVER ({desc_window})"))
        .withColumns(recency_ranks)
        .select("ticker", "time", *OHLCV, inline(array(*bucket_structs)))
        .filter(f"age <= {limit}")
        .groupBy("ticker", "frame", "bucket", "age")
        .agg(*candle_aggregates())
        .selectExpr(
            "ticker",
            f"array({', '.join(map(repr, sorted_timeframes))})[frame] AS timeframe",
            "bucket",
            *OHLCV,
            "max(age) OVER (PARTITION BY ticker, frame) - age + 1 AS place",
            "unix_seconds(bucket) AS epoch_seconds",
        )
        .fillna(0, "volume")
    )


def prune_bars_for_chart(
    bars: DataFrame, timeframes: Sequence[str], limit: int
) -> DataFrame:
    """Filter to the bars `build_chart_candles` needs without shuffling the rest. Costs an extra column-pruned scan.

    Cutoffs are broadcast for the `MAX_CUTOFFS` tickers with the most bars to drop. Other tickers are not pruned.
    """
    bucket = bucket_start("time", max(map(width, timeframes))).alias("bucket")
    prunable_tickers = (
        bars.groupBy("ticker", bucket)
        .count()
        .withColumn(
            "age", expr("row_number() OVER (PARTITION BY ticker ORDER BY bucket DESC)")
        )
        .filter(f"age > {max(limit, 1)}")
        .groupBy("ticker")
        .agg(expr("max(bucket) AS cutoff"), expr("sum(count) AS dropped"))
    )
    cutoffs = prunable_tickers.orderBy(desc("dropped")).limit(MAX_CUTOFFS)
    bars_with_cutoff = bars.join(broadcast(cutoffs), "ticker", "left")
    return bars_with_cutoff.filter(coalesce(bucket > col("cutoff"), lit(True))).select(
        bars.columns
    )


def with_running_candle(bars: DataFrame, timeframe: str = "1hour") -> DataFrame:
    """Return the running OHLC prices of each bar's bucket as of that bar."""
    bucketed = bars.withColumns(
        {"bucket": bucket_start("time", width(timeframe)), "open": struct("open")}
    )
    cumulative = running(
        bucketed,
        ["ticker", "bucket"],
        ["time"],
        {"open": "first", "high": "max", "low": "min"},
    )
    return cumulative.selectExpr(
        "ticker", "time", "bucket", "open.open", "high", "low", "close"
    )
