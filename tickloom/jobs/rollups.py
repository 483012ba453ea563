"""Jobs that maintain the 15-minute, hourly and daily candle tables.

No bucket crosses UTC midnight, so each date partition can be rebuilt independently. Files appended to a partition are
merged incrementally into its stored candles instead. The merge is not idempotent, so a partition is fully rebuilt if
its refresh was interrupted or more bars arrived during it.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from tickloom.functions.times import bucket_start, date_range, utc_date
from tickloom.jobs.history import DEFAULT_LOAD_DAYS, select_history_bars, store_history
from tickloom.operators.candles import (
    OHLCV,
    STORED_TIMEFRAMES,
    candles,
    build_candles_with_task_count,
    merge_candles,
    width,
)
from tickloom.session import run_concurrently
from tickloom.sources.changes import PartitionChangeTracker
from tickloom.sources.warehouse import Warehouse


def build_rollups(warehouse: Warehouse) -> DataFrame:
    """Build the candle tables from all bars."""
    with _track_refresh(
        PartitionChangeTracker(warehouse["bars"], "rollups"),
        warehouse["bars"].dates(),
        delivery=True,
    ):
        write_rollups(warehouse, warehouse.read("bars"))
    return read_rollups(warehouse)


def refresh_rollups(warehouse: Warehouse, first: date, last: date) -> DataFrame:
    """Rebuild the candles for a range of UTC dates."""
    days = set(date_range(first, last))
    with _track_refresh(PartitionChangeTracker(warehouse["bars"], "rollups"), days):
        write_rollups(warehouse, warehouse["bars"].read_dates(days), days)
    return read_rollups(warehouse, days)


def refresh_stale_rollups(warehouse: Warehouse) -> DataFrame:
    """Update the candles with bars written by any job since the last refresh. Returns the changed dates' candles."""
    bars = warehouse["bars"]
    changes = PartitionChangeTracker(warehouse["bars"], "rollups")
    days = changes.dates()
    new_files_by_day = {
        day: files for day in days if (files := changes.added_files(day))
    }

    def merge_new_bars(timeframe: str) -> None:
        table = warehouse[f"candles_{timeframe}"]
        new_bars = warehouse.spark.read.schema(bars.schema).parquet(
            *chain.from_iterable(new_files_by_day.values())
        )
        table.replace_dates(
            merge_candles(
                table.read_dates(new_files_by_day).unionByName(
                    candles(new_bars, timeframe)
                ),
                timeframe,
            )
        )

    with _track_refresh(changes, days, delivery=True):
        if new_files_by_day:
            run_concurrently(
                warehouse.spark,
                *(
                    partial(merge_new_bars, timeframe)
                    for timeframe in STORED_TIMEFRAMES
                ),
            )
        if days_to_rebuild := days - new_files_by_day.keys():
            write_rollups(warehouse, bars.read_dates(days_to_rebuild), days_to_rebuild)
    return read_rollups(warehouse, days)


def load_late_history(
    warehouse: Warehouse,
    as_of: datetime,
    days: int = DEFAULT_LOAD_DAYS,
    since: date | None = None,
) -> DataFrame:
    """Load late-arriving bars and merge them into the candles of the affected dates. Returns the changed candles."""
    entries, selected_bars = select_history_bars(warehouse, as_of, days, since)
    late_bars = warehouse["bars"].conform(selected_bars.filter("inserted"))
    store_history(warehouse, "load", entries, selected_bars, as_of)
    buckets = (
        struct(
            lit(name).alias("timeframe"),
            bucket_start("time", width(name)).alias("bucket"),
        )
        for name in STORED_TIMEFRAMES
    )
    join_keys = ["ticker", "timeframe", "bucket"]
    late_counts = (
        late_bars.select("ticker", inline(array(*buckets)))
        .groupBy(*join_keys)
        .agg(expr("count(*) AS late_count"))
    )
    return refresh_stale_rollups(warehouse).join(late_counts, join_keys)


def write_rollups(
    warehouse: Warehouse,
    bars: DataFrame,
    days: Collection[date] | None = None,
    timeframes: Sequence[str] = STORED_TIMEFRAMES,
) -> None:
    """Overwrite the candles for ``days`` (all dates by default). ``bars`` must contain every bar for those dates.

    Only the finest timeframe scans ``bars``; the coarser ones are aggregated from its candles.
    """
    finest, *coarser = timeframes
    table = warehouse[f"candles_{finest}"]
    new_candles, _ = build_candles_with_task_count(bars, finest)
    table.replace_dates(new_candles)
    if coarser:
        base_candles = table.read() if days is None else table.read_dates(days)
        write_tasks = (
            partial(
                warehouse[f"candles_{name}"].replace_dates,
                merge_candles(base_candles, name),
            )
            for name in coarser
        )
        run_concurrently(warehouse.spark, *write_tasks)


def read_rollups(
    warehouse: Warehouse, days: Collection[date] | None = None, prefix: str = "candles"
) -> DataFrame:
    """Read the stored candles for all three timeframes, optionally limited to ``days``."""

    def read_timeframe(timeframe: str) -> DataFrame:
        table = warehouse[f"{prefix}_{timeframe}"]
        return to_rollup_schema(
            table.read() if days is None else table.read_dates(days), timeframe
        )

    read_tasks = (partial(read_timeframe, timeframe) for timeframe in STORED_TIMEFRAMES)
    return reduce(DataFrame.unionByName, run_concurrently(warehouse.spark, *read_tasks))


def to_rollup_schema(stored_candles: DataFrame, timeframe: str) -> DataFrame:
    """Project one timeframe's stored candles to the schema returned by `read_rollups`."""
    return stored_candles.selectExpr(
        "ticker", f"'{timeframe}' AS timeframe", "bucket", *OHLCV, "bar_count"
    )


def find_rollup_mismatches(
    bars: DataFrame, rollups: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` and ``day`` for which any candle table differs from ``bars`` in bar count or volume."""
    sources = [
        bars.select(
            *keys, utc_date("time").alias("day"), lit(1).alias("bar_count"), "volume"
        )
    ]
    sources += [
        rollup.select(*keys, utc_date("bucket").alias("day"), "bar_count", "volume")
        for rollup in rollups
    ]
    tagged_sources = (
        df.withColumn("side", lit(index)) for index, df in enumerate(sources)
    )
    return (
        reduce(DataFrame.unionByName, tagged_sources)
        .groupBy(*keys, "day", "side")
        .agg(expr("struct(sum(bar_count), sum(volume)) AS tally"))
        .groupBy(*keys, "day")
        .agg(expr(f"count(*) = {len(sources)} AND min(tally) = max(tally) AS agreed"))
        .filter("NOT agreed")
        .drop("agreed")
    )


@contextmanager
def _track_refresh(
    changes: PartitionChangeTracker, days: Collection[date], delivery: bool = False
) -> Iterator[None]:
    """Mark ``days`` as up to date once the block succeeds, except those that received bars while it ran."""
    changes.forget(days)
    yield
    stale_days = changes.overtaken(days)
    changes.forget(stale_days)
    changes.record(set(days) - stale_days, delivery)
