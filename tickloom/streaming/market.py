"""Streaming jobs for market data: candles, deduplicated history and latest quotes."""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import bucket_start, to_micros, start_of_day, utc_date
from tickloom.jobs.quotes import append_to_log, update_latest
from tickloom.jobs.rollups import to_rollup_schema, find_rollup_mismatches, read_rollups
from tickloom.operators.backfill import BAR_KEY, get_first_arrived_bars
from tickloom.operators.candles import (
    OHLCV,
    candles,
    candle_aggregates,
    merge_candles,
    width,
)
from tickloom.operators.consensus import latest_consensus
from tickloom.session import run_concurrently, materialize
from tickloom.sources.history import history_entries
from tickloom.sources.payloads import filter_valid_entries
from tickloom.sources.quotes import quote_entries
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.runner import (
    Pace,
    read_input_stream,
    get_processing_time,
    start,
    await_queries,
)

# Watermark delay per timeframe: how long its candles accept late bars.
LOOKBACK_WINDOWS = {"15min": "1 hour", "1hour": "3 hours", "1day": "3 days"}
# A date is fully rebuilt when more than this fraction of its tickers have mismatched candles.
REBUILD_THRESHOLD = 0.25
# How long the history stream retains a received bar's key in its deduplication state.
OFFER_RETENTION = "2 hours"


def stream_candles(warehouse: Warehouse, bar_folder: str, pace: Pace = Pace()) -> None:
    """Store incoming bars and keep the live candles up to date.

    Watermarks bound the state size. Bars that arrive behind the watermark are still stored, and
    `close_live_candles` adds them to the candles.
    """
    bars = read_input_stream(warehouse, "bars", bar_folder, pace)

    def start_candle_query(timeframe: str, watermark_delay: str) -> StreamingQuery:
        window = F.window("time", f"{to_micros(width(timeframe))} microseconds")
        updates_df = (
            bars.withWatermark("time", watermark_delay)
            .groupBy("ticker", window)
            .agg(*candle_aggregates())
        )
        name = f"live_candles_{timeframe}"
        return start(
            warehouse,
            name,
            updates_df.withColumn("bucket", col("window.start")),
            warehouse[name].upsert,
            pace,
        )

    ingest_query = start(
        warehouse, "live_bars", bars, warehouse["bars"].append_distinct, pace
    )
    await_queries(
        ingest_query, *(start_candle_query(*item) for item in LOOKBACK_WINDOWS.items())
    )


def close_live_candles(warehouse: Warehouse, since: date | None = None) -> DataFrame:
    """Recompute live candles for each ticker and date with missed or double-counted bars, and return all live candles.

    Run this while `stream_candles` is stopped. ``since`` limits the check to that date and later. A date with many
    mismatched tickers, e.g. after a backfill, is fully rebuilt, which moves far less data than selecting their bars.
    """
    start_time = None if since is None else start_of_day(since)
    bars_table = warehouse["bars"]
    tables = {
        timeframe: warehouse[f"live_candles_{timeframe}"]
        for timeframe in LOOKBACK_WINDOWS
    }
    finest = min(tables, key=width)
    finest_mismatches = materialize(
        find_rollup_mismatches(
            bars_table.read(start_time), [tables[finest].read(start_time)], ["ticker"]
        )
    )
    rebuild_days = _find_dates_to_rebuild(
        bars_table.read(start_time), finest_mismatches
    )
    other_bars = bars_table.read(start_time, skip=rebuild_days)

    def reconcile_candles(timeframe: str) -> None:
        live_df = tables[timeframe].read(start_time, skip=rebuild_days)
        mismatches = (
            finest_mismatches
            if timeframe == finest
            else find_rollup_mismatches(other_bars, [live_df], ["ticker"])
        )
        affected_bars = other_bars.withColumn("day", utc_date("time")).join(
            mismatches, ["ticker", "day"], "left_semi"
        )
        tables[timeframe].upsert(candles(affected_bars, timeframe))

    run_concurrently(
        warehouse.spark,
        *(partial(reconcile_candles, timeframe) for timeframe in tables),
    )
    rebuilt_dfs = _rebuild_live_candles(warehouse, rebuild_days) if rebuild_days else []
    other_days = {
        day for table in tables.values() for day in table.dates()
    } - rebuild_days
    return reduce(
        DataFrame.unionByName,
        rebuilt_dfs,
        read_rollups(warehouse, other_days, prefix="live_candles"),
    )


def _find_dates_to_rebuild(bars: DataFrame, mismatches: DataFrame) -> set[date]:
    """Return the dates on which the fraction of tickers in ``mismatches`` exceeds `REBUILD_THRESHOLD`."""
    ticker_counts = (
        bars.groupBy(utc_date("time").alias("day"))
        .agg(count_distinct("ticker"))
        .collect()
    )
    mismatch_counts = dict(mismatches.groupBy("day").count().dropna().collect())
    return {
        day
        for day, count in ticker_counts
        if mismatch_counts.get(day, 0) > REBUILD_THRESHOLD * count
    }


def _rebuild_live_candles(warehouse: Warehouse, days: set[date]) -> list[DataFrame]:
    """Recompute and store all candles for ``days``. Only the finest timeframe reads the bars, in a single shuffle."""
    finest, *coarser = sorted(LOOKBACK_WINDOWS, key=width)
    table = warehouse[f"live_candles_{finest}"]
    bars = (
        warehouse["bars"]
        .read_dates(days)
        .withColumn("bucket", bucket_start("time", width(finest)))
    )
    finest_df = table.restate(
        table.in_date_order(bars)
        .groupBy("date", "ticker", "bucket")
        .agg(*candle_aggregates()),
        days,
    )

    def roll_up(timeframe: str) -> DataFrame:
        stored_df = warehouse[f"live_candles_{timeframe}"].restate(
            merge_candles(finest_df, timeframe), days
        )
        return to_rollup_schema(stored_df, timeframe)

    return [
        to_rollup_schema(finest_df, finest),
        *run_concurrently(
            warehouse.spark, *(partial(roll_up, name) for name in coarser)
        ),
    ]


def stream_history(
    warehouse: Warehouse,
    payload_folder: str,
    as_of: datetime | None = None,
    pace: Pace = Pace(),
) -> None:
    """Store bars from incoming history responses exactly once per ticker and time (first write wins).

    Polls overlap heavily, so keys seen within `OFFER_RETENTION` are deduplicated in streaming state without reading
    any stored partition. Other keys are checked against the bars table, so duplicates are dropped no matter how late
    they arrive. The watermark is based on arrival time, so it never drops a bar as late.
    """
    bars_table = warehouse["bars"]
    keys = list(BAR_KEY)

    def write_new_bars(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        unseen_keys = batch_df.filter("payload_id IS NULL").select(keys)
        if not unseen_keys.isEmpty():
            candidate_bars = batch_df.filter("payload_id IS NOT NULL").join(
                unseen_keys, keys, "left_semi"
            )
            bars_table.append_new(
                materialize(bars_table.conform(get_first_arrived_bars(candidate_bars)))
            )

    valid_bars = filter_valid_entries(
        history_entries(
            read_input_stream(warehouse, "payloads", payload_folder, pace),
            get_processing_time(as_of),
        )
    )
    # Streaming deduplication keeps an arbitrary row per key, so emit only keys and let `get_first_arrived_bars` choose.
    incoming_keys = valid_bars.select(
        *keys, get_processing_time(None).alias("arrival")
    ).withWatermark("arrival", OFFER_RETENTION)
    new_keys = incoming_keys.dropDuplicatesWithinWatermark(keys).select(keys)
    combined_df = valid_bars.select(
        *keys, *OHLCV, "payload_id", "position"
    ).unionByName(new_keys, allowMissingColumns=True)
    await_queries(start(warehouse, "history_offers", combined_df, write_new_bars, pace))


def stream_latest_quotes(
    warehouse: Warehouse, payload_folder: str, pace: Pace = Pace()
) -> None:
    """Maintain the latest consensus quote per ticker and log every response.

    The state holds one quote per ticker and source, so no watermark is needed and late payloads are never dropped.
    """
    payloads = read_input_stream(warehouse, "payloads", payload_folder, pace)
    quotes = latest_consensus(filter_valid_entries(quote_entries(payloads)))

    def log_batch(batch_df: DataFrame) -> None:
        append_to_log(
            warehouse, materialize(quote_entries(batch_df)), whole_polls=False
        )

    await_queries(
        start(
            warehouse, "latest_quotes", quotes, partial(update_latest, warehouse), pace
        ),
        start(warehouse, "quote_log", payloads, log_batch, pace),
    )
