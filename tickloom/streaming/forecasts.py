"""Streaming jobs that score, settle and evaluate forecasts, and request retraining."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from tickloom.functions.times import DAY, to_micros, start_of_day
from tickloom.jobs.forecasting import predict
from tickloom.jobs.prices import refreshed_pricing_bars
from tickloom.jobs.training import load_context
from tickloom.operators import settlement
from tickloom.operators.debounce import RETRAIN_GAP, debounce
from tickloom.operators.features import HORIZONS, MIN_SCORING_BARS, scoring_tails
from tickloom.operators.joins import lookup_join
from tickloom.operators.ranking import min_timestamp, last_per_key
from tickloom.operators.signals import MODEL_FEEDS
from tickloom.session import run_concurrently, materialize
from tickloom.sources.catalog import INPUT_SCHEMAS
from tickloom.sources.tables import ChangeLogTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.delays import buffer_until_due, read_buffered_rows
from tickloom.streaming.runner import (
    Pace,
    read_input_stream,
    get_checkpoint_path,
    start,
    await_queries,
)
from tickloom.streaming.tails import track_latest_rows

_SETTLEMENT_STREAM = "due_settlements"


def stream_forecasts(
    warehouse: Warehouse,
    bar_folder: str,
    kind: str = "pooled",
    context: DataFrame | None = None,
    pace: Pace = Pace(),
) -> None:
    """Rescore the tickers in each micro-batch of bars with the published models and upsert into ``live_forecasts``.

    The latest bars per ticker are kept in streaming state. Those stored before the stream's first run are
    snapshotted once. Each micro-batch writes rows only for the tickers it contains.
    """
    context = load_context(warehouse) if context is None else context
    seed_table = warehouse["stored_bar_tails"]
    forecasts_table = warehouse["live_forecasts"]
    if not seed_table.exists():
        seed_table.publish(scoring_tails(warehouse.read("bars")))

    def rescore_batch(batch_df: DataFrame) -> None:
        streamed_bars = materialize(seed_table.conform(batch_df, "false AS stored"))
        tickers = materialize(streamed_bars.selectExpr("ticker").distinct())
        # A regular join would shuffle the stored bars and daily context of all tickers, even for a small micro-batch.
        seed_bars = seed_table.conform(
            lookup_join(seed_table.read(), tickers, ["ticker"]), "true AS stored"
        )
        latest_bars = materialize(
            last_per_key(
                seed_bars.unionByName(streamed_bars), ["ticker", "time"], ["stored"]
            )
        )
        since = min_timestamp(
            latest_bars.groupBy("ticker").agg(expr("max(time) AS time"))
        )
        forecasts = predict(
            warehouse,
            latest_bars,
            lookup_join(context, tickers, ["ticker"]),
            None,
            kind,
            since,
        )
        forecasts_table.replace(
            tickers.withColumn("horizon", expr(f"explode(array{HORIZONS})")), forecasts
        )

    updated_bars = track_latest_rows(
        read_input_stream(warehouse, "bars", bar_folder, pace), MIN_SCORING_BARS
    )
    await_queries(start(warehouse, "bar_tails", updated_bars, rescore_batch, pace))


def stream_settlements(
    warehouse: Warehouse,
    forecast_folder: str,
    bar_folder: str,
    as_of: datetime | None = None,
    pace: Pace = Pace(),
) -> None:
    """Buffer incoming forecasts until they are due, settle them, and correct settlements affected by late bars.

    Pending forecasts are kept in streaming state and can be listed with `read_pending`. Each micro-batch writes only
    new or changed settlements.
    """
    bars_table = warehouse["bars"]
    settlements_table = warehouse["live_settlements"]
    forecast_columns = (
        "forecast_id",
        "time",
        "ticker",
        "horizon",
        "due_time",
        "model_version",
        "predicted",
    )

    def settle_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        new_bars = batch_df.filter("forecast_id IS NULL")
        due_df = (
            settlement.schedule(batch_df, col("released_at"))
            .select(*forecast_columns)
            .distinct()
        )
        affected_df = _find_affected_settlements(
            settlements_table, new_bars
        ).selectExpr(*forecast_columns, "struct(actual) AS stored")
        to_settle_df = due_df.unionByName(
            affected_df.join(due_df, "forecast_id", "left_anti"),
            allowMissingColumns=True,
        )
        to_settle_df, _ = run_concurrently(
            warehouse.spark,
            partial(materialize, to_settle_df),
            lambda: bars_table.append_new(
                bars_table.conform(new_bars).dropDuplicates(list(bars_table.keys))
            ),
        )
        if not to_settle_df.isEmpty():
            settled_df = _settle_due_forecasts(
                warehouse, to_settle_df, "settlement_day_ends"
            )
            settlements_table.upsert(
                settled_df.filter("stored IS NULL OR NOT actual <=> stored.actual")
            )

    ready_df = buffer_until_due(
        read_input_stream(warehouse, "forecasts", forecast_folder, pace),
        settlement.ready_time(),
        as_of,
    )
    combined_df = ready_df.unionByName(
        read_input_stream(warehouse, "bars", bar_folder, pace), allowMissingColumns=True
    )
    await_queries(start(warehouse, _SETTLEMENT_STREAM, combined_df, settle_batch, pace))


def read_pending(warehouse: Warehouse) -> DataFrame:
    """Read the forecasts that `stream_settlements` has buffered because they are not yet due."""
    return read_buffered_rows(
        warehouse.spark,
        get_checkpoint_path(warehouse, _SETTLEMENT_STREAM),
        INPUT_SCHEMAS["forecasts"],
    )


def stream_forecast_quality(
    warehouse: Warehouse,
    forecast_folder: str,
    as_of: datetime | None = None,
    pace: Pace = Pace(),
) -> None:
    """Maintain sliding-window error metrics per horizon by settling incoming forecasts against stored bars.

    Forecasts are buffered in streaming state until they are due. Each micro-batch reaggregates the due dates of its
    forecasts and rewrites only the windows that contain those forecasts.
    """
    errors_table = warehouse["live_errors"]
    sums_table = warehouse["live_error_sums"]

    def update_windows(settled_df: DataFrame) -> None:
        errors_table.append_new(settled_df)
        days = errors_table.dates_of(settled_df)
        sums_table.replace_dates(settlement.error_sums(errors_table.read_dates(days)))
        nearby_sums = sums_table.read_dates(
            {day + offset * DAY for day in days for offset in (-1, 0, 1)}
        )
        affected_windows = settlement.sliding_quality(settlement.error_sums(settled_df))
        quality_table = warehouse["live_quality"]
        quality_table.upsert(
            settlement.sliding_quality(nearby_sums).join(
                affected_windows, list(quality_table.keys), "left_semi"
            )
        )

    def evaluate_batch(batch_df: DataFrame) -> None:
        due_df = materialize(
            settlement.schedule(batch_df, col("released_at")).distinct()
        )
        if not due_df.isEmpty():
            update_windows(
                materialize(
                    errors_table.conform(
                        _settle_due_forecasts(warehouse, due_df, "quality_day_ends")
                    )
                )
            )

    ready_df = buffer_until_due(
        read_input_stream(warehouse, "forecasts", forecast_folder, pace),
        settlement.ready_time(),
        as_of,
    )
    await_queries(start(warehouse, "due_quality", ready_df, evaluate_batch, pace))


def stream_retrain_requests(
    warehouse: Warehouse,
    signal_folder: str,
    gap: timedelta = RETRAIN_GAP,
    pace: Pace = Pace(),
) -> None:
    """Store incoming signals and request retraining for each affected ticker, at most once per ``gap``.

    The debounce interval starts at the ticker's last stored request. Each micro-batch recomputes requests from the
    ticker's earliest new signal onward, so a late signal can also shift or delete later requests.
    """
    signals_table = warehouse["signals"]
    requests_table = warehouse["live_retrain_requests"]

    def update_requests(batch_df: DataFrame) -> None:
        model_signals = batch_df.filter(f"feed IN {MODEL_FEEDS}")
        start_time, _ = run_concurrently(
            warehouse.spark,
            lambda: min_timestamp(model_signals),
            lambda: signals_table.append_new(batch_df.distinct()),
        )
        if start_time is None:
            return
        # Use sort-merge joins; otherwise each join below would rebroadcast the batch's tickers through the driver.
        restart_times = materialize(
            model_signals.groupBy("ticker").agg(expr("min(time) AS restart"))
        ).hint("merge")
        existing_df = requests_table.read(start_time - gap).join(
            restart_times, "ticker"
        )
        existing_df = existing_df.filter(
            f"unix_micros(time) > unix_micros(restart) - {to_micros(gap)}"
        )
        signals = (
            signals_table.read(start_time)
            .filter(f"feed IN {MODEL_FEEDS}")
            .join(restart_times, "ticker")
            .filter("time >= restart")
        )
        events = signals.selectExpr("ticker", "time").unionByName(
            existing_df.filter("time < restart").drop("restart")
        )
        requests_table.replace(existing_df, debounce(events, ["ticker"], gap))

    await_queries(
        start(
            warehouse,
            "retrain_requests",
            read_input_stream(warehouse, "signals", signal_folder, pace),
            update_requests,
            pace,
        )
    )


def read_retrain_requests(warehouse: Warehouse) -> DataFrame:
    """Read the current requests, numbered per ticker. The debounce gap bounds the number of requests per ticker."""
    request_no = (
        row_number().over(Window.partitionBy("ticker").orderBy("time")).cast("bigint")
    )
    requests = warehouse.read("live_retrain_requests")
    return requests.select(
        "ticker", col("time").alias("request_time"), request_no.alias("request_no")
    )


def _settle_due_forecasts(
    warehouse: Warehouse, due_df: DataFrame, eod_table_name: str
) -> DataFrame:
    """Settle already-due forecasts, reading all bars for their due dates and only end-of-day bars for earlier dates."""
    days = warehouse["bars"].dates_of(due_df.selectExpr("due_time AS time"))
    bars = refreshed_pricing_bars(warehouse, days, eod_table_name)
    return settlement.settle(
        due_df, bars, start_of_day(max(days)) + DAY, since=start_of_day(min(days))
    )


def _find_affected_settlements(
    settlements_table: ChangeLogTable, new_bars: DataFrame
) -> DataFrame:
    """Return the stored settlements that are due at or after their ticker's earliest new close."""
    earliest_df = materialize(
        new_bars.filter("close IS NOT NULL")
        .groupBy("ticker")
        .agg(expr("min(time) AS first_new"))
    )
    start_time = min_timestamp(earliest_df, "first_new")
    if start_time is None:
        return settlements_table.empty()
    return (
        settlements_table.read(start_time)
        .join(earliest_df, "ticker")
        .filter("due_time >= first_new")
    )
