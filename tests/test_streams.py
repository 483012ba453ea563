"""Tests for streaming jobs with late data, duplicate rows and mid-batch failures."""

import itertools
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from tests.metrics import output_rows
from tests.rows import (
    DAY,
    at,
    make_bar,
    make_forecast,
    make_history_payload,
    make_payload,
    make_signal,
    stopped_at,
    make_trade,
    values,
)
from tickloom.jobs.rollups import to_rollup_schema
from tickloom.operators.candles import STORED_TIMEFRAMES, candles
from tickloom.streaming import forecasts, market, runner, trading
from tickloom.streaming.delays import buffer_until_due


@pytest.fixture
def land(deliver, tmp_path):
    """Provide a function that writes rows to a new file in a table's landing directory and returns that directory."""
    file_ids = itertools.count()

    def write(table, *rows):
        deliver(tmp_path / table / f"{next(file_ids)}.parquet", table, rows)
        return str(tmp_path / table)

    return write


def test_closing_refresh_includes_bars_older_than_lookback(warehouse_with, land):
    warehouse = warehouse_with()
    market.stream_candles(
        warehouse,
        land("bars", make_bar(-9 * DAY, 1.0), make_bar(5, 2.0), make_bar(5, 7.0, "B")),
    )
    market.stream_candles(
        warehouse,
        land(
            "bars", make_bar(1 - 9 * DAY, 3.0), make_bar(1, 4.0), make_bar(5, 7.0, "B")
        ),
    )
    assert values(
        warehouse.read("live_candles_15min").filter("ticker = 'A'"),
        "close",
        "bar_count",
    ) == [(1, 1), (2, 2)]
    market.close_live_candles(warehouse)
    assert warehouse.read("bars").count() == 5
    for timeframe in STORED_TIMEFRAMES:
        assert values(warehouse.read(f"live_candles_{timeframe}")) == values(
            candles(warehouse.read("bars"), timeframe)
        )


@pytest.mark.usefixtures("no_small_tables")
def test_backfill_shuffles_once_for_write_and_once_for_aggregation(
    spark, warehouse_with, land
):
    warehouse = warehouse_with()
    market.stream_candles(warehouse, land("bars", make_bar(0, 1.0)))
    late_bars = [
        make_bar(step / 100 - 9 * DAY, float(step), volume=1) for step in range(2000)
    ]
    with output_rows(spark, "Exchange", "shuffle records written") as shuffle_counts:
        market.stream_candles(warehouse, land("bars", *late_bars))
        closed_candles = values(
            market.close_live_candles(warehouse), "timeframe", "close", "volume"
        )
    assert [row for row in closed_candles if row[-1]] == [
        ("15min", 1499, 1500),
        ("15min", 1999, 500),
        ("1day", 1999, 2000),
        ("1hour", 1999, 2000),
    ]
    assert len(late_bars) <= sum(shuffle_counts) < 2.2 * len(late_bars)


def test_closing_refresh_patches_or_rebuilds_partition_by_late_ticker_count(
    warehouse_with, land
):
    warehouse, tickers = warehouse_with(), "ABCDE"
    on_time_bars = [
        make_bar(-days * DAY, 1.0, ticker) for ticker in tickers for days in (0, 8, 9)
    ]
    market.stream_candles(warehouse, land("bars", *on_time_bars))
    late_bars = [
        make_bar(1 - 8 * DAY, 2.0),
        *(make_bar(1 - 9 * DAY, 3.0, ticker) for ticker in "ABC"),
    ]
    market.stream_candles(warehouse, land("bars", *late_bars, *late_bars))
    closed_candles = market.close_live_candles(warehouse)
    assert warehouse.read("bars").count() == 19
    for timeframe in STORED_TIMEFRAMES:
        expected = candles(warehouse.read("bars"), timeframe)
        assert values(warehouse.read(f"live_candles_{timeframe}")) == values(expected)
        assert values(closed_candles.filter(f"timeframe = '{timeframe}'")) == values(
            to_rollup_schema(expected, timeframe)
        )


def test_restate_preserves_unmatched_rows_in_partition(warehouse_with, frame):
    table = warehouse_with()["live_candles_1day"]
    schema = "ticker string, bucket timestamp, close double"
    table.upsert(frame(schema, [("A", at(0), 1.0), ("B", at(0), 2.0)]))
    restated_df = table.restate(frame(schema, [("A", at(0), 3.0)]), {at(0).date()})
    assert (
        values(restated_df, "ticker", "close")
        == values(table.read(), "ticker", "close")
        == [("A", 3), ("B", 2)]
    )


def test_history_stream_stores_each_bar_once_regardless_of_age(warehouse_with, land):
    warehouse = warehouse_with(bars=[make_bar(0, 1.0)])
    market.stream_history(
        warehouse,
        land(
            "payloads",
            make_history_payload(2, {0: 9, 1: 9}),
            make_history_payload(1, {1: 2}, "listfeed"),
        ),
        at(9),
    )
    market.stream_history(
        warehouse,
        land(
            "payloads",
            make_history_payload(3, {1: 9, -50 * DAY: 3}),
            make_history_payload(2, {1: 9}),
        ),
        at(9),
    )
    assert values(warehouse.read("bars"), "close", "payload_id") == [
        (1, None),
        (2, 1),
        (3, 3),
    ]


def test_history_stream_deduplicates_in_state_without_reading_table(
    warehouse_with, land
):
    warehouse = warehouse_with()
    input_dir = land(
        "payloads",
        *(
            make_history_payload(payload_id, {0: payload_id, 1: payload_id})
            for payload_id in range(40, 0, -1)
        ),
    )
    with stopped_at(warehouse["bars"], "append"):
        market.stream_history(warehouse, input_dir, at(9))
    market.stream_history(warehouse, input_dir, at(9))
    with patch.object(
        warehouse["bars"], "unseen", side_effect=AssertionError("the table was read")
    ):
        market.stream_history(
            warehouse,
            land("payloads", make_history_payload(50, {0: 9, 1: 9, 10: 9})),
            at(9),
        )
    market.stream_history(
        warehouse, land("payloads", make_history_payload(60, {1: 8, 10: 8})), at(10)
    )
    assert values(warehouse.read("bars"), "time", "close") == [
        (at(0), 1),
        (at(1), 1),
        (at(10), 8),
    ]


def test_late_quote_updates_only_matching_poll(warehouse_with, land):
    warehouse = warehouse_with()
    initial_payloads = [
        make_payload(1, "quote", "flatfeed", {"c": 10}, minutes=5),
        make_payload(2, "quote", "flatfeed", {"c": 7}, "B"),
    ]
    market.stream_latest_quotes(warehouse, land("payloads", *initial_payloads))
    late_payloads = [
        make_payload(3, "quote", "listfeed", [{"price": 20}], minutes=5),
        make_payload(4, "quote", "seriesfeed", {"price": 99}),
        make_payload(5, "quote", "flatfeed", None, "B", minutes=5),
    ]
    market.stream_latest_quotes(
        warehouse, land("payloads", *late_payloads, *initial_payloads)
    )
    assert values(warehouse.read("latest_quotes"), "ticker", "time", "price") == [
        ("A", at(5), 15),
        ("B", at(0), 7),
    ]
    assert values(warehouse.read("ingest_log"), "status") == ["ok"] * 4 + [
        "parse_error"
    ]


def test_forecasts_settle_when_due_and_late_bars_update_settlements(
    warehouse_with, land
):
    warehouse = warehouse_with()
    input_dirs = land(
        "forecasts", make_forecast(1, 0, 10.0), make_forecast(2, 30, 10.0)
    ), land("bars", make_bar(0, 5.0))
    forecasts.stream_settlements(warehouse, *input_dirs, at(60))
    assert values(warehouse.read("live_settlements"), "forecast_id", "actual") == [
        (1, 5)
    ]
    assert values(forecasts.read_pending(warehouse), "forecast_id") == [2]
    land("bars", make_bar(59, 8.0), make_bar(61, 9.0))
    with stopped_at(warehouse["live_settlements"], "upsert"):
        forecasts.stream_settlements(warehouse, *input_dirs, at(90))
    forecasts.stream_settlements(warehouse, *input_dirs, at(90))
    assert values(warehouse.read("live_settlements"), "forecast_id", "actual") == [
        (1, 8),
        (2, 9),
    ]
    assert forecasts.read_pending(warehouse).isEmpty()


def test_batch_updates_only_affected_state_groups_for_skewed_ticker(
    spark, warehouse_with, land
):
    warehouse, emitted_rows = warehouse_with(), []

    def run_and_count_state_changes(now, *rows):
        input_df = runner.read_input_stream(
            warehouse, "forecasts", land("forecasts", *rows), runner.Pace()
        )
        buffered_df = buffer_until_due(input_df, col("time"), at(now))
        query = runner.start(
            warehouse,
            "held",
            buffered_df,
            lambda batch_df: emitted_rows.extend(values(batch_df)),
            runner.Pace(),
        )
        runner.await_queries(query)
        state_metrics = [
            progress.stateOperators[0] for progress in query.recentProgress
        ]
        return sum(
            metrics.numRowsUpdated + metrics.numRowsRemoved for metrics in state_metrics
        )

    rows = [
        make_forecast(forecast_id, 15 * (1 + forecast_id % 10), 1.0, "HOT")
        for forecast_id in range(2400)
    ]
    assert run_and_count_state_changes(0, *rows, *rows[:100]) == 120
    state_df = spark.read.format("statestore").load(
        runner.get_checkpoint_path(warehouse, "held")
    )
    group_sizes = values(state_df, "size(value.groupState.rows)")
    assert sum(group_sizes) == 2400 and max(group_sizes) < 50
    assert (
        run_and_count_state_changes(1, make_forecast(-1, 150, 1.0, "HOT")),
        len(emitted_rows),
    ) == (1, 0)
    assert (run_and_count_state_changes(15), len(emitted_rows)) == (12, 240)


def test_buffered_forecasts_preserve_values_and_never_settle_early(
    warehouse_with, land
):
    warehouse = warehouse_with()
    eta = "2024-03-12T15:10:00.000500"
    rows = [
        make_forecast(2**62 + 1, 0.00001, 1 / 3, 'Ä"', eta=eta),
        make_forecast(2, 0, None, horizon=None, eta=eta),
    ]
    rows += [
        make_forecast(3, 0, math.inf, eta=eta),
        make_forecast(4, 5, math.nan, eta="soon"),
    ]
    input_dirs = land("forecasts", *rows), land("bars")
    before_due, after_due = (
        at(10) + timedelta(microseconds=micros) for micros in (499, 1000)
    )
    for now, expected_pending in [
        (at(1), 4),
        (at(0), 4),
        (before_due, 3),
        (after_due, 0),
    ]:
        forecasts.stream_settlements(warehouse, *input_dirs, now)
        assert forecasts.read_pending(warehouse).count() == expected_pending
    columns = (
        "forecast_id",
        "time",
        "ticker",
        "string(predicted)",
        "unix_micros(due_time) % 1000",
    )
    assert values(warehouse.read("live_settlements"), *columns) == [
        (2, at(0), "A", None, 500),
        (3, at(0), "A", "Infinity", 500),
        (4, at(5), "A", "NaN", 499),
        (2**62 + 1, at(0.00001), 'Ä"', repr(1 / 3), 500),
    ]


def test_settlement_stream_defaults_to_current_time(warehouse_with, land):
    warehouse = warehouse_with()
    tomorrow = datetime.now(UTC) + timedelta(days=1)
    input_dirs = land(
        "forecasts",
        make_forecast(1, 0, 2.0),
        make_forecast(2, 0, 2.0, eta=tomorrow.isoformat()),
    ), land("bars")
    forecasts.stream_settlements(warehouse, *input_dirs, at(0))
    land("forecasts", make_forecast(3, 0, 2.0))
    forecasts.stream_settlements(warehouse, *input_dirs)
    assert values(warehouse.read("live_settlements"), "forecast_id") == [1, 3]
    assert values(forecasts.read_pending(warehouse), "forecast_id") == [2]


def test_late_bar_rewrites_only_changed_settlements(spark, warehouse_with, land):
    warehouse = warehouse_with()
    input_dirs = land(
        "forecasts", make_forecast(1, 0, 1.0), make_forecast(2, 30, 1.0)
    ), land("bars", make_bar(0, 5.0), make_bar(70, 7.0))
    forecasts.stream_settlements(warehouse, *input_dirs, at(99))
    land("bars", make_bar(50, 6.0))
    forecasts.stream_settlements(warehouse, *input_dirs, at(99))
    change_log_df = spark.read.parquet(warehouse["live_settlements"].path)
    assert values(change_log_df, "forecast_id", "revision", "actual") == [
        (1, 1, 5),
        (1, 2, 6),
        (2, 1, 7),
    ]


def test_quality_windows_count_late_and_duplicate_forecasts_once(warehouse_with, land):
    warehouse = warehouse_with(bars=[make_bar(-DAY, 10.0)])
    forecasts.stream_forecast_quality(
        warehouse, land("forecasts", make_forecast(1, 30, 11.0)), at(99)
    )
    forecasts.stream_forecast_quality(
        warehouse,
        land("forecasts", make_forecast(1, 30, 11.0), make_forecast(2, 0, 13.0)),
        at(99),
    )
    windows = values(
        warehouse.read("live_quality"), "window_end", "forecast_count", "mae"
    )
    assert windows == [
        (at(90), 1, 3),
        *((at(120 + 30 * step), 2, 2) for step in range(47)),
        (at(90 + DAY), 1, 1),
    ]


def test_due_forecasts_are_processed_without_new_input(warehouse_with, land):
    warehouse = warehouse_with()
    input_dirs = (
        land("forecasts", make_forecast(1, 0, 10.0)),
        land("bars", make_bar(0, 5.0)),
    )
    for now in (59, 120):
        forecasts.stream_settlements(warehouse, *input_dirs, at(now))
        forecasts.stream_forecast_quality(warehouse, input_dirs[0], at(now))
        tables = (
            forecasts.read_pending(warehouse),
            warehouse.read("live_settlements"),
            warehouse.read("live_quality"),
        )
        counts = [table.count() for table in tables]
        assert counts == ([1, 0, 0] if now < 60 else [0, 1, 48])


def test_batch_prunes_bar_partitions_and_rewrites_only_affected_windows(
    warehouse_with, frame, land
):
    warehouse = warehouse_with(
        account_settings=[{"account_id": 1, "enabled": True, "watchlist": ["A"]}]
    )
    warehouse["bars"].append(
        frame("bars", [make_bar(-40 * DAY, 5.0), make_bar(1 - 40 * DAY, None)])
    )

    def run_streams(forecast):
        input_dir = land("forecasts", forecast)
        forecasts.stream_forecast_quality(warehouse, input_dir, at(99))
        forecasts.stream_settlements(
            warehouse, input_dir, land("bars", make_bar(0, 1.0, "B")), at(99)
        )
        trading.stream_orders(warehouse, input_dir)

    run_streams(make_forecast(1, -7 * DAY, 6.0))
    # Corrupt the old bar file so that any attempt to read it again fails.
    old_file = min(Path(warehouse["bars"].path).glob("date=*/*.parquet"))
    old_file.write_bytes(bytes(old_file.stat().st_size))
    run_streams(make_forecast(2, 0, 7.0))
    assert (
        values(warehouse.read("live_settlements"), "actual")
        == values(warehouse.read("live_orders"), "notional")
        == [5, 5]
    )
    assert (
        values(warehouse.spark.read.parquet(warehouse["live_quality"].path), "mae")
        == [1] * 48 + [2] * 48
    )


@pytest.mark.usefixtures("late_broadcasts")
def test_rescoring_does_not_shuffle_old_context_or_unrelated_bars(
    spark, warehouse_with, frame, land
):
    warehouse = warehouse_with(
        bars=[
            make_bar(-step, 7.0, str(ticker))
            for ticker in range(100)
            for step in range(1, 21)
        ]
    )
    model = {
        "horizon": 15,
        "features": ["rsi"],
        "scales": [1],
        "weights": [0.01],
        "signal_fills": [("sentiment", 0)],
    }
    warehouse["pooled_models"].publish(
        frame(warehouse["pooled_models"].schema, [model])
    )
    context_rows = [
        (ticker, at(-days_ago * DAY), {"rsi": 51.0 + days_ago})
        for ticker in "012"
        for days_ago in range(-1, 1000)
    ]
    context = frame(
        "ticker string, time timestamp, context struct<rsi: double>", context_rows
    )
    forecasts.stream_forecasts(
        warehouse, land("bars", make_bar(0, 100.0, "0")), context=context
    )
    with output_rows(spark, "Exchange", "shuffle records written") as shuffle_counts:
        forecasts.stream_forecasts(
            warehouse, land("bars", make_bar(0, 100.0, "1")), context=context
        )
    expected_price = pytest.approx(100 + math.asinh(1))
    assert values(warehouse.read("live_forecasts"), "ticker", "predicted_price") == [
        ("0", expected_price),
        ("1", expected_price),
    ]
    assert 0 < sum(shuffle_counts) < 500


def test_late_signal_reschedules_subsequent_retrain_requests(warehouse_with, land):
    warehouse = warehouse_with()
    first_batch = [
        make_signal(1, 20),
        make_signal(2, 30),
        make_signal(3, 50, ticker="B"),
    ]
    second_batch = [
        make_signal(4, 0),
        make_signal(5, 50),
        make_signal(6, 79, ticker="B"),
    ]
    for batch in (first_batch, second_batch):
        forecasts.stream_retrain_requests(warehouse, land("signals", *batch))
    assert values(forecasts.read_retrain_requests(warehouse)) == [
        ("A", at(0), 1),
        ("A", at(30), 2),
        ("B", at(50), 1),
    ]


def test_retrain_stream_does_not_broadcast_signals_or_timers(
    spark, warehouse_with, land
):
    warehouse = warehouse_with()
    input_dir = land("signals", *(make_signal(step, 20 * step) for step in range(6)))
    with output_rows(spark, "BroadcastExchange") as broadcast_counts:
        forecasts.stream_retrain_requests(warehouse, input_dir)
    assert sum(broadcast_counts) == 0
    assert values(forecasts.read_retrain_requests(warehouse), "request_time") == [
        at(0),
        at(40),
        at(80),
    ]


def test_risk_state_persists_across_batches_and_late_forecast_recomputes_day(
    warehouse_with, land
):
    settings = {
        "account_id": 1,
        "enabled": True,
        "daily_cap": 1000.0,
        "watchlist": ["A", "B", "C"],
    }
    warehouse = warehouse_with(account_settings=[settings])

    def process_forecasts(*forecast_specs):
        rows = (
            make_forecast(minutes, minutes, 2 * price, ticker, current_price=price)
            for minutes, ticker, price in forecast_specs
        )
        trading.stream_orders(warehouse, land("forecasts", *rows))
        return values(warehouse.read("live_orders"), "order_no", "ticker", "spent")

    process_forecasts((10, "A", 600.0))
    assert process_forecasts((20, "B", 600.0), (30, "C", 300.0)) == [
        (1, "A", 600),
        (2, "C", 900),
    ]
    assert process_forecasts((0, "B", 500.0)) == [(1, "B", 500), (2, "C", 800)]


def test_trade_stats_recover_from_failure_between_append_and_upsert(
    warehouse_with, land
):
    warehouse = warehouse_with()
    first_trade = make_trade(1, 0, "buy", 2.5, 10.0)
    trading.stream_trade_stats(warehouse, land("trades", first_trade, first_trade))
    input_dir = land(
        "trades",
        first_trade,
        make_trade(2, 1, "sell", 1.0, None),
        make_trade(3, -9 * DAY, "sell", 1.0, 5.0),
    )
    with stopped_at(warehouse["live_trade_stats"], "upsert"):
        trading.stream_trade_stats(warehouse, input_dir)
    trading.stream_trade_stats(warehouse, input_dir)
    totals = values(
        warehouse.read("live_trade_stats"),
        "day(trade_date)",
        "trade_count",
        "total_volume",
    )
    assert totals == [(3, 1, 5), (12, 2, 20)]
