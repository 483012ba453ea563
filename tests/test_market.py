"""Edge cases for candles, prices, indicators, coverage and the trading calendar."""

import math
import random
from datetime import date, timedelta

import pandas as pd
import pytest

from tests.rows import DAY, at, make_bar, values
from tickloom.functions.times import as_utc
from tickloom.jobs import charts, rollups
from tickloom.operators import backfill, prices
from tickloom.operators.candles import (
    candles,
    build_chart_candles,
    prune_bars_for_chart,
    merge_candles,
)
from tickloom.operators.market_hours import with_market_status

BARS = [
    (at(7), "A", 11.0, 15.0, 10.0, None, 50),
    (at(0), "A", None, 12.0, 9.0, 11.0, 100),
    (at(15), "A", 14.0, None, None, 13.0, None),
]


def test_candles_preserve_null_open_and_close(frame):
    candles_15min_df = candles(frame("bars", BARS), "15min")
    assert values(candles_15min_df) == [
        ("A", at(0), None, 15, 9, None, 150, 2, at(0), at(7)),
        ("A", at(15), 14, None, None, 13, None, 1, at(15), at(15)),
    ]
    assert values(merge_candles(candles_15min_df, "1hour")) == [
        ("A", at(0), None, 15, 9, 13, 150, 3, at(0), at(15))
    ]


@pytest.mark.parametrize(
    ("limit", "shown"), [(-1, [15]), (2, [5, 15]), (10**9, [0, 5, 15])]
)
def test_charts_clamp_limit_and_number_candles_oldest_first(frame, limit, shown):
    actual = values(
        build_chart_candles(frame("bars", BARS), ["5min"], limit), "place", "bucket"
    )
    assert actual == [
        (row_number, at(minutes)) for row_number, minutes in enumerate(shown, 1)
    ]


def test_long_history_is_pruned_before_candle_aggregation(warehouse_with, frame):
    warehouse = warehouse_with()
    timeframes = ["5min", "1hour"]
    bars_df = frame(
        "bars",
        [make_bar(-10 * step, float(step)) for step in range(500)]
        + [make_bar(-9 * DAY, 1.0, "STOPPED")],
    )
    warehouse["bars"].append(bars_df)
    assert values(
        prune_bars_for_chart(bars_df, timeframes, 3).groupBy("ticker").count()
    ) == [("A", 13), ("STOPPED", 1)]
    chart_df = charts.last_candles(warehouse, at(0), timeframes=timeframes, limit=3)
    assert values(chart_df) == values(build_chart_candles(bars_df, timeframes, 3))


@pytest.mark.parametrize("minutes_apart", [7, 0.25])
def test_chart_partition_count_scales_with_candle_count(
    spark, frame, monkeypatch, minutes_apart
):
    tickers = range(20 * spark.sparkContext.defaultParallelism)
    rows = [
        make_bar(minutes_apart * step, float(step), str(ticker), volume=1)
        for ticker in tickers
        for step in range(20)
    ]
    expected = values(build_chart_candles(frame("bars", rows), ["1min", "1hour"], 2))
    monkeypatch.setattr(
        "tickloom.operators.candles.CANDLES_PER_TASK", 20 if minutes_apart < 1 else 80
    )
    chart_df = build_chart_candles(frame("bars", rows), ["1min", "1hour"], 2)
    assert values(chart_df) == expected
    assert len(set(values(chart_df, "spark_partition_id()"))) > len(tickers) / 6


@pytest.mark.parametrize("timeframes", [[], ["15min", "2min"]])
def test_charts_reject_invalid_timeframes(warehouse_with, timeframes):
    with pytest.raises(ValueError):
        charts.last_candles(warehouse_with(), at(0), timeframes=timeframes)


@pytest.mark.parametrize(
    ("start", "end"),
    [("soon", "2024-03-12"), ("2024-03-12T10:00:01", "2024-03-12T10:00:00Z")],
)
def test_candle_range_rejects_invalid_time_bounds(warehouse_with, start, end):
    with pytest.raises(ValueError):
        charts.candle_range(warehouse_with(), "1hour", start, end)


def test_rollup_timeframes_return_complete_candles_and_prune_date_partitions(
    warehouse_with,
):
    warehouse = warehouse_with(bars=[*BARS, (at(-3 * DAY), "A"), (at(0), "B")])

    def read_candles(timeframe):
        return charts.candle_range(
            warehouse, timeframe, "2024-03-12T15:00:00Z", "2024-03-12T15:05:00", ["a"]
        )

    assert values(read_candles("30min"), "close", "volume") == [(11, 100)]
    assert values(read_candles("1hour"), "close", "volume") == [(13, 150)]
    assert values(
        charts.candle_range(warehouse, "5min", at(0), at(9), ["A"], limit=1), "bucket"
    ) == [at(5)]
    rollups.build_rollups(warehouse)
    assert values(read_candles("1hour"), "close", "volume") == [(13, 150)]
    assert [file.split("/")[-3:-1] for file in read_candles("1hour").inputFiles()] == [
        ["candles_1hour", "date=2024-03-12"]
    ]


def test_charts_use_stored_candles_only_for_complete_days(warehouse_with, frame):
    warehouse = warehouse_with(
        bars=[
            make_bar(-2 * DAY, 1.0),
            make_bar(-DAY, 2.0),
            make_bar(0, 3.0),
            make_bar(9, 4.0),
        ]
    )
    sentinel_candles = [("A", at(-DAY), 77.0), ("A", at(0), 77.0)]
    warehouse["candles_1hour"].replace_dates(
        frame("ticker string, bucket timestamp, close double", sentinel_candles)
    )
    chart_df = charts.last_candles(warehouse, at(5), timeframes=["1min", "4hour"])
    assert values(chart_df.where("timeframe = '4hour'"), "place", "close") == [
        (1, 1),
        (2, 77),
        (3, 3),
    ]
    assert values(chart_df.where("timeframe = '1min'"), "place", "close") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_ohlcv_sql_function_supports_stored_candles_and_arbitrary_intervals(
    spark, warehouse_with, frame
):
    warehouse = warehouse_with(bars=[*BARS, make_bar(-9 * DAY, 5.0)])
    sentinel_candles_df = frame(
        "ticker string, bucket timestamp, close double", [("A", at(0), 77.0)]
    )
    warehouse["candles_1hour"].replace_dates(sentinel_candles_df)
    charts.register_sql_functions(warehouse)
    assert values(spark.sql("SELECT close FROM ohlcv('A', '1hour')")) == [5, 77]
    assert values(spark.sql("SELECT place, bucket FROM ohlcv('A', '5min', 2)")) == [
        (1, at(15)),
        (2, at(5)),
    ]
    assert values(spark.sql("SELECT bucket FROM ohlcv('A', '1 week', 1)")) == [
        as_utc("2024-03-11")
    ]
    assert values(spark.sql("SELECT bucket FROM ohlcv('A', '3 months')")) == [
        as_utc("2024-01-01")
    ]
    for ticker, interval in [
        ("A", "often"),
        ("A", "-5 minutes"),
        ("A", "1 month 1 day"),
        ("NOPE", "banana"),
    ]:
        with pytest.raises(Exception, match="not a positive interval"):
            spark.sql(
                "SELECT * FROM ohlcv(:ticker, :text)",
                {"ticker": ticker, "text": interval},
            ).collect()


def test_latest_prices_compare_with_previous_close_even_if_null_or_zero(frame):
    rows = [
        make_bar(0, 5.0, "lone"),
        make_bar(0, None, "null"),
        make_bar(1, 5.0, "null"),
        make_bar(0, 0.0, "zero"),
        make_bar(1, 5.0, "zero"),
    ]
    result_df = prices.latest_prices(
        frame("bars", [*rows, make_bar(9, 99.0, "lone")]), at(1)
    )
    assert values(result_df, "ticker", "change", "change_percent") == [
        ("lone", 0, 0),
        ("null", None, None),
        ("zero", 5, 0),
    ]


def test_ticker_without_price_uses_fallback(frame):
    tickers_df = frame("ticker string", [("A",), ("B",)])
    bars_df = frame("bars", [make_bar(0, 5.0), make_bar(1, None)])
    assert values(
        prices.with_latest_price(tickers_df, bars_df, at(1), fallback=100.0)
    ) == [("A", 5), ("B", 100)]


def test_top_movers_exclude_midnight_bar(frame):
    bars_df = frame(
        "bars",
        [
            make_bar(-15 * 60, 50.0),
            make_bar(0, 100.0),
            make_bar(60, 110.0),
            make_bar(0, 0.0, "B"),
        ],
    )
    assert values(prices.top_movers(bars_df, at(60)), "board", "change_percent") == [
        ("gainers", 10),
        ("losers", 10),
    ]


def test_market_hours_are_inclusive_and_follow_daylight_saving(frame):
    next_opens = {
        "2024-01-02T14:29:59": "2024-01-02T14:30",
        "2024-01-02T14:30:00": None,
        "2024-01-02T21:00:00": None,
        "2024-01-02T21:00:00.000001": "2024-01-03T14:30",
        "2024-01-06T17:00:00": "2024-01-08T14:30",
        "2024-01-12T22:00:00": "2024-01-16T14:30",
        "2024-01-15T15:00:00": "2024-01-16T14:30",
        "2024-03-09T03:00:00": "2024-03-11T13:30",
        "2024-07-01T13:30:00": None,
    }
    times_df = frame("time timestamp", [(as_utc(time),) for time in next_opens])
    assert values(with_market_status(times_df), "time", "market_open", "next_open") == [
        (as_utc(time), next_open is None, next_open and as_utc(next_open))
        for time, next_open in next_opens.items()
    ]
    assert (
        values(with_market_status(times_df, holidays=[]), "market_open").count(True)
        == 4
    )


def test_coverage_falls_back_to_top_five_tickers_when_none_qualify(frame):
    bars = [
        make_bar(step, 1.0, ticker)
        for ticker in "ABCDEFG"
        for step in range(3 if ticker == "G" else 2)
    ]
    coverage_df = backfill.compute_coverage(frame("bars", bars), at(9)).tickers
    assert values(coverage_df.where("included AND degraded_mode"), "ticker") == list(
        "ABCDG"
    )


def test_watchlist_ticker_without_bars_has_highest_backfill_priority(frame):
    sparse_df = backfill.find_sparse_tickers(
        frame("bars", BARS), frame("ticker string", [("NEW",)]), at(99)
    )
    assert values(backfill.prioritize_backfills(sparse_df)) == [
        ("A", 3, 2, True, 3),
        ("NEW", 0, 1, True, 3),
    ]


def test_last_request_range_is_clipped(frame):
    ranges_df = backfill.build_request_ranges(
        frame("ticker string", [("A",)]),
        frame("bars", BARS),
        at(15),
        timedelta(minutes=15),
        timedelta(minutes=7),
    )
    assert values(ranges_df) == [
        ("A", 1, at(0), at(7), 1),
        ("A", 2, at(7), at(14), 1),
        ("A", 3, at(14), at(15), 0),
    ]
