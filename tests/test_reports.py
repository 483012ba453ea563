"""Check the built-in reports against hand-computed results for nulls, ties, zero divisors and range boundaries."""

import math
from datetime import date

import pytest

from tests.rows import (
    DAY,
    at,
    make_bar,
    make_history_payload,
    make_payload,
    make_signal,
    make_trade,
    values,
)
from tickloom.plans import accounts, ingestion, market, operations, trading
from tickloom.sources.catalog import INPUT_SCHEMAS

# The queries' as-of time, as a minute offset for `at`.
NOW = 180


@pytest.fixture
def report(spark, deliver, tmp_path_factory):
    """Return a function that runs a query on the given input tables, leaving all other tables empty."""

    def run_query(query, **tables):
        input_dir = tmp_path_factory.mktemp("inputs")
        for name in INPUT_SCHEMAS:
            deliver(input_dir / f"{name}.parquet", name, tables.get(name, []))
        return query(spark, str(input_dir))

    return run_query


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def make_position(account_id, ticker, market_value, unrealized_pl_pct=None, minutes=0):
    row = {"account_id": account_id, "time": at(minutes), "ticker": ticker}
    return {**row, "market_value": market_value, "unrealized_pl_pct": unrealized_pl_pct}


def make_training_run(run_id, ticker, horizon, status="success", minutes=0, **fields):
    return {
        "run_id": run_id,
        "time": at(minutes),
        "ticker": ticker,
        "horizon": horizon,
        "status": status,
        **fields,
    }


def test_equity_curve(report):
    points = [
        (1, at(NOW - 30 * DAY), 9.0),
        *[(1, at(0), 30.0, 4.0)] * 2,
        (1, at(59), 0.0),
        (1, at(NOW)),
        (1, at(NOW + 1), 9.0),
    ]
    expected = [
        (1, at(0), 20, 30, 0, 4, None, 3),
        (1, at(NOW), None, None, None, None, None, 1),
    ]
    assert values(report(accounts.equity_curve, equity_points=points)) == expected


def test_equity_summary(report):
    hourly_points = [
        (1, at(NOW - 60 * hours_ago), 1000.0 - hours_ago) for hours_ago in range(170)
    ]
    points = [
        *hourly_points,
        (2, at(NOW - 2 * DAY), 0.0),
        (2, at(NOW - DAY), 5.0),
        (3, at(0), None),
        (3, at(60), 7.0, 1.0, 2.0),
    ]
    assert values(report(accounts.equity_summary, equity_points=points)) == approx_rows(
        (1, 168, 833, 1000, 833, 1000, 167, 16700 / 833, 988.5, None, None, 24),
        (2, 2, 0, 5, 0, 5, 5, None, None, None, None, 0),
        (3, 2, None, 7, 7, 7, None, None, 7, 1, 2, 2),
    )


def test_sharpe_ratio(report):
    daily_equity = {1: [100, 110, 143], 2: [0, 5, 10], 3: [8, 8, 8], 4: [1]}
    points = [
        (account_id, at((day - 5) * DAY), float(value))
        for account_id, series in daily_equity.items()
        for day, value in enumerate(series)
    ]
    points += [
        (1, at(-4 * DAY), 1.0),
        (1, at(1 - 4 * DAY), None),
        (1, at(NOW + 1), 1.0),
    ]
    stddev = math.sqrt(0.02)
    assert values(report(accounts.sharpe_ratio, equity_points=points)) == approx_rows(
        (
            1,
            2,
            0.2,
            stddev,
            0.2 / stddev * math.sqrt(252),
        ),
        (2, 1, 1, None, None),
        (3, 2, 0, 0, None),
        (4, 0, None, None, None),
    )


def test_portfolio_overview(report):
    positions = [
        {"symbol": "A", "unrealized_pl": "30"},
        {"symbol": "B", "unrealized_pl": "n/a"},
        {"symbol": "", "unrealized_pl": 9},
    ]
    responses = [
        (1, "account", {"equity": 1}),
        (1, "account", {"equity": "200", "cash": "x"}),
        (1, "account", {}),
    ]
    responses += [
        (1, "positions", positions),
        (2, "account", {"equity": -5}),
        (2, "positions", positions),
        (3, "positions", positions),
    ]
    rows = [
        make_payload(index, kind, "broker", body, account_id=account_id)
        for index, (account_id, kind, body) in enumerate(responses)
    ]
    expected = [(1, 0, 0, 200, 2, 30, 15), (2, 0, 0, -5, 2, 30, 0)]
    assert values(report(accounts.portfolio_overview, payloads=rows + rows)) == expected


def test_portfolio_summary(report):
    summary_df = report(
        accounts.portfolio_summary,
        account_settings=[(1,), (2,), (3,)],
        position_history=[
            *[make_position(1, "A", 150.0)] * 2,
            make_position(1, "B", None),
            *(make_position(2, ticker, -1.0) for ticker in "ABCDEF"),
        ],
        equity_points=[
            (1, at(0), None, 50.0),
            (1, at(0), None, 40.0),
            (1, at(1)),
            (1, at(NOW + 1), None, 9.0),
        ],
        trades=[
            *[make_trade(1, NOW, "sell", 2.0, 100.0)] * 2,
            make_trade(2, NOW - DAY, "sell", 9.0, 9.0),
            make_trade(3, 0, "SELL", 9.0, 9.0),
        ],
    )
    assert values(summary_df) == approx_rows(
        (1, 2, 150, 50, 200, 40, 2, 0.01, 0.4),
        (2, 6, -6, 0, -6, 0, 0, 0, 1),
        (3, *[0] * 8),
    )


def test_sector_allocation(report):
    positions = [
        make_position(1, "B", -30.0),
        make_position(1, "A", 30.0),
        make_position(1, "C", 20.0),
        make_position(1, "D", None),
        make_position(2, "A", 0.0),
    ]
    profiles = [
        ("A", '{"sector": "Tech"}'),
        ("B", '{"sector": "Tech"}'),
        ("C", '{"sector": ""}'),
    ]
    assert values(
        report(
            accounts.sector_allocation, position_history=positions, companies=profiles
        )
    ) == [
        (1, "Tech", 2, 60, 0.75, "A", 0.375),
        (1, "unknown", 2, 20, 0.25, "C", 0.25),
        (2, "Tech", 1, 0, None, "A", None),
    ]


def test_limit_breaches(report):
    positions = [
        make_position(1, "A", 10_000.0, -0.05),
        make_position(1, "B", -40_000.0, 0.03),
        make_position(1, "C", None),
        make_position(2, "A", 0.0),
    ]
    midnight = -15 * 60
    points = [
        (1, at(midnight), 5000.0),
        (1, at(NOW), 2999.0),
        (2, at(midnight - 1), 9e9),
        (2, at(0), 2000.0),
        (2, at(1), 0.0),
    ]
    assert values(
        report(
            accounts.limit_breaches, position_history=positions, equity_points=points
        )
    ) == [
        (1, "A", 0.2, True, False, False, False, True),
        (1, "B", 0.8, False, True, True, True, True),
        (1, "C", None, False, False, False, False, True),
        (2, "A", None, False, False, False, False, False),
    ]


def test_trading_performance(report):
    ages = [DAY - 1, DAY, 8 * DAY - 1, 8 * DAY, 31 * DAY]
    sells = [
        make_trade(index, NOW - age, "sell", 10.0**index, 100.0)
        for index, age in enumerate(ages)
    ]
    edge_case_trades = [
        make_trade(7, 0, "sell", 1.0, 0.0),
        make_trade(8, 0, "sell", None, 5.0),
        make_trade(9, 0, None, 1.0, 5.0),
    ]
    result_df = report(
        accounts.trading_performance,
        trades=[
            *sells,
            *sells,
            *edge_case_trades,
            make_trade(10, NOW + 1, "sell", 1.0, 1.0),
        ],
    )
    assert values(result_df) == approx_rows((1, 1, 111, 1111, 11111, 8, 6, 2, 0.75))


def test_realized_pnl(report):
    long_trades = [
        make_trade(1, 0, "buy", 1.5, 10.0),
        make_trade(2, 10, "buy", 1.0, 20.0),
        *[make_trade(3, 40, "sell", 2.0, 14.0)] * 2,
    ]
    short_trades = [
        make_trade(4, 0, "sell", 1.0, 5.0, account_id=2),
        make_trade(5, 0, "buy", 3.0, 5.0, account_id=2),
    ]
    result_df = report(
        accounts.realized_pnl,
        trades=[
            *long_trades,
            *short_trades,
            make_trade(6, 0, "buy", 1.0, 1.0, account_id=3),
        ],
    )
    assert values(result_df) == [
        (1, 2, 1, 1, 0.5, 3, 6, -3, 35),
        (2, 1, 0, 0, 0, 0, None, None, 0),
    ]


def test_active_orders(report):
    base_order = {"account_id": 1, "ticker": "A", "quantity": 3, "created_at": at(0)}
    orders = [
        {**base_order, "order_id": 1, "status": "PENDING"},
        {
            **base_order,
            "order_id": 2,
            "status": "PARTIALLY_FILLED",
            "ticker": "a",
            "filled_qty": 1,
            "filled_at": at(5),
        },
        {**base_order, "order_id": 3, "status": "pending"},
    ]
    result_df = report(
        trading.active_orders,
        manual_orders=orders,
        bars=[make_bar(-9 * DAY, 7.0), make_bar(NOW, None), make_bar(NOW + 1, 1.0)],
    )
    assert values(
        result_df, "order_id", "filled_qty", "updated_at", "estimated_value"
    ) == [
        (1, 0, at(0), 21),
        (2, 1, at(5), None),
    ]


def test_signal_feed(report):
    picks = [
        make_signal(index, 0, "picks", expected_gain=gain)
        for index, gain in enumerate([1.0, None, 5.0, 5.0])
    ]
    sentiment_signals = [
        make_signal(100 + index, NOW + 1 - index) for index in range(30)
    ]
    feed_df = report(
        ingestion.signal_feed,
        signals=[*picks, *sentiment_signals, make_signal(99, 0, "Picks")],
    )
    assert values(feed_df.filter("feed = 'picks'"), "place", "signal_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 0),
    ]
    assert values(feed_df.filter("feed != 'picks'"), "signal_id", "total_insights") == [
        (101 + n, 24) for n in range(20)
    ]


def test_ticker_universe(report):
    result_df = report(
        ingestion.ticker_universe,
        account_settings=[{"account_id": 1, "watchlist": ["A", "A", "", None]}],
        position_history=[
            make_position(1, "A", None),
            make_position(1, "SOLD", 1.0, minutes=-1),
        ],
        signals=[
            make_signal(1, NOW, ticker="a"),
            make_signal(2, NOW + 1, ticker="LATER"),
            make_signal(3, 0, ticker=""),
        ],
    )
    assert values(result_df) == [("A", True, True, False), ("a", False, False, True)]


def test_source_coverage(report):
    listfeed_quotes = [
        {"symbol": "A", "price": 1},
        {"symbol": "B", "price": 0},
        {"symbol": "UNWATCHED", "price": 1},
    ]
    rows = [
        make_payload(1, "batch", "flatfeed", {"c": 1}),
        make_payload(2, "batch", "listfeed", listfeed_quotes),
        *[make_payload(3, "batch", "listfeed", "")] * 2,
    ]
    settings = [{"account_id": 1, "watchlist": ["A", "B", "B", ""]}]
    columns = (
        "source",
        "universe_size",
        "tickers_with_data",
        "error_count",
        "coverage_pct",
    )
    assert values(
        report(ingestion.source_coverage, payloads=rows, account_settings=settings),
        *columns,
    ) == [
        ("any", 2, 1, 1, 50),
        ("eodfeed", 2, 0, 0, 0),
        ("flatfeed", 2, 1, 0, 50),
        ("listfeed", 2, 1, 1, 50),
    ]
    assert (
        values(report(ingestion.source_coverage, payloads=rows), "coverage_pct")
        == [0] * 4
    )


def test_running_candle(report):
    bars = [
        (at(0), "A", None, None, None, 1.0),
        (at(1), "A", 2.0, 5.0, 2.0, None),
        (at(59), "A", 3.0, 4.0, 1.0, 3.0),
    ]
    assert values(
        report(market.running_candle, bars=[*bars, (at(60), "A", 9.0, 9.0, 9.0, 9.0)])
    ) == [
        ("A", at(0), at(0), None, None, None, 1),
        ("A", at(1), at(0), None, 5, 2, None),
        ("A", at(59), at(0), None, 5, 1, 3),
        ("A", at(60), at(60), 9, 9, 9, 9),
    ]


def test_data_freshness(report):
    bars = [
        make_bar(NOW - 0.03, None),
        make_bar(NOW + 1, 1.0),
        make_bar(NOW + 1, 1.0, "LATER"),
    ]
    result_df = report(
        operations.data_freshness,
        bars=bars,
        equity_points=[(7_000_000_001, at(NOW))] * 2,
    )
    assert values(result_df) == [
        ("bars", "A", at(NOW - 0.03), 1),
        ("equity_points", "7000000001", at(NOW), 0),
    ]


def test_table_stats(report):
    bars = [make_bar(minutes, float(minutes)) for minutes in range(-901, 0)]
    stats_df = report(
        operations.table_stats,
        bars=bars,
        trades=[make_trade(1, 0, None, None, None)] * 2,
    )
    actual = values(
        stats_df,
        "table_name",
        "row_count",
        "date_count",
        "first_time",
        "last_time",
        "file_count",
    )
    assert len(actual) == 7 and values(
        stats_df.filter("size_place = 1"), "table_name"
    ) == ["bars"]
    expected = {
        ("bars", 901, 2, at(-901), at(-1), 1),
        ("trades", 2, 1, at(0), at(0), 1),
    }
    assert {*expected, ("signals", 0, 0, None, None, 1)} < set(actual)


def test_history_load(report):
    payloads = [
        make_history_payload(1, {0: 1, 1: 1, 2: 1}, "listfeed"),
        make_history_payload(3, {1: 3, 3: 3}),
        make_history_payload(2, {1: 2}),
    ]
    payloads += [
        make_history_payload(4, {-40 * DAY: 4}, ticker="B"),
        make_history_payload(5, {0: 5}, "listfeed", "B"),
    ]
    payloads += [make_history_payload(6, {0: 6}, "keyedfeed", "C")]
    loaded_df = report(
        ingestion.history_load, payloads=payloads, bars=[make_bar(3, 9.0)]
    )
    assert values(loaded_df, "ticker", "time", "source", "close", "inserted") == [
        ("A", at(1), "flatfeed", 2, True),
        ("A", at(3), "flatfeed", 3, False),
        ("B", at(0), "listfeed", 5, True),
    ]


def test_history_source_report(report):
    payloads = [
        make_history_payload(1, {0: 1, 1: 1, 2: 1}, "listfeed"),
        make_history_payload(2, {1: 2}),
    ]
    payloads += [make_payload(3, "history", "flatfeed", "", "B")]
    result_df = report(
        ingestion.history_source_report, payloads=payloads, bars=[make_bar(0, 9.0)]
    )
    assert values(result_df, "ticker", "source", "status", "offered", "inserted") == [
        ("A", "flatfeed", "ok", 1, 1),
        ("A", "listfeed", "ok", 3, 1),
        ("B", "*", "failed_all", 0, 0),
        ("B", "flatfeed", "parse_error", 0, 0),
    ]


def test_recent_fetch_log(report):
    quotes = [
        make_payload(index, "quote", "flatfeed", {"c": 1}, minutes=index - 500)
        for index in range(405)
    ]
    log_df = report(
        ingestion.recent_fetch_log,
        payloads=[
            *quotes,
            make_payload(999, "history", "flatfeed", None, http_status=500),
        ],
    )
    assert values(log_df.filter("kind = 'quote'"), "place", "payload_id") == [
        (row_number, 405 - row_number) for row_number in range(1, 401)
    ]
    assert values(log_df.filter("kind = 'history'"), "place", "status") == [
        (1, "http_error"),
        (2, "failed_all"),
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_advice_scorecard(report):
    signal_minute = NOW - 7 * DAY
    final_closes = {"A": 90.0, "B": 100.0, "C": 130.0}
    bars = [make_bar(signal_minute - DAY, 100.0, ticker) for ticker in "ABCD"] + [
        make_bar(NOW, close, ticker) for ticker, close in final_closes.items()
    ]
    picks = [
        make_signal(ord(ticker), signal_minute, "picks", ticker, expected_gain=gain)
        for ticker, gain in zip("ABCD", (1.0, 1.0, 5.0, 9.0))
    ]
    sentiment_signals = [
        make_signal(1, signal_minute, ticker="A", sentiment=0.5),
        make_signal(2, signal_minute, ticker="C", sentiment=0.5),
        make_signal(3, signal_minute + 1),
    ]
    result_df = report(
        ingestion.advice_scorecard,
        signals=picks + sentiment_signals,
        bars=[*bars, make_bar(signal_minute, 0.0), make_bar(0, 0.0, "D")],
    )
    assert values(result_df, "week_start") == [date(2024, 3, 4)] * 2
    assert values(result_df.drop("week_start")) == approx_rows(
        ("picks", 4, 3, 0.2 / 3, 1 / 3, math.sqrt(0.75)),
        ("sentiment", 2, 2, 0.1, 0.5, None),
    )
