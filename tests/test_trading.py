"""Tests for risk limits and the jobs that issue, screen and cancel orders."""

import json
import random
from pathlib import Path

import pytest

from tests.rows import DAY, at, make_bar, make_forecast, stopped_at, make_trade, values
from tickloom.jobs import emergencies, reports, trading
from tickloom.operators import backtest, risk


def make_account(account_id=1, **settings):
    return {
        "account_id": account_id,
        "enabled": True,
        "watchlist": ["A", "B", "C", "A", None],
        **settings,
    }


def make_emergency_account(account_id, action, confirmed=True):
    return make_account(
        account_id,
        emergency_action=json.dumps({"action": action, "confirmed": confirmed}),
    )


def make_buy_forecasts(*forecast_specs):
    """Build forecasts that predict twice the current price from (minutes, ticker, price) tuples."""
    return [
        make_forecast(index, minutes, 2 * price, ticker, current_price=price)
        for index, (minutes, ticker, price) in enumerate(forecast_specs)
    ]


def test_risk_limits_apply_in_order_and_rejections_consume_no_budget(spark, frame):
    forecast_specs = [
        (-120, "A", 1.0),
        (0, "A", 600.0),
        (0, "B", 600.0),
        (0, "C", 400.0),
        (20, "A", 1.0),
        (30, "A", 1.0),
    ]
    forecast_specs += [(50, "A", 1.0), (DAY, "A", 1.0)]
    ok = "accepted"
    cases = [
        ({"daily_cap": 1000.0}, [ok, "daily_cap", ok, *["risk_blocked"] * 3, ok]),
        ({"per_run": 2}, [ok, ok, "run_full", ok, ok, ok, ok]),
        ({"cooldown_minutes": 30}, [ok, ok, ok, "cooldown", ok, "cooldown", ok]),
        ({"per_ticker": 2}, [ok, ok, ok, ok, "ticker_limit", "ticker_limit", ok]),
        (
            {"daily_cap": 0.0, "per_run": -1, "per_ticker": 0, "cooldown_minutes": -5},
            [ok] * 7,
        ),
        ({"enabled": None, "emergency_stop": True}, ["disabled"] * 7),
        ({"emergency_stop": True}, ["risk_blocked"] * 7),
    ]
    settings = frame(
        "account_settings",
        [make_account(index, **limits) for index, (limits, _) in enumerate(cases)],
    )
    candidates = risk.build_order_candidates(
        frame("forecasts", make_buy_forecasts(*forecast_specs)),
        frame("bars", []),
        settings,
    )
    # Use two-row Arrow batches to check that risk state carries across batch boundaries.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        decisions = values(
            risk.apply_risk_limits(candidates),
            "account_id",
            "run_time",
            "ticker",
            "decision",
            "spent",
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for index, (_, expected_decisions) in enumerate(cases):
        assert [row[3] for row in decisions if row[0] == index] == [
            "market_closed",
            *expected_decisions,
        ]
    assert [row[4] for row in decisions if row[0] == 0] == [
        0,
        600,
        600,
        1000,
        1000,
        1000,
        1000,
        1,
    ]


def test_orders_from_previous_run_count_toward_limits(warehouse_with):
    forecasts = make_buy_forecasts(
        (0, "A", 600.0), (15, "A", 1.0), (15, "B", 600.0), (15, "C", 300.0)
    )
    warehouse = warehouse_with(
        forecasts=forecasts,
        account_settings=[make_account(daily_cap=1000.0, cooldown_minutes=30)],
    )
    trading.auto_trade(warehouse, end=at(0))
    with stopped_at(warehouse["orders"], "append"):
        trading.auto_trade(warehouse, at(1), at(15))
    for _ in range(2):
        decisions = trading.auto_trade(warehouse, at(1), at(15))
        assert values(decisions, "ticker", "decision") == [
            ("A", "cooldown"),
            ("B", "daily_cap"),
            ("C", "accepted"),
        ]
    assert values(warehouse.read("orders"), "ticker", "status") == [
        ("A", "PENDING"),
        ("C", "PENDING"),
    ]
    state = values(warehouse.read("risk_state"), "spent", "order_count", "cooldowns")
    assert state == [(900, 2, [("A", at(30)), ("C", at(45))])]


def test_rerun_with_late_forecast_does_not_exceed_daily_cap(warehouse_with, frame):
    initial_forecast, late_forecast = make_buy_forecasts(
        (15, "B", 600.0), (0, "A", 600.0)
    )
    warehouse = warehouse_with(
        forecasts=[initial_forecast], account_settings=[make_account(daily_cap=1000.0)]
    )
    trading.auto_trade(warehouse)
    warehouse["forecasts"].append(frame("forecasts", [late_forecast]))
    assert values(trading.auto_trade(warehouse), "ticker", "decision", "spent") == [
        ("A", "too_late", 0),
        ("B", "accepted", 600),
    ]
    assert values(warehouse.read("orders"), "ticker") == ["B"]


def test_gated_candidates_skip_sequential_checks_but_report_cumulative_spend(frame):
    forecasts = frame(
        "forecasts",
        make_buy_forecasts((-120, "A", 1.0), (0, "A", 600.0), (400, "A", 1.0)),
    )
    candidates = risk.build_order_candidates(
        forecasts, frame("bars", []), frame("account_settings", [make_account()])
    )
    assert values(
        risk._apply_limits_sequentially(risk._with_gates(candidates, None, None), None),
        "run_time",
    ) == [at(0)]
    assert values(risk.apply_risk_limits(candidates), "run_time", "spent") == [
        (at(-120), 0),
        (at(0), 600),
        (at(400), 600),
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_backtest_matches_bar_by_bar_reference(frame):
    rng = random.Random(8)
    now = 3 * DAY
    max_hold_hours = {1: None, 2: -1, 3: 30, 4: 2**31 - 1}
    closes = {
        minute: rng.choice([None, 0.0, *[rng.gauss(100, 1.8)] * 8])
        for minute in range(0, now + 99, 15)
    }
    orders = [
        (account_id, minute, rng.choice(["buy", "sell"]))
        for account_id in max_hold_hours
        for minute in range(0, now + 1, 135)
    ]

    def compute_expected_exit(account_id, start, side):
        deadline = start + 60 * max(
            4 if max_hold_hours[account_id] is None else max_hold_hours[account_id], 0
        )
        sign = -1 if side == "sell" else 1
        price_path = [
            (minute, close)
            for minute, close in closes.items()
            if close and start < minute <= min(deadline, now)
        ]
        for minute, close in price_path:
            if not -0.05 < (gain := sign * (close - 100) / 100) < 0.03:
                return (
                    "stop_loss" if gain < 0 else "take_profit",
                    at(minute),
                    sign * 2 * (close - 100),
                )
        pnl = sign * 2 * (price_path[-1][1] - 100) if price_path else 0
        return ("open", None, pnl) if deadline > now else ("expired", at(deadline), pnl)

    schema = "account_id long, run_time timestamp, side string, ticker string, qty int, price double"
    exits_df = backtest.simulate_order_exits(
        frame(
            schema,
            [
                (account_id, at(minute), side, "A", 2, 100.0)
                for account_id, minute, side in orders
            ],
        ),
        frame("bars", [make_bar(*item) for item in closes.items()]),
        frame(
            "account_settings",
            [
                make_account(account_id, max_hold_hours=hours)
                for account_id, hours in max_hold_hours.items()
            ],
        ),
        at(now),
    )
    expected = [
        (account_id, at(minute), *compute_expected_exit(account_id, minute, side))
        for account_id, minute, side in orders
    ]
    assert (
        values(exits_df, "account_id", "run_time", "outcome", "exit_time", "pnl")
        == expected
    )
    assert {row[2] for row in expected} == {
        "stop_loss",
        "take_profit",
        "expired",
        "open",
    }


def test_trading_gate_counts_only_current_day_trades(frame):
    settings = frame(
        "account_settings",
        [make_account(1, daily_cap=100.0), make_account(2, daily_cap=100.0)],
    )
    trades = frame(
        "trades",
        [
            make_trade(1, -DAY, "buy", 1.0, 500.0),
            *[make_trade(2, 0, None, 2.9, 50.0, account_id=2)] * 2,
        ],
    )
    assert values(risk.evaluate_trading_gate(settings, trades, at(0))) == [
        (1, 0, 0, "active"),
        (2, 1, 100, "risk_blocked"),
    ]


def test_positions_expire_at_max_hold_time_and_close_once(warehouse_with):
    positions = [
        (1, at(0), "A", None, 5),
        (1, at(0), "B", "long", 5),
        (1, at(0), "C", "short", -(2**31)),
    ]
    entries = [
        ("A", "buy", -240),
        ("B", "buy", -239),
        ("C", "sell", -300),
        ("C", "buy", -1),
    ]
    trades = [
        make_trade(index, minutes, side, 1.0, 1.0, ticker)
        for index, (ticker, side, minutes) in enumerate(entries)
    ]
    warehouse = warehouse_with(position_history=positions + positions, trades=trades)
    for minutes in (0, 0, 0.5):
        assert trading.close_expired_positions(warehouse, at(minutes)).count() == 2
    expected = [("A", "sell", 5, "max_hold_time"), ("C", "buy", 2**31, "max_hold_time")]
    assert (
        values(warehouse.read("orders"), "ticker", "side", "qty", "reason") == expected
    )


def test_manual_order_screening_is_idempotent(warehouse_with):
    orders = [("A", "PENDING"), ("a", "PENDING"), ("A", "FILLED"), ("A", None)]
    warehouse = warehouse_with(
        manual_orders=[
            {
                "order_id": index,
                "account_id": 1,
                "ticker": ticker,
                "status": status,
                "quantity": 9,
            }
            for index, (ticker, status) in enumerate(orders)
        ],
        account_settings=[make_account(excluded_tickers=["A", "A", None])],
    )
    first_result = values(trading.screen_manual_orders(warehouse))
    assert values(trading.screen_manual_orders(warehouse)) == first_result
    statuses = values(warehouse.read("manual_orders"), "order_id", "status", "quantity")
    assert statuses == [
        (0, "REJECTED", 9),
        (1, "PENDING", 9),
        (2, "FILLED", 9),
        (3, None, 9),
    ]
    assert values(warehouse.read("orders_to_submit"), "order_id") == [1]


@pytest.mark.parametrize(
    ("table", "write"),
    [
        ("orders", "upsert"),
        ("emergency_log", "append"),
        ("recent_emergencies", "publish"),
    ],
)
def test_emergency_requests_are_handled_exactly_once_across_retries(
    warehouse_with, table, write
):
    warehouse = warehouse_with(
        account_settings=[
            make_emergency_account(1, "CANCEL_ALL_ORDERS"),
            make_emergency_account(2, "CANCEL_ALL_ORDERS", "true"),
            make_emergency_account(3, "CLOSE_ALL_POSITIONS"),
            make_emergency_account(4, "CLOSE_ALL_POSITIONS"),
            make_emergency_account(5, "STOP_ALL_TRADING"),
            make_emergency_account(6, 7),
        ],
        manual_orders=[
            {
                "order_id": index,
                "account_id": account_id,
                "ticker": "A",
                "status": status,
            }
            for index, (account_id, status) in enumerate(
                [(1, "SUBMITTED"), (1, "PARTIALLY_FILLED"), (2, "PENDING")]
            )
        ],
        position_history=[
            (3, at(0), "A", "short", -2),
            (3, at(0), "B", "long", 0),
            (1, at(0), "A", "long", 1),
        ],
        trades=[make_trade(1, -DAY, "sell", 2.0, 1.0, account_id=3)],
        bars=[make_bar(0, 10.0)],
    )
    with stopped_at(warehouse[table], write):
        emergencies.handle_emergencies(warehouse, at(0))
    log = emergencies.handle_emergencies(warehouse, at(DAY))
    trading.close_expired_positions(warehouse, at(DAY))
    statuses = values(
        warehouse.read("manual_orders"), "order_id", "status", "canceled_at"
    )
    assert statuses == [
        (0, "CANCELED", at(0)),
        (1, "PARTIALLY_FILLED", None),
        (2, "PENDING", None),
    ]
    assert values(
        warehouse.read("orders"), "account_id", "side", "qty", "notional"
    ) == [(3, "buy", 2, 20)]
    assert values(
        warehouse.read("account_settings").filter("emergency_stop AND NOT enabled"),
        "account_id",
    ) == [5]
    expected_outcomes = [
        (1, "success", 1),
        (3, "success", 1),
        (4, "success", 0),
        (5, "success", 0),
        (6, "unknown_action", 0),
    ]
    for entries in (log, warehouse.read("recent_emergencies")):
        assert (
            values(entries, "account_id", "status", "order_count") == expected_outcomes
        )


def test_settings_updates_apply_new_and_reissued_emergency_stops(
    warehouse_with, deliver
):
    warehouse = warehouse_with(account_settings=[])
    stop = "STOP_ALL_TRADING"

    def run_and_get_stopped_accounts(day, *settings):
        deliver(
            Path(warehouse["account_settings"].delivered), "account_settings", settings
        )
        emergencies.handle_emergencies(warehouse, at(day * DAY))
        return values(
            warehouse.read("account_settings").filter("emergency_stop AND NOT enabled"),
            "account_id",
        )

    assert run_and_get_stopped_accounts(
        0, make_emergency_account(1, stop), make_account(2)
    ) == [1]
    assert run_and_get_stopped_accounts(
        1, make_account(1), make_emergency_account(2, stop)
    ) == [2]
    assert run_and_get_stopped_accounts(
        2,
        make_emergency_account(1, stop),
        make_emergency_account(2, "CANCEL_ALL_ORDERS"),
    ) == [1, 2]
    assert run_and_get_stopped_accounts(
        3,
        make_emergency_account(1, stop),
        make_emergency_account(2, "CANCEL_ALL_ORDERS"),
    ) == [1, 2]
    log_entries = values(warehouse.read("emergency_log"), "account_id", "time")
    assert log_entries == [(1, at(0)), (1, at(2 * DAY)), (2, at(DAY)), (2, at(2 * DAY))]


def test_order_updates_add_orders_and_fills_without_reopening_closed_orders(
    warehouse_with, deliver
):
    def make_order(order_id, account_id, ticker="A", status="PENDING"):
        return {
            "order_id": order_id,
            "account_id": account_id,
            "ticker": ticker,
            "status": status,
        }

    settings = [
        make_emergency_account(1, "CANCEL_ALL_ORDERS"),
        make_account(2, excluded_tickers=["X"]),
    ]
    warehouse = warehouse_with(manual_orders=[], account_settings=settings)
    initial_orders = [make_order(1, 1), make_order(2, 2, "X"), make_order(3, 1)]
    for day, rows in enumerate(
        [
            initial_orders,
            [
                *initial_orders[:2],
                make_order(3, 1, status="FILLED"),
                make_order(4, 1),
                make_order(5, 2, "X"),
            ],
        ]
    ):
        deliver(Path(warehouse["manual_orders"].delivered), "manual_orders", rows)
        emergencies.handle_emergencies(warehouse, at(day * DAY))
        trading.screen_manual_orders(warehouse)
    statuses = [
        status
        for _, status in values(warehouse.read("manual_orders"), "order_id", "status")
    ]
    assert statuses == ["CANCELED", "REJECTED", "FILLED", "PENDING", "REJECTED"]
    assert values(warehouse.read("orders_to_submit"), "order_id") == [4]


def test_emergency_close_supersedes_pending_expiry_order(warehouse_with):
    warehouse = warehouse_with(
        account_settings=[
            make_emergency_account(1, "CLOSE_ALL_POSITIONS"),
            make_account(2),
        ],
        position_history=[
            (account_id, at(0), "A", "long", 10) for account_id in (1, 2)
        ],
        trades=[
            make_trade(account_id, -DAY, "buy", 10.0, 1.0, account_id=account_id)
            for account_id in (1, 2)
        ],
    )
    for minutes in (0, 5):
        trading.close_expired_positions(warehouse, at(minutes))
        log = emergencies.handle_emergencies(warehouse, at(minutes))
    assert values(log, "order_count") == [1]
    assert values(
        warehouse.read("orders"), "account_id", "status", "reason", "qty"
    ) == [
        (1, "PENDING", "emergency_close", 10),
        (1, "SUPERSEDED", "max_hold_time", 10),
        (2, "PENDING", "max_hold_time", 10),
    ]


def test_trimmed_log_retains_more_rows_than_recent_trades(warehouse_with):
    warehouse = warehouse_with(
        trades=[make_trade(index, index // 2, "buy", 1.0, None) for index in range(6)]
        * 2
    )
    recent_trades = reports.publish_recent_trades(warehouse, at(1), shown=2, kept=3)
    assert values(recent_trades, "place", "trade_id", "side") == [
        (1, 3, "BUY"),
        (2, 2, "BUY"),
    ]
    assert values(warehouse.read("trimmed_trade_log"), "trade_id") == [1, 2, 3]
