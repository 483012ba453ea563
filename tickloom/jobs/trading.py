"""Jobs that generate orders. They write order rows for a downstream system to submit."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.functions.times import timestamp_literal, start_of_day
from tickloom.jobs.prices import pricing_bars
from tickloom.operators import backtest, orders, risk
from tickloom.operators.equity import latest_cash
from tickloom.operators.market_hours import Holidays
from tickloom.operators.portfolio import get_latest_holdings
from tickloom.operators.rebalancing import RebalanceTargets, rebalancing_orders
from tickloom.session import run_concurrently, materialize
from tickloom.sources.warehouse import Warehouse


def auto_trade(
    warehouse: Warehouse,
    start: datetime | None = None,
    end: datetime | None = None,
    holidays: Holidays = None,
) -> DataFrame:
    """Evaluate the forecast cycles in a time range, issue the accepted orders and record each account's risk state.

    Each candidate is evaluated once, and every run returns all stored decisions in its range. Issued orders are
    irreversible, so a late-arriving candidate that predates one for the same account and day is marked 'too_late'.
    """
    decisions = warehouse["trade_decisions"]
    forecasts = warehouse["forecasts"].read(start, end)

    def read_accepted() -> DataFrame:
        return decisions.read(None if start is None else start_of_day(start)).filter(
            "decision = 'accepted'"
        )

    settings = warehouse.read("account_settings")
    bars = pricing_bars(warehouse, warehouse["forecasts"].dates_of(forecasts))
    candidates = risk.build_order_candidates(forecasts, bars, settings, start)
    new_candidates = candidates.join(
        decisions.read(start, end), list(decisions.keys), "left_anti"
    )
    decisions.append(risk.apply_risk_limits(new_candidates, holidays, read_accepted()))
    pending_orders = orders.to_pending_orders(
        read_accepted().withColumnRenamed("run_time", "time"), orders.FORECAST
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse["orders"].append_new(pending_orders),
        lambda: warehouse["risk_state"].replace_dates(
            risk.daily_risk_state(read_accepted(), settings)
        ),
    )
    return decisions.read(start, end)


def backtest_auto_trades(
    warehouse: Warehouse,
    as_of: datetime,
    stop_loss: float = backtest.STOP_LOSS,
    take_profit: float = backtest.TAKE_PROFIT,
    holidays: Holidays = None,
) -> DataFrame:
    """Publish the simulated P&L of each automatic order up to ``as_of``. Order and trade tables are not modified."""
    settings = warehouse.read("account_settings")
    bars = warehouse["bars"].read(end=as_of)
    candidates = risk.build_order_candidates(
        warehouse["forecasts"].read(end=as_of), bars, settings
    )
    accepted_orders = risk.get_accepted_orders(candidates, holidays)
    simulated_trades = backtest.simulate_order_exits(
        accepted_orders, bars, settings, as_of, stop_loss, take_profit
    )
    return warehouse["backtests"].publish(simulated_trades)


def close_expired_positions(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Issue a closing order for each holding past its account's maximum hold time. Returns all such holdings.

    No new order is issued for a holding that has had a closing order of any kind since entry.
    """
    table = warehouse["orders"]
    holdings = get_latest_holdings(warehouse.read("position_history"), as_of)
    trades = warehouse.read("trades")
    settings = warehouse.read("account_settings")
    closing_orders = materialize(
        orders.build_expiry_orders(holdings, trades, settings, as_of)
    )
    new_orders = orders.exclude_already_issued(closing_orders, table.read())
    table.append(
        orders.to_pending_orders(
            new_orders.withColumn("time", timestamp_literal(as_of)),
            orders.MAX_HOLD_TIME,
        )
    )
    return closing_orders


def propose_rebalancing(
    warehouse: Warehouse,
    as_of: datetime,
    max_weight: float = RebalanceTargets.max_weight,
    drift: float = RebalanceTargets.drift,
    positions: int = RebalanceTargets.positions,
    min_score: float = RebalanceTargets.min_score,
    cash_reserve: float = RebalanceTargets.cash_reserve,
) -> DataFrame:
    """Publish proposals to trim overweight holdings and fill open slots. Holdings and orders are not modified."""
    proposals = rebalancing_orders(
        warehouse.read("account_settings"),
        get_latest_holdings(warehouse["position_history"].read(end=as_of), as_of),
        latest_cash(warehouse["equity_points"].read(end=as_of), as_of),
        warehouse["bars"].read(end=as_of),
        warehouse["signals"].read(end=as_of),
        as_of,
        RebalanceTargets(max_weight, drift, positions, min_score, cash_reserve),
    )
    return warehouse["rebalancing_orders"].publish(proposals)


def screen_manual_orders(warehouse: Warehouse) -> DataFrame:
    """Reject pending manual orders for excluded tickers, and publish the others for submission."""
    table = warehouse["manual_orders"]
    screened_orders = orders.reject_excluded_orders(
        table.read(), warehouse.read("account_settings")
    )
    screened_orders = materialize(
        screened_orders.withColumn("to_submit", expr("status <=> 'PENDING'"))
    )
    table.amendments.upsert(screened_orders.filter("rejection_reason IS NOT NULL"))
    warehouse["orders_to_submit"].publish(screened_orders.filter("to_submit"))
    return screened_orders
