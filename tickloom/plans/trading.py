"""Queries for automated, manual and emergency orders."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import emergencies, reports, trading
from tickloom.operators import orders, risk
from tickloom.plans.defaults import AS_OF, HOLIDAYS, create_empty_warehouse, read_inputs
from tickloom.sources.broker import order_entries
from tickloom.sources.payloads import filter_valid_entries
from tickloom.sources.warehouse import read_input


def order_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candidate buy and sell orders per forecast cycle and account."""
    candidates = risk.build_order_candidates(
        *read_inputs(spark, data_dir, "forecasts", "bars", "account_settings")
    )
    return candidates.drop(*risk.SWITCH_COLUMNS, *risk.LIMIT_COLUMNS)


def auto_trade_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each candidate order against market hours, account trading flags and risk limits."""
    return trading.auto_trade(
        create_empty_warehouse(spark, data_dir), holidays=HOLIDAYS
    ).drop("price", "order_no")


def auto_trade_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the P&L of each accepted automated order, exiting at its stop-loss, take-profit or time limit."""
    return trading.backtest_auto_trades(
        create_empty_warehouse(spark, data_dir), AS_OF, holidays=HOLIDAYS
    )


def trading_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each account is allowed to trade, with the reason if it is blocked."""
    return risk.evaluate_trading_gate(
        *read_inputs(spark, data_dir, "account_settings", "trades"), AS_OF, HOLIDAYS
    )


def close_expired_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate closing orders for positions past the maximum holding period."""
    return trading.close_expired_positions(
        create_empty_warehouse(spark, data_dir), AS_OF
    )


def portfolio_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose orders that trim oversized holdings and add recommended tickers, up to five holdings per account."""
    return trading.propose_rebalancing(create_empty_warehouse(spark, data_dir), AS_OF)


def manual_order_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject pending manual orders for excluded tickers and return all manual orders."""
    screened_orders = trading.screen_manual_orders(
        create_empty_warehouse(spark, data_dir)
    )
    return screened_orders.selectExpr(
        "order_id", "account_id", "ticker", "status", "rejection_reason", "to_submit"
    )


def emergency_cancel_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply confirmed emergency cancellations and return all manual orders."""
    updated_orders = emergencies.emergency_cancel(
        create_empty_warehouse(spark, data_dir), AS_OF
    )
    return updated_orders.selectExpr(
        "order_id", "account_id", "status", "canceled_at", "cancel_reason"
    )


def emergency_liquidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate closing orders for all positions in accounts with a confirmed emergency liquidation."""
    closing_orders = emergencies.emergency_liquidate(
        create_empty_warehouse(spark, data_dir), AS_OF
    )
    amount_columns = "qty AS quantity", "price", "notional AS estimated_value"
    return closing_orders.selectExpr(
        "account_id",
        "ticker",
        "upper(side) AS side",
        *amount_columns,
        "time AS created_at"
    )


def emergency_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all confirmed emergency actions and return the log with each account's resulting trading flags."""
    warehouse = create_empty_warehouse(spark, data_dir)
    log = emergencies.handle_emergencies(warehouse, AS_OF).join(
        warehouse.read("account_settings"), "account_id"
    )
    log_columns = "time AS logged_at", "action", "reason", "status", "order_count"
    return log.selectExpr("account_id", *log_columns, *risk.SWITCH_COLUMNS)


def active_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open manual orders valued at the latest price."""
    return reports.publish_active_orders(create_empty_warehouse(spark, data_dir), AS_OF)


def closed_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's 50 most recent closed broker orders."""
    return orders.get_closed_order_history(
        filter_valid_entries(order_entries(read_input(spark, data_dir, "payloads")))
    )
