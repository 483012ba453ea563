"""Jobs that overwrite the report snapshots shown to account holders."""

from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.functions.times import DAY, as_utc
from tickloom.jobs.prices import pricing_bars
from tickloom.operators import orders, portfolio, trades
from tickloom.sources.warehouse import Warehouse

RECENT_TRADES_LIMIT = 20
TRIMMED_LOG_MAX_TRADES = 200


def publish_active_orders(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Publish the open manual orders, valued at the latest price."""
    bars = pricing_bars(warehouse, {as_utc(as_of).date()})
    return warehouse["active_orders"].publish(
        orders.active_orders(warehouse.read("manual_orders"), bars, as_of)
    )


def publish_recent_trades(
    warehouse: Warehouse,
    as_of: datetime,
    shown: int = RECENT_TRADES_LIMIT,
    kept: int = TRIMMED_LOG_MAX_TRADES,
) -> DataFrame:
    """Publish each account's latest trades and its trimmed trade log. The full log is left unchanged."""
    latest_trades = trades.get_latest_trades(
        warehouse.read("trades"), as_of, max(kept, shown)
    )
    trimmed_log = warehouse["trimmed_trade_log"].publish(latest_trades)
    return warehouse["recent_trades"].publish(
        trades.format_trades(trimmed_log.filter(f"place <= {shown}"))
    )


def publish_trading_performance(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Publish each account's proxy profit and win rate."""
    return warehouse["trading_performance"].publish(
        trades.trading_performance(warehouse.read("trades"), as_of)
    )


def publish_portfolio_summary(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Publish each account's invested amount, cash, day change and diversification."""
    summary = portfolio.portfolio_summary(
        warehouse.read("account_settings"),
        portfolio.get_latest_holdings(warehouse.read("position_history"), as_of),
        warehouse.read("equity_points"),
        trades.trading_performance(warehouse["trades"].read(as_of - DAY, as_of), as_of),
        as_of,
    )
    return warehouse["portfolio_summary"].publish(summary)
