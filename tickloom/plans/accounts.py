"""Queries for positions, equity and trades per account."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import broker, reports
from tickloom.operators import equity, portfolio, trades
from tickloom.plans.defaults import AS_OF, create_empty_warehouse, read_inputs
from tickloom.sources.companies import fundamentals
from tickloom.sources.warehouse import read_input


def position_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the raw broker responses and return the current positions."""
    return broker.sync_positions(create_empty_warehouse(spark, data_dir))


def account_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw broker responses into typed account snapshots."""
    return broker.sync_accounts(
        create_empty_warehouse(spark, data_dir, ignore=["equity_points"])
    )


def open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's open positions from its latest broker response."""
    return portfolio.get_open_positions(read_input(spark, data_dir, "payloads"), AS_OF)


def portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's value, cash and unrealised P&L from its latest broker responses."""
    return portfolio.portfolio_overview(read_input(spark, data_dir, "payloads"), AS_OF)


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each account's invested amount, cash, daily change and diversification."""
    return reports.publish_portfolio_summary(
        create_empty_warehouse(spark, data_dir), AS_OF
    )


def sector_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each account's holdings by sector."""
    positions, companies = read_inputs(spark, data_dir, "position_history", "companies")
    return portfolio.sector_allocation(
        portfolio.get_latest_holdings(positions, AS_OF), fundamentals(companies)
    )


def limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the limits that each holding breaches."""
    positions, equity_points = read_inputs(
        spark, data_dir, "position_history", "equity_points"
    )
    return portfolio.flag_limit_breaches(
        portfolio.get_latest_holdings(positions, AS_OF), equity_points, AS_OF
    )


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's hourly equity over the last 30 days."""
    return equity.equity_curve(read_input(spark, data_dir, "equity_points"), AS_OF)


def equity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each account's equity over its last 168 recorded hours and over the last day."""
    return equity.equity_summary(read_input(spark, data_dir, "equity_points"), AS_OF)


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's annualised Sharpe ratio."""
    return equity.sharpe_ratio(read_input(spark, data_dir, "equity_points"), AS_OF)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's maximum peak-to-trough equity drawdown."""
    return equity.max_drawdown(read_input(spark, data_dir, "equity_points"), AS_OF)


def recent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's 20 most recent trades."""
    return reports.publish_recent_trades(create_empty_warehouse(spark, data_dir), AS_OF)


def daily_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily trade count and traded value."""
    return trades.daily_trade_stats(read_input(spark, data_dir, "trades"))


def trading_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's proxy P&L and win rate."""
    return reports.publish_trading_performance(
        create_empty_warehouse(spark, data_dir), AS_OF
    )


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match buys with sells in FIFO order."""
    return trades.match_round_trips(read_input(spark, data_dir, "trades"), AS_OF)


def realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's realised P&L, win rate and holding period."""
    return trades.realized_pnl(round_trips(spark, data_dir))
