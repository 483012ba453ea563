"""Holdings and portfolio reports, derived from the position history or from broker responses."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import at_or_before
from tickloom.operators.equity import day_loss, latest_cash
from tickloom.operators.ranking import last_per_key
from tickloom.sources.broker import account_entries, get_latest_position_entries
from tickloom.sources.payloads import filter_valid_entries

# The share of cash that counts as buying power, and the number of holdings that counts as fully diversified.
BUYING_POWER_SHARE = 0.8
MIN_DIVERSIFIED_HOLDINGS = 5

POSITION_KEY = ("account_id", "ticker")


@dataclass(frozen=True)
class HoldingLimits:
    """Risk limits for a holding. Return and weight limits are fractions; size and daily loss limits are amounts."""

    stop_loss: float = 0.05
    take_profit: float = 0.03
    max_weight: float = 0.2
    max_size: float = 10_000
    max_daily_loss: float = 2_000


def get_latest_holdings(position_history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the deduplicated rows of each account's latest snapshot at or before ``as_of``."""
    snapshots = position_history.filter(at_or_before(as_of))
    latest_times = snapshots.groupBy("account_id").agg(F.expr("max(time) AS time"))
    return snapshots.join(latest_times, ["account_id", "time"], "left_semi").distinct()


def history_to_positions(position_history: DataFrame) -> DataFrame:
    """Convert position history rows to the table schema that `upsert_positions` expects."""
    return position_history.selectExpr(
        *POSITION_KEY,
        "bigint(qty) AS qty",
        "avg_entry_price AS avg_price",
        "coalesce(side, 'long') AS side",
        "time AS updated_at",
        "'stored' AS origin",
    )


def upsert_positions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert broker position records into ``current``. The latest record replaces the whole row; nothing is deleted."""
    incoming = updates.selectExpr(
        *POSITION_KEY,
        "qty",
        "avg_entry_price AS avg_price",
        "side",
        "time AS updated_at",
        "'payload' AS origin",
        "payload_id",
        "position",
    )
    combined = current.unionByName(incoming, allowMissingColumns=True)
    return last_per_key(
        combined, POSITION_KEY, ["updated_at", "payload_id", "position"]
    )


def get_open_positions(payloads: DataFrame, as_of: datetime) -> DataFrame:
    """Return the positions in each account's latest broker response. Missing or invalid numbers default to 0."""
    metric_exprs = {
        "quantity": "qty",
        "entry_price": "avg_entry_price",
        "current_price": "current_price",
        "market_value": "market_value",
        "cost_basis": "cost_basis",
        "unrealized_pnl": "unrealized_pl",
        "unrealized_pnl_percent": "unrealized_plpc * 100",
    }
    return filter_valid_entries(
        get_latest_position_entries(payloads.filter(at_or_before(as_of, "poll_time")))
    ).selectExpr(
        "account_id",
        "position + 1 AS item_no",
        "ticker",
        "side",
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in metric_exprs.items()),
    )


def portfolio_overview(payloads: DataFrame, as_of: datetime) -> DataFrame:
    """Return each account's value, cash and unrealised profit from its latest broker responses."""
    responses = account_entries(
        payloads.filter(at_or_before(as_of, "poll_time")), distinct=False
    ).filter("well_formed")
    profits = get_open_positions(payloads, as_of).groupBy("account_id")
    profits = profits.agg(
        F.expr("count(*) AS positions_count"),
        F.expr("sum(unrealized_pnl) AS total_profit"),
    )
    return (
        last_per_key(responses, ["account_id"], ["poll_time", "payload_id"])
        .selectExpr("account_id", "portfolio_value AS total_value", "cash", "equity")
        .join(profits, "account_id", "left")
        .fillna(0)
        .withColumn(
            "total_profit_percent",
            F.expr("if(equity > 0, total_profit / equity * 100, 0)"),
        )
    )


def portfolio_summary(
    accounts: DataFrame,
    holdings: DataFrame,
    equity_points: DataFrame,
    performance: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Summarise each account's invested amount, cash and diversification, plus its day change from ``performance``."""
    invested = holdings.groupBy("account_id").agg(
        F.expr("count(*) AS positions_count"), F.expr("sum(market_value) AS invested")
    )
    return (
        accounts.selectExpr("account_id")
        .join(invested, "account_id", "left")
        .join(latest_cash(equity_points, as_of), "account_id", "left")
        .join(
            performance.selectExpr("account_id", "proxy_daily_pnl AS day_change"),
            "account_id",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "* EXCEPT (day_change)",
            "invested + cash AS total_value",
            f"{BUYING_POWER_SHARE}D * cash AS buying_power",
            "day_change",
            "if(invested + cash > 0, day_change / (invested + cash), 0) AS day_change_pct",
            f"least(positions_count / {MIN_DIVERSIFIED_HOLDINGS}, 1) AS diversification_score",
        )
    )


def sector_allocation(holdings: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Compute each account's gross exposure by sector, with the sector's weight and its largest holding."""
    sectors = (
        holdings.selectExpr(*POSITION_KEY, "coalesce(abs(market_value), 0) AS size")
        .join(fundamentals.selectExpr("ticker", "sector"), "ticker", "left")
        .withColumn("sector", F.expr("coalesce(nullif(sector, ''), 'unknown')"))
        .groupBy("account_id", "sector")
        .agg(
            F.expr("count(*) AS position_count"),
            F.expr("sum(size) AS exposure"),
            F.expr("min_by(ticker, struct(-size, ticker)) AS largest_ticker"),
            F.expr("max(size) AS largest"),
        )
    )
    return sectors.withColumn(
        "total", F.sum("exposure").over(Window.partitionBy("account_id"))
    ).selectExpr(
        "account_id",
        "sector",
        "position_count",
        "exposure",
        "try_divide(exposure, total) AS weight",
        "largest_ticker",
        "try_divide(largest, total) AS largest_weight",
    )


def flag_limit_breaches(
    holdings: DataFrame,
    equity_points: DataFrame,
    as_of: datetime,
    limits: HoldingLimits = HoldingLimits(),
) -> DataFrame:
    """Return one row per holding with a breach flag for each limit. A flag is false if its input is null."""
    totals = holdings.groupBy("account_id").agg(
        F.expr("sum(abs(market_value)) AS total")
    )
    breach_conditions = {
        "stop_loss": f"unrealized_pl_pct <= -{limits.stop_loss}",
        "take_profit": f"unrealized_pl_pct >= {limits.take_profit}",
        "oversize": f"abs(market_value) > {limits.max_size}",
        "overweight": f"weight > {limits.max_weight}",
        "daily_loss": f"day_loss > {limits.max_daily_loss}",
    }
    return (
        holdings.join(
            totals.join(day_loss(equity_points, as_of), "account_id", "left"),
            "account_id",
        )
        .withColumn("weight", F.expr("try_divide(abs(market_value), total)"))
        .selectExpr(
            *POSITION_KEY,
            "weight",
            *(
                f"({condition}) IS TRUE AS {name}"
                for name, condition in breach_conditions.items()
            ),
        )
    )
