"""Reports over the trade log. The log may contain duplicates, so each trade is counted only once."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, desc, expr, when

from tickloom.functions.times import (
    DAY,
    MINUTE,
    elapsed,
    in_lookback_window,
    at_or_before,
    utc_date,
)
from tickloom.operators.series import Series, apply_per_series

# The flat fee per order.
FEE = 0.5
# Proxy P&L assumes this margin on every sale. Each period includes trades up to the given age in whole days.
ASSUMED_MARGIN = 0.01
PROXY_PERIODS = {"proxy_daily_pnl": 0, "proxy_weekly_pnl": 7, "proxy_monthly_pnl": 30}

# Quantities are matched as decimals, so that fractional shares split exactly.
_QUANTITY_TYPE = "DECIMAL(28, 6)"


def deduplicate_trades(trades: DataFrame, *columns: str) -> DataFrame:
    """Return distinct trades with their ID, account, time and the given columns."""
    return trades.selectExpr("trade_id", "account_id", "time", *columns).distinct()


def daily_trade_stats(trades: DataFrame) -> DataFrame:
    """Compute trade count and traded value of whole shares per account and UTC date. Unpriced trades add no value."""
    return (
        deduplicate_trades(trades, "current_price * (qty - qty % 1) AS value")
        .groupBy("account_id", utc_date("time").alias("trade_date"))
        .agg(
            expr("count(*) AS trade_count"),
            expr("coalesce(sum(value), 0) AS total_volume"),
        )
    )


def get_latest_trades(trades: DataFrame, as_of: datetime, limit: int) -> DataFrame:
    """Return each account's latest ``limit`` trades as logged, ranked from 1 in ``place``.

    Duplicates share a dense rank, so Spark can apply the limit before the shuffle. They are dropped afterwards.
    """
    recency_rank = dense_rank().over(
        Window.partitionBy("account_id").orderBy(desc("time"), desc("trade_id"))
    )
    latest_trades = (
        trades.filter(at_or_before(as_of))
        .withColumn("place", recency_rank)
        .filter(f"place <= {limit}")
    )
    return latest_trades.dropDuplicates(["account_id", "place"])


def format_trades(latest_trades: DataFrame) -> DataFrame:
    """Format the output of `get_latest_trades` for account holders, adding trade value and fees."""
    return latest_trades.selectExpr(
        "account_id",
        "place",
        "trade_id",
        "ticker",
        "upper(side) AS side",
        "qty AS quantity",
        "current_price AS price",
        "qty * current_price AS trade_value",
        f"{FEE}D AS fees",
        "time AS executed_at",
        "coalesce(source, 'autotrading') AS source",
    )


def trading_performance(
    trades: DataFrame, as_of: datetime, margin: float = ASSUMED_MARGIN
) -> DataFrame:
    """Compute proxy metrics per account, assuming every sale earns ``margin``. See `realized_pnl` for actual P&L."""
    proxy_pnl = expr(f"if(side = 'sell', {margin}D * qty * current_price, NULL)")
    pnl_by_period = {
        name: when(
            in_lookback_window(as_of, (max_age_days + 1) * DAY, include_start=False),
            proxy_pnl,
        )
        for name, max_age_days in PROXY_PERIODS.items()
    }
    return (
        deduplicate_trades(
            trades.filter(at_or_before(as_of)), "side", "qty", "current_price"
        )
        .withColumns({**pnl_by_period, "proxy_total_pnl": proxy_pnl})
        .groupBy("account_id")
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in (*pnl_by_period, "proxy_total_pnl")
            ),
            expr("count(*) AS total_trades"),
            expr("count_if(side = 'sell' AND current_price > 0) AS winning_trades"),
        )
        .selectExpr(
            "*",
            "total_trades - winning_trades AS losing_trades",
            "winning_trades / total_trades AS proxy_win_rate",
        )
    )


def match_round_trips(trades: DataFrame, as_of: datetime) -> DataFrame:
    """Match buys with sells in FIFO order, returning one row per matched pair with its matched quantity."""
    valid_trades = (
        trades.filter(at_or_before(as_of))
        .filter("side IN ('buy', 'sell') AND current_price > 0")
        .withColumn("qty", expr(f"try_cast(qty AS {_QUANTITY_TYPE})"))
        .filter("qty > 0")
    )
    legs = deduplicate_trades(
        valid_trades, "ticker", "side", "qty", "current_price AS price"
    )
    matched = apply_per_series(
        legs,
        ["account_id", "ticker"],
        ["time", "trade_id"],
        _match_fifo,
        like=valid_trades,
    )
    return matched.withColumn(
        "held_minutes", F.abs(elapsed("buy.time", "sell.time", MINUTE))
    ).selectExpr(
        "buy.trade_id AS buy_trade_id",
        "sell.trade_id AS sell_trade_id",
        "account_id",
        "ticker",
        "double(shared) AS qty",
        "buy.price AS buy_price",
        "sell.price AS sell_price",
        "double(shared) * (sell.price - buy.price) AS pnl",
        "if((buy.time, buy.trade_id) < (sell.time, sell.trade_id), 'long', 'short') AS direction",
        "held_minutes",
    )


def realized_pnl(round_trips: DataFrame) -> DataFrame:
    """Aggregate `match_round_trips` output per account into realized P&L, win rate and mean win, loss and holding time."""
    return round_trips.groupBy("account_id").agg(
        expr("count(*) AS trip_count"),
        expr("count_if(pnl > 0) AS win_count"),
        expr("count_if(pnl < 0) AS loss_count"),
        expr("count_if(pnl > 0) / count(*) AS win_rate"),
        expr("sum(pnl) AS realized_pnl"),
        expr("avg(pnl) FILTER (WHERE pnl > 0) AS avg_win"),
        expr("avg(pnl) FILTER (WHERE pnl < 0) AS avg_loss"),
        expr("avg(held_minutes) AS avg_held_minutes"),
    )


def _match_fifo(series: Series, legs: DataFrame) -> DataFrame:
    """Match buys and sells by merging the two sorted sides, without a join.

    Each trade covers an interval of its side's cumulative quantity. With the intervals sorted by start, the
    latest buy and the latest sell overlap from the current start until the earlier of their ends.
    """
    sides = ("buy", "sell")
    side_quantities = legs.withColumns(
        {side: expr(f"if(side = '{side}', qty, NULL)") for side in sides}
    )
    intervals = series.reusable(
        series.running(side_quantities, dict.fromkeys(sides, "sum"))
        .withColumn("last_unit", expr("if(side = 'buy', buy, sell)"))
        .selectExpr(
            *series.keys,
            "side",
            "last_unit - qty AS first_unit",
            *(
                f"if(side = '{side}', struct(trade_id, time, price, last_unit), NULL) AS {side}"
                for side in sides
            ),
        )
    )
    forward_filled = series.ordered_by(["first_unit", "side"], intervals).running(
        intervals, dict.fromkeys(sides, "last")
    )
    overlapping = forward_filled.filter(
        "buy.last_unit > first_unit AND sell.last_unit > first_unit"
    )
    return overlapping.withColumn(
        "shared", expr("least(buy.last_unit, sell.last_unit) - first_unit")
    )
