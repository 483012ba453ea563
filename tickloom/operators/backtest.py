"""Backtest orders against subsequent prices until they hit a stop-loss, take-profit or time limit.

Joining each order to all later bars would cause row explosion on a hot ticker. Instead, orders that differ only in
account and quantity are deduplicated and evaluated once, by searching a min/max tree of closing prices.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tickloom.functions.times import HOUR, timestamp_literal, to_micros, at_or_before
from tickloom.operators.first_passage import find_first_passages
from tickloom.operators.orders import DEFAULT_MAX_HOLD_HOURS
from tickloom.session import materialize

# Exit thresholds, as fractions of the entry price.
STOP_LOSS, TAKE_PROFIT = 0.05, 0.03

_MONITOR_COLUMNS = ["ticker", "start", "end", "side", "entry_price"]


def simulate_order_exits(
    orders: DataFrame,
    bars: DataFrame,
    settings: DataFrame,
    as_of: datetime,
    stop_loss: float = STOP_LOSS,
    take_profit: float = TAKE_PROFIT,
) -> DataFrame:
    """Compute each order's ``outcome``, ``exit_time``, ``exit_price`` and ``pnl`` from subsequent positive closes.

    An order that hits neither threshold is 'expired' at its account's maximum holding time, or still 'open' at
    ``as_of``. It is then valued at the latest close in its holding period, or at its entry price if there is none.
    """
    if stop_loss <= 0 or take_profit <= 0:
        raise ValueError("the stop-loss and the take-profit must be positive fractions")

    def get_exit_trigger(close: Column) -> Column:
        position_return = expr("if(side = 'sell', -1, 1)") * try_divide(
            close - col("entry_price"), "entry_price"
        )
        return when(position_return <= -stop_loss, "stop_loss").when(
            position_return >= take_profit, "take_profit"
        )

    closes = (
        bars.filter(at_or_before(as_of))
        .filter("close > 0")
        .select("ticker", "time", "close")
    )
    monitored_orders = materialize(
        _with_holding_period(
            orders.filter(at_or_before(as_of, "run_time")), settings, as_of
        )
    )
    exits = find_first_passages(
        monitored_orders.select(_MONITOR_COLUMNS).distinct(),
        closes,
        lambda close: get_exit_trigger(close).isNotNull(),
    )
    order_exits = monitored_orders.join(
        materialize(exits), _MONITOR_COLUMNS, "left"
    ).withColumn("trigger", get_exit_trigger(col("close")))
    return order_exits.selectExpr(
        "account_id",
        "start AS run_time",
        "ticker",
        "side",
        "qty",
        "entry_price",
        "coalesce(trigger, if(expires, 'expired', 'open')) AS outcome",
        "CASE WHEN passed THEN time WHEN expires THEN `end` END AS exit_time",
        "coalesce(close, entry_price) AS exit_price",
    ).withColumn(
        "pnl", expr("if(side = 'sell', -1, 1) * (qty * (exit_price - entry_price))")
    )


def _with_holding_period(
    orders: DataFrame, settings: DataFrame, as_of: datetime
) -> DataFrame:
    """Add each order's ``start``, whether it ``expires`` by ``as_of``, and ``end`` (earlier of expiry and ``as_of``)."""
    hold_hours = expr(
        f"bigint(greatest(coalesce(max_hold_hours, {DEFAULT_MAX_HOLD_HOURS}), 0))"
    )
    age_micros = unix_micros(timestamp_literal(as_of)) - unix_micros("start")
    is_expired = hold_hours <= (age_micros - age_micros % to_micros(HOUR)) / to_micros(
        HOUR
    )
    expiry_time = timestamp_micros(unix_micros("start") + hold_hours * to_micros(HOUR))
    return (
        orders.selectExpr(
            "account_id",
            "run_time AS start",
            "ticker",
            "side",
            "qty",
            "price AS entry_price",
        )
        .join(settings.select("account_id", "max_hold_hours"), "account_id", "left")
        .withColumns(
            {
                "expires": is_expired,
                "end": when(is_expired, expiry_time).otherwise(
                    timestamp_literal(as_of)
                ),
            }
        )
    )
