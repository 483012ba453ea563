"""Latest and point-in-time prices, and daily top movers."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, expr, lead, struct

from tickloom.functions.times import (
    timestamp_literal,
    start_of_day,
    at_or_before,
    utc_date,
)
from tickloom.operators.joins import asof_join
from tickloom.operators.ranking import top, top_n_per_key


def latest_prices(bars: DataFrame, as_of: datetime) -> DataFrame:
    """Return each ticker's latest bar and its change from the previous bar. The change is 0 if it has only one bar."""
    latest_two_bars = top_n_per_key(
        bars.filter(at_or_before(as_of)), ["ticker"], [desc("time")], 2
    )
    previous_bar = lead(struct("close")).over(
        Window.partitionBy("ticker").orderBy(desc("time"))
    )
    return (
        latest_two_bars.withColumn(
            "previous", coalesce(previous_bar, struct("close"))["close"]
        )
        .filter("place = 1")
        .selectExpr(
            "ticker",
            "time",
            "close AS price",
            "open",
            "high",
            "low",
            "coalesce(volume, 0) AS volume",
            "close - previous AS change",
            "if(previous = 0 AND close IS NOT NULL, 0, try_divide(close - previous, previous) * 100) AS change_percent",
        )
    )


def get_day_end_bars(bars: DataFrame) -> DataFrame:
    """Return the bars later lookups may need: per ticker and UTC date, the last two with a close and two without."""
    keyed_bars = bars.withColumns(
        {"day": utc_date("time"), "priced": expr("close IS NOT NULL")}
    )
    return top_n_per_key(
        keyed_bars, ["ticker", "day", "priced"], [desc("time")], 2
    ).select(bars.columns)


def with_latest_price(
    df: DataFrame, bars: DataFrame, as_of: datetime, fallback: float | None = None
) -> DataFrame:
    """Add ``price``: the ticker's latest non-null close at or before ``as_of``, or ``fallback`` if there is none."""
    closes = bars.filter(at_or_before(as_of)).filter("close IS NOT NULL")
    priced = df.join(
        closes.groupBy("ticker").agg(expr("max_by(close, time) AS price")),
        "ticker",
        "left",
    )
    return priced if fallback is None else priced.fillna(fallback, "price")


def with_price_at(
    df: DataFrame,
    bars: DataFrame,
    time_column: str,
    row_id: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Add ``price``: the ticker's latest non-null close at or before ``time_column``, with no staleness limit.

    ``row_id`` and ``since`` are passed to `asof_join` as ``left_id`` and ``since``.
    """
    closes = bars.filter("close IS NOT NULL").selectExpr(
        "ticker", "time", "close AS price"
    )
    return asof_join(df, closes, left_on=time_column, left_id=row_id, since=since)


def day_change(bars: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each ticker's change from its first to its last close of the UTC day, ignoring the midnight daily bar."""
    return (
        bars.filter(
            (col("time") > timestamp_literal(start_of_day(as_of))) & at_or_before(as_of)
        )
        .groupBy("ticker")
        .agg(
            expr("min_by(close, time) AS open_price"),
            expr("max_by(close, time) AS close_price"),
            expr("max(high) AS high"),
            expr("min(low) AS low"),
        )
        .filter("open_price > 0 AND close_price IS NOT NULL")
        .withColumn(
            "change_percent", expr("(close_price - open_price) / open_price * 100")
        )
    )


def top_movers(bars: DataFrame, as_of: datetime, limit: int = 10) -> DataFrame:
    """Return the day's top gainers and losers. Changes are not filtered by sign, so a ticker can be in both lists."""
    changes = day_change(bars, as_of)
    columns = (
        "place",
        "ticker",
        "open_price",
        "close_price",
        "change_percent",
        "high",
        "low",
    )
    gainers = top(changes, [desc("change_percent"), "ticker"], limit).selectExpr(
        "'gainers' AS board", *columns
    )
    losers = top(changes, ["change_percent", "ticker"], limit).selectExpr(
        "'losers' AS board", *columns
    )
    return gainers.unionByName(losers)
