"""Read-only candle queries for charts and SQL.

Dates with stored candles use those candles as of their last refresh. All other dates are aggregated from bars.
"""

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tickloom.functions.times import DAY, as_utc, between, date_range
from tickloom.operators.candle_sql import register_ohlcv
from tickloom.operators.candles import (
    MAX_CHART_CANDLES,
    OHLCV,
    STORED_TIMEFRAMES,
    TIMEFRAMES,
    candles,
    build_chart_candles,
    prune_bars_for_chart,
    width,
)
from tickloom.operators.ranking import top_n_per_key
from tickloom.sources.warehouse import Warehouse

Tickers = Sequence[str] | DataFrame | None


def last_candles(
    warehouse: Warehouse,
    as_of: datetime,
    tickers: Tickers = None,
    timeframes: Sequence[str] = tuple(TIMEFRAMES),
    limit: int = 100,
) -> DataFrame:
    """Return the latest candles per ticker, building each timeframe from the coarsest stored one that divides it."""
    if not timeframes:
        raise ValueError("name at least one timeframe")
    available_timeframes = [
        name
        for name in reversed(STORED_TIMEFRAMES)
        if warehouse[f"candles_{name}"].exists()
    ]
    timeframes_by_source = defaultdict(list)
    for timeframe in timeframes:
        timeframes_by_source[
            next(
                (
                    name
                    for name in available_timeframes
                    if not width(timeframe) % width(name)
                ),
                None,
            )
        ].append(timeframe)
    history_duration = len(warehouse["bars"].dates()) * DAY

    def build_chart(
        source_timeframe: str | None, target_timeframes: Sequence[str]
    ) -> DataFrame:
        bars = filter_tickers(
            _read_price_history(warehouse, as_of, source_timeframe), tickers
        )
        # Pruning is only worth its cost when the history is much longer than the longest chart.
        if history_duration > 2 * min(limit, MAX_CHART_CANDLES) * max(
            map(width, target_timeframes)
        ):
            bars = prune_bars_for_chart(bars, target_timeframes, limit)
        return build_chart_candles(bars, target_timeframes, limit)

    return reduce(
        DataFrame.unionByName,
        (build_chart(*item) for item in timeframes_by_source.items()),
    )


def candle_range(
    warehouse: Warehouse,
    timeframe: str,
    start: datetime | str,
    end: datetime | str,
    tickers: Tickers = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the candles in an inclusive time range, optionally only the latest ``limit`` per ticker.

    For stored timeframes the range filters on the bucket start, so candles are complete. For other timeframes it
    filters the underlying bars, so the first and last candles may be partial.
    """
    starts_in_range = between(start, end, "bucket")
    if timeframe in STORED_TIMEFRAMES:
        table = warehouse[f"candles_{timeframe}"]
        missing_dates = set(
            date_range(as_utc(start).date(), as_utc(end).date())
        ).difference(table.dates())
        computed_candles = candles(
            warehouse["bars"].read_dates(missing_dates), timeframe
        ).filter(starts_in_range)
        df = filter_tickers(
            table.read(start, end).unionByName(computed_candles), tickers
        )
    else:
        df = candles(
            filter_tickers(warehouse["bars"].read(start, end), tickers), timeframe
        )
    if limit is not None:
        df = top_n_per_key(df, ["ticker"], [desc("bucket")], limit)
    return df.selectExpr(
        "ticker", f"'{timeframe}' AS timeframe", "bucket", *OHLCV
    ).fillna(0, "volume")


def register_sql_functions(warehouse: Warehouse) -> None:
    """Register the SQL function ``ohlcv(symbol, timeframe, n)`` for this warehouse."""
    bars_table = warehouse["bars"]
    candles_by_timeframe = {}
    for timeframe in STORED_TIMEFRAMES:
        table = warehouse[f"candles_{timeframe}"]
        if table.exists():
            candles_by_timeframe[timeframe] = table.read().unionByName(
                candles(bars_table.read(skip=set(table.dates())), timeframe)
            )
    register_ohlcv(bars_table.read(), candles_by_timeframe)


def filter_tickers(df: DataFrame, tickers: Tickers) -> DataFrame:
    """Filter to the upper-cased ``tickers``, given as a list or a DataFrame with a ``ticker`` column."""
    if tickers is None:
        return df
    if isinstance(tickers, DataFrame):
        return df.join(
            tickers.selectExpr("upper(ticker) AS ticker"), "ticker", "left_semi"
        )
    return df.filter(col("ticker").isin([ticker.upper() for ticker in tickers]))


def _read_price_history(
    warehouse: Warehouse, as_of: datetime, source_timeframe: str | None
) -> DataFrame:
    """Read bars up to ``as_of``, substituting stored ``source_timeframe`` candles for complete days that have them."""
    if source_timeframe is None:
        return warehouse["bars"].read(end=as_of)
    table = warehouse[f"candles_{source_timeframe}"]
    complete_days = {day for day in table.dates() if day < as_utc(as_of).date()}
    candle_bars = table.read_dates(complete_days).withColumnRenamed("bucket", "time")
    return (
        warehouse["bars"]
        .read(end=as_of, skip=complete_days)
        .unionByName(candle_bars, allowMissingColumns=True)
    )
