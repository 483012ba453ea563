"""The trading calendar, implemented as column expressions to avoid a join."""

from collections.abc import Collection
from datetime import date
from functools import cache

from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_utc_timestamp,
    to_utc_timestamp,
    try_element_at,
    when,
)

from tickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    date_to_timestamp,
    to_micros,
    utc_date,
)

# The exchange trades on weekdays between these local times, inclusive.
EXCHANGE_ZONE = "America/New_York"
MARKET_OPEN_TIME = 9 * HOUR + 30 * MINUTE
MARKET_CLOSE_TIME = 16 * HOUR

Holidays = Collection[date] | None


@cache
def federal_holidays(first_year: int = 2000, last_year: int = 2050) -> tuple[date, ...]:
    """Return the observed US federal holidays, the default when no holiday list is given."""
    return tuple(
        USFederalHolidayCalendar()
        .holidays(date(first_year, 1, 1), date(last_year, 12, 31))
        .date
    )


def with_market_status(
    df: DataFrame, time_column: str = "time", holidays: Holidays = None
) -> DataFrame:
    """Add ``local_date``, ``trading_day``, ``market_open`` and ``next_open`` (null while the market is open)."""
    reopening_map = _reopening_dates(
        set(federal_holidays() if holidays is None else holidays)
    )
    time_of_day = f"pmod(unix_micros(_local), {to_micros(DAY)})"
    return (
        df.withColumn("_local", from_utc_timestamp(time_column, EXCHANGE_ZONE))
        .withColumn("local_date", utc_date("_local"))
        .withColumns(
            {
                "trading_day": expr("weekday(local_date) < 5")
                & try_element_at(reopening_map, "local_date").isNull(),
                "_next": expr(
                    f"date_add(local_date, if({time_of_day} < {to_micros(MARKET_OPEN_TIME)}, 0, 1))"
                ),
            }
        )
        .withColumns(
            {
                "market_open": expr(
                    f"trading_day AND {time_of_day} BETWEEN {to_micros(MARKET_OPEN_TIME)} AND {to_micros(MARKET_CLOSE_TIME)}"
                ),
                "_next": expr(
                    "if(weekday(_next) < 5, _next, next_day(_next, 'Monday'))"
                ),
            }
        )
        .withColumn("_next", coalesce(try_element_at(reopening_map, "_next"), "_next"))
        .withColumn(
            "next_open",
            when(
                ~col("market_open"),
                to_utc_timestamp(
                    date_to_timestamp("_next", MARKET_OPEN_TIME), EXCHANGE_ZONE
                ),
            ),
        )
        .drop("_local", "_next")
    )


def _reopening_dates(holidays: set[date]) -> Column:
    """Build a map literal from each holiday to the next trading day."""
    pairs = []
    for holiday in sorted(holidays):
        next_trading_day = holiday
        while next_trading_day in holidays or next_trading_day.weekday() >= 5:
            next_trading_day += DAY
        pairs.append(f"DATE '{holiday}', DATE '{next_trading_day}'")
    return expr(f"CAST(map({', '.join(pairs)}) AS MAP<DATE, DATE>)")
