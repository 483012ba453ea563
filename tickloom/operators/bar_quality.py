"""Data quality checks for stored bars, and detection of 15-minute trading slots with no valid bar.

A trading day's slots fit in a single bitmask. Bars are therefore aggregated to one row per ticker and date before
the shuffle, and gaps are derived from the bitmask instead of a join against a slot calendar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    sequence,
    struct,
    timestamp_micros,
    to_utc_timestamp,
    unix_micros,
    zip_with,
)

from tickloom.functions.times import MINUTE, date_to_timestamp, to_micros, utc_date
from tickloom.operators.market_hours import (
    MARKET_CLOSE_TIME,
    EXCHANGE_ZONE,
    MARKET_OPEN_TIME,
    Holidays,
    with_market_status,
)

SLOT_DURATION = 15 * MINUTE
SLOTS_PER_DAY = (MARKET_CLOSE_TIME - MARKET_OPEN_TIME) // SLOT_DURATION

_PRICE_COLUMNS = ("open", "high", "low", "close")
# Failure conditions, evaluated in order. Only the first match is reported.
QUALITY_CHECKS = {
    "missing_price": " OR ".join(
        f"{column} IS NULL OR isnan({column})" for column in _PRICE_COLUMNS
    ),
    "nonpositive_price": f"least({', '.join(_PRICE_COLUMNS)}) <= 0",
    "out_of_range": "least(open, close) < low OR greatest(open, close) > high",
}


def with_quality_check(bars: DataFrame) -> DataFrame:
    """Add ``fault``: the name of the first failed check in `QUALITY_CHECKS`, or null for a valid bar."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in QUALITY_CHECKS.items()
    )
    return bars.withColumn("fault", expr(f"CASE {cases} END"))


def audit_daily_bars(checked_bars: DataFrame, holidays: Holidays = None) -> DataFrame:
    """Aggregate the output of `with_quality_check` per ticker and exchange date with actual or expected bars.

    A ticker is expected in every trading-day slot from that of its earliest bar to that of its latest. Each row has
    counts of bars, check failures, ``expected_slots`` and ``empty_slots``. ``gaps`` lists ranges of consecutive empty
    slots, each with its ``gap_start``, its exclusive ``gap_end`` and its length in ``slots``.
    """
    daily_stats = (
        checked_bars.withColumn("local", from_utc_timestamp("time", EXCHANGE_ZONE))
        .withColumn("local_date", utc_date("local"))
        .withColumn(
            "slot",
            _slot_index("local", date_to_timestamp("local_date", MARKET_OPEN_TIME)),
        )
        .withColumn(
            "fills", expr(f"fault IS NULL AND slot BETWEEN 0 AND {SLOTS_PER_DAY - 1}")
        )
        .groupBy("ticker", "local_date")
        .agg(
            expr("count(*) AS bar_count"),
            *(expr(f"count_if(fault = '{name}') AS {name}") for name in QUALITY_CHECKS),
            expr("bit_or(if(fills, shiftleft(1L, int(slot)), 0L)) AS filled"),
            expr("min(time) AS earliest"),
            expr("max(time) AS latest"),
        )
    )
    # Fill in missing dates by exploding each row up to the day before the ticker's next date with bars.
    date_spine = daily_stats.selectExpr(
        "* EXCEPT (earliest, latest)",
        "min(earliest) OVER (PARTITION BY ticker) AS earliest",
        "max(latest) OVER (PARTITION BY ticker) AS latest",
        "coalesce(lead(local_date) OVER (PARTITION BY ticker ORDER BY local_date) - 1, local_date) AS until",
    ).withColumn("day", explode(sequence("local_date", "until")))
    zero_fill_exprs = {
        name: expr(f"if(day = local_date, {name}, 0)")
        for name in ("bar_count", *QUALITY_CHECKS, "filled")
    }
    dense_stats = date_spine.withColumns(
        {
            **zero_fill_exprs,
            "opens": to_utc_timestamp(
                date_to_timestamp("day", MARKET_OPEN_TIME), EXCHANGE_ZONE
            ),
        }
    )

    first_slot, last_slot = (
        _slot_index(column, col("opens")) for column in ("earliest", "latest")
    )
    expected_slots = F.filter(
        lit([*range(SLOTS_PER_DAY)]),
        lambda slot: col("trading_day") & slot.between(first_slot, last_slot),
    )
    return (
        with_market_status(dense_stats, "opens", holidays)
        .withColumn("expected", expected_slots)
        .filter("bar_count > 0 OR size(expected) > 0")
        .withColumn(
            "empty",
            expr(
                "aggregate(expected, 0L, (bits, slot) -> bits | shiftleft(1L, slot)) & ~filled"
            ),
        )
        .withColumn("gaps", _gap_ranges())
        .selectExpr(
            "ticker",
            "local_date",
            "bar_count",
            *QUALITY_CHECKS,
            "size(expected) AS expected_slots",
            "bit_count(empty) AS empty_slots",
            "coalesce(array_max(gaps.slots), 0) AS longest_gap",
            "gaps",
        )
    )


def _slot_index(time_column: str, market_open: Column) -> Column:
    return floor(
        (unix_micros(time_column) - unix_micros(market_open)) / to_micros(SLOT_DURATION)
    )


def _gap_ranges() -> Column:
    def bitmask_to_slots(bitmask: str) -> Column:
        return expr(
            f"filter(sequence(0, {SLOTS_PER_DAY}), slot -> getbit({bitmask}, slot) = 1)"
        )

    def slot_to_timestamp(slot: Column) -> Column:
        return timestamp_micros(
            unix_micros("opens") + slot.cast("long") * to_micros(SLOT_DURATION)
        )

    def build_gap(start: Column, end: Column) -> Column:
        return struct(
            slot_to_timestamp(start).alias("gap_start"),
            slot_to_timestamp(end).alias("gap_end"),
            (end - start).alias("slots"),
        )

    return zip_with(
        bitmask_to_slots("empty & ~shiftleft(empty, 1)"),
        bitmask_to_slots("~empty & shiftleft(empty, 1)"),
        build_gap,
    )
