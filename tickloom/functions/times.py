"""UTC date and time arithmetic that is independent of the session time zone.

Functions that return a column take the name of their input column.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, unix_micros

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# ISO 8601 patterns without and with a UTC offset.
_LOCAL_ISO = r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?\z"
_ZONED_ISO = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)\z"

# Epoch seconds at the start of year 1 and at the end of year 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def as_utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO string to a UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def start_of_day(day: date | datetime) -> datetime:
    """Return midnight UTC on the given date, or on the UTC date of the given datetime."""
    return datetime.combine(
        as_utc(day).date() if isinstance(day, datetime) else day, time(), UTC
    )


def date_range(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end`` inclusive."""
    if end < start:
        raise ValueError(f"the range ends ({end}) before it starts ({start})")
    return [start + offset * DAY for offset in range((end - start).days + 1)]


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def timestamp_literal(moment: datetime | str) -> Column:
    """Create a timestamp literal."""
    return lit(as_utc(moment))


def between(
    start: datetime | str | None, end: datetime | str | None, column: str = "time"
) -> Column:
    """Build an inclusive time range predicate. A bound of ``None`` leaves that side unbounded."""
    if start is None:
        return lit(True) if end is None else col(column) <= timestamp_literal(end)
    if end is None:
        return col(column) >= timestamp_literal(start)
    if as_utc(end) < as_utc(start):
        raise ValueError(f"the range ends ({end}) before it starts ({start})")
    return col(column).between(timestamp_literal(start), timestamp_literal(end))


def at_or_before(as_of: datetime, column: str = "time") -> Column:
    """Build a predicate for timestamps at or before ``as_of``."""
    return between(None, as_of, column)


def in_lookback_window(
    as_of: datetime,
    lookback: timedelta,
    column: str = "time",
    include_start: bool = True,
) -> Column:
    """Build a predicate for timestamps in the ``lookback`` window ending at ``as_of``."""
    start = as_utc(as_of) - lookback
    return between(start if include_start else start + MICROSECOND, as_of, column)


def on_dates(dates: Collection[date], column: str = "time") -> Column:
    """Build a predicate for the given UTC dates, merging consecutive dates into time ranges that support pushdown."""
    dates = set(dates)
    starts = sorted(day for day in dates if day - DAY not in dates)
    ends = sorted(day + DAY for day in dates if day + DAY not in dates)
    predicates = (
        f"{column} >= TIMESTAMP '{start_of_day(start)}' AND {column} < TIMESTAMP '{start_of_day(end)}'"
        for start, end in zip(starts, ends)
    )
    return expr(" OR ".join(predicates) or "false")


def bucket_start(column: str, width: timedelta) -> Column:
    """Round a timestamp down to the start of its bucket. Buckets are aligned to the Unix epoch."""
    return expr(
        f"timestamp_micros(unix_micros({column}) - pmod(unix_micros({column}), {to_micros(width)}))"
    )


def ceil_to_bucket(column: str, width: timedelta) -> Column:
    """Return the first bucket boundary at or after a timestamp."""
    return expr(
        f"timestamp_micros(unix_micros({column}) + pmod(-unix_micros({column}), {to_micros(width)}))"
    )


def utc_date(column: str) -> Column:
    """Extract the UTC date from a timestamp."""
    epoch_micros = f"unix_micros({column})"
    epoch_days = f"({epoch_micros} - pmod({epoch_micros}, {to_micros(DAY)})) div {to_micros(DAY)}"
    return expr(f"date_from_unix_date(int({epoch_days}))")


def utc_hour(column: str) -> Column:
    """Extract the UTC hour of day from a timestamp."""
    return expr(
        f"int(pmod(unix_micros({column}), {to_micros(DAY)}) div {to_micros(HOUR)})"
    )


def date_to_timestamp(column: str, offset: timedelta = timedelta()) -> Column:
    """Convert a date to a timestamp at midnight UTC plus ``offset``."""
    return expr(
        f"timestamp_micros(unix_date({column}) * {to_micros(DAY)} + {to_micros(offset)})"
    )


def add_minutes(column: str, minutes_column: str) -> Column:
    """Add the number of minutes in ``minutes_column`` to a timestamp."""
    return expr(
        f"timestamp_micros(unix_micros({column}) + bigint({minutes_column}) * {to_micros(MINUTE)})"
    )


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the signed, unrounded duration from ``start`` to ``end``, measured in ``unit``."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)


def from_iso(column: str) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    epoch_micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', try_cast({column} AS TIMESTAMP_NTZ))"
    return expr(
        f"""CASE WHEN {column} RLIKE r'{_LOCAL_ISO}' THEN timestamp_micros({epoch_micros})
                 WHEN {column} RLIKE r'{_ZONED_ISO}' THEN try_cast({column} AS TIMESTAMP) END"""
    )


def to_iso(column: str) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC, without an offset."""
    timestamp_ntz = (
        f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01')"
    )
    return expr(f"replace(string({timestamp_ntz}), ' ', 'T')")


def from_epoch_seconds(column: str) -> Column:
    """Convert epoch seconds to a timestamp; return null outside the years 1 to 9999."""
    in_range = f"{column} BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}"
    return expr(f"timestamp_seconds(CASE WHEN {in_range} THEN {column} END)")
