"""Expose candles in SQL through the table function ``ohlcv(symbol, timeframe, n DEFAULT 100)``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Fixed-length buckets align to this Monday so weekly candles start on Mondays. Monthly buckets align to January 2000.
BUCKET_ORIGIN = "2000-01-03"
# Unit abbreviations accepted in interval strings.
UNIT_ALIASES = {
    "seconds": "s|secs?",
    "minutes": "m|mins?",
    "hours": "h|hrs?",
    "days": "d",
    "weeks": "w",
}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_UTC_MONTH = (
    f"trunc(date(timestampadd(MICROSECOND, unix_micros(time), {_EPOCH})), 'month')"
)

_BUCKET_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION ohlcv_bucket(time TIMESTAMP, months INT, micros BIGINT) RETURNS TIMESTAMP
RETURN CASE
    WHEN months = 0 AND micros > 0 THEN timestamp_micros(
        unix_micros(time) - pmod(unix_micros(time) - unix_micros(TIMESTAMP '{BUCKET_ORIGIN} 00:00:00Z'), micros))
    WHEN months > 0 AND micros = 0 THEN timestamp_seconds(86400L * unix_date(add_months(
        {_UTC_MONTH},
        -pmod(12 * (year({_UTC_MONTH}) - year(DATE '{BUCKET_ORIGIN}')) + month({_UTC_MONTH}) - 1, months))))
    ELSE raise_error('the timeframe is not a positive interval of either fixed length or whole months') END
"""

_CANDLE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION ohlcv(symbol STRING, timeframe STRING, n INT DEFAULT 100)
RETURNS TABLE (
    ticker STRING, bucket TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, place INT)
COMMENT 'The newest n candles of a ticker, or of every ticker if symbol is NULL, numbered newest first'
RETURN SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bucket DESC) AS place
    FROM (
        SELECT ticker, bucket, min_by(open, time) AS open, max(high) AS high, min(low) AS low,
               max_by(close, time) AS close, sum(volume) AS volume
        FROM (
            SELECT *, ohlcv_bucket(time, {months}, {micros}) AS bucket
            FROM ohlcv_bars
            WHERE {not_stored})
        GROUP BY ticker, bucket
        {stored})
    WHERE symbol IS NULL OR ticker = symbol)
WHERE place <= n
UNION ALL
-- Gives no row, but rejects a bad timeframe even if no bar is read.
SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
WHERE ohlcv_bucket(timestamp_micros(0), {months}, {micros}) IS NULL
"""
_STORED_TIMEFRAME_SQL = """
        UNION ALL
        SELECT ticker, bucket, open, high, low, close, volume FROM ohlcv_{name} WHERE timeframe = '{name}'"""


def register_ohlcv(bars: DataFrame, stored_candles: Mapping[str, DataFrame]) -> None:
    """Register the ``ohlcv`` table function in the Spark session of ``bars``.

    Timeframes in ``stored_candles`` are read from those tables; any other interval is aggregated from the bars.
    The function only reads files that exist at registration, so register it again after a load.
    """
    spark = bars.sparkSession
    bars.createOrReplaceTempView("ohlcv_bars")
    for name, table in stored_candles.items():
        table.createOrReplaceTempView(f"ohlcv_{name}")
    interval_sql = _parse_interval_sql("timeframe")
    months_sql = (
        f"12 * extract(YEAR FROM {interval_sql}) + extract(MONTH FROM {interval_sql})"
    )
    spark.sql(_BUCKET_FUNCTION)
    spark.sql(
        _CANDLE_FUNCTION.format(
            months=months_sql,
            micros=f"timestampdiff(MICROSECOND, timestampadd(MONTH, {months_sql}, {_EPOCH}), {_EPOCH} + {interval_sql})",
            not_stored=" AND ".join(
                f"NOT timeframe <=> '{name}'" for name in stored_candles
            )
            or "true",
            stored="".join(
                _STORED_TIMEFRAME_SQL.format(name=name) for name in stored_candles
            ),
        )
    )


def _parse_interval_sql(expr: str) -> str:
    """Build SQL that parses strings such as '45 minutes', '1 week 2 days' or '4h' to an interval, or null if invalid."""
    expr = rf"regexp_replace({expr}, r'(\d)([a-zA-Z])', '$1 $2')"
    for unit, aliases in UNIT_ALIASES.items():
        expr = rf"regexp_replace({expr}, r'(?i)\b({aliases})\b', '{unit}')"
    return f"try_cast({expr} AS INTERVAL)"
