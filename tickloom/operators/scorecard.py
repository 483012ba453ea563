"""Measure how well each signal feed predicts forward returns."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, expr, weekday

from tickloom.functions.times import DAY, to_micros, at_or_before, utc_date
from tickloom.operators.joins import asof_join
from tickloom.operators.series import running
from tickloom.operators.signals import FEEDS
from tickloom.session import materialize

RETURN_HORIZON = 7 * DAY

_FEED_WEEK_KEY = ["feed", "week_start"]


def build_signal_scorecard(
    signals: DataFrame,
    bars: DataFrame,
    as_of: datetime,
    horizon: timedelta = RETURN_HORIZON,
) -> DataFrame:
    """Summarize forward returns and their Spearman rank correlation with signal values, per feed and UTC week."""
    returns = materialize(compute_forward_returns(signals, bars, as_of, horizon))
    totals = returns.groupBy(_FEED_WEEK_KEY).agg(
        expr("count(*) AS signal_count"),
        expr("count(gain) AS judged_count"),
        expr("avg(gain) AS mean_return"),
        expr("avg(int(gain > 0)) AS rise_rate"),
    )
    ranked = pairs = returns.filter("gain IS NOT NULL AND value IS NOT NULL")
    for column in ("value", "gain"):
        ranked = ranked.join(_average_ranks(pairs, column), [*_FEED_WEEK_KEY, column])
    spearman_sql = "try_divide(covar_pop(value_rank, gain_rank), stddev_pop(value_rank) * stddev_pop(gain_rank))"
    has_variance_sql = "min(value) < max(value) AND min(gain) < max(gain)"
    correlations = ranked.groupBy(_FEED_WEEK_KEY).agg(
        expr(f"if({has_variance_sql}, {spearman_sql}, NULL) AS rank_correlation")
    )
    return totals.join(correlations, _FEED_WEEK_KEY, "left")


def compute_forward_returns(
    signals: DataFrame,
    bars: DataFrame,
    as_of: datetime,
    horizon: timedelta = RETURN_HORIZON,
) -> DataFrame:
    """Return the ``value`` and forward return (``gain``) of each signal whose ``horizon`` has elapsed.

    Only positive closes are used. ``gain`` is null without one at or before the signal and another within the horizon.
    """
    day = utc_date("time")
    price_lookups = signals.filter(
        at_or_before(as_of - horizon) & col("feed").isin(*FEEDS)
    ).select(
        "signal_id",
        "feed",
        "ticker",
        date_sub(day, weekday(day)).alias("week_start"),
        expr(
            "CASE feed WHEN 'picks' THEN expected_gain WHEN 'sentiment' THEN sentiment ELSE score END AS value"
        ),
        col("time").alias("made"),
        expr(
            f"explode(array(time, timestamp_micros(unix_micros(time) + {to_micros(horizon)}))) AS probe"
        ),
    )
    closes = (
        bars.filter(at_or_before(as_of))
        .filter("close > 0")
        .selectExpr("ticker", "time", "struct(time, close) AS bar")
    )
    start_price_sql = "max(bar.close) FILTER (WHERE probe = made)"
    end_price_sql = "max(bar.close) FILTER (WHERE bar.time > made)"
    return (
        asof_join(price_lookups, closes, left_on="probe", left_id="signal_id")
        .groupBy("signal_id", *_FEED_WEEK_KEY, "value")
        .agg(expr(f"({end_price_sql} - {start_price_sql}) / {start_price_sql} AS gain"))
    )


def _average_ranks(df: DataFrame, column: str) -> DataFrame:
    """Rank each distinct value of ``column`` within its feed and week. Ties get their average rank."""
    counts = materialize(
        df.groupBy(*_FEED_WEEK_KEY, column).count().withColumn("through", col("count"))
    )
    cumulative_counts = running(counts, _FEED_WEEK_KEY, [column], {"through": "sum"})
    return cumulative_counts.selectExpr(
        *_FEED_WEEK_KEY, column, f"through - (count - 1) / 2 AS {column}_rank"
    )
