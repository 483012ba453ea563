"""Account equity metrics: equity curves, summaries, Sharpe ratio and drawdown.

Points are pre-aggregated by hour or day, so window partition sizes are bounded by the time range.
"""

from datetime import datetime

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import desc, expr, lag, row_number, try_divide

from tickloom.functions.times import (
    DAY,
    HOUR,
    between,
    bucket_start,
    in_lookback_window,
    start_of_day,
    at_or_before,
    utc_date,
)
from tickloom.operators.series import running

CURVE_DAYS = 30
SUMMARY_HOURS, MAX_SUMMARY_HOURS = 168, 720
TRADING_DAYS_PER_YEAR = 252
# Below this standard deviation, returns are constant up to rounding error and the Sharpe ratio is undefined.
MIN_RETURN_STDDEV = 1e-12

_DAY_MEANS = {
    "day_equity": "equity_value",
    "day_cash": "cash",
    "day_buying_power": "buying_power",
}


def equity_curve(
    points: DataFrame, as_of: datetime, days: int = CURVE_DAYS
) -> DataFrame:
    """Aggregate equity, cash and buying power per account and UTC hour, omitting hours with no data."""
    return _group_by_hour(points, as_of, days).agg(
        expr("avg(equity_value) AS avg_equity"),
        expr("max(equity_value) AS max_equity"),
        expr("min(equity_value) AS min_equity"),
        expr("avg(cash) AS avg_cash"),
        expr("avg(buying_power) AS avg_buying_power"),
        expr("count(*) AS data_points"),
    )


def equity_summary(
    points: DataFrame, as_of: datetime, hours: int = SUMMARY_HOURS
) -> DataFrame:
    """Return the change and range of each account's latest ``hours`` hourly equity means, plus its 24-hour averages."""
    flagged = points.withColumn(
        "in_day", in_lookback_window(as_of, DAY, include_start=False)
    )
    hourly = _group_by_hour(flagged, as_of, CURVE_DAYS).agg(
        expr("avg(equity_value) AS mean"),
        expr("count_if(in_day) AS day_points"),
        *(
            expr(f"sum({column}) FILTER (WHERE in_day) AS {name}_sum")
            for name, column in _DAY_MEANS.items()
        ),
        *(
            expr(f"count({column}) FILTER (WHERE in_day) AS {name}_count")
            for name, column in _DAY_MEANS.items()
        ),
    )
    recency_rank = row_number().over(
        Window.partitionBy("account_id").orderBy(desc("hour_start"))
    )
    summary = (
        hourly.withColumn("kept", recency_rank <= min(max(hours, 1), MAX_SUMMARY_HOURS))
        .groupBy("account_id")
        .agg(
            expr("int(count_if(kept)) AS hour_count"),
            expr("min_by(mean, hour_start) FILTER (WHERE kept) AS first_equity"),
            expr("max_by(mean, hour_start) AS latest_equity"),
            expr("min(mean) FILTER (WHERE kept) AS min_equity"),
            expr("max(mean) FILTER (WHERE kept) AS max_equity"),
            *(
                expr(f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}")
                for name in _DAY_MEANS
            ),
            expr("sum(day_points) AS day_points"),
        )
    )
    day_columns = (*_DAY_MEANS, "day_points")
    return summary.selectExpr(
        f"* EXCEPT ({', '.join(day_columns)})",
        "latest_equity - first_equity AS change_absolute",
        "try_divide(latest_equity - first_equity, first_equity) * 100 AS change_percent",
        *day_columns,
    )


def latest_cash(points: DataFrame, as_of: datetime) -> DataFrame:
    """Return each account's latest non-null ``cash``, breaking timestamp ties by the highest value."""
    cash_points = points.filter(at_or_before(as_of)).filter("cash IS NOT NULL")
    return cash_points.groupBy("account_id").agg(
        expr("max(struct(time, cash)).cash AS cash")
    )


def day_loss(points: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each account's ``day_loss``: its first equity value since UTC midnight minus its last.

    Timestamp ties are broken by the highest value.
    """
    today_points = points.filter(between(start_of_day(as_of), as_of)).filter(
        "equity_value IS NOT NULL"
    )
    first_equity = "min_by(equity_value, struct(time, -equity_value))"
    last_equity = "max(struct(time, equity_value)).equity_value"
    return today_points.groupBy("account_id").agg(
        expr(f"{first_equity} - {last_equity} AS day_loss")
    )


def sharpe_ratio(
    points: DataFrame, as_of: datetime, periods_per_year: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Compute each account's annualised Sharpe ratio from close-to-close equity returns across dates with data."""
    daily = (
        _filter_valid_points(points, as_of)
        .groupBy("account_id", utc_date("time").alias("day"))
        .agg(expr("max(struct(time, equity_value)).equity_value AS equity"))
    )
    previous_equity = lag("equity").over(
        Window.partitionBy("account_id").orderBy("day")
    )
    return (
        daily.withColumn("gain", try_divide("equity", previous_equity) - 1)
        .groupBy("account_id")
        .agg(
            expr("count(gain) AS return_count"),
            expr("avg(gain) AS mean_return"),
            expr("stddev_samp(gain) AS return_stddev"),
        )
        .selectExpr(
            "*",
            f"if(return_stddev >= {MIN_RETURN_STDDEV}, mean_return / return_stddev * sqrt({periods_per_year}), NULL) AS sharpe",
        )
    )


def max_drawdown(points: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each account's maximum drawdown from a positive running peak, and the earliest trough that reached it."""
    valid_points = _filter_valid_points(points, as_of)
    per_timestamp = valid_points.groupBy("account_id", "time").agg(
        expr("min(equity_value) AS trough_equity"),
        expr("max(equity_value) AS peak_equity"),
    )
    drawdown_struct = "struct(drawdown AS max_drawdown, time AS trough_time, trough_equity, peak_equity)"
    return (
        running(
            per_timestamp,
            ["account_id"],
            ["time"],
            {"peak_equity": "max"},
            like=valid_points,
        )
        .filter("peak_equity > 0")
        .withColumn("drawdown", expr("1 - trough_equity / peak_equity"))
        .groupBy("account_id")
        .agg(expr(f"min_by({drawdown_struct}, struct(-drawdown, time)) AS deepest"))
        .selectExpr("account_id", "deepest.*")
    )


def _group_by_hour(points: DataFrame, as_of: datetime, days: int) -> GroupedData:
    recent = points.filter(in_lookback_window(as_of, days * DAY, include_start=False))
    return recent.groupBy("account_id", bucket_start("time", HOUR).alias("hour_start"))


def _filter_valid_points(points: DataFrame, as_of: datetime) -> DataFrame:
    return points.filter(at_or_before(as_of)).filter("equity_value IS NOT NULL")
