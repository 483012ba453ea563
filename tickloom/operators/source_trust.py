"""Downgrade quote sources that repeatedly deviate from the consensus, and recompute poll prices without them."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, sort_array

from tickloom.functions.times import DAY, to_micros
from tickloom.operators.consensus import QUOTE_SOURCES, source_deviation
from tickloom.session import materialize


@dataclass(frozen=True)
class DriftTolerance:
    """Thresholds for detecting source drift.

    A reading is compared if its poll has at least ``min_sources`` sources, and is an outlier if it deviates from
    their median by more than ``threshold``. A source is downgraded at a poll if it had at least ``min_strays``
    outliers in the preceding ``period``, and they made up more than ``share`` of its compared readings.
    """

    threshold: float = 0.005
    period: timedelta = DAY
    share: float = 0.25
    min_strays: int = 2
    min_sources: int = 3

    def __post_init__(self):
        if self.threshold < 0 or self.period <= timedelta() or not 0 <= self.share <= 1:
            raise ValueError(
                "the threshold must not be negative, the period must be positive and the share 0 to 1"
            )


def source_drift(
    quotes: DataFrame, tolerance: DriftTolerance = DriftTolerance()
) -> DataFrame:
    """Return rolling ``compared`` and ``strayed`` (outlier) counts and a ``downgraded`` flag per poll and source.

    ``quotes`` holds consensus quotes. Readings are always compared with the median of all sources, so a downgraded
    source can recover. Counts are pre-aggregated per poll, and each window partition covers two periods of one
    source, so task size does not grow with the history.
    """
    period_micros = to_micros(tolerance.period)
    readings = source_deviation(quotes).filter(
        f"source_count >= {tolerance.min_sources}"
    )
    is_outlier_sql = f"int(round(abs(delta_pct), 9) > {tolerance.threshold!r}D)"
    all_poll_sources = quotes.selectExpr(
        "time AS poll_time", f"explode(array{QUOTE_SOURCES}) AS source"
    )
    lookback_window_sql = f"(PARTITION BY source, block ORDER BY at RANGE BETWEEN {period_micros} PRECEDING AND 1 PRECEDING)"
    return (
        readings.selectExpr(
            "poll_time", "source", "1 AS compared", f"{is_outlier_sql} AS strayed"
        )
        .unionByName(all_poll_sources, allowMissingColumns=True)
        .groupBy("poll_time", "source")
        .agg(expr("sum(compared) AS compared"), expr("sum(strayed) AS strayed"))
        .selectExpr(
            "*", "unix_micros(poll_time) AS at", "explode(array(0, 1)) AS ahead"
        )
        .withColumn(
            "block",
            expr(f"(at - pmod(at, {period_micros})) div {period_micros} + ahead"),
        )
        .withColumns(
            {
                name: expr(f"coalesce(sum({name}) OVER {lookback_window_sql}, 0)")
                for name in ("compared", "strayed")
            }
        )
        .filter("ahead = 0")
        .selectExpr(
            "poll_time",
            "source",
            "compared",
            "strayed",
            f"strayed >= {tolerance.min_strays} AND strayed > {tolerance.share!r}D * compared AS downgraded",
        )
    )


def compute_trusted_prices(quotes: DataFrame, drift: DataFrame) -> DataFrame:
    """Return each consensus quote's ``excluded_sources``, and the count and median price of its remaining readings."""
    downgraded_sources = (
        drift.filter("downgraded")
        .groupBy("poll_time")
        .agg(collect_set("source").alias("downgraded"))
    )
    return (
        quotes.selectExpr(
            "time AS poll_time", "ticker", "price AS median_price", "deviations"
        )
        .join(materialize(downgraded_sources), "poll_time", "left")
        .withColumn(
            "excluded",
            expr(
                "sort_array(array_intersect(deviations.source, coalesce(downgraded, array())))"
            ),
        )
        .withColumn(
            "kept",
            expr(
                "filter(deviations, reading -> NOT array_contains(excluded, reading.source))"
            ),
        )
        .withColumn("kept", sort_array("kept.price"))
        .selectExpr(
            "poll_time",
            "ticker",
            "median_price",
            "array_join(excluded, ',') AS excluded_sources",
            "size(kept) AS trusted_count",
            "(get(kept, int((size(kept) - 1) / 2)) + get(kept, int(size(kept) / 2))) / 2 AS trusted_price",
        )
    )
