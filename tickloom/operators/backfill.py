"""Detect gaps in stored bars and select historical data to backfill them."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    expr,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)

from tickloom.functions.times import (
    DAY,
    timestamp_literal,
    in_lookback_window,
    to_micros,
)
from tickloom.operators.ranking import first_per_key, with_global_row_number
from tickloom.session import materialize

# A ticker has sufficient coverage with at least `MIN_BARS` bars in the last `COVERAGE_DAYS` days.
COVERAGE_DAYS = 14
MIN_BARS = 150
# If no ticker has sufficient coverage, training falls back to the top N tickers by bar count.
DEGRADED_TICKERS = 5

BACKFILL_DAYS = 60
BACKFILLS_PER_SCAN = 5
REQUEST_SPAN = 5 * DAY
# History sources in priority order. Daily bars are used only for tickers with fewer than
# `DAILY_FALLBACK_THRESHOLD` intraday bars.
INTRADAY_SOURCES = ("flatfeed", "seriesfeed", "listfeed")
DAILY_SOURCE = "keyedfeed"
DAILY_FALLBACK_THRESHOLD = 100

BAR_KEY = ("ticker", "time")


class Coverage(NamedTuple):
    """Recent bar count, time range and ``included`` training flag per ticker, plus aggregate statistics."""

    tickers: DataFrame
    recent_rows: int
    eligible_rows: int
    longest: int
    degraded_mode: bool


def compute_coverage(
    bars: DataFrame,
    as_of: datetime,
    days: int = COVERAGE_DAYS,
    min_bars: int = MIN_BARS,
) -> Coverage:
    """Compute per-ticker coverage in a single scan.

    If no ticker has ``min_bars``, ``degraded_mode`` is set and the top `DEGRADED_TICKERS` by bar count are included.
    """
    observation = Observation()
    metrics = (
        "sum(row_count)",
        f"sum(if(row_count >= {min_bars}, row_count, 0))",
        "max(row_count)",
    )
    counts = materialize(
        bars.filter(in_lookback_window(as_of, days * DAY))
        .groupBy("ticker")
        .agg(
            expr("count(*) AS row_count"),
            expr("min(time) AS first_time"),
            expr("max(time) AS last_time"),
        )
        .observe(observation, *(expr(metric).alias(metric) for metric in metrics))
    )
    recent_rows, eligible_rows, max_row_count = (
        observation.get.get(metric) or 0 for metric in metrics
    )
    is_included = col("row_count") >= min_bars
    is_degraded = max_row_count < min_bars
    if is_degraded:
        top_counts = dict(
            counts.select("ticker", "row_count")
            .sort(desc("row_count"), "ticker")
            .take(DEGRADED_TICKERS)
        )
        is_included = col("ticker").isin(list(top_counts))
        eligible_rows = sum(top_counts.values())
    tickers = counts.withColumns(
        {"included": is_included, "degraded_mode": lit(is_degraded)}
    )
    return Coverage(tickers, recent_rows, eligible_rows, max_row_count, is_degraded)


def find_sparse_tickers(
    bars: DataFrame,
    universe: DataFrame,
    as_of: datetime,
    days: int = COVERAGE_DAYS,
    min_bars: int = MIN_BARS,
) -> DataFrame:
    """Return tickers in ``bars`` or ``universe`` with fewer than ``min_bars`` recent bars, including zero."""
    flagged = bars.select(
        "ticker", in_lookback_window(as_of, days * DAY).alias("recent")
    )
    combined = flagged.unionByName(universe.selectExpr("ticker", "false AS recent"))
    return (
        combined.groupBy("ticker")
        .agg(expr("count_if(recent) AS row_count"))
        .filter(f"row_count < {min_bars}")
    )


def prioritize_backfills(
    sparse_tickers: DataFrame, budget: int = BACKFILLS_PER_SCAN
) -> DataFrame:
    """Rank the output of `find_sparse_tickers` by ascending bar count and flag the first ``budget`` as ``triggered``."""
    ranked = with_global_row_number(sparse_tickers, ["row_count", "ticker"])
    remaining = ranked.limit(budget).selectExpr(f"int({budget} - count(*))").scalar()
    return ranked.withColumns(
        {"triggered": col("place") <= budget, "remaining_budget": remaining}
    )


def build_request_ranges(
    tickers: DataFrame,
    bars: DataFrame,
    as_of: datetime,
    period: timedelta = BACKFILL_DAYS * DAY,
    step: timedelta = REQUEST_SPAN,
) -> DataFrame:
    """Split the ``period`` before ``as_of`` into per-ticker request ranges of ``step`` and count stored bars in each.

    Ranges are start-inclusive and end-exclusive. The last one is clipped to ``as_of``.
    """
    if min(period, step) <= timedelta():
        raise ValueError("period and step must be positive")
    start_micros = unix_micros(timestamp_literal(as_of - period))
    stored_counts = (
        bars.filter(
            in_lookback_window(as_of, period) & (col("time") < timestamp_literal(as_of))
        )
        .select("ticker", (unix_micros("time") - start_micros).alias("age"))
        .groupBy("ticker", expr(f"int(age div {to_micros(step)}) + 1 AS range_no"))
        .count()
    )
    ranges = tickers.selectExpr(
        "ticker", f"explode(sequence(1, {-(-period // step)})) AS range_no"
    )
    end_micros = start_micros + col("range_no").cast("bigint") * to_micros(step)
    return ranges.join(stored_counts, ["ticker", "range_no"], "left").select(
        "ticker",
        "range_no",
        timestamp_micros(end_micros - to_micros(step)).alias("range_start"),
        least(timestamp_micros(end_micros), timestamp_literal(as_of)).alias(
            "range_end"
        ),
        expr("coalesce(count, 0) AS stored_bars"),
    )


def get_first_arrived_bars(candidate_bars: DataFrame) -> DataFrame:
    """Deduplicate bars by ticker and time, keeping the first to arrive."""
    return first_per_key(candidate_bars, BAR_KEY, ["payload_id", "position"])


def select_preferred_series(candidate_bars: DataFrame) -> DataFrame:
    """Select each ticker's full series from its highest-priority intraday source with data, without filling gaps."""
    ranked = candidate_bars.withColumn("rank", _rank(INTRADAY_SOURCES)).filter(
        "rank > 0"
    )
    best_ranks = ranked.groupBy("ticker").agg(F.min("rank").alias("rank"))
    return get_first_arrived_bars(
        ranked.join(best_ranks, ["ticker", "rank"], "left_semi").drop("rank")
    )


def merge_by_source_priority(
    candidate_bars: DataFrame, fallback_threshold: int = DAILY_FALLBACK_THRESHOLD
) -> DataFrame:
    """Deduplicate bars by ticker and time, keeping the one from the highest-priority source.

    Daily bars are used only for tickers with fewer than ``fallback_threshold`` intraday bars.
    """
    is_daily = col("source") == DAILY_SOURCE
    intraday = candidate_bars.filter(~is_daily)
    covered_tickers = (
        intraday.groupBy("ticker").count().filter(f"count >= {fallback_threshold}")
    )
    eligible_bars = intraday.unionByName(
        candidate_bars.filter(is_daily).join(covered_tickers, "ticker", "left_anti")
    )
    ranked = eligible_bars.withColumn("rank", _rank((*INTRADAY_SOURCES, DAILY_SOURCE)))
    return first_per_key(ranked, BAR_KEY, ["rank", "payload_id", "position"]).drop(
        "rank"
    )


def flag_new_bars(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``inserted``: true where ``stored`` has no bar for the ticker and time. Stored bars always take precedence."""
    existing_keys = stored.selectExpr(*BAR_KEY, "false AS inserted")
    return incoming.join(existing_keys, list(BAR_KEY), "left").fillna(True, "inserted")


def _rank(sources: Sequence[str]) -> Column:
    return array_position(lit(list(sources)), col("source"))
