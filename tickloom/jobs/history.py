"""Jobs that load historical bars and find tickers that need a backfill. Existing bars are never modified.

``since`` limits a run to polls with responses landed on or after that UTC date.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tickloom.functions.times import DAY, timestamp_literal
from tickloom.operators import backfill
from tickloom.operators.candles import OHLCV
from tickloom.operators.universe import get_watched_tickers
from tickloom.session import run_concurrently, materialize
from tickloom.sources.history import history_entries
from tickloom.sources.payloads import filter_valid_entries
from tickloom.sources.warehouse import Warehouse

DEFAULT_LOAD_DAYS = 30


def load_history(
    warehouse: Warehouse,
    as_of: datetime,
    days: int = DEFAULT_LOAD_DAYS,
    since: date | None = None,
) -> DataFrame:
    """Load each ticker's recent history from the highest-priority source that has data."""
    entries, selected_bars = select_history_bars(warehouse, as_of, days, since)
    store_history(warehouse, "load", entries, selected_bars, as_of)
    return selected_bars


def select_history_bars(
    warehouse: Warehouse, as_of: datetime, days: int, since: date | None
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed responses and the bars selected for `load_history`, with new bars flagged. Writes nothing."""
    intraday_payloads = warehouse.payloads(since).filter(
        f"source IN {backfill.INTRADAY_SOURCES}"
    )
    entries = materialize(history_entries(intraday_payloads, as_of, days))
    existing_bars = warehouse["bars"].read(as_of - days * DAY, as_of)
    return entries, materialize(
        backfill.flag_new_bars(
            backfill.select_preferred_series(filter_valid_entries(entries)),
            existing_bars,
        )
    )


def backfill_history(
    warehouse: Warehouse,
    as_of: datetime,
    days: int = backfill.BACKFILL_DAYS,
    tickers: Sequence[str] | None = None,
    since: date | None = None,
) -> DataFrame:
    """Backfill individual missing bars from all sources, and return the merged series for the requested tickers."""
    payloads = warehouse.payloads(since)
    if tickers is not None:
        payloads = payloads.filter(col("ticker").isin(list(tickers)))
    entries = materialize(history_entries(payloads, as_of, days))
    existing_bars = warehouse["bars"].read(as_of - days * DAY, as_of)
    merged_bars = materialize(
        backfill.flag_new_bars(
            backfill.merge_by_source_priority(filter_valid_entries(entries)),
            existing_bars,
        )
    )
    store_history(warehouse, "backfill", entries, merged_bars, as_of)
    matched_bars = existing_bars.join(
        entries.selectExpr("ticker").distinct(), "ticker", "left_semi"
    )
    new_bars = merged_bars.filter("inserted").selectExpr(
        "ticker", "time", "source AS origin", *OHLCV
    )
    return matched_bars.selectExpr(
        "ticker", "time", "'stored' AS origin", *OHLCV
    ).unionByName(new_bars)


def store_history(
    warehouse: Warehouse,
    job_name: str,
    entries: DataFrame,
    selected_bars: DataFrame,
    as_of: datetime,
) -> None:
    """Log valid and inserted bar counts per source, then append the ``selected_bars`` flagged as ``inserted``.

    The log is written first, because a run that resumes after the append would no longer see those bars as new.
    """
    new_bars = selected_bars.filter("inserted")
    ticker_entries = entries.filter("ticker IS NOT NULL").selectExpr(
        "ticker", "source", "payload_id", "problem", "valid"
    )
    source_stats = (
        ticker_entries.unionByName(
            new_bars.selectExpr("ticker", "source", "inserted"),
            allowMissingColumns=True,
        )
        .groupBy("ticker", "source")
        .agg(
            expr("if(bool_or(valid), 'ok', max_by(problem, payload_id)) AS status"),
            expr("count_if(valid) AS offered"),
            expr("count_if(inserted) AS inserted"),
        )
    )
    failed_tickers = (
        ticker_entries.groupBy("ticker")
        .agg(expr("count_if(valid) AS offered"))
        .filter("offered = 0")
    )
    log_entries = source_stats.unionByName(
        failed_tickers.selectExpr(
            "*", "'*' AS source", "'failed_all' AS status", "0L AS inserted"
        )
    )
    warehouse["history_log"].append_new(
        log_entries.withColumns(
            {"time": timestamp_literal(as_of), "job": lit(job_name)}
        )
    )
    warehouse["bars"].append(new_bars)


def scan_for_backfill(
    warehouse: Warehouse,
    as_of: datetime,
    min_bars: int = backfill.MIN_BARS,
    budget: int = backfill.BACKFILLS_PER_SCAN,
    days: int = backfill.BACKFILL_DAYS,
) -> DataFrame:
    """Rank the tickers with insufficient recent history and request a backfill for the sparsest."""
    watched_tickers = get_watched_tickers(warehouse.read("account_settings"))
    sparse_tickers = backfill.find_sparse_tickers(
        warehouse.read("bars"), watched_tickers, as_of, min_bars=min_bars
    )
    ranked_tickers = backfill.prioritize_backfills(sparse_tickers, budget)
    scan_results = ranked_tickers.withColumns(
        {"time": timestamp_literal(as_of), "days": lit(days)}
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse["backfill_requests"].append_new(
            scan_results.filter("triggered")
        ),
        lambda: warehouse["backfill_scans"].append_new(scan_results),
    )
    return ranked_tickers
