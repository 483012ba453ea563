"""Queries that ingest quotes, history and advice from raw responses and report on their sources."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import advice, history, quotes
from tickloom.operators import backfill, consensus, scorecard, signals
from tickloom.operators.candles import OHLCV
from tickloom.operators.profiling import quantile_report
from tickloom.operators.universe import get_watched_tickers
from tickloom.plans.defaults import AS_OF, create_empty_warehouse, read_inputs
from tickloom.sources.history import history_entries
from tickloom.sources.payloads import filter_valid_entries
from tickloom.sources.quotes import batch_entries, quote_entries
from tickloom.sources.warehouse import read_input

_ITEM_COLUMNS = ("payload_id", "item_no", "time", "ticker")


def quote_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the quote responses from six sources into typed readings."""
    return quotes.store_readings(create_empty_warehouse(spark, data_dir))


def quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one median-price bar per ticker and poll, inserting it unless one exists for that ticker and time."""
    bars = quotes.ingest_quotes(create_empty_warehouse(spark, data_dir))
    return bars.selectExpr(
        "ticker", "time", *OHLCV, "change", "change_pct", "sources_used", "inserted"
    )


def multi_source_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean batch price per ticker and poll, with details from the preferred source."""
    return quotes.merge_batch_quotes(create_empty_warehouse(spark, data_dir))


def ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the outcome of every quote and history response."""
    return quotes.log_responses(create_empty_warehouse(spark, data_dir), AS_OF)


def recent_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 400 quote and 300 history entries from the ingest log."""
    warehouse = create_empty_warehouse(spark, data_dir)
    quotes.log_responses(warehouse, AS_OF)
    return quotes.recent_log(warehouse)


def source_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's deviation from the median price of its poll."""
    readings = filter_valid_entries(
        quote_entries(read_input(spark, data_dir, "payloads"))
    )
    return consensus.source_deviation(consensus.median_consensus(readings))


def source_deviation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of each source's absolute percentage deviation, over polls with at least two sources."""
    deviations = source_deviation(spark, data_dir).filter("source_count >= 2")
    return quantile_report(deviations, ["source"], "abs(delta_pct)", "reading_count")


def source_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tickers served by each source and the tickers without a price, per quote poll."""
    return consensus.source_stats(
        quote_entries(read_input(spark, data_dir, "payloads"))
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of watched tickers that each batch source covers per poll."""
    payloads, settings = read_inputs(spark, data_dir, "payloads", "account_settings")
    return consensus.source_coverage(
        batch_entries(payloads), get_watched_tickers(settings)
    )


def history_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the history responses from four sources into typed bars."""
    valid_bars = filter_valid_entries(
        history_entries(read_input(spark, data_dir, "payloads"), AS_OF)
    )
    return valid_bars.selectExpr("payload_id", "source", "ticker", "time", *OHLCV)


def history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 30 days of history per ticker from the first source with data."""
    selected_bars = history.load_history(create_empty_warehouse(spark, data_dir), AS_OF)
    return selected_bars.selectExpr("ticker", "time", "source", *OHLCV, "inserted")


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing bars over a 60-day window using all history sources."""
    return history.backfill_history(create_empty_warehouse(spark, data_dir), AS_OF)


def history_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and report the bars received and inserted per ticker and source."""
    warehouse = create_empty_warehouse(spark, data_dir)
    history.backfill_history(warehouse, AS_OF)
    return warehouse.read("history_log").drop("time", "job")


def backfill_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers with insufficient recent history and request a backfill for the five sparsest."""
    return history.scan_for_backfill(create_empty_warehouse(spark, data_dir), AS_OF)


def backfill_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-day request ranges for tickers with sparse history, reporting the bars already stored in each."""
    bars, settings = read_inputs(spark, data_dir, "bars", "account_settings")
    return backfill.build_request_ranges(
        backfill.find_sparse_tickers(bars, get_watched_tickers(settings), AS_OF),
        bars,
        AS_OF,
    )


def pick_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, validate and store stock picks from free-text replies."""
    items = advice.ingest_advice(create_empty_warehouse(spark, data_dir), ["picks"])
    return items.selectExpr(*_ITEM_COLUMNS, "expected_gain", "sentiment", "reason")


def sentiment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, validate and store per-ticker sentiment from free-text replies."""
    items = advice.ingest_advice(create_empty_warehouse(spark, data_dir), ["sentiment"])
    return items.selectExpr(*_ITEM_COLUMNS, "sentiment", "reason AS explanation")


def recommendation_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ranked recommendations from JSON arrays, either top-level or nested in chat responses."""
    items = advice.ingest_advice(
        create_empty_warehouse(spark, data_dir), ["recommendations"]
    )
    return items.selectExpr(*_ITEM_COLUMNS, "score", "reason")


def signal_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 entries of each signal feed."""
    return signals.build_signal_feed(read_input(spark, data_dir, "signals"), AS_OF)


def advice_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each signal feed by week on how well it predicted price moves over the next seven days."""
    return scorecard.build_signal_scorecard(
        *read_inputs(spark, data_dir, "signals", "bars"), AS_OF
    )


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker universe with its watched, held and advised flags."""
    return advice.publish_universe(create_empty_warehouse(spark, data_dir), AS_OF)
