"""Jobs that ingest quote responses. ``since`` limits a run to polls with responses landed on or after that date."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from tickloom.operators import consensus
from tickloom.operators.backfill import flag_new_bars
from tickloom.operators.ranking import last_per_key, max_timestamp, top_n_per_key
from tickloom.session import run_concurrently, materialize
from tickloom.sources.history import history_entries
from tickloom.sources.payloads import (
    ENVELOPE_COLUMNS,
    summarize_outcomes,
    filter_valid_entries,
    get_failed_ticker_outcomes,
)
from tickloom.sources.quotes import batch_entries, quote_entries
from tickloom.sources.warehouse import Warehouse

LOG_DISPLAY_LIMITS = {"quote": 400, "history": 300}


def ingest_quotes(warehouse: Warehouse, since: date | None = None) -> DataFrame:
    """Store one median-price bar per ticker and poll, and update the latest quotes, source stats and ingest log."""
    entries = materialize(quote_entries(warehouse.payloads(since)))
    bars_table = warehouse["bars"]

    def store_quotes() -> DataFrame:
        quotes = consensus.median_consensus(filter_valid_entries(entries)).withColumn(
            "close", col("price")
        )
        quotes = materialize(
            flag_new_bars(
                quotes, bars_table.read_dates(warehouse["payloads"].dates_of(entries))
            )
        )
        run_concurrently(
            warehouse.spark,
            lambda: bars_table.append(quotes.filter("inserted")),
            lambda: update_latest(warehouse, quotes),
        )
        return quotes

    quotes, _, _ = run_concurrently(
        warehouse.spark,
        store_quotes,
        lambda: append_to_log(warehouse, entries),
        lambda: warehouse["source_stats"].replace_dates(
            consensus.source_stats(entries)
        ),
    )
    return quotes


def store_readings(warehouse: Warehouse, since: date | None = None) -> DataFrame:
    """Store the latest reading per source, ticker and poll."""
    readings = materialize(
        consensus.deduplicate_readings(
            filter_valid_entries(quote_entries(warehouse.payloads(since)))
        )
    )
    warehouse["quote_readings"].replace_dates(readings)
    return readings


def merge_batch_quotes(warehouse: Warehouse, since: date | None = None) -> DataFrame:
    """Aggregate batch quotes into mean prices, publish the latest poll, and record each source's results."""
    entries = materialize(batch_entries(warehouse.payloads(since)))
    readings = filter_valid_entries(entries)

    def publish_latest_poll() -> None:
        latest_time, published_time = (
            max_timestamp(df, "poll_time")
            for df in (readings, warehouse.read("batch_quotes"))
        )
        if latest_time is not None and (
            published_time is None or latest_time >= published_time
        ):
            warehouse["batch_quotes"].publish(
                consensus.mean_consensus(
                    readings.filter(col("poll_time") == latest_time)
                )
            )

    run_concurrently(
        warehouse.spark,
        publish_latest_poll,
        lambda: warehouse["batch_results"].replace_dates(
            consensus.source_results(entries)
        ),
    )
    return consensus.mean_consensus(readings)


def log_responses(
    warehouse: Warehouse, as_of: datetime, since: date | None = None
) -> DataFrame:
    """Log the outcome of every quote and history response, and the tickers for which all sources failed."""
    payloads = warehouse.payloads(since)
    columns = (*ENVELOPE_COLUMNS, "ticker", "valid")
    quotes = quote_entries(payloads)
    history = history_entries(payloads, as_of)
    entries = materialize(
        quotes.selectExpr(*columns).unionByName(history.selectExpr(*columns))
    )
    append_to_log(warehouse, entries)
    return summarize_outcomes(entries)


def recent_log(warehouse: Warehouse) -> DataFrame:
    """Return the latest log entries of each kind, ranked from 1. The full log is left unchanged."""
    latest_first = [desc("poll_time"), desc("payload_id"), "ticker"]
    latest_entries = top_n_per_key(
        warehouse.read("ingest_log"),
        ["kind"],
        latest_first,
        max(LOG_DISPLAY_LIMITS.values()),
    )
    within_limit = " OR ".join(
        f"kind = '{kind}' AND place <= {limit}"
        for kind, limit in LOG_DISPLAY_LIMITS.items()
    )
    return latest_entries.filter(within_limit).drop("entry_id", "note")


def append_to_log(
    warehouse: Warehouse, entries: DataFrame, whole_polls: bool = True
) -> None:
    """Log each response once. Detecting tickers for which all sources failed requires complete polls (``whole_polls``)."""
    outcomes = summarize_outcomes(entries).withColumn(
        "entry_id", expr("string(payload_id)")
    )
    if whole_polls:
        entry_id = expr("concat_ws('/', kind, unix_micros(poll_time), ticker)")
        outcomes = outcomes.unionByName(
            get_failed_ticker_outcomes(entries).withColumn("entry_id", entry_id),
            allowMissingColumns=True,
        )
    warehouse["ingest_log"].append_new(outcomes)


def update_latest(warehouse: Warehouse, quotes: DataFrame) -> None:
    """Upsert the latest quote per ticker. An incoming quote replaces one from the same poll, but never a later one."""
    table = warehouse["latest_quotes"]
    combined_quotes = table.conform(quotes, "true AS fresh").unionByName(
        table.conform(table.read(), "false AS fresh")
    )
    table.publish(last_per_key(combined_quotes, ["ticker"], ["time", "fresh"]))
