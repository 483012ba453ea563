"""Jobs that ingest advisor signals and maintain the universe of tracked tickers."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from tickloom.operators.portfolio import get_latest_holdings
from tickloom.operators.signals import FEEDS
from tickloom.operators.universe import (
    tag_with_reason,
    merge_universes,
    build_ticker_universe,
)
from tickloom.session import run_concurrently, materialize
from tickloom.sources.advice import PARSERS
from tickloom.sources.payloads import summarize_outcomes, filter_valid_entries
from tickloom.sources.serial_ids import append_numbered
from tickloom.sources.warehouse import Warehouse


def ingest_advice(
    warehouse: Warehouse, feeds: Sequence[str] = FEEDS, since: date | None = None
) -> DataFrame:
    """Append valid signals from advisor responses, log each response, and add new tickers to the universe."""
    parsed_feeds = (
        PARSERS[feed](warehouse.payloads(since)) for feed in dict.fromkeys(feeds)
    )
    entries = materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parsed_feeds)
    )
    signals = filter_valid_entries(entries).withColumnRenamed("kind", "feed")
    universe_table = warehouse["universe"]
    run_concurrently(
        warehouse.spark,
        lambda: append_numbered(
            warehouse["signals"], signals, ["payload_id", "item_no"]
        ),
        lambda: warehouse["advice_log"].append_new(summarize_outcomes(entries)),
        lambda: universe_table.publish(
            merge_universes(universe_table.read(), tag_with_reason(signals, "advised"))
        ),
    )
    return signals


def publish_universe(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Replace the universe with the tickers that are watched, held or advised."""
    holdings = get_latest_holdings(warehouse.read("position_history"), as_of)
    tickers = build_ticker_universe(
        warehouse.read("account_settings"), holdings, warehouse.read("signals"), as_of
    )
    return warehouse["universe"].publish(tickers)
