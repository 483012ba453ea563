"""Emergency actions, processed exactly once regardless of how often or when a job is rerun.

Every order that a request issues or cancels is tagged with the request ID. A resumed run uses the ID to avoid
duplicates and log the correct order count. The log entry is written last and marks the request as processed.

Every run reloads settings and manual orders from the input tables. Stops and cancellations are stored separately
as amendments, so they do not mask requests or orders that arrive later.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, when

from tickloom.functions.times import as_utc, timestamp_literal
from tickloom.jobs.prices import pricing_bars
from tickloom.operators import orders
from tickloom.operators.portfolio import get_latest_holdings
from tickloom.operators.ranking import top_n_per_key
from tickloom.session import run_concurrently, materialize
from tickloom.sources.warehouse import Warehouse

LOG_DISPLAY_LIMIT = 50

_REQUEST_KEYS = ["account_id", "request_id"]


def handle_emergencies(
    warehouse: Warehouse, as_of: datetime, actions: Sequence[str] | None = None
) -> DataFrame:
    """Process confirmed stop, cancel and close requests, optionally filtered by ``actions``, and return the full log.

    A request document counts as one request while it is unchanged. Once a run has seen it cleared or replaced, the
    same text counts as a new request. A stop stays in effect until a run finds no confirmed request for the account.
    """
    log_table, requests = warehouse["emergency_log"], _sync_requests(warehouse)
    if actions is not None:
        requests = requests.filter(col("action").isin(*actions))
    requests = materialize(requests.join(log_table.read(), _REQUEST_KEYS, "left_anti"))
    is_known_action = col("action").isin(*_HANDLERS)
    requested_actions = [
        action
        for (action,) in requests.filter(is_known_action)
        .select("action")
        .distinct()
        .collect()
    ]

    def make_task(action: str):
        return lambda: _HANDLERS[action](
            warehouse, requests.filter(col("action") == action), as_of
        )

    run_concurrently(warehouse.spark, *map(make_task, requested_actions))
    order_request_keys = (
        warehouse.read("orders")
        .select(_REQUEST_KEYS)
        .union(warehouse.read("manual_orders").select(_REQUEST_KEYS))
    )
    order_counts = order_request_keys.groupBy(_REQUEST_KEYS).agg(
        expr("count(*) AS order_count")
    )
    outcome_columns = {
        "time": timestamp_literal(as_of),
        "status": when(is_known_action, "success").otherwise("unknown_action"),
    }
    log_table.append(
        requests.join(order_counts, _REQUEST_KEYS, "left")
        .fillna(0, "order_count")
        .withColumns(outcome_columns)
    )
    latest_entries = top_n_per_key(
        log_table.read(),
        ["account_id"],
        [desc("time"), "request_id"],
        LOG_DISPLAY_LIMIT,
    )
    warehouse["recent_emergencies"].publish(latest_entries)
    return log_table.read()


def emergency_cancel(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Cancel open manual orders for accounts with a confirmed cancel request, and return all manual orders."""
    handle_emergencies(warehouse, as_of, [orders.CANCEL_ALL])
    return warehouse["manual_orders"].read()


def emergency_liquidate(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Liquidate all holdings of accounts with a confirmed close request, and return the orders for active requests."""
    handle_emergencies(warehouse, as_of, [orders.CLOSE_ALL])
    return warehouse.read("orders").join(
        warehouse.read("standing_requests"), _REQUEST_KEYS, "left_semi"
    )


def _sync_requests(warehouse: Warehouse) -> DataFrame:
    """Publish the active requests with their IDs, and clear the stops of accounts with no active request."""
    settings_table = warehouse["account_settings"]
    requests_table = warehouse["standing_requests"]
    confirmed_requests = orders.get_emergency_requests(settings_table.read())
    requests = requests_table.publish(
        orders.with_request_ids(
            confirmed_requests, requests_table.read(), warehouse.read("emergency_log")
        )
    )
    if settings_table.amendments.exists():
        settings_table.amendments.publish(
            settings_table.amendments.read().join(requests, "account_id", "left_semi")
        )
    return requests


def _stop_trading(warehouse: Warehouse, requests: DataFrame, as_of: datetime) -> None:
    stops = requests.selectExpr(
        "account_id", "false AS enabled", "true AS emergency_stop"
    )
    warehouse["account_settings"].amendments.upsert(stops)


def _cancel_orders(warehouse: Warehouse, requests: DataFrame, as_of: datetime) -> None:
    table = warehouse["manual_orders"]
    table.amendments.upsert(
        orders.cancel_open_orders(table.read(), requests, as_of).filter(
            "request_id IS NOT NULL"
        )
    )


def _close_positions(
    warehouse: Warehouse, requests: DataFrame, as_of: datetime
) -> None:
    """Upsert closing orders, superseding earlier ones first so an interrupted run never leaves two pending per holding."""
    table = warehouse["orders"]
    bars = pricing_bars(warehouse, {as_utc(as_of).date()})
    closing_orders = orders.build_liquidation_orders(
        get_latest_holdings(warehouse.read("position_history"), as_of),
        requests,
        bars,
        as_of,
    )
    if table.exists():
        closing_orders = materialize(
            closing_orders.join(table.read(), [*_REQUEST_KEYS, "ticker"], "left_anti")
        )
        table.upsert(orders.find_superseded_orders(table.read(), closing_orders))
    table.upsert(closing_orders)


_HANDLERS = {
    orders.STOP_ALL: _stop_trading,
    orders.CANCEL_ALL: _cancel_orders,
    orders.CLOSE_ALL: _close_positions,
}
