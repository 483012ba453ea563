"""Manual, emergency and closing orders. These functions only build order rows; nothing is sent to a broker."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit, sha2, when

from tickloom.functions import json
from tickloom.functions.times import HOUR, elapsed, timestamp_literal, at_or_before
from tickloom.operators.prices import with_latest_price
from tickloom.operators.ranking import last_per_key, top_n_per_key
from tickloom.operators.trades import FEE

OPEN_STATUSES = ("PENDING", "SUBMITTED", "PARTIALLY_FILLED")
CANCELABLE_STATUSES = ("PENDING", "SUBMITTED")
EXCLUSION_REASON = "Symbol in exclusion list"
EMERGENCY_REASON = "Emergency action"
DEFAULT_REASON = "No reason provided"
STOP_ALL = "STOP_ALL_TRADING"
CANCEL_ALL = "CANCEL_ALL_ORDERS"
CLOSE_ALL = "CLOSE_ALL_POSITIONS"
# Reason codes for issued orders.
FORECAST = "forecast"
MAX_HOLD_TIME = "max_hold_time"
EMERGENCY_CLOSE = "emergency_close"
DEFAULT_MAX_HOLD_HOURS = 4
MAX_HISTORY_ORDERS = 500

_CLOSING_ORDER_EXPRS = (
    "if(side = 'short', 'buy', 'sell') AS side",
    "abs(bigint(qty)) AS qty",
)


def active_orders(orders: DataFrame, bars: DataFrame, as_of: datetime) -> DataFrame:
    """Return the open manual orders, valued at the latest price."""
    return with_latest_price(
        orders.filter(f"status IN {OPEN_STATUSES}"), bars, as_of
    ).selectExpr(
        "order_id",
        "account_id",
        "ticker",
        "side",
        "quantity",
        "coalesce(filled_qty, 0) AS filled_qty",
        "status",
        "coalesce(submitted_at, filled_at, created_at) AS updated_at",
        "quantity * price AS estimated_value",
        f"{FEE}D AS fees",
    )


def reject_excluded_orders(orders: DataFrame, settings: DataFrame) -> DataFrame:
    """Return all orders, marking pending ones as rejected if their ticker is on the account's exclusion list."""
    exclusions = settings.selectExpr(
        "account_id",
        "explode(array_distinct(excluded_tickers)) AS ticker",
        "true AS excluded",
    )
    should_reject = expr("excluded AND status = 'PENDING'")
    updates = {"status": lit("REJECTED"), "rejection_reason": lit(EXCLUSION_REASON)}
    flagged = orders.join(exclusions, ["account_id", "ticker"], "left")
    return _update_where(flagged, should_reject, updates).drop("excluded")


def to_pending_orders(df: DataFrame, reason: str) -> DataFrame:
    """Mark the rows as pending market orders with the given ``reason``."""
    return df.withColumns(
        {"order_type": lit("MARKET"), "status": lit("PENDING"), "reason": lit(reason)}
    )


def get_emergency_requests(settings: DataFrame) -> DataFrame:
    """Return each account's confirmed ``action`` (unvalidated) and ``reason``. ``document`` is a hash of the JSON."""
    confirmed = json.with_parsed_json(settings, "emergency_action").filter(
        json.is_true("members.confirmed")
    )
    return confirmed.select(
        "account_id",
        sha2("emergency_action", 256).alias("document"),
        json.string("members.action").alias("action"),
        coalesce(json.string("members.reason"), lit(DEFAULT_REASON)).alias("reason"),
    )


def with_request_ids(
    requests: DataFrame, previous_requests: DataFrame, log: DataFrame
) -> DataFrame:
    """Add ``request_id`` to the output of `get_emergency_requests`.

    A request keeps its id if its document is in ``previous_requests``, those active at the last check. Any other is
    new, even if its text was used before, so its id also includes the account's entry count in ``log``.
    """
    log_counts = log.groupBy("account_id").agg(expr("count(*) AS logged"))
    return (
        requests.join(
            previous_requests.select("account_id", "document", "request_id"),
            ["account_id", "document"],
            "left",
        )
        .join(log_counts, "account_id", "left")
        .withColumn(
            "request_id",
            expr("coalesce(request_id, concat(document, '-', coalesce(logged, 0)))"),
        )
        .drop("logged")
    )


def cancel_open_orders(
    orders: DataFrame, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Return all orders, canceling those with no fills in requesting accounts and tagging them with the request id."""
    should_cancel = expr(f"asked_by IS NOT NULL AND status IN {CANCELABLE_STATUSES}")
    updates = {
        "status": lit("CANCELED"),
        "canceled_at": timestamp_literal(as_of),
        "cancel_reason": lit(EMERGENCY_REASON),
        "request_id": col("asked_by"),
    }
    flagged = orders.join(
        requests.selectExpr("account_id", "request_id AS asked_by"),
        "account_id",
        "left",
    )
    return _update_where(flagged, should_cancel, updates).drop("asked_by")


def build_liquidation_orders(
    holdings: DataFrame, requests: DataFrame, bars: DataFrame, as_of: datetime
) -> DataFrame:
    """Build a pending closing order for each holding of a requesting account, tagged with the request id."""
    holdings_to_close = holdings.filter("qty != 0").join(
        requests.select("account_id", "request_id"), "account_id"
    )
    priced = with_latest_price(
        holdings_to_close.selectExpr(
            "account_id", "request_id", "ticker", *_CLOSING_ORDER_EXPRS
        ),
        bars,
        as_of,
    )
    return to_pending_orders(
        priced.withColumns(
            {"notional": expr("qty * price"), "time": timestamp_literal(as_of)}
        ),
        EMERGENCY_CLOSE,
    )


def build_expiry_orders(
    holdings: DataFrame, trades: DataFrame, settings: DataFrame, as_of: datetime
) -> DataFrame:
    """Build a closing order for each holding that has reached its account's maximum hold time.

    Hold time is measured from the latest buy for a long holding and from the latest sell for a short one.
    """
    entry_times = (
        trades.filter(at_or_before(as_of))
        .filter("side IN ('buy', 'sell')")
        .groupBy(
            "account_id", "ticker", expr("if(side = 'buy', 'sell', 'buy') AS side")
        )
        .agg(expr("max(time) AS entry_time"))
    )
    return (
        holdings.filter("qty != 0")
        .selectExpr("account_id", "ticker", *_CLOSING_ORDER_EXPRS)
        .join(entry_times, ["account_id", "ticker", "side"])
        .withColumn("hours_held", elapsed("entry_time", timestamp_literal(as_of), HOUR))
        .join(settings.selectExpr("account_id", "max_hold_hours"), "account_id", "left")
        .filter(f"hours_held >= coalesce(max_hold_hours, {DEFAULT_MAX_HOLD_HOURS})")
        .drop("max_hold_hours")
    )


def exclude_already_issued(
    expiry_orders: DataFrame, issued_orders: DataFrame
) -> DataFrame:
    """Filter the output of `build_expiry_orders` to holdings with no closing order issued since their entry time."""
    join_keys = ["account_id", "ticker", "side"]
    closing_orders = issued_orders.filter(
        col("reason").isin(MAX_HOLD_TIME, EMERGENCY_CLOSE)
    )
    latest_times = closing_orders.groupBy(join_keys).agg(
        expr("max(time) AS last_closing")
    )
    return (
        expiry_orders.join(latest_times, join_keys, "left")
        .filter("(last_closing >= entry_time) IS NOT TRUE")
        .drop("last_closing")
    )


def find_superseded_orders(
    issued_orders: DataFrame, closing_orders: DataFrame
) -> DataFrame:
    """Return the pending closing orders superseded by ``closing_orders``; filling both would close a holding twice."""
    pending = issued_orders.filter(
        (col("status") == "PENDING")
        & col("reason").isin(MAX_HOLD_TIME, EMERGENCY_CLOSE)
    )
    return pending.join(
        closing_orders, ["account_id", "ticker"], "left_semi"
    ).withColumn("status", lit("SUPERSEDED"))


def get_closed_order_history(
    order_records: DataFrame, limit: int = 50, ticker: str | None = None
) -> DataFrame:
    """Return the latest version of each account's most recent closed broker orders, optionally for one ticker."""
    latest_versions = last_per_key(
        order_records,
        ["account_id", "broker_order_id"],
        ["poll_time", "payload_id", "position"],
    )
    if ticker is not None:
        latest_versions = latest_versions.filter(col("ticker") == ticker.upper())
    newest_first = [desc("filled_at"), "broker_order_id"]
    recent_orders = top_n_per_key(
        latest_versions, ["account_id"], newest_first, min(limit, MAX_HISTORY_ORDERS)
    )
    detail_columns = (
        "ticker",
        "side",
        "quantity",
        "price",
        "filled_at",
        "status",
        "order_type",
    )
    return recent_orders.selectExpr(
        "account_id", "place", "broker_order_id", *detail_columns
    )


def _update_where(
    df: DataFrame, condition: Column, updates: dict[str, Column]
) -> DataFrame:
    """Apply ``updates`` to rows matching ``condition``. Other rows keep their values, with null in any new column."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(
                col(name) if name in df.columns else None
            )
            for name, value in updates.items()
        }
    )
