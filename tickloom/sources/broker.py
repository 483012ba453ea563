"""Parse positions, account metrics and closed orders from broker responses, which often encode numbers as strings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, map_contains_key, when

from tickloom.functions import json
from tickloom.functions.times import from_iso
from tickloom.operators.ranking import last_per_key
from tickloom.sources.payloads import ENVELOPE_COLUMNS, ERROR_STATUSES, decode

# Maps account column names to the broker's field names.
ACCOUNT_NUMERIC_FIELDS = {
    "portfolio_value": "portfolio_value",
    "cash": "cash",
    "buying_power": "buying_power",
    "equity": "equity",
    "day_trade_buying_power": "daytrading_buying_power",
    "daytrade_count": "daytrade_count",
}
ACCOUNT_FLAGS = ("trading_blocked", "account_blocked", "pattern_day_trader")
POSITION_NUMERIC_FIELDS = (
    "avg_entry_price",
    "current_price",
    "market_value",
    "cost_basis",
    "unrealized_pl",
    "unrealized_plpc",
)


def account_entries(payloads: DataFrame, distinct: bool = True) -> DataFrame:
    """Parse each 'account' response into one entry. Missing numeric fields default to 0; invalid ones become null.

    An entry is ``well_formed`` if it has an account ID and its body is a non-empty JSON object. It is ``valid`` if
    it also has no invalid numeric fields.
    """
    numeric_columns = {
        name: when(
            map_contains_key("members", field), json.as_double(f"members.{field}")
        ).otherwise(0.0)
        for name, field in ACCOUNT_NUMERIC_FIELDS.items()
    }
    flags = {name: json.is_true(f"members.{name}") for name in ACCOUNT_FLAGS}
    all_numeric = " AND ".join(f"{name} IS NOT NULL" for name in ACCOUNT_NUMERIC_FIELDS)
    return (
        decode(payloads, "account", distinct)
        .withColumns(
            {
                **numeric_columns,
                **flags,
                "equity_point": map_contains_key("members", "equity"),
            }
        )
        .withColumn(
            "well_formed",
            expr("coalesce(account_id IS NOT NULL AND size(members) > 0, false)"),
        )
        .selectExpr(
            "*",
            f"well_formed AND {all_numeric} AS valid",
            "poll_time AS time",
            "int(NULL) AS position",
        )
        .withColumn("daytrade_count", expr("try_cast(daytrade_count AS INT)"))
        .drop("body", "members", "elements")
    )


def position_entries(payloads: DataFrame) -> DataFrame:
    """Parse 'positions' responses into entries. Valid entries have a symbol; invalid numeric fields become null."""
    return _parse_positions(_decode_lists(payloads, "positions"))


def get_latest_position_entries(payloads: DataFrame) -> DataFrame:
    """Return `position_entries` for each account's latest well-formed response, even if it is an empty list."""
    responses = _decode_lists(payloads, "positions", distinct=False).filter(
        "well_formed"
    )
    return _parse_positions(
        last_per_key(responses, ["account_id"], ["poll_time", "payload_id"])
    )


def order_entries(payloads: DataFrame) -> DataFrame:
    """Parse 'orders' responses without deduplicating. Valid entries have an ID; invalid numeric fields become 0."""
    fields = {
        "broker_order_id": json.text("entry.id"),
        "ticker": json.string("entry.symbol"),
        "side": json.text("entry.side"),
        "quantity": json.as_long("entry.filled_qty", default=0),
        "price": json.as_double("entry.filled_avg_price", default=0),
        "filled_at": json.string("entry.filled_at"),
        "status": json.text("entry.status"),
        "order_type": json.text("entry.type"),
    }
    is_valid = expr("coalesce(well_formed AND broker_order_id != '', false)")
    orders = _explode_list_entries(
        _decode_lists(payloads, "orders", distinct=False)
    ).withColumns(fields)
    return orders.withColumns(
        {"filled_at": from_iso("filled_at"), "valid": is_valid}
    ).drop("entry")


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return rejected account responses, position lists and individual positions, with the rejection reason.

    ``item_no`` is a position's 1-based index in its list, or 0 if the entire response was rejected.
    """
    reason_expr = f"""CASE
        WHEN problem IN {ERROR_STATUSES} THEN problem
        WHEN account_id IS NULL THEN 'no_account'
        WHEN NOT well_formed THEN 'wrong_shape'
        WHEN kind = 'account' THEN 'non_numeric_figure'
        WHEN position IS NOT NULL THEN 'no_symbol' END"""
    invalid_entries = entries.filter("NOT valid").selectExpr(
        "payload_id",
        "coalesce(position + 1, 0) AS item_no",
        "kind",
        "account_id",
        "poll_time",
        f"{reason_expr} AS reason",
    )
    return invalid_entries.filter("reason IS NOT NULL")


def _decode_lists(payloads: DataFrame, kind: str, distinct: bool = True) -> DataFrame:
    well_formed_expr = "account_id IS NOT NULL AND elements IS NOT NULL AS well_formed"
    return decode(payloads, kind, distinct).selectExpr(
        *ENVELOPE_COLUMNS, "elements", well_formed_expr
    )


def _explode_list_entries(responses: DataFrame) -> DataFrame:
    items = responses.selectExpr(
        *ENVELOPE_COLUMNS,
        "well_formed",
        "posexplode_outer(elements) AS (position, entry)",
    )
    return json.with_columns_no_pushdown(items, {"entry": json.parse_object("entry")})


def _parse_positions(responses: DataFrame) -> DataFrame:
    fields = {
        "time": col("poll_time"),
        "ticker": json.string("entry.symbol"),
        "side": coalesce(json.text("entry.side"), lit("long")),
        "qty": json.as_long("entry.qty"),
        **{name: json.as_double(f"entry.{name}") for name in POSITION_NUMERIC_FIELDS},
    }
    positions = _explode_list_entries(responses).withColumns(fields).drop("entry")
    return positions.withColumn(
        "valid", expr("coalesce(well_formed AND ticker != '', false)")
    )
