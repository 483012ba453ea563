"""Helpers for building input rows and collecting results."""

import json
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.catalog import INPUT_SCHEMAS

# A Tuesday, 11:00 in New York.
START = datetime(2024, 3, 12, 15, tzinfo=UTC)
DAY = 24 * 60


def at(minutes):
    """Return the timestamp the given number of minutes after `START`."""
    return START + timedelta(minutes=minutes)


def to_arrow_table(schema, rows):
    """Convert tuple or dict rows to an Arrow table, filling missing fields with null."""
    struct = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def values(df, *columns):
    """Collect the given columns (default: all) as sorted tuples, nulls first, or as scalars for a single column."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if table.num_columns == 1 else rows


def make_bar(minutes, close, ticker="A", **extra_fields):
    return {"time": at(minutes), "ticker": ticker, "close": close, **extra_fields}


def make_forecast(
    forecast_id, minutes, predicted, ticker="A", horizon=60, **extra_fields
):
    row = {
        "forecast_id": forecast_id,
        "time": at(minutes),
        "ticker": ticker,
        "horizon": horizon,
    }
    return {**row, "predicted_price": predicted, **extra_fields}


def make_signal(signal_id, minutes, feed="sentiment", ticker="A", **extra_fields):
    return {
        "signal_id": signal_id,
        "time": at(minutes),
        "feed": feed,
        "ticker": ticker,
        **extra_fields,
    }


def make_trade(trade_id, minutes, side, qty, price, ticker="A", account_id=1):
    row = {
        "trade_id": trade_id,
        "account_id": account_id,
        "time": at(minutes),
        "ticker": ticker,
    }
    return {**row, "side": side, "qty": qty, "current_price": price}


def make_payload(
    payload_id,
    kind,
    source,
    body,
    ticker="A",
    minutes=0,
    http_status=200,
    account_id=None,
):
    """Build a raw API response row. The body is serialized as JSON unless it is a string or None."""
    return {
        "payload_id": payload_id,
        "kind": kind,
        "source": source,
        "ticker": ticker,
        "account_id": account_id,
        "poll_time": at(minutes),
        "landed_at": at(minutes),
        "http_status": http_status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def make_history_payload(payload_id, closes_by_minute, source="flatfeed", ticker="A"):
    """Build a price history payload containing the given closing prices."""
    closes = list(closes_by_minute.values())
    bars = [
        {
            "date": f"{at(minutes):%F %T}",
            "open": close,
            "high": close,
            "low": close,
            "close": close,
        }
        for minutes, close in closes_by_minute.items()
    ]
    body_by_source = {
        "flatfeed": {
            "s": "ok",
            "t": [int(at(minutes).timestamp()) for minutes in closes_by_minute],
            "c": closes,
        },
        "listfeed": bars,
        "keyedfeed": {
            "Time Series (Daily)": {
                bar["date"][:10]: {"4. close": bar["close"]} for bar in bars
            }
        },
    }
    return make_payload(payload_id, "history", source, body_by_source[source], ticker)


def make_advisor_reply(payload_id, kind, content):
    """Build an advisor chat completion payload."""
    return make_payload(
        payload_id,
        kind,
        "advisor",
        {"choices": [{"message": {"content": content}}]},
        ticker=None,
    )


@contextmanager
def stopped_at(owner, method):
    """Simulate a job crash by patching `method` to raise, and assert that the block fails with that error."""
    with patch.object(
        owner, method, side_effect=InterruptedError("stopped by the test")
    ):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
