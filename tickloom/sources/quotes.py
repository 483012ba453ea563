"""Parse prices from quote responses in six single-quote formats and three batch formats."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, posexplode_outer, when

from tickloom.functions import json
from tickloom.sources.payloads import ENVELOPE_COLUMNS, decode

FieldMappings = dict[str, dict[str, str]]

# Mappings from output column names to source field names for each response format.
_FLAT_FIELD_MAPPING = {
    "price": "c",
    "open": "o",
    "high": "h",
    "low": "l",
    "change": "d",
    "change_pct": "dp",
    "volume": "v",
}
_BAR_FIELD_MAPPING = {
    "price": "close",
    "open": "open",
    "high": "high",
    "low": "low",
    "volume": "volume",
}
QUOTE_FIELD_MAPPINGS: FieldMappings = {
    "flatfeed": _FLAT_FIELD_MAPPING,
    "seriesfeed": {
        **_BAR_FIELD_MAPPING,
        "price": "price",
        "change": "change",
        "change_pct": "percent_change",
    },
    "seriesfeed with values": _BAR_FIELD_MAPPING,
    "listfeed": {"price": "price", "volume": "volume"},
    "mapfeed": {"price": "price"},
    "eodfeed": _BAR_FIELD_MAPPING,
    "keyedfeed": {
        "open": "1. open",
        "high": "2. high",
        "low": "3. low",
        "price": "4. close",
        "volume": "5. volume",
    },
}
BATCH_FIELD_MAPPINGS: FieldMappings = {
    "flatfeed": _FLAT_FIELD_MAPPING,
    "listfeed": {
        "price": "price",
        "open": "open",
        "high": "dayHigh",
        "low": "dayLow",
        "change": "change",
        "change_pct": "changesPercentage",
        "volume": "volume",
        "market_cap": "marketCap",
        "pe_ratio": "pe",
    },
    "eodfeed": _BAR_FIELD_MAPPING,
}

# For single quotes from these sources, a missing open, high or low falls back to the price.
_USES_PRICE_AS_RANGE_FALLBACK = (
    "source IN ('listfeed', 'mapfeed', 'eodfeed', 'keyedfeed')"
)
_IS_VALID_QUOTE = "coalesce(ticker != '' AND price != 0, false)"


def quote_entries(payloads: DataFrame) -> DataFrame:
    """Parse 'quote' responses into entries. Valid entries have a ticker and a numeric, non-zero price."""
    quotes_by_ticker = when(
        expr("source = 'mapfeed'"), json.parse_object("members.prices")
    ).when(expr("source = 'seriesfeed' AND requested IS NULL"), col("members"))
    items = decode(payloads, "quote").select(
        "*", posexplode_outer(quotes_by_ticker).alias("position", "key", "value")
    )
    quote = (
        when(expr("source = 'mapfeed'"), expr("map('price', value)"))
        .when(expr("key IS NULL"), col("members"))
        .otherwise(json.parse_object("value"))
    )
    time_series = expr(
        "if(source = 'keyedfeed' AND problem != 'rate_limit', members['Time Series (15min)'], NULL)"
    )
    quotes = json.with_columns_no_pushdown(
        items, {"quote": quote, "by_time": json.parse_object(time_series)}
    )
    latest_bar_expr = """CASE source
        WHEN 'listfeed' THEN get(elements, 0)
        WHEN 'keyedfeed' THEN by_time[array_max(map_keys(by_time))]
        ELSE get(bars, 0) END"""
    layout_expr = f"""CASE
        WHEN source != 'seriesfeed' THEN source
        WHEN key IS NOT NULL AND NOT quote.status <=> {json.string_literal("ok")} THEN NULL
        WHEN size(bars) > 0 THEN 'seriesfeed with values'
        ELSE source END"""
    bars = expr(
        "CASE source WHEN 'seriesfeed' THEN quote.values WHEN 'eodfeed' THEN quote.data END"
    )
    is_flat = expr("layout IN ('flatfeed', 'seriesfeed', 'mapfeed')")
    entries = json.with_columns_no_pushdown(
        quotes.withColumn("bars", json.parse_array(bars)).withColumn(
            "layout", expr(layout_expr)
        ),
        {
            "ticker": coalesce("key", "requested"),
            "entry": when(is_flat, col("quote")).otherwise(
                json.parse_object(expr(latest_bar_expr))
            ),
        },
    )
    filled_columns = {
        name: expr(
            f"coalesce({name}, if({_USES_PRICE_AS_RANGE_FALLBACK}, price, NULL))"
        )
        for name in ("open", "high", "low")
    }
    return _extract_fields(entries, QUOTE_FIELD_MAPPINGS).withColumns(filled_columns)


def batch_entries(payloads: DataFrame) -> DataFrame:
    """Parse 'batch' responses into entries, including market capitalisation and P/E ratio."""
    items = when(expr("source = 'listfeed'"), col("elements")).when(
        expr("source = 'eodfeed'"), json.parse_array("members.data")
    )
    entry = when(expr("source = 'flatfeed'"), col("members")).otherwise(
        json.parse_object("value")
    )
    responses = decode(payloads, "batch").select(
        "*", posexplode_outer(items).alias("position", "value")
    )
    entries = json.with_columns_no_pushdown(responses, {"entry": entry})
    ticker = when(expr("source = 'flatfeed'"), col("requested")).otherwise(
        json.string("entry.symbol")
    )
    return _extract_fields(
        entries.withColumns({"ticker": ticker, "layout": col("source")}),
        BATCH_FIELD_MAPPINGS,
    )


def _extract_fields(entries: DataFrame, mappings: FieldMappings) -> DataFrame:
    """Extract fields using the mapping for each entry's ``layout`` and cast them to numeric types."""
    fields = list(
        dict.fromkeys(field for mapping in mappings.values() for field in mapping)
    )
    raw_columns = {
        field: json.get_member_by_selector(
            "layout",
            "entry",
            {
                layout: mapping[field]
                for layout, mapping in mappings.items()
                if field in mapping
            },
        )
        for field in fields
    }
    typed_columns = {field: json.as_double(field) for field in fields} | {
        "volume": json.as_long("volume", default=0)
    }
    quotes = entries.withColumns(raw_columns).withColumns(typed_columns)
    return quotes.selectExpr(
        *ENVELOPE_COLUMNS, "position", "ticker", *fields, f"{_IS_VALID_QUOTE} AS valid"
    )
