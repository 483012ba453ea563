"""Parse picks, sentiment and recommendations from LLM replies that embed JSON in free text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    get,
    length,
    lit,
    upper,
    when,
)

from tickloom.functions import json
from tickloom.functions.text import (
    extract_bracketed_span,
    first_non_empty,
    truncate_words,
    extract_longest_object_array,
    strip,
)
from tickloom.sources.payloads import ENVELOPE_COLUMNS, decode

# Limits on items per reply, text length and, for picks, the plausible expected gain in percent.
MAX_ITEMS_PER_REPLY = 10
MAX_REASON_WORDS = 50
MAX_EXPLANATION_WORDS = 60
GAIN_RANGE = (-50, 200)
PICK_TICKER_PATTERN = r"^[\p{L}\p{N}]{1,6}\z"
MAX_SENTIMENT_TICKER_LENGTH = 6


def pick_entries(
    payloads: DataFrame, ticker_pattern: str = PICK_TICKER_PATTERN
) -> DataFrame:
    """Parse 'picks' replies. Valid entries have a well-formed ticker, a gain in `GAIN_RANGE` and sentiment in [0, 1]."""
    content = col("content")
    bare_array = when(content.startswith("[") & content.endswith("]"), content)
    replies = _extract_replies(payloads, "picks").withColumn("content", strip(content))
    replies = replies.withColumn(
        "content",
        first_non_empty(
            bare_array,
            extract_longest_object_array(content),
            extract_bracketed_span(content),
        ),
    )
    gain_columns = (
        json.as_double(f"entry.{name}")
        for name in ("expected_gain", "gain", "expected_return")
    )
    entries = _entries(json.with_parsed_json(replies, "content")).withColumns(
        {
            "ticker": upper(
                strip(json.string(_first_non_empty_sql("ticker", "symbol")))
            ),
            "expected_gain": coalesce(*gain_columns),
            "sentiment": json.as_double("entry.sentiment"),
            "reason": strip(_first_non_empty_text("reason", "explanation")),
        }
    )
    is_valid = (
        col("ticker").rlike(ticker_pattern)
        & col("expected_gain").between(*GAIN_RANGE)
        & col("sentiment").between(0, 1)
    )
    return _flag_top_items(entries, is_valid).withColumns(
        {
            "expected_gain": F.round("expected_gain", 2),
            "sentiment": F.round("sentiment", 2),
            "reason": truncate_words(col("reason"), MAX_REASON_WORDS),
        }
    )


def sentiment_entries(
    payloads: DataFrame, max_ticker_length: int = MAX_SENTIMENT_TICKER_LENGTH
) -> DataFrame:
    """Parse 'sentiment' replies. Valid entries have a ticker within the length limit and any numeric sentiment."""
    replies = json.with_parsed_json(_extract_replies(payloads, "sentiment"), "content")
    embedded_json = when(~col("is_json"), extract_bracketed_span(col("content")))
    entries = _entries(_with_fallback_elements(replies, embedded_json)).withColumns(
        {
            "ticker": json.string(_first_non_empty_sql("ticker", "symbol")),
            "sentiment": json.as_double("entry.sentiment"),
            "reason": _first_non_empty_text("explanation_de", "explanation"),
        }
    )
    is_valid = (
        length("ticker").between(1, max_ticker_length) & col("sentiment").isNotNull()
    )
    return _flag_top_items(entries, is_valid).withColumns(
        {
            "ticker": upper("ticker"),
            "sentiment": F.round("sentiment", 2),
            "reason": truncate_words(col("reason"), MAX_EXPLANATION_WORDS),
        }
    )


def recommendation_entries(payloads: DataFrame) -> DataFrame:
    """Parse 'recommendations' arrays, top-level or nested in chat responses. Any object with a string ticker is valid."""
    replies = _with_fallback_elements(
        _extract_replies(payloads, "recommendations"), col("content")
    )
    columns = {
        "item_no": col("position") + 1,
        "ticker": json.string("entry.ticker"),
        "score": json.as_double("entry.score"),
        "reason": json.text("entry.reason"),
    }
    return (
        _entries(replies)
        .withColumns(columns)
        .drop("item", "entry")
        .withColumn("valid", col("ticker").isNotNull())
    )


PARSERS = {
    "picks": pick_entries,
    "sentiment": sentiment_entries,
    "recommendations": recommendation_entries,
}


def _extract_replies(payloads: DataFrame, kind: str) -> DataFrame:
    message = json.parse_object(
        json.parse_object(get(json.parse_array("members.choices"), 0))["message"]
    )
    replies = json.with_columns_no_pushdown(
        decode(payloads, kind), {"content": message["content"]}
    )
    return replies.withColumn("content", json.string("content"))


def _with_fallback_elements(replies: DataFrame, fallback_json: Column) -> DataFrame:
    """Fill null ``elements`` with the array parsed from ``fallback_json``."""
    reparsed = json.with_parsed_json(
        replies.withColumns({"found": col("elements"), "text": fallback_json}), "text"
    )
    return reparsed.withColumn("elements", coalesce("found", "elements"))


def _entries(replies: DataFrame) -> DataFrame:
    items = replies.selectExpr(
        *ENVELOPE_COLUMNS,
        "poll_time AS time",
        "posexplode_outer(elements) AS (position, item)",
    )
    return json.with_columns_no_pushdown(items, {"entry": json.parse_object("item")})


def _first_non_empty_sql(*fields: str) -> str:
    """Build a SQL expression for the first of the entry's ``fields`` that is not missing, null or an empty string."""
    field_exprs = (
        f"nullif(entry.{field}, {json.string_literal('')})" for field in fields
    )
    return f"coalesce({', '.join(field_exprs)})"


def _first_non_empty_text(*fields: str) -> Column:
    return coalesce(json.text(_first_non_empty_sql(*fields)), lit(""))


def _flag_top_items(entries: DataFrame, is_valid: Column) -> DataFrame:
    """Number entries matching ``is_valid`` per reply in ``item_no`` and flag the first `MAX_ITEMS_PER_REPLY` as valid."""
    running_window = (
        Window.partitionBy("payload_id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        entries.withColumn("valid", coalesce(is_valid, lit(False)))
        .drop("item", "entry")
        .withColumn("item_no", count_if("valid").over(running_window).cast("int"))
        .withColumn("valid", expr(f"valid AND item_no <= {MAX_ITEMS_PER_REPLY}"))
    )
