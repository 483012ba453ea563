"""Shared helpers for parsing raw API responses.

Parsers return *entries*: one row per item in a response, or a single placeholder row if it has no items. Each entry
has the `ENVELOPE_COLUMNS`, the item's ``position`` and a ``valid`` flag. This lets one pass over the response bodies
feed both `filter_valid_entries` and `summarize_outcomes`, and a malformed body never fails a job.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count_if, expr, left, lit

from tickloom.functions import json

ENVELOPE_COLUMNS = (
    "payload_id",
    "kind",
    "source",
    "requested",
    "account_id",
    "poll_time",
    "http_status",
    "problem",
    "note",
)
# Values of ``problem`` for responses that could not be read at all.
ERROR_STATUSES = ("exception", "http_error", "parse_error")
MAX_NOTE_LENGTH = 160


def decode(payloads: DataFrame, kind: str, distinct: bool = True) -> DataFrame:
    """Filter responses by ``kind``, deduplicate them and parse each ``body`` with `json.with_parsed_json`.

    ``requested`` is the requested ticker. ``problem`` and ``note`` describe the failure if the response turns out to
    have no valid entries. Streaming input is not deduplicated, since that would require unbounded state.
    Callers that later select a single response can pass ``distinct=False`` to avoid shuffling all bodies.
    """
    responses = (
        payloads.filter(col("kind") == kind)
        .withColumnRenamed("ticker", "requested")
        .withColumn("body", expr("CASE WHEN http_status = 200 THEN body END"))
    )
    if distinct and not payloads.isStreaming:
        responses = responses.dropDuplicates(["payload_id"])
    problem_expr = f"""CASE
        WHEN http_status IS NULL THEN 'exception'
        WHEN http_status != 200 THEN 'http_error'
        WHEN NOT is_json THEN 'parse_error'
        WHEN source = 'keyedfeed' AND arrays_overlap(map_keys(members), array('Note', 'Information')) THEN 'rate_limit'
        WHEN source = 'seriesfeed' AND members.status = {json.string_literal("error")} THEN 'api_error'
        ELSE 'empty' END AS problem"""
    error_message_expr = """CASE
        WHEN http_status IS NULL THEN 'the call failed'
        WHEN http_status != 200 THEN concat('HTTP status ', http_status)
        WHEN NOT is_json THEN 'the body is not valid JSON' END"""
    api_message = json.text(
        "coalesce(members.Note, members.Information, members.message, members.error)"
    )
    note = coalesce(expr(error_message_expr), left(api_message, lit(MAX_NOTE_LENGTH)))
    return json.with_parsed_json(responses, "body").select(
        "*", expr(problem_expr), note.alias("note")
    )


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Return only the valid entries."""
    return entries.filter("valid")


def summarize_outcomes(entries: DataFrame) -> DataFrame:
    """Return one row per response with its valid entry count and status: 'ok', or the reason the count is 0."""
    entry_counts = entries.groupBy(*ENVELOPE_COLUMNS).agg(
        count_if("valid").alias("record_count")
    )
    return entry_counts.selectExpr(
        "payload_id",
        "kind",
        "source",
        "requested AS ticker",
        "poll_time",
        "http_status",
        "if(record_count > 0, 'ok', problem) AS status",
        "record_count",
        "if(record_count > 0, NULL, note) AS note",
    )


def get_failed_ticker_outcomes(entries: DataFrame) -> DataFrame:
    """Return a 'failed_all' outcome for each ticker requested in a poll that has no valid entry from any source."""
    keys = ["kind", "poll_time", "ticker"]
    requested = entries.selectExpr(
        "kind", "poll_time", "requested AS ticker", "false AS served"
    ).dropna()
    received = filter_valid_entries(entries).selectExpr(*keys, "true AS served")
    failed = (
        requested.unionByName(received)
        .groupBy(*keys)
        .agg(bool_or("served").alias("served"))
        .filter("NOT served")
    )
    return failed.selectExpr(*keys, "'failed_all' AS status", "0L AS record_count")
