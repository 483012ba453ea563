"""Compute consensus prices across sources, and report per-source coverage and deviation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, inline

from tickloom.sources.payloads import ERROR_STATUSES

# Sources in priority order. The consensus uses all main sources plus the first fallback source with a reading.
MAIN_SOURCES = ("flatfeed", "seriesfeed", "listfeed")
FALLBACK_SOURCES = ("mapfeed", "eodfeed", "keyedfeed")
QUOTE_SOURCES = MAIN_SOURCES + FALLBACK_SOURCES
BATCH_SOURCES = ("listfeed", "flatfeed", "eodfeed")

DETAIL_COLUMNS = ("open", "high", "low", "change", "change_pct", "volume")
BATCH_DETAIL_COLUMNS = (*DETAIL_COLUMNS, "market_cap", "pe_ratio")
_POLL_KEY = ("poll_time", "ticker")


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by poll, ticker and source, keeping the latest retry."""
    latest_reading = expr(
        f"max_by(struct(payload_id, price, {', '.join(DETAIL_COLUMNS)}), payload_id) AS last"
    )
    return (
        readings.groupBy(*_POLL_KEY, "source")
        .agg(latest_reading)
        .selectExpr(*_POLL_KEY, "source", "last.*")
    )


def median_consensus(readings: DataFrame) -> DataFrame:
    """Return one quote per ticker and poll: the median price, with details from the highest-priority source.

    ``deviations`` holds each contributing source's price and its relative deviation from the median.
    """
    return _median_of_sources(
        _pivot_by_source(
            readings, _POLL_KEY, QUOTE_SOURCES, DETAIL_COLUMNS, "payload_id"
        )
    )


def latest_consensus(readings: DataFrame) -> DataFrame:
    """Return the `median_consensus` of each ticker's latest poll with readings.

    A single aggregation keeps the latest reading per source, so this also supports streams with out-of-order data.
    """
    latest_by_source = _pivot_by_source(
        readings,
        ["ticker"],
        QUOTE_SOURCES,
        DETAIL_COLUMNS,
        "struct(poll_time, payload_id)",
    )
    poll_time = greatest(*(f"{source}.poll_time" for source in QUOTE_SOURCES))
    latest_poll_exprs = (
        f"if({source}.poll_time = poll_time, {source}, NULL) AS {source}"
        for source in QUOTE_SOURCES
    )
    return _median_of_sources(
        latest_by_source.withColumn("poll_time", poll_time).selectExpr(
            *_POLL_KEY, *latest_poll_exprs
        )
    )


def source_deviation(quotes: DataFrame) -> DataFrame:
    """Explode each consensus quote into one row per contributing source."""
    per_source = quotes.selectExpr(
        "time",
        "ticker",
        "price AS median_price",
        "size(deviations) AS source_count",
        "inline(deviations)",
    )
    return per_source.selectExpr(
        "time AS poll_time",
        "ticker",
        "source",
        "price",
        "median_price",
        "source_count",
        "delta_pct",
    )


def mean_consensus(readings: DataFrame) -> DataFrame:
    """Return one batch quote per ticker and poll: the mean price, with details from the highest-priority source."""
    by_source = _pivot_by_source(
        readings,
        _POLL_KEY,
        BATCH_SOURCES,
        BATCH_DETAIL_COLUMNS,
        "struct(payload_id, position)",
    )
    return by_source.selectExpr(
        *_POLL_KEY, f"array_compact(array({', '.join(BATCH_SOURCES)})) AS counting"
    ).selectExpr(
        *_POLL_KEY,
        "aggregate(counting.price, 0D, (total, next) -> total + next) / size(counting) AS price",
        *(f"counting[0].{name} AS {name}" for name in BATCH_DETAIL_COLUMNS),
        "counting[0].source AS primary_source",
        "size(counting) AS sources_count",
        "array_join(counting.source, ',') AS sources_used",
    )


def source_stats(entries: DataFrame) -> DataFrame:
    """Count tickers per quote poll: served by each source, served by any source, and requested but not served."""
    unpivot_expr = (
        "stack(2, requested, false, if(valid, ticker, NULL), valid) AS (ticker, valid)"
    )
    source_flags = (
        entries.selectExpr("poll_time", "source", unpivot_expr)
        .groupBy(*_POLL_KEY)
        .agg(
            *(
                expr(f"bool_or(valid AND source = '{source}') AS {source}")
                for source in QUOTE_SOURCES
            )
        )
    )
    conditions = {source: source for source in MAIN_SOURCES}
    for rank, source in enumerate(FALLBACK_SOURCES):
        conditions[source] = " AND NOT ".join((source, *FALLBACK_SOURCES[:rank]))
    conditions["served"] = " OR ".join(QUOTE_SOURCES)
    conditions["failed"] = f"ticker IS NOT NULL AND NOT ({conditions['served']})"
    return source_flags.groupBy("poll_time").agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )


def source_coverage(entries: DataFrame, universe: DataFrame) -> DataFrame:
    """Compute the percentage of ``universe`` tickers with a price per batch poll and source, plus an 'any' rollup."""
    conditions = {source: f"source = '{source}'" for source in BATCH_SOURCES} | {
        "any": f"source IN {BATCH_SOURCES}"
    }
    per_ticker = entries.groupBy(*_POLL_KEY).agg(
        *(
            expr(f"bool_or(valid AND {condition}) AS {source}_priced")
            for source, condition in conditions.items()
        ),
        *(
            expr(
                f"count_if(problem IN {ERROR_STATUSES} AND {condition}) AS {source}_errors"
            )
            for source, condition in conditions.items()
        ),
    )
    source_structs = ", ".join(
        f"""named_struct('source', '{source}', 'tickers_with_data', count_if(watched AND {source}_priced),
                         'error_count', sum({source}_errors))"""
        for source in conditions
    )
    return (
        per_ticker.join(
            universe.selectExpr("ticker", "true AS watched"), "ticker", "left"
        )
        .groupBy("poll_time")
        .agg(expr(f"array({source_structs}) AS sources"))
        .select(
            "poll_time",
            universe.groupBy().count().scalar().alias("universe_size"),
            inline("sources"),
        )
        .selectExpr(
            "poll_time",
            "source",
            "universe_size",
            "tickers_with_data",
            "error_count",
            "coalesce(try_divide(100D * tickers_with_data, universe_size), 0) AS coverage_pct",
        )
    )


def source_results(entries: DataFrame) -> DataFrame:
    """Count successfully priced tickers and unparseable responses per poll and source."""
    return entries.groupBy("poll_time", "source").agg(
        expr("count(DISTINCT if(valid, ticker, NULL)) AS success_count"),
        expr(f"count_if(problem IN {ERROR_STATUSES}) AS error_count"),
    )


def _pivot_by_source(
    readings: DataFrame,
    keys: Sequence[str],
    sources: Sequence[str],
    detail_columns: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Pivot to one row per key, with a struct column per source holding its last reading by ``order_by``, or null."""
    reading_struct = (
        f"struct(source, poll_time, payload_id, price, {', '.join(detail_columns)})"
    )
    aggregates = (
        expr(
            f"max_by({reading_struct}, if(source = '{source}', {order_by}, NULL)) AS {source}"
        )
        for source in sources
    )
    return readings.groupBy(*keys).agg(*aggregates)


def _median_of_sources(by_source: DataFrame) -> DataFrame:
    contributing_readings = f"array_compact(array({', '.join(MAIN_SOURCES)}, coalesce({', '.join(FALLBACK_SOURCES)})))"
    deviations = """transform(counting, reading -> named_struct(
        'source', reading.source, 'price', reading.price,
        'delta_pct', coalesce(try_divide(reading.price - price, price), 0)))"""
    return (
        by_source.selectExpr(*_POLL_KEY, f"{contributing_readings} AS counting")
        .withColumn("prices", expr("sort_array(counting.price)"))
        .withColumn(
            "price",
            expr(
                "(prices[int((size(prices) - 1) / 2)] + prices[int(size(prices) / 2)]) / 2"
            ),
        )
        .selectExpr(
            "ticker",
            "poll_time AS time",
            "price",
            *(
                f"counting[0].{name} AS {name}"
                for name in (*DETAIL_COLUMNS, "payload_id")
            ),
            "array_join(counting.source, ',') AS sources_used",
            f"{deviations} AS deviations",
        )
    )
