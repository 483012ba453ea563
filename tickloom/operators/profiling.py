"""Data profiling reports: table sizes, freshness and value distributions."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, explode, expr, lit

from tickloom.functions.times import (
    SECOND,
    timestamp_literal,
    to_micros,
    at_or_before,
    utc_date,
)
from tickloom.operators.ranking import top

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY. HLL distinct counts use 2**SKETCH_BITS buckets.
QUANTILE_ACCURACY = 10_000
SKETCH_BITS = 14


def table_stats(
    table_names: Sequence[str], metadata_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Compute row, date and byte counts per table, largest table first.

    Each record in ``metadata_dfs`` has a ``table_name`` and describes a single row (``time``), a day (``day`` and
    ``row_count``) or a file (``length``).
    """
    placeholder_rows = (
        metadata_dfs[0]
        .sparkSession.range(1, numPartitions=1)
        .select(
            explode(lit(list(table_names))).alias("table_name"),
            expr("date(NULL) AS day"),
            expr("0L AS row_count"),
        )
    )
    daily_stats = (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            metadata_dfs,
            placeholder_rows,
        )
        .groupBy("table_name", coalesce("day", utc_date("time")).alias("day"))
        .agg(
            expr("count(time) + coalesce(sum(row_count), 0) AS row_count"),
            expr("min(time) AS first_time"),
            expr("max(time) AS last_time"),
            expr("count(length) AS file_count"),
            expr("sum(length) AS size_bytes"),
        )
    )
    totals = daily_stats.groupBy("table_name").agg(
        expr("sum(row_count) AS row_count"),
        expr("count(day) AS date_count"),
        expr("min(first_time) AS first_time"),
        expr("max(last_time) AS last_time"),
        expr("sum(file_count) AS file_count"),
        expr("coalesce(sum(size_bytes), 0) AS size_bytes"),
    )
    return top(
        totals, [desc("size_bytes"), "table_name"], len(table_names), "size_place"
    )


def compute_freshness(df: DataFrame, entity_col: str, as_of: datetime) -> DataFrame:
    """Return each entity as a string, with its latest timestamp up to ``as_of`` and its age in whole seconds."""
    latest_times = (
        df.filter(at_or_before(as_of))
        .groupBy(entity_col)
        .agg(expr("max(time) AS last_time"))
    )
    return latest_times.withColumn("now", timestamp_literal(as_of)).selectExpr(
        f"string({entity_col}) AS entity",
        "last_time",
        f"(unix_micros(now) - unix_micros(last_time)) div {to_micros(SECOND)} AS age_seconds",
    )


def quantile_report(
    df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute the exact non-null count, approximate `QUANTILES` and approximate distinct ticker count per key.

    Both approximations use mergeable sketches, so groups of any size are partially aggregated before the shuffle.
    """
    probabilities = tuple(QUANTILES.values())
    aggregated = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys)
        .agg(
            expr(f"count(*) AS {count_col}"),
            expr(
                f"approx_percentile({value_col}, array{probabilities}, {QUANTILE_ACCURACY}) AS quantiles"
            ),
            expr(
                f"hll_sketch_estimate(hll_sketch_agg(xxhash64(ticker), {SKETCH_BITS})) AS ticker_count"
            ),
        )
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return aggregated.selectExpr(*keys, count_col, *quantile_exprs, "ticker_count")
