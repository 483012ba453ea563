"""Joins that Spark does not provide directly: backward as-of, and skew-aware lookup and many-to-many joins."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from tickloom.functions.times import between
from tickloom.operators.series import (
    Series,
    SeriesJob,
    apply_per_series,
    get_rows_per_slice,
)
from tickloom.session import materialize, repartition_by_keys

# Maximum number of keys that `fan_out_join` salts. Any other key produces less than 1 / MAX_SPREAD_KEYS of the output.
MAX_SPREAD_KEYS = 50_000
# Maximum row count of a table that `lookup_join` broadcasts.
MAX_BROADCAST_ROWS = 1_000_000

_ASOF_ORDER = ("_at", "_is_left", "_tie")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str] = ("ticker",),
    left_on: str = "time",
    right_on: str = "time",
    *,
    left_id: str | None = None,
    right_id: str | None = None,
    since: datetime | None = None,
    then: SeriesJob | None = None,
    bounded: bool = False,
    left_bounded: bool = False,
    size: int = 0,
) -> DataFrame:
    """Join each left row to the latest non-null value of every right value column at or before its time.

    Wrap a right value in a struct if a null in the latest row should override older values. Both sides are
    unioned, sorted and forward-filled, which avoids a range join.

    Args:
        left_id: numeric column that distinguishes left rows with the same key and time, so they can span partitions.
        right_id: numeric tie-breaker for right rows with the same key and time; the highest takes precedence.
        since: lower bound on the left rows' times. Older right rows are pre-aggregated before the shuffle.
        then: additional ordered transformation of the joined rows, which reuses their partitioning.
        bounded: whether every key is known to have few rows, such as one per day, so that slicing can be skipped.
        left_bounded: like ``bounded``, but for the left rows only, which are then excluded from sampling.
        size: estimated row count, if known. Large inputs are distributed across tasks based on this count.
    """
    values = [name for name in right.columns if name not in (*by, right_on, right_id)]
    probes = left.selectExpr(
        "*", f"{left_on} AS _at", "true AS _is_left", f"bigint({left_id or 0}) AS _tie"
    )
    updates = right.selectExpr(
        *by,
        *values,
        f"{right_on} AS _at",
        "false AS _is_left",
        f"bigint({right_id or 0}) AS _tie",
    )
    is_recent = between(since, None, "_at")
    recent = combined = probes.unionByName(
        updates.filter(is_recent), allowMissingColumns=True
    )
    if since is not None:
        initial_values = _collapse_updates(
            updates.filter(~is_recent),
            by,
            values,
            "struct(_at, _tie)" if right_id else "_at",
        )
        combined = recent.unionByName(initial_values, allowMissingColumns=True)

    def forward_fill(series: Series, df: DataFrame) -> DataFrame:
        joined = series.running(
            series.dealt_out(df, size), dict.fromkeys(values, "last")
        ).filter("_is_left")
        return joined if then is None else then(series, series.reusable(joined))

    if bounded:
        return forward_fill(Series(by, _ASOF_ORDER), combined).drop(*_ASOF_ORDER)
    sample_source = updates.filter(is_recent) if left_bounded else recent
    return apply_per_series(
        combined, by, _ASOF_ORDER, forward_fill, like=sample_source
    ).drop(*_ASOF_ORDER)


def _collapse_updates(
    updates: DataFrame, by: Sequence[str], values: Sequence[str], order: str
) -> DataFrame:
    latest_values = (
        expr(f"max_by({name}, if({name} IS NULL, NULL, {order})) AS {name}")
        for name in values
    )
    return updates.groupBy(*by).agg(
        *latest_values, *(F.max(name).alias(name) for name in _ASOF_ORDER)
    )


def lookup_join(
    df: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join to a ``lookup_table`` with one row per key, without shuffling the rows of hot keys.

    The table is counted, so it should be cheap to read. If it is too large to broadcast, only its rows for the most
    frequent keys are broadcast, and the remaining keys use a sort-merge join.
    """
    keys = list(keys)
    if lookup_table.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_table), keys, how)
    top_key_counts = (
        df.groupBy(*keys).count().orderBy(desc("count"), *keys).limit(MAX_SPREAD_KEYS)
    )
    hot_keys = broadcast(materialize(top_key_counts.select(*keys)))
    broadcast_joined = df.join(hot_keys, keys, "left_semi").join(
        broadcast(lookup_table.join(hot_keys, keys, "left_semi")), keys, how
    )
    return broadcast_joined.unionByName(
        df.join(hot_keys, keys, "left_anti").join(lookup_table.hint("merge"), keys, how)
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, like: DataFrame | None = None
) -> DataFrame:
    """Inner equi-join on a key that may be skewed on both sides.

    Adaptive query execution measures skew by input size, so it misses keys whose *output* is large. Those keys are
    salted on a 2D grid: each left row is replicated across one grid row and each right row across one grid column,
    so every pair matches in exactly one cell. ``like`` is a cheaper DataFrame with per-key counts similar to ``left``.
    """
    spark = left.sparkSession
    rows_per_cell = max(get_rows_per_slice(spark) // 8, 1)
    grid_sizes = (
        (left if like is None else like)
        .selectExpr(key, "true AS is_left")
        .unionByName(right.selectExpr(key, "false AS is_left"))
        .groupBy(key)
        .agg(
            expr(f"ceil(count_if(is_left) / {rows_per_cell}) AS _height"),
            expr(f"ceil(count_if(NOT is_left) / {min(rows_per_cell, 1024)}) AS _width"),
        )
        .filter("_height * _width > 1")
        .orderBy(expr("-_height * _width"), key)
        .limit(MAX_SPREAD_KEYS)
        .toArrow()
    )
    if grid_sizes.num_rows == 0:
        return left.join(right, key)

    def salt_and_replicate(
        df: DataFrame,
        salt_col: str,
        salt_count_col: str,
        replica_col: str,
        replica_count_col: str,
    ) -> DataFrame:
        salted = df.join(
            broadcast(spark.createDataFrame(grid_sizes)), key, "left"
        ).selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce({salt_count_col}, 1)) AS {salt_col}",
            f"explode(sequence(0, coalesce({replica_count_col}, 1) - 1)) AS {replica_col}",
        )
        return repartition_by_keys(salted, key, "_y", "_x")

    salted_left = salt_and_replicate(left, "_y", "_height", "_x", "_width")
    salted_right = salt_and_replicate(right, "_x", "_width", "_y", "_height")
    return salted_left.join(salted_right, [key, "_y", "_x"]).drop("_y", "_x")
