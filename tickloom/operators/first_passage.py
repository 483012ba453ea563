"""Batch first-passage search: find the first close outside each watch's price band.

Each ticker's closes are indexed in a min/max tree of blocks, where each node stores the lowest and highest close of
each child. A watch probes one node per level for the earliest block that breaches its band, then descends into that
block. It visits at most two nodes per level regardless of how many closes it spans, which avoids a range join.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    expr,
    lit,
    monotonically_increasing_id,
)

from tickloom.operators.series import running
from tickloom.session import materialize

FAN_OUT = 64

# Tests whether a price is outside a watch's band. May reference the watch's columns.
BreachPredicate = Callable[[Column], Column]


def find_first_passages(
    watches: DataFrame,
    closes: DataFrame,
    is_breach: BreachPredicate,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Find each watch's first breach among its ``ticker``'s closes in the interval (``start``, ``end``].

    Adds a ``passed`` flag and the ``time`` and ``close`` of the first breach. Watches without a breach get the last
    close in their interval, or nulls if there is none. The band must be contiguous: if ``is_breach`` is false for
    two prices, it must be false for every price between them.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    watches_with_id = materialize(
        watches.withColumn("_watch", monotonically_increasing_id())
    )
    observation = Observation()
    timeline = materialize(
        _build_timeline(watches_with_id, closes).observe(
            observation, F.max("_seen").alias("closes")
        )
    )
    indexed_closes = timeline.filter("_watch IS NULL").selectExpr(
        "ticker", "_seen - 1 AS _block", "time", "close"
    )
    ranges = timeline.filter("_watch IS NOT NULL").groupBy("_watch")
    ranges = ranges.agg(expr("min(_seen) AS _first"), expr("max(_seen) - 1 AS _last"))
    spans = materialize(watches_with_id.join(ranges, "_watch"))

    levels = build_tree(indexed_closes, observation.get.get("closes") or 0, fan_out)
    breaches = search_tree(
        spans.filter("_first <= _last"), levels, is_breach, fan_out
    ).filter("_block <= _last")
    outcomes = spans.join(
        breaches.select("_watch", "_block"), "_watch", "left"
    ).withColumns(
        {
            "passed": expr("_block IS NOT NULL"),
            "_block": expr("coalesce(_block, if(_first <= _last, _last, NULL))"),
        }
    )
    return outcomes.join(indexed_closes, ["ticker", "_block"], "left").select(
        *watches.columns, "passed", "time", "close"
    )


def build_tree(
    indexed_closes: DataFrame, max_series_length: int, fan_out: int
) -> list[DataFrame]:
    """Build each ticker's min/max tree and return one DataFrame per level, leaves first.

    Each ``_node`` stores the ``low`` and ``high`` of its ``_children``. The few upper nodes are hot join keys, so they
    are replicated with ``_copy`` as the salt. No level is much larger than the leaf level.
    """
    blocks = indexed_closes.selectExpr(
        "ticker", "_block", "close AS low", "close AS high", "1L AS size"
    )
    levels = []
    max_replicas = int(
        indexed_closes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    while not levels or fan_out ** len(levels) < max_series_length:
        nodes = blocks.groupBy("ticker", expr(f"_block div {fan_out} AS _node")).agg(
            expr(
                "sort_array(collect_list(struct(_block AS block, low, high))) AS _children"
            ),
            expr("min(low) AS low"),
            expr("max(high) AS high"),
            expr("sum(size) AS size"),
        )
        nodes = materialize(nodes)
        salt_expr = f"explode(sequence(0, least((size - 1) div {fan_out}, {max_replicas - 1}))) AS _copy"
        levels.append(
            nodes.selectExpr(
                "ticker", f"{len(levels)} AS _level", "_node", salt_expr, "_children"
            )
        )
        blocks = nodes.selectExpr("ticker", "_node AS _block", "low", "high", "size")
    return levels


def search_tree(
    spans: DataFrame,
    levels: Sequence[DataFrame],
    is_breach: BreachPredicate,
    fan_out: int,
) -> DataFrame:
    """Return the ``spans`` with a breach at or after index ``_first``, with the first breach's index as ``_block``.

    Blocks that start after ``_last`` are skipped, but the returned index may still exceed ``_last``.
    """
    max_replicas = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_size = f"array({', '.join(f'{fan_out**level}L' for level in range(len(levels)))})[_level]"

    def probe_nodes(probes: DataFrame, nodes: DataFrame) -> DataFrame:
        """Advance each probe's ``_block`` to the first remaining block in its node with a breach, or null if none."""
        # A node has one replica per leaf node. Only those up to the watch's last close are guaranteed to exist.
        num_replicas = f"least((_last - _node * {fan_out} * {block_size}) div {fan_out} + 1, {block_size}, {max_replicas})"
        joined = (
            probes.filter(f"_block * {block_size} <= _last")
            .withColumn("_node", expr(f"_block div {fan_out}"))
            .withColumn("_copy", expr(f"pmod(xxhash64(_watch), {num_replicas})"))
            .join(nodes, ["ticker", "_level", "_node", "_copy"])
        )
        candidates = F.filter("_children", lambda child: child.block >= col("_block"))
        breaching = F.filter(
            candidates, lambda child: is_breach(child.low) | is_breach(child.high)
        )
        # Use a generator so that downstream filters do not re-evaluate the search over the children.
        return joined.select(
            *spans.columns,
            "_level",
            explode_outer(F.slice(breaching["block"], 1, 1)).alias("_block"),
        )

    # On each level, start from the first block that lies entirely after the watch's start.
    initial_probes = spans.withColumn(
        "_level", expr(f"explode(sequence(0, {len(levels) - 1}))")
    )
    initial_probes = initial_probes.withColumn(
        "_block", expr(f"(_first + {block_size} - 1) div {block_size}")
    )
    breaches = (
        probe_nodes(initial_probes, reduce(DataFrame.unionByName, levels))
        .filter("_block IS NOT NULL")
        .groupBy(*spans.columns)
        .agg(expr("min(_level) AS _level"), expr("min_by(_block, _level) AS _block"))
    )
    for level in reversed(range(len(levels) - 1)):
        breaches = materialize(breaches)
        first_child = {"_level": lit(level), "_block": col("_block") * fan_out}
        child_breaches = probe_nodes(
            breaches.filter(f"_level > {level}").withColumns(first_child), levels[level]
        )
        breaches = breaches.filter(f"_level <= {level}").unionByName(child_breaches)
    return breaches


def _build_timeline(watches: DataFrame, closes: DataFrame) -> DataFrame:
    """Union the watched closes with each watch's start and end, adding a running count of closes as ``_seen``."""
    ticker_bounds = watches.groupBy("ticker").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    closes_in_range = closes.join(materialize(ticker_bounds), "ticker").filter(
        "time > start AND time <= end"
    )
    endpoints = watches.selectExpr(
        "ticker", "explode(array(start, end)) AS time", "_watch", "0L AS _seen"
    )
    events = closes_in_range.selectExpr(
        "ticker", "time", "close", "1L AS _seen"
    ).unionByName(endpoints, allowMissingColumns=True)
    return running(
        materialize(events), ["ticker"], ["time", "_watch"], {"_seen": "sum"}
    )
