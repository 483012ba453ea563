"""Ordered per-key operations that stay parallel under data skew.

A window partitioned by ticker sends all of a hot ticker's rows to one task. `apply_per_series` samples the input
to detect skewed keys and runs the same transform twice: with plain windows on the non-skewed
keys (`Series`), and with windows over slices on the skewed ones (`SlicedSeries`).

Sampling only determines the slice boundaries. Every row is processed and results are exact for any split points.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    first,
    last,
    lit,
    max_by,
    min_by,
    rand,
    struct,
    when,
)

from tickloom.session import repartition_by_size, materialize, repartition_by_keys

SLICE_ROWS_SETTING = "spark.tickloom.sliceRows"
# A key is treated as skewed when the sample suggests that it spans at least this many slices.
MIN_SLICES = 8
# Upper bound on the number of split points collected and broadcast, regardless of input size.
MAX_SPLIT_POINTS = 200_000
# Branching factor of the split point search tree. Using a tree means a row only carries one node at a time.
_TREE_FAN_OUT = 64

_ACCUMULATORS = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "first": partial(first, ignorenulls=True),
    "last": partial(last, ignorenulls=True),
}

WindowJob = Callable[[DataFrame, WindowSpec], DataFrame]


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the mean rows per slice. Unless configured, it scales with the cluster to keep the sample small."""
    configured = spark.conf.get(SLICE_ROWS_SETTING, None)
    return (
        int(configured)
        if configured
        else min(1024 * max(spark.sparkContext.defaultParallelism, 8), 1_000_000)
    )


@dataclass(frozen=True)
class Series:
    """Window operations partitioned by ``keys`` and sorted ascending by ``order``, for keys that fit in one task."""

    keys: Sequence[str]
    order: Sequence[str]

    def running(self, df: DataFrame, aggregations: Mapping[str, str]) -> DataFrame:
        """Replace each column in ``aggregations`` with its running sum, min, max, first or last, ignoring nulls."""
        return _with_running_aggregates(
            df, aggregations, Window.partitionBy(*self.keys).orderBy(*self.order)
        )

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the 1-based row number within each key."""
        return self.running(df.withColumn(name, lit(1)), {name: "sum"})

    def counted(self, df: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the row count of each key."""
        return df.withColumn(name, count("*").over(Window.partitionBy(*self.keys)))

    def framed(
        self, df: DataFrame, transform: WindowJob, preceding: int, following: int = 0
    ) -> DataFrame:
        """Apply ``transform``, whose window functions look at most ``preceding`` rows back and ``following`` ahead."""
        return transform(df, Window.partitionBy(*self.keys).orderBy(*self.order))

    def in_blocks(
        self,
        df: DataFrame,
        transform: WindowJob,
        block_size: int,
        preceding: int,
        following: int = 0,
    ) -> DataFrame:
        """Apply ``transform`` to blocks of ``block_size`` rows, padded with ``preceding`` and ``following`` rows.

        The transform can use ``_offset``, the row's offset from the start of its block. Padding is dropped afterwards.
        """
        block_ids_sql = f"sequence(greatest(_row - 1 - {following}, 0) div {block_size}, (_row - 1 + {preceding}) div {block_size})"
        padded = self.numbered(df, "_row").withColumn(
            "_block", expr(f"explode({block_ids_sql})")
        )
        padded = padded.withColumn("_offset", expr(f"_row - 1 - _block * {block_size}"))
        result = transform(
            self._distribute(padded, "_block"),
            Window.partitionBy(*self.keys, "_block").orderBy("_offset"),
        )
        return result.filter(f"_offset BETWEEN 0 AND {block_size - 1}").drop(
            "_row", "_block", "_offset"
        )

    def dealt_out(self, df: DataFrame, estimated_rows: int) -> DataFrame:
        """Repartition for the first step, so that task count rather than task size grows with ``estimated_rows``."""
        return repartition_by_size(df, estimated_rows, *self.keys)

    def reusable(self, df: DataFrame) -> DataFrame:
        """Prepare an expensive ``df`` for another step. A no-op here, as only sliced steps read their input repeatedly."""
        return df

    def ordered_by(self, order: Sequence[str], df: DataFrame) -> "Series":
        """Return a series with the same keys, sorted by the ``order`` columns of ``df``."""
        return Series(self.keys, order)

    def _distribute(self, df: DataFrame, partition_column: str) -> DataFrame:
        """Return ``df`` unchanged. Keeping a non-skewed key's rows together avoids a shuffle."""
        return df


class _SearchLevel(NamedTuple):
    """One level of every skewed key's search tree: ``nodes`` indexed by ``_slice``, each with its sorted ``_cuts``."""

    nodes: DataFrame
    most_cuts: int


@dataclass(frozen=True)
class SlicedSeries(Series):
    """Skewed series, sliced at sampled split points. ``long_keys`` holds each skewed key and its ``_cut_count``."""

    long_keys: DataFrame
    levels: Sequence[_SearchLevel]

    def running(self, df: DataFrame, aggregations: Mapping[str, str]) -> DataFrame:
        """Compute running aggregates, seeding each slice with a row that aggregates all preceding slices."""
        sliced = self._with_slice(df)
        seed_rows = self._totals_before(sliced, aggregations).withColumn(
            "_real", lit(False)
        )
        seeded = sliced.withColumn("_real", lit(True)).unionByName(
            seed_rows, allowMissingColumns=True
        )
        window = Window.partitionBy(*self.keys, "_slice").orderBy("_real", *self.order)
        return (
            _with_running_aggregates(
                self._distribute(seeded, "_slice"), aggregations, window
            )
            .filter("_real")
            .drop("_real", "_slice")
        )

    def counted(self, df: DataFrame, name: str) -> DataFrame:
        """Count rows per key and broadcast the counts; `MAX_SPLIT_POINTS` bounds the number of skewed keys."""
        return _join_bounded_table(
            df, df.groupBy(*self.keys).agg(count("*").alias(name)), self.keys, name
        )

    def framed(
        self, df: DataFrame, transform: WindowJob, preceding: int, following: int = 0
    ) -> DataFrame:
        return self.in_blocks(
            df,
            transform,
            max(get_rows_per_slice(df.sparkSession), preceding + following),
            preceding,
            following,
        )

    def dealt_out(self, df: DataFrame, estimated_rows: int) -> DataFrame:
        """Return ``df`` unchanged, since each sliced step does its own repartitioning."""
        return df

    def reusable(self, df: DataFrame) -> DataFrame:
        return materialize(df)

    def ordered_by(self, order: Sequence[str], df: DataFrame) -> Series:
        return _sample_split_points(df, self.keys, order, min_slices=1)

    def _distribute(self, df: DataFrame, partition_column: str) -> DataFrame:
        return repartition_by_keys(df, *self.keys, partition_column)

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of split points at or before the row, by binary search of one node per level."""
        df = df.withColumns({"_slice": lit(0), "_position": struct(*self.order)})
        for depth, (nodes, max_node_size) in enumerate(self.levels):
            df = _join_bounded_table(
                df, nodes, [*self.keys, "_slice"] if depth else self.keys, "_cuts"
            )
            df = df.withColumn("_branch", lit(0))
            for power in reversed(range(max_node_size.bit_length())):
                at_or_after_split_sql = (
                    f"get(_cuts, _branch + {2**power - 1}) <= _position"
                )
                df = df.withColumn(
                    "_branch",
                    expr(f"_branch + if({at_or_after_split_sql}, {2**power}, 0)"),
                )
            df = df.selectExpr(
                "* EXCEPT (_cuts, _branch, _slice)",
                f"_slice * {_TREE_FAN_OUT} + _branch AS _slice",
            )
        return df.drop("_position")

    def _totals_before(
        self, sliced: DataFrame, aggregations: Mapping[str, str]
    ) -> DataFrame:
        all_slices = self.long_keys.selectExpr(
            *self.keys, "explode(sequence(0, _cut_count)) AS _slice"
        )
        per_slice = (
            sliced.filter(" OR ".join(f"{name} IS NOT NULL" for name in aggregations))
            .unionByName(all_slices, allowMissingColumns=True)
            .groupBy(*self.keys, "_slice")
            .agg(
                *(
                    self._slice_total(name, agg_func).alias(name)
                    for name, agg_func in aggregations.items()
                )
            )
        )
        return _with_running_aggregates(
            per_slice,
            aggregations,
            Window.partitionBy(*self.keys).orderBy("_slice"),
            through=-1,
        )

    def _slice_total(self, name: str, agg_func: str) -> Column:
        if agg_func in ("first", "last"):
            selector = min_by if agg_func == "first" else max_by
            return selector(name, when(col(name).isNotNull(), struct(*self.order)))
        return _ACCUMULATORS[agg_func](name)


SeriesJob = Callable[[Series, DataFrame], DataFrame]


def apply_per_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: SeriesJob,
    like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to each key's ordered rows, slicing skewed keys that are too large for one task.

    Sampling triggers a Spark action. If ``df`` is expensive, pass a cheaper one with similar keys and order as ``like``.
    """
    series = _sample_split_points(df if like is None else like, keys, order, MIN_SLICES)
    if not keys or not isinstance(series, SlicedSeries):
        return transform(series, df)
    skewed_keys = broadcast(series.long_keys)
    non_skewed_result = transform(
        Series(keys, order), df.join(skewed_keys, list(keys), "left_anti")
    )
    return non_skewed_result.unionByName(
        transform(series, df.join(skewed_keys, list(keys), "left_semi"))
    )


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregations: Mapping[str, str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute running aggregates per key with `Series.running`, handling skewed keys."""
    return apply_per_series(
        df,
        keys,
        order,
        lambda series, subset: series.running(subset, aggregations),
        like,
    )


def _with_running_aggregates(
    df: DataFrame, aggregations: Mapping[str, str], window: WindowSpec, through: int = 0
) -> DataFrame:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, through)
    return df.withColumns(
        {
            name: _ACCUMULATORS[agg_func](name).over(cumulative_window)
            for name, agg_func in aggregations.items()
        }
    )


def _join_bounded_table(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` from a lookup table whose size is bounded by `MAX_SPLIT_POINTS`."""
    if keys:
        return df.join(broadcast(lookup.select(*keys, name)), list(keys), "left")
    return df.withColumn(name, lookup.select(name).scalar())


def _sample_split_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], min_slices: int
) -> Series:
    """Sample about one row per slice, and use each skewed key's sampled rows as its split points."""
    spark = df.sparkSession
    sample = (
        df.selectExpr(*keys, f"struct({', '.join(order)}) AS _cut")
        .sample(fraction=1 / get_rows_per_slice(spark), seed=1)
        .orderBy(rand(seed=2))
        .limit(MAX_SPLIT_POINTS)
        .sortWithinPartitions("_cut")
        .toArrow()
    )
    split_points = defaultdict(list)
    for row in sample.to_pylist():
        split_points[tuple(row[key] for key in keys)].append(row["_cut"])
    skewed_split_points = {
        key: points for key, points in split_points.items() if len(points) >= min_slices
    }
    if not skewed_split_points:
        return Series(keys, order)
    *key_fields, split_point_field = sample.schema

    def create_lookup_table(
        records: Sequence[tuple], *fields: tuple[str, pa.DataType]
    ) -> DataFrame:
        return spark.createDataFrame(
            pa.table(list(zip(*records)), schema=pa.schema([*key_fields, *fields]))
        )

    levels = [
        _SearchLevel(
            create_lookup_table(
                nodes,
                ("_slice", pa.int32()),
                ("_cuts", pa.list_(split_point_field.type)),
            ),
            most_cuts=max(len(node_points) for *_, node_points in nodes),
        )
        for nodes in _build_tree_levels(skewed_split_points)
    ]
    skewed_keys = create_lookup_table(
        [(*key, len(points)) for key, points in skewed_split_points.items()],
        ("_cut_count", pa.int32()),
    )
    return SlicedSeries(keys, order, skewed_keys, levels)


def _build_tree_levels(split_points: Mapping[tuple, list]) -> list[list[tuple]]:
    """Build the search tree nodes as (*key, node index, split points) tuples, grouped by level with the roots first."""
    nodes = [
        (*key, node_index, points[start : start + _TREE_FAN_OUT - 1])
        for key, points in split_points.items()
        for node_index, start in enumerate(range(0, len(points), _TREE_FAN_OUT))
    ]
    separators = {
        key: points[_TREE_FAN_OUT - 1 :: _TREE_FAN_OUT]
        for key, points in split_points.items()
    }
    return (
        [*_build_tree_levels(separators), nodes]
        if any(separators.values())
        else [nodes]
    )
