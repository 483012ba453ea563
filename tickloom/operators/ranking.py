"""Deduplication by key, top-N selection, global row numbers and exact medians."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, percentile, row_number

from tickloom.operators.series import MIN_SLICES, apply_per_series, get_rows_per_slice
from tickloom.session import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key, treating nulls as lowest."""
    return top_n_per_key(df, keys, [desc(name) for name in order_by], 1, "_place").drop(
        "_place"
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1.

    For limits up to 1000, Spark limits each input partition before the shuffle, so hot keys add no extra cost.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {limit}")


def top(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``limit`` rows overall, numbered from 1. Only those rows reach the single-partition window."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], rank_col: str = "place"
) -> DataFrame:
    """Number all rows from 1, ascending by ``order_by``. Runs in parallel if the input is too large for one task."""
    return apply_per_series(
        materialize(df),
        (),
        order_by,
        lambda series, part: series.numbered(part, rank_col),
    )


def min_timestamp(df: DataFrame, column: str = "time") -> datetime | None:
    """Return the earliest timestamp in a column, or None if there are no rows."""
    return df.selectExpr(f"min({column})").toArrow().column(0)[0].as_py()


def max_timestamp(df: DataFrame, column: str = "time") -> datetime | None:
    """Return the latest timestamp in a column, or None if there are no rows."""
    return df.selectExpr(f"max({column})").toArrow().column(0)[0].as_py()


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each column with non-null values, averaging the middle two for even counts.

    Spark's built-in ``median`` collects all distinct values in one task, so that approach is used only when the
    distinct count is low. Otherwise the median is found from cumulative value counts computed in parallel.
    """
    counts = (
        df.unpivot([], list(columns), "name", "value").dropna().groupBy("name", "value")
    )
    observation = Observation()
    counts = counts.count().withColumn("through", col("count"))
    counts = materialize(counts.observe(observation, expr("count(*) AS values")))
    if observation.get.get("values", 0) < MIN_SLICES * get_rows_per_slice(
        df.sparkSession
    ):
        return dict(
            counts.coalesce(1)
            .groupBy("name")
            .agg(percentile("value", 0.5, col("count")))
            .collect()
        )
    cumulative_counts = apply_per_series(
        counts,
        ["name"],
        ["value"],
        lambda series, part: series.running(part, {"through": "sum"}),
    )
    middle_rows = (
        cumulative_counts.join(
            broadcast(counts.groupBy("name").agg(F.sum("count").alias("total"))), "name"
        )
        .filter("2 * through >= total AND 2 * (through - count) <= total")
        .select("name", "value")
        .collect()
    )
    middle_values = {
        name: [row.value for row in middle_rows if row.name == name] for name in columns
    }
    return {
        name: sum(values) / len(values)
        for name, values in middle_values.items()
        if values
    }
