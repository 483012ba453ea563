"""DataFrame helpers for corpus table I/O, top-N per group and size-aware broadcast joins."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tickloom.llm.columns import temp_column_name
from tickloom.session import materialize

BROADCAST_ROWS_CONF_KEY = "spark.tickloom.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# Each key sets _BITS_PER_KEY bits in one 64-bit Bloom filter word. Above _MAX_KEYS_PER_WORD keys per word, the
# false positive rate exceeds 50%.
_BITS_PER_KEY, _MAX_KEYS_PER_WORD = 3, 32
_LISTS_PER_TASK = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from a Parquet file or directory in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_large_rows(df: DataFrame, path: str) -> DataFrame:
    """Write rows of up to several megabytes each to a new Parquet directory and read them back.

    Row groups are kept small so that neither the writer nor a reader holds many large rows in memory at once.
    """
    size_options = {
        "parquet.block.size": 1 << 23,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 1,
    }
    df.write.options(**size_options).option("parquet.enable.dictionary", False).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per ``group_col`` value, with a 1-based ``rank`` column.

    To handle skew, groups are salted and reduced over progressively fewer buckets, so no task processes much more
    than an even share of the input or a few partial top-N lists.
    """
    n_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stages = []
    while n_buckets > 1:
        stages.append([group_col, pmod(xxhash64(*df.columns), n_buckets)])
        n_buckets //= _LISTS_PER_TASK
    for keys in (*stages, [group_col]):
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        df = df.withColumn("rank", rank).filter(col("rank") <= n)
    return df


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow lookup table for a join, adding a broadcast hint if its row count is within the threshold.

    Larger tables are left to a shuffle join. Either way the join input is materialized, so adaptive query execution
    can split skewed keys, which it cannot do directly above an aggregate.
    """
    lookup_df = materialize(df)
    return (
        broadcast(lookup_df)
        if lookup_df.count() <= _get_broadcast_threshold(df.sparkSession)
        else lookup_df
    )


def sparse_join(
    wide_df: DataFrame,
    narrow_df: DataFrame,
    keys: Mapping[str, Column],
    how: str = "inner",
    weight: str = "1",
) -> DataFrame:
    """Perform an "inner", "left" or "left_anti" join that avoids shuffling unmatched ``wide_df`` rows.

    ``keys`` maps join key columns of ``narrow_df`` to expressions over ``wide_df`` of a compatible type. Comparisons
    are null-safe. The result has the columns of ``wide_df`` followed by the non-key columns of ``narrow_df``.
    ``weight`` is a SQL expression for how many rows each narrow row counts as against the broadcast threshold.

    A small ``narrow_df`` is broadcast. Otherwise a Bloom filter within the same threshold selects the wide rows to
    shuffle, with a full shuffle join as the fallback if the filter would be saturated. All three strategies return
    the same rows.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    wide_keys, narrow_keys = ([temp_column_name() for _ in keys] for _ in range(2))
    keyed_df = wide_df.withColumns(dict(zip(wide_keys, keys.values())))
    lookup_df = materialize(narrow_df.withColumnsRenamed(dict(zip(keys, narrow_keys))))
    join_conditions = [
        col(wide_key).eqNullSafe(col(narrow_key))
        for wide_key, narrow_key in zip(wide_keys, narrow_keys)
    ]

    broadcast_threshold = _get_broadcast_threshold(wide_df.sparkSession)
    n_keys, weighted_count = lookup_df.selectExpr(
        "count(*)", f"coalesce(sum({weight}), 0)"
    ).first()
    if weighted_count <= broadcast_threshold:
        joined_df = keyed_df.join(broadcast(lookup_df), join_conditions, how)
    elif n_keys > broadcast_threshold * _MAX_KEYS_PER_WORD:
        joined_df = keyed_df.join(lookup_df, join_conditions, how)
    else:
        candidates_df, unmatched_df = _split_by_bloom_filter(
            keyed_df, wide_keys, lookup_df.select(narrow_keys), broadcast_threshold
        )
        joined_df = candidates_df.join(lookup_df, join_conditions, how)
        if how != "inner":
            null_columns = (
                lit(None).cast(field.dataType)
                for field in joined_df.schema.fields[len(keyed_df.columns) :]
            )
            joined_df = joined_df.union(unmatched_df.select("*", *null_columns))
    return joined_df.drop(*wide_keys, *narrow_keys)


def prefilter_by_key(
    wide_df: DataFrame, narrow_df: DataFrame, key_col: str
) -> DataFrame:
    """Return the ``wide_df`` rows whose ``key_col`` may be in ``narrow_df``, using a Bloom filter.

    False positives increase with the size of ``narrow_df``. No wide row is shuffled, and the filter stays within the
    broadcast threshold.
    """
    return _split_by_bloom_filter(
        wide_df,
        [key_col],
        narrow_df.select(key_col),
        max(_get_broadcast_threshold(wide_df.sparkSession), 1),
    )[0]


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF_KEY, str(DEFAULT_BROADCAST_ROWS)))


def _split_by_bloom_filter(
    df: DataFrame, key_cols: Sequence[str], keys_df: DataFrame, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key_cols`` may match a row of ``keys_df`` and rows that definitely do not.

    The Bloom filter has ``n_words`` 64-bit words, stored one per row.
    """

    def compute_word_and_mask(columns: Sequence[str]) -> tuple[Column, Column]:
        # Cast to string so that integers of different widths produce the same hash.
        values = [col(name).cast("string") for name in columns]
        positions = (
            pmod(xxhash64(lit(seed), *values), 64).cast("int")
            for seed in range(_BITS_PER_KEY)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in positions
        )
        return pmod(xxhash64(*values), n_words), reduce(Column.bitwiseOR, bits)

    index_col = temp_column_name()
    bits_col = temp_column_name()
    word_idx, mask = compute_word_and_mask(keys_df.columns)
    bloom_df = materialize(
        keys_df.groupBy(word_idx.alias(index_col)).agg(bit_or(mask).alias(bits_col))
    )
    word_idx, mask = compute_word_and_mask(key_cols)
    probed_df = df.join(broadcast(bloom_df), word_idx == col(index_col), "left")
    might_match = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(might_match).drop(index_col, bits_col), probed_df.filter(
        ~might_match
    ).drop(index_col, bits_col)
