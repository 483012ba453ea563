"""Column expressions for text, and helpers for applying Python functions to Arrow batches."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    substring,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Approximate number of bytes of a batch to convert to Python objects at a time.
SLICE_BYTES = 1 << 20


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words, preserving order. Returns an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit digest to shuffle in place of the text. Null and empty texts have the same digest."""
    return substring(unhex(sha2(coalesce(text, lit("")), 256)), 1, 16)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it for every array element."""
    return transform(array(value), lambda x: func(x))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def slice_batch(
    batch: pa.Array | pa.RecordBatch, target_bytes: int = SLICE_BYTES
) -> Iterator:
    """Yield consecutive slices of ``batch`` of about ``target_bytes`` each. Oversized rows are never split."""
    rows_per_slice = max(1, len(batch) * target_bytes // max(batch.nbytes, 1))
    for start in range(0, len(batch), rows_per_slice):
        yield batch.slice(start, rows_per_slice)


def apply_in_batches(
    column: Column, result_type: str, func: Callable[[pa.Array], Sequence]
) -> Column:
    """Apply ``func`` to size-bounded Arrow slices of ``column``. It must return one result per input value."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_batch(batch):
                yield pa.array(func(batch_slice), arrow_type)

    # The UDF is deterministic. The flag only stops the optimizer from duplicating the call wherever its result is used.
    return process_batches.asNondeterministic()(column)
