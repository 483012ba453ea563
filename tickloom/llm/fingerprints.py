"""Text fingerprints based on FracMinHash sketches, which keep every shingle hash below a fixed threshold.

All texts are sampled with the same threshold, so a sketch grows with its text, the sketch of a union is the union of
the sketches, and the fraction of one sketch found in another estimates containment even for very different text sizes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from tickloom.llm.columns import apply_in_batches
from tickloom.llm.shingles import byte_shingles, distinct

DEFAULT_SCALE = 32
SHINGLE_BYTES = 16
_MAX_HASH = 2**63 - 1


def with_sketches(
    docs: DataFrame, scale: int = DEFAULT_SCALE, shingle_bytes: int = SHINGLE_BYTES
) -> DataFrame:
    """Add ``sketch``: the sorted hashes of about one in ``scale`` of the distinct shingles in the full ``text``.

    An existing column with that name is replaced. The row count is preserved, including for empty input. Texts that
    differ only in whitespace or ASCII case have equal sketches. Null and blank texts produce an empty sketch, as may
    any text with few shingles. No shuffle is required.
    """
    return docs.withColumn("sketch", compute_sketch("text", scale, shingle_bytes))


def compute_sketch(
    text_col: str, scale: int = DEFAULT_SCALE, shingle_bytes: int = SHINGLE_BYTES
) -> Column:
    """Compute the sketch of any text column, as described in `with_sketches`."""
    if scale < 1 or shingle_bytes < 8:
        raise ValueError("scale must be at least 1 and shingle_bytes at least 8")

    def sketch_text(text: bytes | None) -> np.ndarray:
        hashes = (byte_shingles(text or b"", shingle_bytes) >> 1).view(np.int64)
        return distinct(hashes[hashes <= _MAX_HASH // scale])

    def sketch_batch(texts: pa.Array) -> list[np.ndarray]:
        return [sketch_text(text) for text in texts.to_pylist()]

    return apply_in_batches(col(text_col).cast("binary"), "array<long>", sketch_batch)


def merge_sketches(
    left: Column | str, right: Column | str, scale: int = DEFAULT_SCALE
) -> Column:
    """Return the union of two sketches, downsampled if ``scale`` is larger than the scale they were built with."""
    return F.filter(
        sort_array(array_union(left, right)), lambda value: value <= _MAX_HASH // scale
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``; null if the ``query`` sketch is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets; null if both sketches are empty."""
    intersection_size = size(array_intersect(left, right))
    return try_divide(intersection_size, size(left) + size(right) - intersection_size)


def compute_fingerprint(text_col: str) -> Column:
    """Return a struct of a full-text ``digest`` and a ``sketch``. The digest distinguishes texts with empty sketches."""
    return struct(
        xxhash64(coalesce(text_col, lit(""))).alias("digest"),
        compute_sketch(text_col).alias("sketch"),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, using `estimate_jaccard`.

    If both sketches are empty, return 1 when the digests match and 0 otherwise.
    """
    digest_match = (left["digest"] == right["digest"]).cast("double")
    return coalesce(estimate_jaccard(left["sketch"], right["sketch"]), digest_match)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as ``digest:hash,hash,...``, with all values in hexadecimal."""
    hashes = array_join(
        transform(fingerprint["sketch"], lambda value: F.hex(value)), ","
    )
    return concat_ws(":", F.hex(fingerprint["digest"]), hashes)
