"""Exact near-duplicate detection for embeddings, using int8 quantization to prune candidate pairs.

Each label's distinct vectors are hash-partitioned into blocks of bounded size, and each pair of blocks forms a tile.
Tiles receive only int8 vectors and the norms of their quantization errors. For unit vectors with errors e and f, the
quantized dot product is within e + f + e * f of the cosine similarity. This bound prunes almost every pair with no
false negatives, and only the remaining candidates are fetched in full precision. Each tile emits link counts and a
spanning forest, so the full edge list is never shuffled, however large a cluster of near-duplicates is.

The search is exhaustive: its compute cost is quadratic in the number of distinct vectors per label.
"""

from collections.abc import Iterator
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.columns import apply_in_batches, temp_column_name
from tickloom.llm.components import connected_components
from tickloom.llm.frames import prepare_lookup, sparse_join
from tickloom.session import materialize, repartition_by_keys

DEFAULT_COSINE_THRESHOLD = 0.98
# Target vectors per block, reduced when their total number of components would exceed BLOCK_COMPONENTS.
BLOCK_ROWS, BLOCK_COMPONENTS = 1 << 14, 1 << 22
# Maximum number of vectors on each side of a single matrix multiplication.
PANEL_ROWS = 512
# The prefilter computes a looser bound from the leading 1 / LEADING_DIMS_DIVISOR of the dimensions.
LEADING_DIMS_DIVISOR = 4

_INT8_MAX = 127
# Covers all floating-point rounding in a bound; scaled products are kept in single precision.
_ROUNDING_TOLERANCE = 1e-4
_TILE_KEYS = ("group", "low", "high")


class QuantizedVectors(NamedTuple):
    """Unit vectors approximated as ``scales`` times int8 ``values``, with quantization error norms in ``errors``."""

    values: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = DEFAULT_COSINE_THRESHOLD,
    label_col: str | None = "label",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate embeddings, adding or replacing ``n_links``, ``component_id`` and ``kept``.

    The input must have ``vec_id`` and ``embedding`` columns. Two rows are linked if they match on ``label_col``
    (ignored if None) and their double-precision cosine similarity is at least ``threshold``. ``n_links`` counts the
    other rows linked directly, ``component_id`` is the minimum id in the connected component, and ``kept`` is true
    for rows with that id.

    The row count is preserved, including for empty input. A row has no links if its label is null, or if its vector
    is null, empty or zero or contains a null or non-finite value. Vectors may have any dimension, but only those of
    equal dimension can link. Duplicate rows link to each other. ``component_id`` is null only if every id in the
    component is null.
    """
    if not -1 <= threshold <= 1 or block_rows < 1:
        raise ValueError(
            "threshold must lie between -1 and 1, and block_rows must be positive"
        )
    label_expr = lit(0) if label_col is None else col(label_col)
    valid_df = vectors.select("vec_id", "embedding", label_expr.alias("label")).filter(
        _is_comparable(col("label"))
    )
    distinct_df = valid_df.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("least"), count("*").alias("copies")
    )
    nodes_df = materialize(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )

    find_candidates = partial(_find_tile_candidates, threshold=threshold)
    candidates_df = _apply_per_tile(
        _assign_tiles(nodes_df, block_rows),
        find_candidates,
        "group long, low long, high long, block long, node long",
    )
    full_precision_df = sparse_join(
        nodes_df.select("node", "copies", "embedding"),
        candidates_df,
        {"node": col("node")},
    )
    links_df = materialize(
        _apply_per_tile(
            full_precision_df,
            partial(_find_tile_links, threshold=threshold),
            "node long, links long, root long",
        )
    )

    cluster_col = temp_column_name()
    clusters_df = _build_clusters(nodes_df, links_df).select(
        "key", struct("n_links", "component_id").alias(cluster_col)
    )
    joined_df = sparse_join(
        vectors,
        clusters_df,
        {"key": when(_is_comparable(label_expr), _vector_key(label_expr))},
        "left",
    )
    component_id = coalesce(col(cluster_col)["component_id"], "vec_id")
    new_columns = {
        "n_links": coalesce(col(cluster_col)["n_links"], lit(0)),
        "component_id": component_id,
    }
    return joined_df.withColumns(
        {**new_columns, "kept": component_id.eqNullSafe(col("vec_id"))}
    ).drop(cluster_col)


def deduplicate_embeddings(
    vectors: DataFrame,
    threshold: float = DEFAULT_COSINE_THRESHOLD,
    label_col: str | None = "label",
) -> DataFrame:
    """Return the rows that `cluster_embeddings` marks as ``kept``, preserving the input columns."""
    row_col = temp_column_name()
    packed_df = vectors.select(
        struct("*").alias(row_col),
        *dict.fromkeys(filter(None, ["vec_id", "embedding", label_col])),
    )
    return (
        cluster_embeddings(packed_df, threshold, label_col)
        .filter("kept")
        .select(f"{row_col}.*")
    )


def quantise(vectors: np.ndarray) -> QuantizedVectors:
    """Normalize each row to unit length and quantize it to int8. Rows must be finite and non-zero."""
    unit_vectors = _rescale_vectors(vectors)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1) / _INT8_MAX
    values = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return QuantizedVectors(
        values, scales, np.linalg.norm(unit_vectors - values * scales[:, None], axis=1)
    )


def find_candidate_pairs(
    quantized: QuantizedVectors, block_ids: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of row pairs whose cosine similarity may reach ``threshold``.

    Each batch holds the left indices, the right indices and a mask of the pairs guaranteed to reach it. Rows are
    paired across the two blocks in ``block_ids``, or within the block if there is only one.
    """
    # Floating-point matmul is faster than NumPy's integer loops, and is exact while the sums fit in the mantissa.
    exact_dtype = (
        np.float32 if quantized.values.shape[1] * _INT8_MAX**2 < 2**24 else np.float64
    )
    values = quantized.values.astype(exact_dtype)
    scales = quantized.scales.astype(exact_dtype)
    errors = quantized.errors
    is_single_block = block_ids.min() == block_ids.max()
    for rows, columns in _find_candidate_panels(
        values * scales[:, None], errors, block_ids, threshold
    ):
        products = values[rows] @ values[columns].T
        products *= scales[columns]
        cutoffs = (
            threshold - _error_margin(errors[rows], errors[columns].max())
        ) / scales[rows]
        row_idx, col_idx = np.divmod(
            np.flatnonzero(products >= cutoffs.astype(exact_dtype)[:, None]),
            len(columns),
        )
        left, right = rows[row_idx], columns[col_idx]
        threshold_delta = products[row_idx, col_idx] * scales[left] - threshold
        margin = _error_margin(errors[left], errors[right])
        is_candidate = (threshold_delta >= -margin) & (
            (left < right) | ~is_single_block
        )
        if is_candidate.any():
            yield left[is_candidate], right[is_candidate], (threshold_delta >= margin)[
                is_candidate
            ]


def _find_candidate_panels(
    dequantized: np.ndarray, errors: np.ndarray, block_ids: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column indices in each panel of a tile that a cheap upper bound cannot prune.

    The bound multiplies only the leading dimensions. The rest contribute at most the product of their norms
    (Cauchy-Schwarz).
    """
    head, tail = np.hsplit(dequantized, [dequantized.shape[1] // LEADING_DIMS_DIVISOR])
    reduced_vectors = np.column_stack([head, np.linalg.norm(tail, axis=1)])
    cutoffs = threshold - _error_margin(errors, errors.max())
    low_block = block_ids.min()
    high_block = block_ids.max()

    def split_into_panels(block_id: int) -> list[tuple[np.ndarray, np.ndarray]]:
        indices = np.flatnonzero(block_ids == block_id)
        return [
            (panel, reduced_vectors[panel])
            for panel in np.split(indices, range(PANEL_ROWS, len(indices), PANEL_ROWS))
        ]

    for (rows, left), (columns, right) in product(
        split_into_panels(low_block), split_into_panels(high_block)
    ):
        if low_block != high_block or rows[0] <= columns[0]:
            upper_bounds = left @ right.T
            if (has_candidate := upper_bounds.max(axis=1) >= cutoffs[rows]).any():
                yield rows[has_candidate], columns[
                    (
                        upper_bounds[has_candidate]
                        >= cutoffs[rows[has_candidate], None]
                    ).any(axis=0)
                ]


def _error_margin(left_error: np.ndarray, right_error: np.ndarray) -> np.ndarray:
    return left_error + right_error + left_error * right_error + _ROUNDING_TOLERANCE


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, keeping squares in range without changing cosines."""
    doubles = vectors.astype(np.float64)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])


def _is_comparable(label: Column) -> Column:
    # Spark orders NaN above every other value, so the infinity check also rejects NaN.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    return label.isNotNull() & (max_abs > 0) & (max_abs < float("inf")) & has_no_nulls


def _vector_key(label: Column) -> Column:
    """Hash the label and embedding into a 128-bit join key."""
    return array(*(xxhash64(lit(seed), label, "embedding") for seed in range(2)))


def _assign_tiles(nodes_df: DataFrame, block_rows: int) -> DataFrame:
    """Assign each node to a block and replicate its quantized vector to every tile containing that block."""
    with_length_df = nodes_df.withColumn("length", size("embedding"))
    block_capacity = least(lit(block_rows), ceil(BLOCK_COMPONENTS / col("length")))
    groups_df = with_length_df.groupBy("label", "length").agg(
        F.min("node").alias("group"),
        ceil(count("*") / block_capacity).alias("n_blocks"),
    )
    quantized = apply_in_batches(
        col("embedding"),
        "struct<values: binary, scale: double, error: double>",
        _encode_vectors,
    )
    return (
        with_length_df.select("label", "length", "node", quantized.alias("code"))
        .join(prepare_lookup(groups_df), ["label", "length"])
        .withColumn("block", pmod(xxhash64("node"), col("n_blocks")))
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .selectExpr(
            "group",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block",
            "node",
            "code.*",
        )
    )


def _encode_vectors(vectors: pa.Array) -> list[tuple]:
    lengths = pc.list_value_length(vectors).to_numpy()
    encoded = [None] * len(vectors)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for row, values, scale, error in zip(
            rows, *quantise(_to_matrix(vectors.take(rows)))
        ):
            encoded[row] = values.tobytes(), scale, error
    return encoded


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _apply_per_tile(df: DataFrame, func: partial, schema: str) -> DataFrame:
    return (
        repartition_by_keys(df, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(lambda tile: func(tile), schema)
    )


def _find_tile_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the nodes in a tile whose quantized vectors appear in at least one candidate pair."""
    values = np.frombuffer(b"".join(tile["values"].to_pylist()), np.int8).reshape(
        len(tile), -1
    )
    quantized = QuantizedVectors(
        values, tile["scale"].to_numpy(), tile["error"].to_numpy()
    )
    is_candidate = np.zeros(len(tile), bool)
    for left, right, _ in find_candidate_pairs(
        quantized, tile["block"].to_numpy(), threshold
    ):
        is_candidate[left] = is_candidate[right] = True
    return tile.select([*_TILE_KEYS, "block", "node"]).filter(is_candidate)


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node's count of linked rows and the minimum node id in its component, within one tile."""
    tile = tile.sort_by("node")
    vectors = _rescale_vectors(_to_matrix(tile["embedding"]))
    copy_counts = tile["copies"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right, is_linked in find_candidate_pairs(
        quantise(vectors), tile["block"].to_numpy(), threshold
    ):
        unverified = np.flatnonzero(~is_linked)
        for batch in np.split(
            unverified, range(PANEL_ROWS, len(unverified), PANEL_ROWS)
        ):
            left_idx, right_idx = left[batch], right[batch]
            is_linked[batch] = (vectors[left_idx] * vectors[right_idx]).sum(axis=1) / (
                norms[left_idx] * norms[right_idx]
            ) >= threshold
        left, right = left[is_linked], right[is_linked]
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        roots = _union_pairs(roots, left, right)
    return pa.table(
        {"node": tile["node"], "links": link_counts, "root": tile["node"].take(roots)}
    ).filter(link_counts > 0)


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets in the union-find array ``roots`` and return the minimum index in each element's set."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _build_clusters(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return ``key``, ``n_links`` and ``component_id`` for each vector that has a link or an exact duplicate."""
    roots_df = connected_components(
        links_df.selectExpr("node AS left", "root AS right")
    )
    link_counts_df = (
        links_df.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(roots_df, "node", "left")
    )
    keyed_df = nodes_df.select(
        "node", "least", "copies", _vector_key(col("label")).alias("key")
    )
    members_df = materialize(
        keyed_df.join(link_counts_df, "node", "left")
        .selectExpr(
            "key",
            "least",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(root, node) AS root",
        )
        .filter("n_links > 0")
    )
    return members_df.join(
        prepare_lookup(
            members_df.groupBy("root").agg(F.min("least").alias("component_id"))
        ),
        "root",
    )
