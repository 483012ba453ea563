"""Exact Jaccard self-join on word shingles: prefix and size filters, a bitmap filter, then sorted-array intersection.

*Tiles.* Matching sets have similar sizes and share a prefix shingle under any global ordering. Each text is therefore
assigned to one tile (a blocking key) per prefix shingle and per power-of-two size band that could contain a smaller
match. Frequent shingles are ordered last, which keeps boilerplate from forming tiles.

*Bitmaps.* Each shingle flips one hashed bit of its text's signature. The Hamming distance between two signatures is at
most the size of the sets' symmetric difference, which gives an upper bound on their overlap. Only pairs that pass this
filter are intersected.

The filters produce no false negatives. Identical texts are deduplicated first, and large tiles are split into cells of
bounded size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.columns import (
    apply_in_batches,
    slice_batch,
    text_digest,
    temp_column_name,
)
from tickloom.llm.components import connected_components
from tickloom.llm.frames import prepare_lookup, sparse_join
from tickloom.llm.shingles import word_shingles
from tickloom.session import materialize, repartition_by_keys

# Approximate batch size in bytes and number of hash slots used to count repeated shingles.
_COUNT_BATCH_BYTES = 8 << 20
_NUM_HASH_SLOTS = 1 << 22
_CELL_MEMBER_FIELDS = "is_left", "node", "root", "size"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``cell_side`` is the approximate number of texts on each side of a cell. It does not affect results.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)
    cell_side: int = 512

    def __post_init__(self):
        if (
            self.width < 1
            or not isinstance(self.threshold, Fraction)
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "width must be positive and threshold a Fraction above 0 and at most 1"
            )

    def reached(self, overlap, total_size):
        """Return whether two sets with combined size ``total_size`` and ``overlap`` shared shingles match."""
        return self.threshold.denominator * overlap >= self.threshold.numerator * (
            total_size - overlap
        )

    def least_partner(self, size: int) -> int:
        """Return the minimum set size, and thus the minimum overlap, needed to match a set of ``size`` shingles."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    Clusters are the connected components of the similarity graph, identified by their minimum ``doc_id``. Null and
    blank texts have no shingles and never match. Rows are keyed by text, so duplicate and null ids are safe; a
    component with only null ids has a null id. Other input columns are ignored. Empty input returns no rows.
    """
    members = _assign_components(docs, config)
    totals = (
        members.filter("size > 0")
        .groupBy("root")
        .agg(F.min("doc_id").alias("least"), count("*").alias("rows"))
    )
    return members.join(
        prepare_lookup(totals.filter("rows > 1")), "root", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(least, doc_id) AS component_id",
        "coalesce(rows, 1) AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` (nulls last) in each component, preserving all columns.

    Exact duplicates of that row are dropped too. Null and blank texts never match, so they are all kept.
    """
    members = (
        _assign_components(docs, config)
        .filter("size > 0")
        .groupBy("root", "doc_id", "key")
        .count()
    )
    members = materialize(
        members.withColumn(
            "rank", struct(col("doc_id").isNull().alias("last"), "doc_id", "key")
        )
    )
    clusters = (
        members.groupBy("root")
        .agg(F.min("rank").alias("best"), F.sum("count").alias("rows"))
        .filter("rows > 1")
    )
    duplicates = members.join(prepare_lookup(clusters), "root").filter(
        "rank != best OR count > 1"
    )
    join_keys = {"doc_id": col("doc_id"), "key": text_digest("text")}
    root_col = temp_column_name()
    unique_docs = sparse_join(
        docs, duplicates.select(*join_keys), join_keys, "left_anti"
    )
    tied_keys = duplicates.filter("rank = best").select(
        *join_keys, col("root").alias(root_col)
    )
    if tied_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        sparse_join(docs, tied_keys, join_keys)
        .dropDuplicates([root_col])
        .drop(root_col)
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return every matching pair of distinct texts as ``left_id``, ``right_id`` and ``jaccard``.

    Identical texts are represented by their minimum ``doc_id``. The output is quadratic in the size of a near-duplicate
    cluster; `cluster_near_duplicates` finds the clusters without enumerating their pairs.
    """
    join = _TileJoin(docs, config)
    pairs = join.verified(
        join.across_components(join.entries.withColumn("root", col("node")))
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            join.texts.selectExpr(f"node AS {side}", f"doc_id AS {side}_doc"), side
        )
    sorted_ids = "sort_array(array(left_doc, right_doc))"
    return pairs.selectExpr(
        f"{sorted_ids}[0] AS left_id", f"{sorted_ids}[1] AS right_id", "jaccard"
    )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, the ``key`` and ``size`` of its text, and the ``root`` node of its component.

    The first pass compares each tile's members with its pivot, which connects a near-duplicate cluster in linear time.
    After that only pairs from different components can affect the result, so the second pass compares all of those.
    """
    join = _TileJoin(docs, config)
    initial_roots = prepare_lookup(
        connected_components(join.verified(join.around_pivots()))
    )
    edges = join.verified(
        join.across_components(_with_root(join.entries, "node", initial_roots))
    )
    root_edges = _with_root(
        _with_root(edges, "left", initial_roots).selectExpr("root AS left", "right"),
        "right",
        initial_roots,
    )
    merged_roots = prepare_lookup(
        connected_components(root_edges.selectExpr("left", "root AS right"))
    )
    members = _with_root(
        join.profiles.select("doc_id", "key", "size", "node"), "node", join.copies
    )
    return materialize(
        _with_root(
            _with_root(members, "root", initial_roots), "root", merged_roots
        ).drop("node")
    )


def _with_root(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Set ``root`` by looking up ``node_col`` in the (node, root) mapping, falling back to ``node_col`` itself."""
    joined = df.join(
        roots.toDF("_node", "_root"), col(node_col) == col("_node"), "left"
    )
    return joined.withColumn("root", coalesce("_root", node_col)).drop("_node", "_root")


class _TileJoin:
    """A tiled self-join over one corpus. A *node* is the id of the row that represents a distinct text.

    A *cell* is a unit of work in which each of its ``lefts`` is compared with all ``rights`` that have a different root.
    """

    def __init__(self, docs: DataFrame, config: SimilarityConfig):
        self._similarity = config
        text = coalesce("text", lit("")).cast("binary")
        self._docs = docs.select(
            "doc_id", text_digest("text").alias("key"), text.alias("text")
        )
        profiles = self._docs.withColumn(
            "profile",
            _build_text_profile(
                config, _broadcast_shingle_frequencies(self._docs, config.width)
            ),
        )
        profiles = profiles.select(
            "doc_id", "key", "profile.*", monotonically_increasing_id().alias("node")
        )
        self.profiles = materialize(profiles)

        non_empty = self.profiles.filter("size > 0")
        aggregates = (
            F.min("node").alias("node"),
            F.min("doc_id").alias("doc_id"),
            count("*").alias("rows"),
        )
        self.texts = materialize(non_empty.groupBy("key").agg(*aggregates))
        duplicate_keys = prepare_lookup(
            self.texts.filter("rows > 1").selectExpr("key", "node AS root")
        )
        self.copies = prepare_lookup(
            non_empty.join(duplicate_keys, "key")
            .filter("node != root")
            .select("node", "root")
        )
        deduplicated = sparse_join(
            non_empty, self.copies.select("node"), {"node": col("node")}, "left_anti"
        )
        self.entries = materialize(self._entries(deduplicated))

    def _entries(self, profiles: DataFrame) -> DataFrame:
        """Return the (``tile``, ``node``) entries that could be in a match whose first shared shingle is the tile's.

        A *host* is an entry that could be the smaller side of such a match. Every entry must pass the positional filter
        against the smallest host. The ``pivot`` is the host with the fewest rarer shingles, which makes it the most
        likely cluster centre.
        """
        entries = profiles.selectExpr(
            "node", "size", "bands", "posexplode(prefix) AS (position, shingle)"
        )
        entries = entries.withColumn("band", explode("bands")).withColumn(
            "tile", xxhash64("shingle", "band")
        )
        size = col("size")
        meets_threshold = self._similarity.reached
        max_overlap = size - col("position")
        is_host = (col("band") == array_max("bands")) & meets_threshold(
            max_overlap, 2 * size
        )
        tiles = entries.groupBy("tile").agg(
            count("*").alias("members"),
            F.min(when(is_host, size)).alias("least_host"),
            min_by("node", when(is_host, col("position"))).alias("pivot"),
        )
        shared_tiles = materialize(
            tiles.filter("members > 1 AND least_host IS NOT NULL").drop("members")
        )
        candidates = entries.join(shared_tiles, "tile").filter(
            meets_threshold(max_overlap, size + col("least_host"))
        )
        return candidates.select("tile", "node", "pivot")

    def around_pivots(self) -> DataFrame:
        """Build one cell for each distinct pair of a text and the pivot of one of its tiles."""
        pairs = self.entries.filter("node != pivot").select(
            least("node", "pivot"), greatest("node", "pivot")
        )
        side_exprs = (
            f"array(struct({side} AS node, {side} AS root)) AS {side}s"
            for side in ("left", "right")
        )
        return pairs.toDF("left", "right").distinct().selectExpr(*side_exprs)

    def across_components(self, entries: DataFrame) -> DataFrame:
        """Build cells covering every pair of a tile's (``tile``, ``node``, ``root``) entries with different roots.

        Every such pair has an entry outside the tile's largest component, so only those entries go on the left side.
        """
        entries = materialize(entries.select("tile", "node", "root"))
        cell_side = self._similarity.cell_side
        root_counts = entries.groupBy("tile", "root").count()
        tiles = root_counts.groupBy("tile").agg(
            expr("sum(count) AS members"), expr("max(struct(count, root)) AS top")
        )
        grids = tiles.filter("members > top.count").selectExpr(
            "tile",
            "top.root AS largest",
            f"ceil((members - top.count) / {cell_side}) AS height",
            f"ceil(members / {cell_side}) AS width",
        )
        grid_entries = entries.join(materialize(grids), "tile").withColumn(
            "member", struct("node", "root")
        )
        left_entries = grid_entries.filter("root != largest").selectExpr(
            "tile",
            "pmod(xxhash64(node), height) AS y",
            "explode(sequence(0, width - 1)) AS x",
            "member AS left",
        )
        right_entries = grid_entries.selectExpr(
            "tile",
            "explode(sequence(0, height - 1)) AS y",
            "pmod(xxhash64(node), width) AS x",
            "member AS right",
        )
        side_exprs = (
            sort_array(collect_list(side)).alias(f"{side}s")
            for side in ("left", "right")
        )
        cell_keys = "tile", "y", "x"
        cells = (
            repartition_by_keys(
                left_entries.unionByName(right_entries, allowMissingColumns=True),
                *cell_keys,
            )
            .groupBy(*cell_keys)
            .agg(*side_exprs)
        )
        # Texts that share a long passage co-occur in many tiles, so deduplicate cells to avoid repeated comparisons.
        return cells.select("lefts", "rights").distinct()

    def verified(self, cells: DataFrame) -> DataFrame:
        """Return the pairs in ``cells`` that meet the threshold, as ``left``, ``right`` and ``jaccard``."""
        candidates = materialize(self._within_bounds(cells))
        endpoints = candidates.selectExpr(
            "left", "right", "explode(array(left, right)) AS node"
        )
        candidate_keys = self.texts.join(
            endpoints.select("node").distinct(), "node"
        ).select("key", "node")
        candidate_docs = sparse_join(self._docs, candidate_keys, {"key": col("key")})
        texts = materialize(
            candidate_docs.select("node", "text").dropDuplicates(["node"])
        )
        text_pairs = (
            endpoints.join(texts, "node")
            .groupBy("left", "right")
            .agg(collect_list("text").alias("texts"))
        )
        return text_pairs.select(
            "left", "right", _jaccard_similarity(self._similarity).alias("jaccard")
        ).filter("jaccard IS NOT NULL")

    def _within_bounds(self, cells: DataFrame) -> DataFrame:
        cells = materialize(cells.withColumn("cell", monotonically_increasing_id()))
        members = cells.selectExpr(
            "cell",
            "size(lefts) AS n_left",
            "posexplode(concat(lefts, rights)) AS (at, member)",
        )
        members = members.selectExpr("cell", "at < n_left AS is_left", "member.*")
        signatures = self.profiles.select("node", "size", "bitmap")
        signatures = signatures.join(
            prepare_lookup(members.select("node").distinct()), "node", "left_semi"
        )
        member_struct = struct(*_CELL_MEMBER_FIELDS, "bitmap")
        members_by_cell = (
            repartition_by_keys(members.join(signatures, "node"), "cell")
            .groupBy("cell")
            .agg(collect_list(member_struct).alias("all"))
        )
        return (
            members_by_cell.select(
                _find_candidate_pairs(self._similarity).alias("pairs")
            )
            .select(inline("pairs"))
            .distinct()
        )


def _broadcast_shingle_frequencies(docs: DataFrame, width: int):
    """Broadcast a table with, per hash slot, the log count of shingle repeats across distinct texts within a batch."""

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in slice_batch(batch["text"], _COUNT_BATCH_BYTES)
        ):
            shingles = np.sort(
                np.concatenate(
                    [word_shingles(text, width) for text in set(chunk.to_pylist())]
                )
            )
            slots, repeats = np.unique(
                shingles[1:][shingles[1:] == shingles[:-1]] % _NUM_HASH_SLOTS,
                return_counts=True,
            )
            yield pa.record_batch({"slot": slots.astype(np.int32), "repeats": repeats})

    repeats = (
        docs.select("text")
        .mapInArrow(count_repeats, "slot int, repeats long")
        .groupBy("slot")
    )
    slot_levels = repeats.agg(
        log2(F.sum("repeats") + 1).cast("byte").alias("level")
    ).toArrow()
    log_frequencies = np.zeros(_NUM_HASH_SLOTS, np.uint8)
    log_frequencies[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
    return docs.sparkSession.sparkContext.broadcast(log_frequencies)


def _build_text_profile(config: SimilarityConfig, frequencies) -> Column:
    """Return a struct column with the shingle count, size bands, prefix shingles and bitmap of ``text``."""

    def build_profile(text: bytes) -> dict:
        shingles = word_shingles(text, config.width).view(np.int64)
        size = len(shingles)
        min_match_size = config.least_partner(size)
        rarest_first = np.argsort(
            frequencies.value[shingles & (_NUM_HASH_SLOTS - 1)], kind="stable"
        )
        return {
            "size": size,
            "bands": list(range(min_match_size.bit_length(), size.bit_length() + 1)),
            "prefix": shingles[rarest_first[: size - min_match_size + 1]],
            "bitmap": build_bitmap(shingles),
        }

    schema = (
        "struct<size: long, bands: array<int>, prefix: array<long>, bitmap: binary>"
    )
    return apply_in_batches(
        col("text"),
        schema,
        lambda texts: [build_profile(text) for text in texts.to_pylist()],
    )


def build_bitmap(shingles: np.ndarray) -> bytes:
    """Build the bitmap signature of a shingle set. Its width is a power of two, with four to eight bits per shingle."""
    n_bits = max(64, 4 << len(shingles).bit_length())
    return np.packbits(
        (np.bincount(shingles & (n_bits - 1), minlength=n_bits) & 1).astype(bool)
    ).tobytes()


def compute_overlap_bounds(
    bitmaps: np.ndarray, sizes: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the overlap of set ``probe`` with each candidate, given a matrix of folded bitmaps."""
    hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
        axis=1, dtype=np.int64
    )
    return np.minimum(
        (sizes[probe] + sizes[candidates] - hamming) // 2,
        np.minimum(sizes[probe], sizes[candidates]),
    )


def fold_bitmaps(bitmaps: Sequence[bytes]) -> np.ndarray:
    """XOR-fold the bitmaps to the width of the narrowest one and return them as rows of 64-bit words."""
    n_words = min(map(len, bitmaps)) // 8
    return np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, n_words))
            for bitmap in bitmaps
        ]
    )


def _find_candidate_pairs(config: SimilarityConfig) -> Column:
    """Return the pairs of cell members in the ``all`` column that pass the size and bitmap filters."""

    def find_pairs(members: list[dict]) -> list[tuple[int, int]]:
        is_left, nodes, roots, sizes = (
            np.array([member[name] for member in members])
            for name in _CELL_MEMBER_FIELDS
        )
        bitmaps = fold_bitmaps([member["bitmap"] for member in members])
        pairs = []
        for probe in np.flatnonzero(is_left):
            candidates = np.flatnonzero(~is_left & (roots != roots[probe]))
            may_match = config.reached(
                compute_overlap_bounds(bitmaps, sizes, probe, candidates),
                sizes[probe] + sizes[candidates],
            )
            pairs += [
                (min(nodes[probe], other), max(nodes[probe], other))
                for other in nodes[candidates[may_match]]
            ]
        return pairs

    schema = "array<struct<left: long, right: long>>"
    return apply_in_batches(
        col("all"),
        schema,
        lambda cells: [find_pairs(members) for members in cells.to_pylist()],
    )


def _jaccard_similarity(config: SimilarityConfig) -> Column:
    """Return the Jaccard similarity of the pair in the ``texts`` column, or null if it is below the threshold."""

    def jaccard(texts: list[bytes]) -> float | None:
        left, right = (word_shingles(text, config.width) for text in texts)
        overlap = int(
            np.count_nonzero(right[np.searchsorted(right, left) % len(right)] == left)
        )
        total_size = len(left) + len(right)
        return (
            overlap / (total_size - overlap)
            if config.reached(overlap, total_size)
            else None
        )

    return apply_in_batches(
        col("texts"),
        "double",
        lambda pairs: [jaccard(texts) for texts in pairs.to_pylist()],
    )
