"""Exact top-k BM25 search over bit-sliced Bloom signatures.

For each query and segment, a weighted sum of the query terms' bit slices gives an upper bound on every document's
score. A document is pruned only if its bound is below the k-th best exact score the task has seen; all others are
scored from their exact term frequencies. Queries are broadcast in blocks of bounded size, and only each task's top k
hits per query are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, monotonically_increasing_id

from tickloom.llm import signatures
from tickloom.llm.columns import text_or_empty
from tickloom.llm.frames import top_n_per_group
from tickloom.llm.signatures import TIERS, Segment
from tickloom.llm.word_arrays import split_batches_by_size
from tickloom.session import materialize, new_scratch_path

# Maximum bytes of query text per block (a longer query gets its own block), and the minimum size counted per query.
BLOCK_BYTES, LEAST_QUERY_BYTES = 1 << 21, 64
# Number of query terms evaluated against a segment at a time.
TERM_BATCH_SIZE = 128

_HITS_SCHEMA = "query long, doc_id long, score long"


@dataclass(frozen=True)
class BM25Config:
    """Parameters for BM25 in 64-bit integer arithmetic: results per query, k1 in tenths and b in percent.

    Given N documents with L terms in total, a term with document frequency df has weight
    floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms has length norm m = 100 - b + (b n N div L). Each query
    term, including repeats, with term frequency tf adds weight * (1,000,000,000 tf div (1000 tf + k1 m)) to the score.
    """

    top: int = 10
    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self):
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "top must be positive, k1_tenths at least 0, and b_percent between 0 and 100"
            )

    def norms(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        return np.array(
            [
                100 - self.b_percent + self.b_percent * n * n_docs // n_terms
                for n in lengths.tolist()
            ]
        )

    def gains(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return (
            1_000_000_000
            * term_freqs
            // np.maximum(1000 * term_freqs + self.k1_tenths * norms, 1)
        )


class QueryBlock(NamedTuple):
    """A batch of queries: their distinct ``terms``, and each query's term indexes and weights."""

    terms: pa.Array
    queries: dict[int, tuple[np.ndarray, np.ndarray]]
    n_docs: int
    n_terms: int


def rank_documents(
    docs: DataFrame, queries: DataFrame, ranking: BM25Config = BM25Config()
) -> DataFrame:
    """Build a temporary index of the (``doc_id``, ``text``) rows and run `search` on it."""
    return search(
        signatures.write_index(docs, new_scratch_path(docs.sparkSession)),
        queries,
        ranking,
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    ranking: BM25Config = BM25Config(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top documents per (``item_id``, ``text``) query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Only positive scores are returned, so a query may have fewer than k results, and a null or empty query has none.
    Ties are broken by ascending ``doc_id``, nulls last. Each query row is evaluated independently on its full text,
    even if its id is null or duplicated. Other columns are ignored. An empty index or query set returns no rows.
    """
    spark = index.sparkSession
    scratch_path = new_scratch_path(index.sparkSession)
    query_blocks = _assign_query_blocks(queries, block_bytes)
    n_docs, n_terms = index.selectExpr("sum(n_docs)", "sum(n_terms)").first()
    block_ids = (
        [row.block for row in query_blocks.select("block").distinct().collect()]
        if n_docs
        else []
    )
    for block_id in block_ids:
        texts = (
            query_blocks.filter(col("block") == block_id)
            .select("query", "text")
            .toArrow()
        )
        # Broadcasts do not serialize class definitions, so send the block as a plain tuple.
        shared = spark.sparkContext.broadcast(
            tuple(_build_query_block(index, texts, n_docs, n_terms))
        )
        hits = index.mapInArrow(
            partial(_top_k_per_partition, shared=shared, ranking=ranking), _HITS_SCHEMA
        )
        sort_order = desc("score"), asc_nulls_last("doc_id")
        top_n_per_group(hits, "query", sort_order, ranking.top).write.mode(
            "append"
        ).parquet(scratch_path)
        shared.unpersist()
    schema = f"{_HITS_SCHEMA}, rank int"
    ranked = (
        spark.read.schema(schema).parquet(scratch_path)
        if block_ids
        else spark.createDataFrame([], schema)
    )
    return ranked.join(query_blocks.select("query", "item_id"), "query").select(
        "item_id", "rank", "doc_id", "score"
    )


class SegmentScorer:
    """Computes score upper bounds and exact scores for the documents in one segment."""

    def __init__(
        self, segment: Segment, ranking: BM25Config, n_docs: int, n_terms: int
    ):
        self._segment, self._ranking = segment, ranking
        self._norms = ranking.norms(segment.lengths, n_docs, n_terms)
        # Term frequency is below the next tier's threshold or, in the last tier, at most the document length.
        max_freqs = np.array(
            [
                *(
                    np.minimum(threshold - 1, segment.lengths)
                    for threshold in TIERS[1:]
                ),
                segment.lengths,
            ]
        )
        self._tier_gains = np.diff(
            ranking.gains(max_freqs, self._norms), axis=0, prepend=0
        )

    def bounds(self, probes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return an upper bound on each document's score."""
        weight_sums = np.zeros(self._tier_gains.shape)
        for term_slice in _term_ranges(len(weights)):
            bloom_hits = self._segment.claims(probes[..., term_slice])
            for lower_tier, higher_tier in pairwise(bloom_hits):
                higher_tier &= lower_tier
            weight_sums += weights[term_slice].astype(np.float64) @ bloom_hits.astype(
                np.float64
            )
        return (weight_sums.astype(np.int64) * self._tier_gains).sum(axis=0)

    def scores(
        self, docs: np.ndarray, codes: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the exact scores of the given documents."""
        return sum(
            self._ranking.gains(
                self._segment.counts(docs, codes[term_slice]), self._norms[docs, None]
            )
            @ weights[term_slice]
            for term_slice in _term_ranges(len(weights))
        )


def _term_ranges(count: int) -> Iterator[slice]:
    return (
        slice(start, start + TERM_BATCH_SIZE)
        for start in range(0, count, TERM_BATCH_SIZE)
    )


def _assign_query_blocks(queries: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each query a unique ``query`` id and a ``block`` id, which is the id of the block's first query."""

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_size(
            batches, "text", block_bytes, LEAST_QUERY_BYTES
        ):
            yield chunk.append_column("block", pa.repeat(chunk["query"][0], len(chunk)))

    texts = queries.select("item_id", text_or_empty("text").alias("text"))
    total_bytes = texts.selectExpr(
        f"coalesce(sum(greatest(octet_length(text), {LEAST_QUERY_BYTES})), 0)"
    ).first()[0]
    # Size partitions at three quarters of a block so that few overflow into a second, nearly empty block.
    with_ids = texts.repartition(4 * total_bytes // (3 * block_bytes) + 1).withColumn(
        "query", monotonically_increasing_id()
    )
    return materialize(
        with_ids.mapInArrow(
            add_block_ids, with_ids.withColumn("block", col("query")).schema
        )
    )


def _build_query_block(
    index: DataFrame, queries: pa.Table, n_docs: int, n_terms: int
) -> QueryBlock:
    words = signatures.split_terms(queries["text"].combine_chunks())
    codes, terms = words.encoded()
    idf = np.floor(
        1000
        * np.log((2 * n_docs + 2) / (2 * _get_document_frequencies(index, terms) + 1))
    ).astype(np.int64)
    codes_by_query = np.split(
        codes, np.searchsorted(words.texts, np.arange(1, len(queries)))
    )
    term_counts = (
        np.unique(query_codes, return_counts=True) for query_codes in codes_by_query
    )
    term_weights = [
        (query_codes, counts * idf[query_codes]) for query_codes, counts in term_counts
    ]
    return QueryBlock(
        terms, dict(zip(queries["query"].to_pylist(), term_weights)), n_docs, n_terms
    )


def _get_document_frequencies(index: DataFrame, terms: pa.Array) -> np.ndarray:
    """Return each term's document frequency across the whole index. Only the segments' vocabularies are read."""
    broadcast_terms = index.sparkSession.sparkContext.broadcast(terms)

    def sum_doc_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(broadcast_terms.value), np.int64)
        for row in (row for batch in batches for row in batch.to_struct_array()):
            codes = signatures.lookup_term_codes(
                row["vocabulary"], broadcast_terms.value
            )
            totals += np.where(
                codes >= 0, signatures.unpack_integers(row["doc_counts"])[codes], 0
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "docs": totals[totals > 0]}
        )

    partial_counts = index.select("vocabulary", "doc_counts").mapInArrow(
        sum_doc_counts, "term long, docs long"
    )
    total_counts = (
        partial_counts.groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    )
    broadcast_terms.unpersist()
    doc_freqs = np.zeros(len(terms), np.int64)
    doc_freqs[total_counts["term"].to_numpy()] = total_counts["docs"].to_numpy()
    return doc_freqs


def _top_k_per_partition(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, ranking: BM25Config
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top k documents in one partition, tracked as sorted rows of (-score, id is null, id)."""
    block = QueryBlock(*shared.value)
    probes = signatures.term_probes(block.terms)
    top_hits = dict.fromkeys(block.queries, np.empty((0, 3), np.int64))
    for row in (row for batch in batches for row in batch.to_struct_array()):
        segment = Segment(row)
        codes = signatures.lookup_term_codes(row["vocabulary"], block.terms)
        scorer = SegmentScorer(segment, ranking, block.n_docs, block.n_terms)
        id_sort_keys = np.column_stack(
            [segment.doc_ids.is_null(), segment.doc_ids.fill_null(0)]
        )
        for query, (terms, weights) in block.queries.items():
            terms, weights = terms[codes[terms] >= 0], weights[codes[terms] >= 0]
            bounds = scorer.bounds(probes[..., terms], weights)
            # Score the highest-bound candidates first, doubling the batch size, since their scores may prune the rest.
            candidates = np.flatnonzero(
                bounds >= _min_competitive_score(top_hits[query], ranking)
            )
            candidates = candidates[np.argsort(-bounds[candidates])]
            batch_size = 2 * ranking.top
            while len(candidates):
                docs = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = 2 * batch_size
                scores = scorer.scores(docs, codes[terms], weights)
                hits = np.vstack(
                    [top_hits[query], np.column_stack([-scores, id_sort_keys[docs]])]
                )
                top_hits[query] = hits[np.lexsort(hits.T[::-1])[: ranking.top]]
                candidates = candidates[
                    bounds[candidates]
                    >= _min_competitive_score(top_hits[query], ranking)
                ]
    negated_scores, is_null, doc_ids = np.vstack(list(top_hits.values())).T
    query_ids = np.repeat(list(top_hits), [len(hits) for hits in top_hits.values()])
    columns = {
        "query": query_ids,
        "doc_id": pa.array(doc_ids, mask=is_null > 0),
        "score": -negated_scores,
    }
    yield pa.record_batch(columns).filter(negated_scores < 0)


def _min_competitive_score(top_hits: np.ndarray, ranking: BM25Config) -> int:
    """Return the minimum score needed to enter ``top_hits``. A tie is enough if the document has a lower id."""
    return max(-top_hits[-1, 0], 1) if len(top_hits) == ranking.top else 1
