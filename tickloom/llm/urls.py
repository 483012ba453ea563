"""URL filtering with explicit rules, falling back to character-level language models when no rule matches.

One variable-order Markov model is trained on accepted URLs and another on rejected URLs. A URL's score is the per-byte
log-likelihood ratio of rejected to accepted, which is calibrated on held-out URLs into a rejection probability.

The n-gram counts are never pruned. Counts for frequent contexts are broadcast. The rest stay in a Spark table and are
joined to the distinct n-grams that each bucket of URLs needs.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    floor,
    lit,
    log2,
    map_from_entries,
    octet_length,
    pmod,
    regexp_extract,
    shiftright,
    size,
    struct,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from tickloom.llm.columns import (
    apply_in_batches,
    slice_batch,
    text_digest,
    text_or_empty,
    temp_column_name,
)
from tickloom.llm.frames import prepare_lookup
from tickloom.llm.logistic import SparseDesignMatrix, fit_logistic
from tickloom.session import materialize

ALLOW, BLOCK = "allow", "block"
# Hold out one in this many labelled URLs for calibration.
HOLDOUT_EVERY = 5
# Default maximum number of n-gram counts to broadcast.
MAX_GRAMS = 2_000_000
# Target size in bytes of a bucket of URLs whose rare n-grams are looked up together.
BUCKET_BYTES = 1 << 18

# N-grams are encoded in base 512, last symbol least significant. Bytes map to 1-256; `_BOUNDARY_SYMBOL` pads and ends a URL.
_SYMBOL_BITS = 9
_BOUNDARY_SYMBOL = 257
MAX_ORDER = 63 // _SYMBOL_BITS - 1
_SCORE_DECIMALS = 2


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """N-gram counts for accepted and rejected URLs, with the score calibration parameters.

    Each context's counts are stored entirely in either ``tables`` or ``rare``. ``rare`` is None if all are broadcast.
    """

    tables: Broadcast
    order: int
    intercept: float = 0.0
    slope: float = 0.0
    rare: DataFrame | None = None

    def with_log_ratio(self, rows: DataFrame) -> DataFrame:
        """Add ``log_ratio``, the per-byte log-likelihood ratio (rejected to accepted) of ``url``."""
        if self.rare is None:
            return rows.withColumn("log_ratio", self.log_ratio("url"))
        url = text_or_empty("url")
        join_key = temp_column_name()
        score_col = temp_column_name()
        scores = _score_by_join(self, rows.select(url.alias("url")))
        scores = prepare_lookup(
            scores.select(
                text_digest("url").alias(join_key), col("log_ratio").alias(score_col)
            )
        )
        joined = rows.join(scores, text_digest(url) == col(join_key), "left")
        return joined.withColumn("log_ratio", col(score_col)).drop(join_key, score_col)

    def log_ratio(self, url: Column | str) -> Column:
        """Return the `with_log_ratio` score as a column expression. Requires a fully broadcast model."""
        if self.rare is not None:
            raise ValueError(
                "the model is larger than its broadcast; use with_log_ratio"
            )
        tables, order = self.tables, self.order
        return apply_in_batches(
            text_or_empty(url),
            "double",
            lambda urls: _log_ratios(urls.to_pylist(), order, tables.value),
        )

    def block_probability(self, log_ratio: Column) -> Column:
        return 1 / (1 + exp(-self.intercept - self.slope * log_ratio))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    block_above: float = 0.5,
    order: int = 5,
    max_grams: int = MAX_GRAMS,
) -> DataFrame:
    """Classify each ``url`` by its matching rule, falling back to models trained on the rule-labelled URLs.

    Adds or replaces ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability``. Returns one
    row per input row, and identical URLs get the same verdict. A null URL is scored as an empty string. Training
    needs at least one URL accepted and one rejected by the rules; otherwise the probability is 0.5. Empty input
    gives empty output. ``max_grams`` caps the number of broadcast counts and only affects performance.
    """
    pages_with_rules = apply_rules(pages, rules)
    labelled = pages_with_rules.filter("rule IS NOT NULL").select(
        "url", (col("verdict") == BLOCK).alias("rejected")
    )
    model = train_url_model(labelled, order, max_grams)
    scored = model.with_log_ratio(pages_with_rules)
    probability = model.block_probability(col("log_ratio"))
    verdict = coalesce(
        "verdict", when(probability > block_above, BLOCK).otherwise(ALLOW)
    )
    return scored.withColumns({"block_probability": probability, "verdict": verdict})


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the matching ``rule`` and its ``verdict`` (both null if no rule matches).

    The longest rule wins, and block rules win ties. Host and path are empty if ``url`` is null or has no ``://``.
    """
    host, path = (
        regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.withColumns({"host": lowercase_host, "path": path})
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    dotted_host = concat(lit("."), "host")
    conditions = [
        dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path)
        for rule in ranked_rules
    ]

    def select_first_match(values: Sequence[str]) -> Column:
        return coalesce(*map(when, conditions, values), lit(None).cast("string"))

    names = [rule.host + rule.path for rule in ranked_rules]
    verdicts = [rule.verdict for rule in ranked_rules]
    return parsed.withColumns(
        {"rule": select_first_match(names), "verdict": select_first_match(verdicts)}
    )


def train_url_model(
    labelled: DataFrame, order: int = 5, max_grams: int = MAX_GRAMS
) -> UrlModel:
    """Train a model on the distinct (``url``, ``rejected``) rows, with contexts of up to ``order`` bytes.

    Training URLs are not downsampled and counts are not pruned. At most ``max_grams`` counts are broadcast and the
    rest are looked up with a join; the scores are the same either way.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    examples = labelled.filter("rejected IS NOT NULL").select(
        text_or_empty("url").alias("url"), "rejected"
    )
    examples = materialize(examples.distinct())
    is_holdout = pmod(xxhash64("url"), HOLDOUT_EVERY) == 0
    counts = materialize(_count_ngrams(examples.filter(~is_holdout), order))
    grams_per_label = dict(counts.groupBy("rejected").count().collect())
    frequent, rare = (
        (counts, None)
        if sum(grams_per_label.values()) <= max_grams
        else _split_tiers(counts, max_grams)
    )
    tables = list(map(_build_count_table, _split_by_label(frequent.toArrow())))
    model = UrlModel(
        labelled.sparkSession.sparkContext.broadcast(tables), order, rare=rare
    )
    if len(grams_per_label) < 2:
        return model
    intercept, slope = _calibrate(model, examples.filter(is_holdout))
    return replace(model, intercept=intercept, slope=slope)


def _extract_ngrams(
    urls: Sequence[str], order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams at each context length, and the URL index, for every byte and end-of-URL symbol."""
    encoded = [url.encode() for url in urls]
    lengths = np.fromiter(map(len, encoded), int, len(encoded))
    symbols = np.insert(
        np.frombuffer(b"".join(encoded), np.uint8).astype(np.int64) + 1,
        lengths.cumsum(),
        _BOUNDARY_SYMBOL,
    )
    url_indices = np.repeat(np.arange(len(urls)), lengths + 1)
    offsets = np.arange(len(symbols)) - np.searchsorted(url_indices, url_indices)
    grams = [symbols]
    for lag in range(1, order + 1):
        lagged_symbols = np.where(
            offsets >= lag, np.roll(symbols, lag), _BOUNDARY_SYMBOL
        )
        grams.append(grams[-1] | lagged_symbols << _SYMBOL_BITS * lag)
    return grams, url_indices


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in slice_batch(batch)):
            grams, url_indices = _extract_ngrams(chunk["url"].to_pylist(), order)
            rejected = chunk["rejected"].to_numpy(zero_copy_only=False)[url_indices]
            for label in (False, True):
                unique_grams, counts = np.unique(
                    [gram[rejected == label] for gram in grams], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "rejected": np.full(len(unique_grams), label),
                        "gram": unique_grams,
                        "count": counts,
                    }
                )

    partial_counts = examples.mapInArrow(
        count_partition, "rejected boolean, gram long, count long"
    )
    return partial_counts.groupBy("rejected", "gram").agg(F.sum("count").alias("count"))


def _split_tiers(counts: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Split ``counts`` into a frequent tier to broadcast and a rare tier to join.

    The frequent tier holds all counts of the most frequent contexts, in at most ``limit`` rows. The rare tier has one
    row per remaining (context, label).
    """
    level = floor(log2(F.sum("count").over(Window.partitionBy("context"))))
    counts = counts.withColumn("context", shiftright("gram", _SYMBOL_BITS)).withColumn(
        "level", level
    )
    counts = materialize(counts)
    grams_per_level = dict(counts.groupBy("level").count().collect())
    min_level = next(
        cutoff
        for cutoff in range(65)
        if sum(n for level, n in grams_per_level.items() if level >= cutoff) <= limit
    )
    frequent = counts.filter(col("level") >= min_level)
    rare = counts.filter(col("level") < min_level)
    rare_contexts = rare.groupBy("context", "rejected").agg(
        F.sum("count").alias("total"),
        map_from_entries(collect_list(struct("gram", "count"))).alias("counts"),
    )
    return frequent.select("rejected", "gram", "count"), materialize(rare_contexts)


def _split_by_label(counts: pa.Table) -> list[pa.Table]:
    """Split ``counts`` into accepted and rejected rows, each sorted by n-gram and therefore by context."""
    rejected = counts["rejected"].to_numpy()
    return [counts.filter(rejected == label).sort_by("gram") for label in (False, True)]


def _build_count_table(rows: pa.Table) -> dict[str, np.ndarray]:
    """Build sorted lookup arrays of n-gram counts, and of each context's total count and distinct successor count."""
    grams = rows["gram"].to_numpy()
    counts = rows["count"].to_numpy()
    contexts, context_indices, followers = np.unique(
        grams >> _SYMBOL_BITS, return_inverse=True, return_counts=True
    )
    totals = np.bincount(context_indices, counts, len(contexts))
    return {
        "grams": grams,
        "counts": counts,
        "contexts": contexts,
        "totals": totals,
        "followers": followers,
    }


def _build_joined_count_table(rows: pa.Table) -> dict[str, np.ndarray]:
    """Build lookup arrays like `_build_count_table`, from n-gram rows that already include their context statistics."""
    grams, counts, totals, followers = (
        rows[name].to_numpy() for name in ("gram", "count", "total", "followers")
    )
    contexts = grams >> _SYMBOL_BITS
    return {
        "grams": grams,
        "counts": counts,
        "contexts": contexts,
        "totals": totals,
        "followers": followers,
    }


def _score_by_join(model: UrlModel, urls: DataFrame) -> DataFrame:
    """Compute ``log_ratio`` for each distinct ``url``, using the broadcast counts and a join to the rare counts."""
    tables, order = model.tables, model.order

    def find_missing_ngrams(bucket: pa.Table) -> pa.Table:
        grams = np.unique(_extract_ngrams(bucket["url"].to_pylist(), order)[0])
        for table in tables.value:
            (total,) = _lookup_sorted(
                table["contexts"], grams >> _SYMBOL_BITS, table["totals"]
            )
            grams = grams[total == 0]
        return pa.table(
            {"asker": np.full(len(grams), bucket["bucket"][0].as_py()), "gram": grams}
        )

    def score_bucket(bucket: pa.Table, rare_counts: pa.Table) -> pa.Table:
        rare_tables = list(map(_build_joined_count_table, _split_by_label(rare_counts)))
        log_ratios = _log_ratios(
            bucket["url"].to_pylist(), order, tables.value, rare_tables
        )
        return pa.table({"url": bucket["url"], "log_ratio": log_ratios})

    urls = materialize(urls.distinct())
    n_buckets = (
        urls.agg(F.sum(octet_length("url") + 1)).first()[0] or 0
    ) // BUCKET_BYTES + 1
    # Salt the hash to avoid skew: the held-out URLs were selected by the remainder of their unsalted hash.
    buckets = urls.withColumn(
        "bucket", pmod(xxhash64(lit("bucket"), "url"), n_buckets)
    ).groupBy(col("bucket"))
    lookups = buckets.applyInArrow(
        find_missing_ngrams, "asker long, gram long"
    ).withColumn("context", shiftright("gram", _SYMBOL_BITS))
    joined_counts = lookups.join(model.rare.hint("merge"), "context").select(
        "asker",
        "rejected",
        "gram",
        coalesce(try_element_at("counts", "gram"), lit(0)).alias("count"),
        "total",
        size("counts").alias("followers"),
    )
    return buckets.cogroup(joined_counts.groupBy(col("asker"))).applyInArrow(
        score_bucket, "url string, log_ratio double"
    )


def _log_ratios(
    urls: Sequence[str], order: int, *tiers: Sequence[dict[str, np.ndarray]]
) -> np.ndarray:
    """Return the per-byte log-likelihood ratio of each URL.

    Each tier is a pair of (accepted, rejected) count tables. A context must not appear in more than one tier.
    """
    grams, url_indices = _extract_ngrams(urls, order)
    accepted_probs, rejected_probs = (
        _smoothed_probabilities(tables, grams) for tables in zip(*tiers)
    )
    return np.bincount(
        url_indices, np.log(rejected_probs / accepted_probs)
    ) / np.bincount(url_indices)


def _smoothed_probabilities(
    tables: Sequence[dict[str, np.ndarray]], grams: Sequence[np.ndarray]
) -> np.ndarray:
    """Apply Witten-Bell smoothing, weighting the lower-order estimate by each context's distinct successor count."""
    probability = np.full(len(grams[0]), 1 / _BOUNDARY_SYMBOL)
    for gram, table in product(grams, tables):
        (count,) = _lookup_sorted(table["grams"], gram, table["counts"])
        total, followers = _lookup_sorted(
            table["contexts"], gram >> _SYMBOL_BITS, table["totals"], table["followers"]
        )
        np.divide(
            count + followers * probability,
            total + followers,
            out=probability,
            where=total > 0,
        )
    return probability


def _lookup_sorted(
    keys: np.ndarray, lookup_keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    if not len(keys):
        return [np.zeros(len(lookup_keys)) for _ in columns]
    positions = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
    return [
        np.where(keys[positions] == lookup_keys, column[positions], 0)
        for column in columns
    ]


def _calibrate(model: UrlModel, holdout: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling on a histogram of the scores. Smoothing bounds the scores and therefore the number of bins."""
    scored = model.with_log_ratio(holdout).select(
        F.round("log_ratio", _SCORE_DECIMALS).alias("score"), "rejected"
    )
    bins = (
        scored.groupBy("score")
        .agg(count_if("rejected"), F.count("*"))
        .toArrow()
        .sort_by("score")
    )
    score, rejected, total = (column.to_numpy() for column in bins.columns)
    design = SparseDesignMatrix(np.arange(len(score)), np.zeros(len(score), int), score)
    intercept, slope = fit_logistic(
        design, rejected, total, prior=np.array([0.0, 1.0]), l2=0.1
    )
    return float(intercept), float(slope)
