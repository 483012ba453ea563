"""Mixes sources to target weights with hash thresholds, using only DataFrame operations and without sorting documents.

A source's target is met by full epochs, plus one extra copy of the documents whose hash is below a threshold. A
histogram of word counts by hash prefix locates the bucket that contains the threshold, and only that bucket is
refined further. Hashes do not depend on the budget, so a smaller mix is a subset of a larger one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tickloom.llm.columns import temp_column_name, split_words
from tickloom.llm.frames import prepare_lookup
from tickloom.operators.series import running
from tickloom.session import materialize

_HASH_BITS, _BUCKET_BITS = 60, 12


@dataclass(frozen=True)
class MixConfig:
    """Allocates ``budget`` times the corpus word count to sources by weight, capped at ``max_epochs`` per source.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is assigned round-robin to the sources in
    code point order, nulls last. Any share a source cannot supply is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs weights and a budget of at least 0, and at least one epoch"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``size`` in words, ``source_size``, the source's ``target``, the number of ``copies`` and words ``taken``.

    Existing columns with those names are replaced, and the output has one row per input row. Documents are never
    split, so a source misses its target by at most half a document. Null is treated as a regular source, and a null
    text has size 0. Rows with the same ``doc_id`` and ``text`` share a hash and are sampled as one document. Empty
    input returns no rows. The result is deterministic.
    """
    size = F.size(split_words("text")).cast("long")
    doc_hash = _sampling_hash(config.seed)
    doc_sizes = materialize(
        docs.select(
            _source_key().alias("source"), size.alias("size"), doc_hash.alias("hash")
        )
    )
    targets = _compute_targets(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )
    plans = targets.join(_find_hash_thresholds(doc_sizes, targets), "source", "left")

    plan_col = temp_column_name()
    plan = col(plan_col)
    planned = docs.join(
        prepare_lookup(plans.select(struct("*").alias(plan_col))),
        _source_key() == plan["source"],
    )
    copies = plan["epochs"] + when(doc_hash < plan["threshold"], 1).otherwise(0)
    columns = {
        "size": size,
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
    }
    return (
        planned.withColumns(columns)
        .withColumn("taken", col("size") * col("copies"))
        .drop(plan_col)
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row by the number of copies that `plan_mix` assigns it, keeping the input columns."""
    row_col = temp_column_name()
    planned = plan_mix(
        docs.select(struct("*").alias(row_col), "doc_id", "text", "source"), config
    )
    return planned.select(
        row_col, explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select(f"{row_col}.*")


def _source_key() -> Column:
    """Return a non-null join key for the source that sorts the null source last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("-"))


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - _HASH_BITS)


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = lit(["-" if source is None else f"+{source}" for source in weights])
        weight_map = map_from_arrays(
            keys, lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", coalesce(try_element_at(weight_map, "source"), lit(0.0))
        )
    ranked = running(
        materialize(sources.withColumn("place", lit(1))),
        (),
        ["source"],
        {"place": "sum"},
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    ).drop("place")


def _compute_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` in words and the number of full ``epochs`` it covers.

    Uses water-filling: sources are exhausted in order of capacity per unit weight. For each source, assuming that all
    earlier ones are exhausted gives a candidate fill level in words per unit weight. The true level is the maximum.
    """
    capacity = col("source_size") * config.max_epochs
    weighted = materialize(
        _with_source_weights(sources, config.weights).withColumn("capacity", capacity)
    )
    total_size, total_weight = weighted.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    eligible = weighted.filter("weight > 0")
    capacities = eligible.selectExpr(
        "*", "capacity / weight AS dry_at", "capacity AS spent", "weight AS gone"
    )
    cumulative = running(
        capacities, (), ["dry_at", "source"], {"spent": "sum", "gone": "sum"}
    )
    remaining_words = config.budget * (total_size or 0) - (
        col("spent") - col("capacity")
    )
    remaining_weight = greatest((total_weight or 0) - col("gone"), lit(0)) + col(
        "weight"
    )
    level = cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    targets = weighted.select(
        "source",
        "source_size",
        least("capacity", col("weight") * level).alias("target"),
    )
    return targets.withColumn(
        "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
    )


def _find_hash_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash ``threshold`` that best matches the words still ``wanted`` after each source's full epochs.

    Sources with no remainder are omitted. The search narrows the hash range from ``low`` to ``high`` until it
    contains a single document.
    """
    full_range = "0L AS low", f"{2**_HASH_BITS - 1}L AS high", "source_size AS words"
    ranges = targets.selectExpr(
        "source", "target - epochs * source_size AS wanted", *full_range
    ).filter("wanted > 0")
    ranges = prepare_lookup(ranges)
    in_range = doc_sizes.filter("size > 0")
    preceding_buckets = (
        Window.partitionBy("source")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        histogram = in_range.groupBy(
            "source", shiftright("hash", shift).alias("bucket")
        ).agg(
            F.min("hash").alias("low"),
            F.max("hash").alias("high"),
            F.sum("size").alias("words"),
        )
        histogram = histogram.withColumn(
            "before", coalesce(F.sum("words").over(preceding_buckets), lit(0))
        )
        boundary = histogram.join(ranges.select("source", "wanted"), "source")
        boundary = boundary.filter("before < wanted AND wanted <= before + words")
        ranges = prepare_lookup(
            boundary.selectExpr(
                "source", "wanted - before AS wanted", "low", "high", "words"
            )
        )
        if ranges.filter("low < high").isEmpty():
            break
        in_range = materialize(
            in_range.join(ranges, "source")
            .filter("hash BETWEEN low AND high")
            .select(*doc_sizes.columns)
        )
    return ranges.selectExpr(
        "source", "if(2 * wanted >= words, high + 1, low) AS threshold"
    )
