"""Quality rules with cutoffs calibrated to bound the false rejection rate. No Python runs in tasks.

Fixed base rules reject very short or repetitive texts. Each of the other rules puts a cutoff on a signal that is
high in low-quality text. In each stratum, one split of the labelled documents sets the scale of every signal. The
rest is the holdout, on which decreasing multiples of those scales are checked with an exact binomial test.

Rejections grow monotonically as cutoffs tighten, so the tests within a stratum form a fixed sequence and need no
multiple testing correction. A Bonferroni correction is applied across strata.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    exp,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    percentile,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.columns import WORD_PATTERN, bind_once, temp_column_name, split_words
from tickloom.llm.frames import prepare_lookup, prefilter_by_key
from tickloom.session import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Maps each rule to its signal's numerator, denominator and minimum scale.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.02),
    "capitals": ("n_capitals", "word_chars", 0.05),
    "non_letters": ("n_non_letters", "word_chars", 0.05),
    "stutter": ("n_stutters", "n_words", 0.03),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.1),
    "word_length": ("word_chars", "n_words", 1.0),
}
# Candidate multipliers for the scales, from 1 to 64.
CUTOFF_MULTIPLIERS = tuple(2 ** (step / 4) for step in range(25))
# One in SCALE_EVERY labelled documents is used to fit the scales, each at SCALE_QUANTILE of the good documents.
SCALE_EVERY, SCALE_QUANTILE = 4, 0.99


@dataclass(frozen=True)
class RiskConfig:
    """Bounds each stratum's false rejection rate at ``false_rejection``, with the given ``confidence``.

    The rate is measured over good documents that pass the base rules. A stratum gets no cutoffs unless its own labels
    certify them.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, config: RiskConfig = RiskConfig()
) -> DataFrame:
    """Add or replace the `with_quality_counts` columns, ``failed_rules``, ``kept`` and ``certified``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). If a row's stratum is not ``certified``, only the base
    rules apply. The output has one row per input row, so empty input returns no rows. A signal equal to its cutoff
    passes. Null is treated as a regular stratum; null and empty texts fail as too short.
    """
    cutoff_col = temp_column_name()
    cutoffs = calibrate_cutoffs(docs, labels, config).filter("multiple IS NOT NULL")
    lookup = prepare_lookup(cutoffs.select(struct("stratum", *RULES).alias(cutoff_col)))
    counted = with_quality_counts(
        docs.join(lookup, _stratum_key(config) == col(cutoff_col)["stratum"], "left")
    )
    failed = array_compact(
        array(
            *(when(_rule_ratio(rule) > col(cutoff_col)[rule], rule) for rule in RULES)
        )
    )
    passed = ~col("base_failed") & (size(failed) == 0)
    return counted.withColumns(
        {
            "failed_rules": failed,
            "kept": passed,
            "certified": col(cutoff_col).isNotNull(),
        }
    ).drop(cutoff_col)


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, config: RiskConfig = RiskConfig()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with only the input columns."""
    row_col = temp_column_name()
    packed = docs.select(
        struct("*").alias(row_col), *dict.fromkeys(["doc_id", "text", config.stratum])
    )
    return (
        evaluate_quality(packed, labels, config).filter("kept").select(f"{row_col}.*")
    )


def with_quality_counts(docs: DataFrame) -> DataFrame:
    """Add counts over the full ``text`` (all 0 for null) and ``base_failed``.

    The counts are ``n_words``; the character counts ``word_chars``, ``n_symbols``, ``n_capitals`` and
    ``n_non_letters`` within those words; ``n_stutters``, words equal to the previous word; ``n_repeat_words``, words
    in any repeated window of `REPEAT_WINDOW` words; ``n_lines``, lines containing a word; and ``n_dup_lines``, those
    that duplicate an earlier line.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = bind_once(
        split_words(text),
        lambda tokens: bind_once(
            lines, lambda bound_lines: _counts(text, tokens, bound_lines)
        ),
    )
    # A generator evaluates the counts once; a projection would be inlined into every downstream filter.
    counts_col = temp_column_name()
    counted = docs.withColumn(counts_col, explode(array(counts)))
    counted = counted.withColumns(
        {
            field: col(counts_col)[field]
            for field in counted.schema[counts_col].dataType.names
        }
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return counted.drop(counts_col).withColumn("base_failed", expr(base_failed))


def calibrate_cutoffs(
    docs: DataFrame, labels: DataFrame, config: RiskConfig = RiskConfig()
) -> DataFrame:
    """Compute each rule's cutoff per labelled ``stratum``, or null if none can be certified.

    Selects the certified multiplier with the fewest holdout errors, taking the middle one on a tie. Null labels are
    ignored, and conflicting labels resolve to 0. Only signals are joined to the labels, never texts.
    """
    valid_labels = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("good")
    )
    prefiltered = prefilter_by_key(
        docs.select("doc_id", "text", _stratum_key(config).alias("stratum")),
        valid_labels,
        "doc_id",
    )
    signals = (_rule_ratio(rule).alias(rule) for rule in RULES)
    passing = (
        with_quality_counts(prefiltered)
        .filter("NOT base_failed")
        .select("doc_id", "stratum", *signals)
    )
    examples = materialize(passing.distinct().join(doc_labels, "doc_id"))
    in_scale_split = pmod(xxhash64("doc_id"), SCALE_EVERY) == 0
    scales = prepare_lookup(
        _compute_scale_steps(examples.filter(in_scale_split & col("good")))
    )

    errors = materialize(
        _count_holdout_errors(
            examples.filter(~in_scale_split).join(scales, "stratum", "left")
        )
    )
    alpha = (1 - config.confidence) / max(errors.count() // len(CUTOFF_MULTIPLIERS), 1)
    # At or above the expected count the CDF exceeds 0.5, so it is only computed for lower counts.
    below_expected = col("wronged") < col("n_good") * config.false_rejection
    p_value = when(
        below_expected,
        binomial_cdf(col("wronged"), col("n_good"), config.false_rejection),
    )
    option = when(
        p_value <= alpha,
        struct((col("wronged") + col("missed")).alias("errors"), "multiple"),
    )
    options = errors.groupBy("stratum", "n_good").agg(
        sort_array(collect_list(option)).alias("options")
    )
    best = F.filter("options", lambda x: x["errors"] == col("options")[0]["errors"])
    multiplier = get(best, (size(best) / 2).cast("int"))["multiple"]
    cutoffs = ((multiplier * _rule_scale(rule)).alias(rule) for rule in RULES)
    return options.join(scales, "stratum", "left").select(
        "stratum", "n_good", multiplier.alias("multiple"), *cutoffs
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most ``successes`` in ``trials``, summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        term = (
            acc["term"]
            + log((trials - k + 1) / k)
            + math.log(probability / (1 - probability))
        )
        total = greatest(acc["total"], term) + log1p(exp(-F.abs(acc["total"] - term)))
        return struct(term.alias("term"), total.alias("total"))

    log_p0 = trials * math.log1p(-probability)
    counts = F.filter(sequence(lit(0), successes), lambda k: k > 0)
    return exp(
        aggregate(
            counts, struct(log_p0.alias("term"), log_p0.alias("total")), add_term
        )["total"]
    )


def _stratum_key(config: RiskConfig) -> Column:
    """Return a non-null join key for the stratum."""
    return coalesce(concat(lit("+"), col(config.stratum).cast("string")), lit("-"))


def _rule_ratio(rule: str) -> Column:
    numerator, denominator, _ = RULES[rule]
    return try_divide(numerator, denominator)


def _compute_scale_steps(good_docs: DataFrame) -> DataFrame:
    """Compute each signal's quantile per stratum, in 2% steps above its minimum scale to bound aggregation state."""
    steps = {
        rule: ceil(log(1.02, greatest(col(rule) / RULES[rule][-1], lit(1))))
        for rule in RULES
    }
    quantiles = (
        percentile(step, SCALE_QUANTILE).alias(f"{rule}_steps")
        for rule, step in steps.items()
    )
    return good_docs.groupBy("stratum").agg(*quantiles)


def _rule_scale(rule: str) -> Column:
    return RULES[rule][-1] * F.pow(1.02, coalesce(f"{rule}_steps", lit(0)))


def _count_holdout_errors(holdout: DataFrame) -> DataFrame:
    """Count ``n_good``, false rejections (``wronged``) and false acceptances (``missed``) by stratum and multiplier."""
    exploded = holdout.withColumn("multiple", explode(lit(list(CUTOFF_MULTIPLIERS))))
    is_good = col("good")
    is_rejected = greatest(
        *(col(rule) > col("multiple") * _rule_scale(rule) for rule in RULES)
    )
    return exploded.groupBy("stratum", "multiple").agg(
        count_if(is_good).alias("n_good"),
        count_if(is_good & is_rejected).alias("wronged"),
        count_if(~is_good & ~is_rejected).alias("missed"),
    )


def _counts(text: Column, tokens: Column, lines: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    counts = {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_non_letters": count_matches(r"[^\p{L}\x20\x09-\x0D\p{M}]"),
        "n_stutters": size(
            F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
        ),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated windows.

    A hash check rules out repeats in most texts. For the rest, the windows are sorted so that duplicates are adjacent.
    """
    starts = sequence(lit(0), size(tokens) - REPEAT_WINDOW)

    def get_window(values: Column, start: Column) -> list[Column]:
        return [values[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(x: Column, i: Column) -> Column:
            return (x["words"] == get(ordered, i - 1)["words"]) | (
                x["words"] == get(ordered, i + 1)["words"]
            )

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        new_words = transform(
            dup_starts,
            lambda start, i: least(start - get(dup_starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_words, lit(0), lambda acc, x: acc + x)

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_window(tokens, start)).alias("words"),
            start.alias("start"),
        )

    hashes = transform(starts, lambda start: xxhash64(*get_window(tokens, start)))
    return (
        when(size(tokens) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) > size(tokens) - REPEAT_WINDOW, 0)
        .otherwise(
            bind_once(
                bind_once(
                    sort_array(transform(starts, build_ngram)), find_duplicate_starts
                ),
                count_covered_words,
            )
        )
    )
