"""Collocation mining: find frequent phrases whose parts are strongly associated at every split point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    split,
    struct,
)

from tickloom.llm.frames import top_n_per_group
from tickloom.llm.phrase_counts import PhraseCountConfig, find_frequent_phrases


def mine_collocations(
    docs: DataFrame,
    config: PhraseCountConfig = PhraseCountConfig(),
    top: int = 2000,
    subsumption_percent: int = 50,
) -> DataFrame:
    """Return the ``top`` collocations per ``lang`` in the full ``text``, with ``rank`` and ``language_words``.

    The other columns come from `score_phrases`. Ranking is by descending score, descending count, then the phrase's
    UTF-8 bytes, so there are no ties. A null language becomes "und", null and empty texts have no words, duplicate
    rows are all counted, and other input columns are ignored. Empty input returns no rows.
    """
    phrases = find_frequent_phrases(docs, config)
    sort_keys = desc("score"), desc("count"), asc("phrase")
    ranked = top_n_per_group(
        score_phrases(phrases, subsumption_percent), "lang", sort_keys, top
    )
    return ranked.join(
        phrases.filter("n_words = 0").selectExpr("lang", "count AS language_words"),
        "lang",
    )


def score_phrases(phrases: DataFrame, subsumption_percent: int = 50) -> DataFrame:
    """Score each multi-word phrase from `find_frequent_phrases` by its lowest-scoring split.

    A split into parts that occur ``left_count`` and ``right_count`` times has the ``score``
    floor(1,000,000 * count^2 / (left_count * right_count)), in exact arithmetic; ties go to the earliest split. A
    phrase is excluded if a longer frequent phrase containing it has at least ``subsumption_percent`` of its count.
    """
    candidates = phrases.filter("n_words > 1").withColumn("words", split("phrase", " "))
    # A phrase is never more frequent than its subphrases, so checking phrases one word longer is sufficient.
    subphrase_expr = "explode(array(slice(words, 1, n_words - 1), slice(words, 2, n_words - 1))) AS inner"
    superphrase_counts = (
        candidates.filter("n_words > 2")
        .selectExpr("lang", "count", subphrase_expr)
        .groupBy("lang", array_join("inner", " ").alias("phrase"))
        .agg(F.max("count").alias("surrounded"))
    )
    candidate_counts = candidates.drop("words").join(
        superphrase_counts, ["lang", "phrase"], "left"
    )
    splits = (
        candidate_counts.filter(
            f"surrounded IS NULL OR 100 * surrounded < {int(subsumption_percent)} * count"
        )
        .withColumn("cut", explode(sequence(lit(1), col("n_words") - 1)))
        .drop("surrounded")
    )
    for side, word_count_expr in (("left", "cut"), ("right", "cut - n_words")):
        part_counts = phrases.selectExpr(
            "lang", "phrase AS part", f"count AS {side}_count"
        )
        part = expr(f"substring_index(phrase, ' ', {word_count_expr})")
        splits = (
            splits.withColumn("part", part)
            .join(part_counts, ["lang", "part"])
            .drop("part")
        )
    count, left, right = (
        f"CAST({name} AS decimal(19))"
        for name in ("count", "left_count", "right_count")
    )
    splits = splits.withColumn(
        "score", expr(f"(1000000 * {count} * {count}) div ({left} * {right})")
    )
    min_score_splits = splits.groupBy("lang", "phrase", "count").agg(
        F.min(struct("score", "cut", "left_count", "right_count")).alias("weakest")
    )
    return min_score_splits.select("lang", "phrase", "count", "weakest.*")
