"""Tests for quality counts and risk-controlled cutoffs. All low-quality text is synthetic."""

import random
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql.functions import avg, col, pmod, xxhash64

from tests.llm.corpus import (
    LABELS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    generate_words,
    split_words,
)
from tests.rows import values
from tickloom.llm import quality, queries
from tickloom.llm.frames import read_table

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_text_with_symbols(seed, n_symbols):
    return " ".join(
        word + "#" * (i < n_symbols) for i, word in enumerate(generate_words(seed, 100))
    )


def test_counts_match_brute_force(documents):
    rng = random.Random(4)
    parts = [
        "a ",
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        " \r\n",
        "A ",
        "😀#\t",
        "\u00a0",
        "<|>\x0b",
    ]
    texts = [
        "".join(rng.choices(parts[: rng.randrange(1, 12)], k=rng.randrange(120)))
        for _ in range(300)
    ]
    texts += [
        "a " * 8,
        "a " * 9,
        f"{LONG_TEXT} {LONG_TEXT[:5000]}",
        *(text for _, text, *_ in EDGE_CASE_ROWS),
    ]
    expected = [
        (doc_id, *brute_force_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        values(quality.with_quality_counts(documents(texts)), "doc_id", *COUNT_COLUMNS)
        == expected
    )


def test_binomial_cdf_matches_exact_values(frame):
    cases = [(0, 0), (0, 59), (1, 93), (7, 300), (40, 1000), (900, 20_000)]
    cdf_df = frame("k long, n long", cases).select(
        "k", "n", quality.binomial_cdf(col("k"), col("n"), 0.05)
    )
    for k, n, actual in values(cdf_df):
        assert actual == pytest.approx(
            float(
                Fraction(sum(comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
            ),
            rel=1e-8,
        )


def test_keeps_good_documents_in_each_stratum(documents, frame, either_join):
    # Good code can have as many symbols as bad prose, and a fifth of it has as many as bad code.
    rng = random.Random(1)
    profiles = [("prose", 1, 0, 3)] * 4 + [
        ("prose", 0, 80, 90),
        ("code", 1, 0, 100),
        ("code", 0, 80, 100),
        ("code", 0, 80, 100),
    ]
    rows = [
        (n, lang, label, rng.randrange(low, high))
        for n, (lang, label, low, high) in enumerate(profiles * 300)
    ]
    docs = documents(
        [
            (
                n,
                make_text_with_symbols(n, count)
                + " x x" * 30 * (lang == "prose" and not label),
                lang,
            )
            for n, lang, label, count in rows
        ]
    )
    labels = frame(LABELS, [(n, label) for n, _, label, _ in rows])
    evaluated = (
        quality.evaluate_quality(docs, labels.filter("doc_id < 1600"))
        .filter("doc_id >= 1600")
        .join(labels, "doc_id")
    )
    retention = {
        row[:2]: row[2:]
        for row in values(
            evaluated.groupBy("lang", "quality", "certified").agg(
                avg(col("kept").cast("int"))
            )
        )
    }
    assert (
        retention["prose", 1] == (True, 1)
        and retention["prose", 0] == (True, 0)
        and retention["code", 1][1] >= 0.95
    )


def test_keeps_good_documents_in_strata_with_few_labels(documents, frame):
    # Good documents in the small strata are indistinguishable from bad documents in the large one.
    rows = [
        (n, make_text_with_symbols(n, 90 * (n % 10 == 0)), "en") for n in range(400)
    ]
    rows += [(n, make_text_with_symbols(n, 90), None) for n in range(400, 430)] + [
        (430, make_text_with_symbols(0, 90), "unlabelled")
    ]
    labels = frame(LABELS, [(n, int(n % 10 > 0 or n >= 400)) for n in range(430)])

    def count_verdicts(training_labels):
        evaluated = quality.evaluate_quality(documents(rows), training_labels).filter(
            "n_symbols > 0"
        )
        return values(evaluated.groupBy("lang", "certified", "kept").count())

    assert count_verdicts(labels) == [
        (None, False, True, 30),
        ("en", True, False, 40),
        ("unlabelled", False, True, 1),
    ]
    assert count_verdicts(labels.filter("doc_id < 60"))[1] == ("en", False, True, 40)


def test_cutoffs_and_verdicts_match_brute_force(documents, frame):
    rng, rows = random.Random(3), []
    for n in range(1500):
        lang, is_good = rng.choice(["en", "en", "de"]), rng.random() < 0.7
        rows.append(
            (
                n,
                lang,
                is_good,
                min(
                    int(
                        rng.expovariate(
                            1 / ((9 if lang == "de" else 3) if is_good else 40)
                        )
                    ),
                    100,
                ),
            )
        )
    labels = frame(LABELS, [(n, int(is_good)) for n, _, is_good, _ in rows])
    scale_ids = set(
        values(
            labels.filter(pmod(xxhash64("doc_id"), quality.SCALE_EVERY) == 0), "doc_id"
        )
    )
    # The documents used to fit the scales have no symbols, so each scale is at its minimum and only symbols matter.
    rows = [
        (n, lang, is_good, count * (n not in scale_ids))
        for n, lang, is_good, count in rows
    ]
    words = [first + second for first in "abcdefghij" for second in "klmnopqrst"]
    texts = [
        (n, " ".join(word + "#" * (i < k) for i, word in enumerate(words)), lang)
        for n, lang, _, k in rows
    ]

    def brute_force_cutoff(stratum):
        holdout = [
            (is_good, count / 100)
            for n, lang, is_good, count in rows
            if lang == stratum and n not in scale_ids
        ]
        n_good = sum(is_good for is_good, _ in holdout)
        candidates = []
        for cutoff in (0.02 * multiplier for multiplier in quality.CUTOFF_MULTIPLIERS):
            false_rejects = sum(
                is_good and ratio > cutoff for is_good, ratio in holdout
            )
            if (
                Fraction(
                    sum(
                        comb(n_good, k) * 19 ** (n_good - k)
                        for k in range(false_rejects + 1)
                    ),
                    20**n_good,
                )
                <= 0.05 / 2
            ):
                candidates.append(
                    (
                        sum(is_good == (ratio > cutoff) for is_good, ratio in holdout),
                        cutoff,
                    )
                )
        best_cutoffs = [
            cutoff for errors, cutoff in candidates if errors == min(candidates)[0]
        ]
        return best_cutoffs[len(best_cutoffs) // 2]

    cutoffs = {lang: brute_force_cutoff(lang) for lang in ("de", "en")}
    assert cutoffs["en"] < cutoffs["de"] < 1
    expected = [(n, count / 100 <= cutoffs[lang]) for n, lang, _, count in rows]
    assert (
        values(quality.evaluate_quality(documents(texts), labels), "doc_id", "kept")
        == expected
    )


def test_handles_edge_case_rows(odd_documents, documents, frame):
    labels = frame(LABELS, [(None, 1), (1, None), (5, 1), (5, 0), (8, 1)])
    docs = with_conflicting_columns(odd_documents, "kept", "n_words", "stratum", "good")
    filtered = quality.filter_by_quality(docs, labels)
    assert filtered.columns == docs.columns and values(filtered, "doc_id", "kept") == [
        (n, "mine") for n in (None, 5, 5, 5, 8)
    ]
    assert "Python" not in filtered._jdf.queryExecution().executedPlan().toString()
    assert quality.evaluate_quality(documents([]), frame(LABELS, [])).collect() == []


def test_verdicts_agree_with_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    evaluated = queries.quality_verdicts(spark, folder).filter(
        "certified AND NOT base_failed"
    )
    evaluated = evaluated.join(read_table(spark, folder, "labels"), "doc_id")
    retention = dict(
        values(evaluated.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert retention[0] < 0.1 and retention[1] > 0.98
