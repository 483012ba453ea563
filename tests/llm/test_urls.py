"""Tests for URL rules and character-level language models."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import pmod, xxhash64

from tests.llm.corpus import PAGES, with_conflicting_columns, generate_words
from tests.rows import values
from tickloom.llm import urls
from tickloom.llm.queries import URL_RULES


def make_fake_url(seed, is_spam, tld):
    rng = random.Random(seed)
    if is_spam:
        return f"http://win-{rng.randrange(10**5)}-casino.{tld}/x.php?id={rng.randrange(10**9)}"
    return f"https://{generate_words(seed, 1)[0]}.{tld}/articles/{'-'.join(generate_words(seed, 4))}"


def test_longest_matching_rule_takes_precedence(frame):
    expected = {
        "https://WWW.Example.ORG/es/1?q#f": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?next=/es/": ("example.org", "", None, None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
        "x://É.com/de/a://b.com/fr/": (
            "É.com",
            "/de/a://b.com/fr/",
            "com/de/",
            "block",
        ),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result = urls.apply_rules(frame(PAGES, [(0, url) for url in expected]), URL_RULES)
    assert {
        url: tuple(rest)
        for url, *rest in values(result, "url", "host", "path", "rule", "verdict")
    } == expected


def test_block_rule_takes_precedence_on_tie(frame):
    rules = [urls.UrlRule("allow", "a.com", "/"), urls.UrlRule("block", "com", "/xy")]
    assert values(
        urls.apply_rules(frame(PAGES, [(0, "http://a.com/xyz")]), rules), "verdict"
    ) == ["block"]


def test_model_classifies_unmatched_urls(frame):
    matched = [
        (None, make_fake_url(seed, seed % 2, "biz" if seed % 2 else "org"))
        for seed in range(300)
    ]
    unmatched = [
        (seed, make_fake_url(seed, seed % 2, "net")) for seed in range(300, 360)
    ]
    rules = [urls.UrlRule("allow", "org", "/"), urls.UrlRule("block", "biz", "/")]
    classified = urls.filter_urls(frame(PAGES, matched + unmatched), rules).filter(
        "rule IS NULL"
    )
    rows = values(classified, "page_id", "verdict", "block_probability")
    assert [verdict for _, verdict, _ in rows] == ["allow", "block"] * 30
    assert all(abs(probability - page_id % 2) < 0.1 for page_id, _, probability in rows)


def test_scores_match_brute_force_witten_bell_smoothing(frame):
    order = 3
    labelled = frame(
        "url string, rejected boolean",
        [(make_fake_url(n, n % 2, "org"), bool(n % 2)) for n in range(40)],
    )
    train_rows = values(labelled.filter(pmod(xxhash64("url"), urls.HOLDOUT_EVERY) != 0))

    def extract_ngrams(url):
        symbols = [None] * order + list(url.encode()) + [None]
        return [
            (tuple(symbols[i - order : i]), symbols[i])
            for i in range(order, len(symbols))
        ]

    def log_likelihood(url, label):
        counts_by_context = defaultdict(Counter)
        for context, symbol in (
            ngram
            for train_url, rejected in train_rows
            if rejected == label
            for ngram in extract_ngrams(train_url)
        ):
            for start in range(order + 1):
                counts_by_context[context[start:]][symbol] += 1
        total = 0
        for context, symbol in extract_ngrams(url):
            probability = 1 / 257
            for counts in filter(
                None,
                (counts_by_context[context[start:]] for start in range(order, -1, -1)),
            ):
                probability = (counts[symbol] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
            total += math.log(probability)
        return total

    test_urls = ["", "http://é.example/new", make_fake_url(99, True, "net")]
    score = urls.train_url_model(labelled, order).log_ratio("url")
    actual = dict(
        values(frame("url string", [(url,) for url in test_urls]).select("url", score))
    )
    expected = {
        url: (log_likelihood(url, True) - log_likelihood(url, False))
        / len(extract_ngrams(url))
        for url in test_urls
    }
    assert actual == pytest.approx(expected)


def test_calibration_and_verdicts_match_newtons_method_on_holdout(frame):
    # A fifth of the synthetic URLs use the other class's TLD so that the classes overlap.
    matched = [
        make_fake_url(seed, seed % 2, "biz" if seed % 2 != (seed % 5 == 0) else "org")
        for seed in range(600)
    ]
    pages = frame(
        PAGES,
        list(
            enumerate(
                [
                    *matched,
                    *(make_fake_url(seed, seed % 2, "net") for seed in range(600, 640)),
                ]
            )
        ),
    )
    classified = urls.filter_urls(
        pages,
        [urls.UrlRule("allow", "org", "/"), urls.UrlRule("block", "biz", "/")],
        0.4,
        order=1,
    )
    holdout = classified.filter("rule IS NOT NULL").filter(
        pmod(xxhash64("url"), urls.HOLDOUT_EVERY) == 0
    )
    *features, labels = np.array(
        values(holdout, "1", "log_ratio", "verdict = 'block'"), float
    ).T
    features = np.array(features)
    weights = np.array([0.0, 1.0])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-weights @ features))
        hessian = (
            features * probabilities * (1 - probabilities)
        ) @ features.T + 0.1 * np.eye(2)
        weights -= np.linalg.solve(
            hessian, features @ (probabilities - labels) + 0.1 * (weights - [0, 1])
        )
    unmatched = classified.filter("rule IS NULL")
    for ratio, probability, verdict in values(
        unmatched, "log_ratio", "block_probability", "verdict"
    ):
        assert probability == pytest.approx(
            1 / (1 + math.exp(-weights @ [1, ratio])), abs=0.005
        )
        assert verdict == ("block" if probability > 0.4 else "allow")


def test_broadcast_tables_respect_max_grams(frame):
    labelled = frame(
        "url string, rejected boolean",
        [(make_fake_url(n, n % 2, "org"), bool(n % 2)) for n in range(200)],
    )
    assert (
        0
        < sum(
            len(table["grams"])
            for table in urls.train_url_model(labelled, max_grams=500).tables.value
        )
        <= 500
    )


@pytest.mark.parametrize("max_grams", [0, 500])
def test_scores_are_independent_of_broadcast_size(frame, monkeypatch, max_grams):
    monkeypatch.setattr(urls, "BUCKET_BYTES", 2_000)
    # All URLs are synthetic.
    matched = [
        make_fake_url(seed, seed % 5 == 0, "org" if seed % 5 else "biz")
        for seed in range(150)
    ]
    unmatched = [make_fake_url(seed, seed % 2, "net") for seed in range(140, 170)]
    pages = frame(
        PAGES,
        list(
            enumerate(
                [*matched, *unmatched, *unmatched[:3], None, "", "http://é.example/new"]
            )
        ),
    )
    pages = with_conflicting_columns(pages, "log_ratio", "bucket")
    rules = [urls.UrlRule("allow", "org", "/"), urls.UrlRule("block", "biz", "/")]
    assert values(urls.filter_urls(pages, rules, max_grams=max_grams)) == values(
        urls.filter_urls(pages, rules)
    )


def test_log_ratio_raises_when_model_exceeds_broadcast_limit(frame):
    labelled = frame(
        "url string, rejected boolean",
        [(make_fake_url(n, True, "biz"), True) for n in range(20)],
    )
    model = urls.train_url_model(labelled, max_grams=100)
    assert model.with_log_ratio(frame(PAGES, [])).collect() == []
    with pytest.raises(ValueError, match="with_log_ratio"):
        model.log_ratio("url")


def test_handles_edge_case_rows_and_insufficient_training_data(frame):
    rows = [
        (None, None),
        (1, ""),
        (2, "http://a.org/"),
        (2, "http://a.org/"),
        (3, "http://a.net/" + "z" * 200_000),
    ]
    classified = urls.filter_urls(
        with_conflicting_columns(
            frame(PAGES, rows), "host", "rule", "verdict", "rejected"
        ),
        URL_RULES,
    )
    assert (
        values(classified, "verdict", "block_probability", "rejected")
        == [("allow", 0.5, "mine")] * 5
    )
    assert urls.filter_urls(frame(PAGES, []), []).count() == 0
