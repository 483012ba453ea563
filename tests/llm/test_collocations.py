"""Tests for frequent phrases and collocations against brute-force reference implementations."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns
from tests.rows import values
from tickloom.llm import phrase_counts
from tickloom.llm.collocations import mine_collocations, score_phrases
from tickloom.llm.phrase_counts import PhraseCountConfig, find_frequent_phrases

RESULT_COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "language_words",
    "score",
)


def brute_force_counts(rows, config):
    counts = Counter()
    for _, text, lang, *_ in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(config.max_words + 1):
                starts = range(len(words) - max(size - 1, 0))
                counts.update(
                    ("und" if lang is None else lang, tuple(words[i : i + size]))
                    for i in starts
                )
    return {key: count for key, count in counts.items() if count >= config.min_count}


def brute_force_collocations(rows, config, top_k):
    counts = brute_force_counts(rows, config)
    candidates = []
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in counts.items()
        for start in range(len(words))
        for end in range(start + 1, len(words) + (start > 0))
        if 2 * count >= counts[lang, words[start:end]]
    }
    for (lang, words), count in counts.items():
        if len(words) > 1 and (lang, words) not in subsumed:
            splits = [
                (counts[lang, words[:i]], counts[lang, words[i:]])
                for i in range(1, len(words))
            ]
            score, _, left, right = min(
                (10**6 * count**2 // (a * b), i, a, b)
                for i, (a, b) in enumerate(splits)
            )
            candidates.append(
                (lang, " ".join(words), count, left, right, counts[lang, ()], score)
            )
    rank_by_lang, ranked = Counter(), []
    for lang, *fields in sorted(
        candidates, key=lambda row: (row[0], -row[-1], -row[2], row[1].encode())
    ):
        rank_by_lang[lang] += 1
        ranked += [(lang, rank_by_lang[lang], *fields)] * (rank_by_lang[lang] <= top_k)
    return ranked


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    words = [
        *"the of New York city É é 😀 ￮ a-b \x00  ".split(" "),
        *(f"w{n}" for n in range(150)),
    ]
    terms = [*words, "new york", "new york city", "ha ha ha ha", "by and large"]
    weights = [1 / (1 + i % len(words)) for i in range(len(terms))]
    separators = [" "] * 20 + [
        "\t",
        "  ",
        ". ",
        ",",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
    ]

    def sample_text():
        return "".join(
            term + rng.choice(separators)
            for term in rng.choices(terms, weights, k=rng.randrange(80))
        )

    return [
        (
            n,
            sample_text().rstrip(),
            rng.choice(["en", "en", "en", "EN us", "", None, "und"]),
        )
        for n in range(500)
    ]


@pytest.mark.parametrize(
    "counting",
    [
        PhraseCountConfig(),
        PhraseCountConfig(min_count=3, max_words=4, shards=2, filter_cells=3000),
        PhraseCountConfig(shards=2, filter_cells=1, bucket_bytes=20_000, fan_out=2),
    ],
    ids=["defaults", "crowded filter", "full filter and relays"],
)
def test_counts_match_brute_force(documents, rows, counting):
    expected = brute_force_counts(rows, counting)
    actual = values(find_frequent_phrases(documents(rows).repartition(2), counting))
    assert actual == sorted(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in expected.items()
    )


def test_collocations_match_brute_force(documents, rows):
    config = PhraseCountConfig(max_words=4, shards=1)
    collocations = mine_collocations(documents(rows), config, top=60)
    assert values(collocations, *RESULT_COLUMNS) == brute_force_collocations(
        rows, config, 60
    )


def test_phrase_is_active_for_one_cycle_after_both_subphrases_reach_threshold():
    threshold_steps = np.full(1 << 16, 255, np.uint8)
    active_steps = {}
    for phrase, step in {"a": 0, "b": 0, "c": 1, "a b": 1, "b c": 3}.items():
        hashes, _ = phrase_counts._hash_counter_names(pa.array([f"_ {phrase}"]))
        threshold_steps[
            np.concatenate(
                phrase_counts._filter_cell_indices(hashes, len(threshold_steps))
            )
        ] = step
    languages = pa.array(["_"])
    texts = pa.array(["a b c rare"])
    for step in range(9):
        for counters in phrase_counts.count_active_phrases(
            languages, texts, step, threshold_steps, PhraseCountConfig()
        ):
            for name in counters["name"].to_pylist():
                active_steps.setdefault(name.decode()[2:], []).append(step)
    word_steps = dict.fromkeys(["", "a", "b", "c", "rare"], [0, 1, 2])
    assert active_steps == {
        **word_steps,
        "a b": [1, 2, 3],
        "b c": [2, 3, 4],
        "a b c": [4, 5, 6],
    }


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(frame):
    big = 3 * 10**14
    counts = {
        "": 9 * big,
        "a": big + 1,
        "b": big + 9,
        "c": big + 7,
        "a b": big,
        "b c": big,
        "a b c": big,
    }
    phrases = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    scored = score_phrases(
        frame("lang string, phrase string, n_words int, count long", phrases)
    )
    assert values(scored, "phrase", "cut", "left_count", "score") == [
        ("a b c", 1, big + 1, 999_999)
    ]


def test_handles_edge_case_rows(documents):
    rows = [*EDGE_CASE_ROWS, (11, "go " * 30_000, None), (12, "alone", "de")]
    config = PhraseCountConfig(min_count=2, shards=2)
    docs = with_conflicting_columns(
        documents(rows), "phrase", "count", "shard", "language", "rank"
    )
    assert values(
        mine_collocations(docs, config), *RESULT_COLUMNS
    ) == brute_force_collocations(rows, config, 2000)


@pytest.mark.parametrize("texts", [[], [None, "", "..."], ["one"]])
def test_returns_empty_when_input_has_no_phrases(documents, texts):
    assert mine_collocations(documents(texts)).collect() == []
