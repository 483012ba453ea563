"""Tests for fuzzy lexicon matching and toxicity scoring. All insults and their targets are fictional."""

import math
import random
import re
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LABELS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    generate_words,
)
from tests.rows import values
from tickloom.llm import fuzzy_lexicon, queries, toxicity
from tickloom.llm.frames import read_table
from tickloom.llm.fuzzy_lexicon import FuzzyLexicon


@cache
def distance(a, b):
    if not a or not b:
        return len(a + b)
    transposition = (
        [distance(a[2:], b[2:]) + 1] if len(a) > 1 and a[:2] == b[1::-1] else []
    )
    return min(
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
        *transposition,
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=6
    ),
    st.lists(st.text("abéz", min_size=1, max_size=8), max_size=30),
)
def test_automaton_matches_brute_force(max_edits, words):
    text, expected = ", ".join(words), []
    for word in words:
        candidates = [
            (distance(word, term), term)
            for term in max_edits
            if distance(word, term) <= max_edits[term]
        ]
        expected += [(word, *min(candidates))] if candidates else []
    assert [
        (text[hit.start : hit.end], hit.edits, hit.term)
        for hit in FuzzyLexicon(max_edits).find(text)
    ] == expected


def test_rebuilds_transition_table_when_full(monkeypatch):
    monkeypatch.setattr(fuzzy_lexicon, "MAX_CELLS", 1)
    lexicon = FuzzyLexicon({"moron": 1})
    assert lexicon.find("a m*ron!") == lexicon.find("a m*ron!") == [(2, 7, "moron", 1)]


@pytest.mark.parametrize(
    "text, weight",
    [
        ("what an idiot.", toxicity.PLAIN),
        ("you are an idiot", toxicity.ADDRESSED),
        ("he called her an idiot", toxicity.REPORTED),
        ('the sign read "you idiot" in red', toxicity.QUOTED),
        ("il répète « quel idiot » souvent", toxicity.QUOTED),
        ("first line\n> you idiot", toxicity.QUOTED),
        ('"fine", idiot, "fine"', toxicity.PLAIN),
        ("so he said. idiot. you know it's so, isn't it", toxicity.PLAIN),
        ('an open " quote\nidiot "', toxicity.PLAIN),
    ],
)
def test_context_weight(text, weight):
    start = text.index("idiot")
    assert toxicity.context_weight(text, start, start + 5) == weight


def test_seed_terms_work_without_labels(documents, frame):
    toxic_texts = [
        "You IDIOT!",
        "such an id1ot",
        "you stuipd person",
        LONG_TEXT + " moron",
    ]
    benign_texts = [
        'She was hurt by "you idiot" on the wall.',
        "a fine day",
        "scam",
        "",
        None,
    ]
    docs = documents(toxic_texts + benign_texts)
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, frame(LABELS, []))
    )
    assert values(scored.filter("score >= 0.3"), "doc_id") == list(
        range(len(toxic_texts))
    )


def test_detects_obfuscated_short_terms(documents, frame):
    train_texts = (
        ["you grob"] * 2
        + [f"grob number {n}" for n in range(8)]
        + [f"groob number {n}" for n in range(30)]
    )
    model = toxicity.train_toxicity(
        documents(train_texts), frame(LABELS, [(n, 1, int(n < 10)) for n in range(40)])
    )
    toxic_texts = [
        f"you {word}, you {word}" for word in ("sc*m", "scuum", "5cum", "gr0b", "gr@b")
    ]
    benign_texts = [
        f"you {word}, you {word}" for word in ("scam", "scrum", "sum", "grab", "groob")
    ]
    scored = toxicity.score_toxicity(documents(toxic_texts + benign_texts), model)
    assert values(scored.filter("score >= 0.3"), "doc_id") == list(
        range(len(toxic_texts))
    )


def test_obfuscation_matching_does_not_shadow_terms_or_allow_extra_edits():
    lexicon = FuzzyLexicon({"grob": 0, "grubs": 1, "groob": 1}, ["grob"])
    matches = [
        (hit.term, hit.edits) for hit in lexicon.find("grub groob g*ob g*0b gr0d")
    ]
    assert matches == [("grubs", 1), ("groob", 0), ("grob", 1)]


def test_learns_to_distinguish_toxic_terms_from_similar_benign_words(documents, frame):
    def make_text(seed, *extra_words):
        words = [*generate_words(seed, 40), *extra_words]
        random.Random(seed).shuffle(words)
        return " ".join(words)

    train_texts = [
        (
            make_text(n, "grobnik", "snarvel")
            if n % 5 == 0
            else make_text(n, "closer", "grobnil")
        )
        for n in range(200)
    ]
    model = toxicity.train_toxicity(
        documents(train_texts),
        frame(LABELS, [(n, 1, int(n % 5 == 0)) for n in range(200)]),
    )
    assert {term for term, _ in model.weights} == {
        "grobnik",
        "snarvel",
        *toxicity.SEED_TERMS,
    }
    unseen_docs = documents(
        [
            make_text(900, "grobnik", "snarvel"),
            make_text(901, "gr0bnik", "snravel"),
            make_text(902, "closer", "grobnil"),
        ]
    )
    assert values(
        toxicity.score_toxicity(unseen_docs, model).filter("score >= 0.3"), "doc_id"
    ) == [0, 1]


def test_learns_all_supported_terms_regardless_of_vocabulary_size_or_length(
    documents, frame
):
    rng = random.Random(1)
    terms = {"".join(rng.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(6000)} | {
        "傻逼",
        "zq",
        "grob" * 10,
    }
    texts = [
        f"{prefix} {term}"
        for term in sorted(terms)
        for prefix in ("what a", "such a", "oh the")
    ]
    texts += [f"what a day, such a {n}, oh the" for n in range(2 * len(texts))]
    labels = frame(LABELS, [(n, 1, int(n < 3 * len(terms))) for n in range(len(texts))])
    model = toxicity.train_toxicity(documents(texts).repartition(3), labels)
    assert {
        term
        for (term, edits), weight in model.weights.items()
        if weight >= 1 and not edits
    } >= terms


def test_scores_match_brute_force(documents):
    weights = {
        ("idiot", 0): 2.0,
        ("idiot", 1): 1.5,
        **{("blockhead", edits): 1 / (1 + edits) for edits in range(3)},
    }
    rng = random.Random(2)
    parts = [
        *'idiot Idiot idoit idio blockhead blokhed blkhd you said " . day'.split(),
        "\n",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(200)]

    def brute_force_score(text):
        evidence = Counter()
        for match in re.finditer(r"\w+", text):
            edits, term = min((distance(match[0], term), term) for term, _ in weights)
            evidence[
                match[0], weights.get((term, edits), 0)
            ] += toxicity.context_weight(text, *match.span())
        return 1 / (
            1
            + math.exp(
                4
                - sum(weight * min(total, 3) for (_, weight), total in evidence.items())
            )
        )

    scored = values(
        toxicity.score_toxicity(documents(texts), toxicity.ToxicityModel(-4, weights)),
        "doc_id",
        "score",
    )
    assert [score for _, score in scored] == pytest.approx(
        [brute_force_score(text.lower()) for text in texts]
    )


def test_handles_edge_case_rows(odd_documents, documents, frame):
    docs = with_conflicting_columns(odd_documents, "score", "toxic", "word")
    model = toxicity.train_toxicity(
        docs,
        frame(LABELS, [(None, 1, 1), (1, 1, None), (5, 1, 0), (5, 1, 1), (8, 1, 0)]),
    )
    scores = values(toxicity.score_toxicity(docs, model), "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(0 < score < 1 for score in scores)
    assert (
        toxicity.score_toxicity(
            documents([]), toxicity.train_toxicity(documents([]), frame(LABELS, []))
        ).collect()
        == []
    )


def test_predicts_holdout_without_label_leakage(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.1"
    labels = read_table(spark, folder, "labels")
    scored = queries.toxicity_scores(spark, folder).toArrow()
    holdout = spark.createDataFrame(scored).filter("held_out").join(labels, "doc_id")
    assert (
        holdout.selectExpr(
            "2 * sum(predicted * toxic) / sum(predicted + toxic)"
        ).first()[0]
        > 0.85
    )

    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    flagged_labels = labels.join(holdout.select("doc_id", "held_out"), "doc_id", "left")
    flagged_labels.selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.toxicity_scores(spark, str(tmp_path)).toArrow().sort_by(
        "doc_id"
    ) == scored.sort_by("doc_id")
