"""Toxicity scores from a lexicon that tolerates misspellings and weighs each hit by the words around it.

The lexicon starts from a few plain insults and learns further terms, in any language, from labelled texts. A hit
counts for little where it is quoted or reported, and for more where it is aimed at the reader. A logistic model
turns a text's weighted hits into the probability that it is toxic.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
    xxhash64,
)

from tickloom.llm.columns import apply_in_batches, text_or_empty
from tickloom.llm.fuzzy_lexicon import FuzzyLexicon
from tickloom.llm.logistic import SparseDesignMatrix, fit_logistic, sigmoid
from tickloom.session import materialize

# Plain English insults, known before any label is seen.
SEED_TERMS = tuple(
    "asshole bastard bitch cretin dumbass idiot imbecile loser moron scum scumbag stupid".split()
)
# Cue words in English, German, French and Spanish: of speech that is reported, and of speech aimed at the reader.
REPORTING_WORDS = frozenset(
    "called insult quote quoted said says slur term word wrote nannte sagte schrieb wort zitat "
    "citation dit écrit mot traité cita dijo escribió llamó palabra".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself bist dein dich dir toi tu vous eres tú usted".split()
)

# A hit's context reaches so many words for cue words, and so many characters for quotation marks, within its line.
WINDOW_WORDS, WINDOW_CHARS = 4, 160
# What a hit counts for in each context.
QUOTED = 0.15
REPORTED = 0.4
PLAIN = 1.0
ADDRESSED = 1.5
# Repeating one word adds evidence up to so many plain hits.
SATURATION = 3.0
# Shorter terms have too many ordinary neighbours to allow just any edit.
MIN_FUZZY_MATCH_LENGTH = 5

# Log-odds before any label: of a text without hits, and what a seed term adds. Each edit keeps a share of a weight.
_PRIOR_INTERCEPT = -3.0
_SEED_WEIGHT = 4.0
_EDIT_SHARE = 0.7
_QUOTATION = re.compile(
    r"""(?<!\w)"[^"]*"(?!\w)|(?<!\w)'[^']*'(?!\w)|“[^”]*”|„[^“]*“|«[^»]*»|‘[^’]*’"""
)
_SENTENCE_END = re.compile(r"[.!?]\s")
_CONTEXT_WORD = re.compile(r"\w+")

# A text's hits: the evidence per (word as written, term, edits).
Hits = dict[tuple[str, str, int], float]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds per (term, edits). ``innocent`` lists ordinary words that merely resemble a term."""

    intercept: float
    weights: Mapping[tuple[str, int], float]
    innocent: frozenset[str] = frozenset()

    def probability(self, hits: Hits) -> float:
        counted = (
            self.weights[term, edits] * evidence
            for (word, term, edits), evidence in hits.items()
            if word not in self.innocent
        )
        return float(sigmoid(self.intercept + sum(counted)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, replacing a column of that name.

    Only the text counts, so equal texts tie. Every input row gives one row, so an empty table gives none. Null and
    empty texts get the score of a text without hits. Nothing is shuffled.
    """
    finder = TermMatcher(model.weights)

    def score(texts: pa.Array) -> list[float]:
        return [model.probability(hits) for hits in finder.hits(texts.to_pylist())]

    return docs.withColumn(
        "score", apply_in_batches(text_or_empty("text"), "double", score)
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_examples: int = 200_000,
) -> ToxicityModel:
    """Learn from the texts that (``doc_id``, ``toxic``) ``labels`` mark with 0 or 1.

    At most ``max_examples`` labelled documents are used, chosen by a hash of their ids, and copies of a text count
    once. Every word that tells for toxicity among them is a candidate term, however many or how long they are.
    Null labels are ignored, and of conflicting ones 1 wins. With empty tables the model knows the seed terms only.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    seeds = {(term, 0): _SEED_WEIGHT for term in seed_terms}
    candidates = {(term, 0): 0.0 for term in _find_toxic_terms(examples)} | seeds
    # A sparse fit drops the words that only keep company with real terms.
    exact = _fit_model(
        *_extract_labelled_hits(examples, candidates),
        ToxicityModel(_PRIOR_INTERCEPT, candidates),
        l1=0.5,
    )
    kept = seeds | {
        feature: weight for feature, weight in exact.weights.items() if weight >= 1
    }
    prior = {
        (term, edits): weight * _EDIT_SHARE**edits
        for (term, _), weight in kept.items()
        for edits in range(max_edit_distance(term) + 1)
    }
    hits, toxic = _extract_labelled_hits(examples, prior)
    return _fit_model(
        hits,
        toxic,
        ToxicityModel(exact.intercept, prior, _find_false_positive_words(hits, toxic)),
    )


def max_edit_distance(term: str) -> int:
    """Under `FREE_EDIT_LENGTH`, the edit must be a disguise: a letter doubled, or replaced by a mask or a digit.

    An edit would leave too little of a term of one or two characters, so those must be spelt exactly.
    """
    return 0 if len(term) < 3 else 1 if len(term) < 9 else 2


class TermMatcher:
    """Finds the weighted hits of (term, edits) features. Its automaton is built on first use, inside the task."""

    def __init__(self, features: Iterable[tuple[str, int]]):
        allowed = dict(sorted(features))
        self._disguised = [
            term
            for term, edits in allowed.items()
            if edits and len(term) < MIN_FUZZY_MATCH_LENGTH
        ]
        self._allowed_edits = allowed | dict.fromkeys(self._disguised, 0)
        self._lexicon = None

    def hits(self, texts: Sequence[str]) -> list[Hits]:
        self._lexicon = self._lexicon or FuzzyLexicon(
            self._allowed_edits, self._disguised
        )
        lowered = [text.lower() for text in texts]
        joined = "\n".join(lowered)
        ends = list(accumulate(len(text) + 1 for text in lowered))
        found = [defaultdict(float) for _ in texts]
        current = 0
        for start, end, term, edits in self._lexicon.find(joined):
            while start >= ends[current]:
                current += 1
            key = joined[start:end], term, edits
            found[current][key] = min(
                found[current][key] + context_weight(joined, start, end), SATURATION
            )
        return found


def context_weight(text: str, start: int, end: int) -> float:
    """What the hit at ``text[start:end]`` counts for, from the lower-case text around it."""
    _, line_break, before = text[max(start - WINDOW_CHARS, 0) : start].rpartition("\n")
    after = text[end : end + WINDOW_CHARS].partition("\n")[0]
    quoted_line = before.startswith(">") and (line_break or start <= WINDOW_CHARS)
    if quoted_line or any(
        mark.start() < len(before) < mark.end()
        for mark in _QUOTATION.finditer(f"{before}_{after}")
    ):
        return QUOTED
    leading = _CONTEXT_WORD.findall(_SENTENCE_END.split(before)[-1])[-WINDOW_WORDS:]
    if REPORTING_WORDS.intersection(leading):
        return REPORTED
    trailing = _CONTEXT_WORD.findall(_SENTENCE_END.split(after)[0])[:WINDOW_WORDS]
    return ADDRESSED if SECOND_PERSON_WORDS.intersection(leading + trailing) else PLAIN


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    known = (
        labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    chosen = broadcast(known.orderBy(xxhash64("doc_id"), "doc_id").limit(limit))
    labelled = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        chosen, "doc_id"
    )
    return materialize(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))


def _find_toxic_terms(examples: DataFrame) -> list[str]:
    """All words found in two toxic texts or more and mostly in toxic ones."""
    distinct_words = array_distinct(
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    )
    seen = examples.select(explode(distinct_words).alias("word"), "toxic")
    counts = seen.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), count("*").alias("texts")
    )
    return sorted(
        counts.filter("toxic >= 2 AND 2 * toxic > texts").toArrow()["word"].to_pylist()
    )


def _extract_labelled_hits(
    examples: DataFrame, features: Iterable[tuple[str, int]]
) -> tuple[list[Hits], np.ndarray]:
    finder = TermMatcher(features)

    def find(texts: pa.Array) -> list[list[tuple]]:
        return [
            [(*key, evidence) for key, evidence in hits.items()]
            for hits in finder.hits(texts.to_pylist())
        ]

    found = apply_in_batches(
        col("text"),
        "array<struct<word: string, term: string, edits: int, evidence: double>>",
        find,
    )
    table = (
        examples.select(xxhash64("text").alias("order"), "toxic", found.alias("hits"))
        .toArrow()
        .sort_by("order")
    )
    hits = [
        {(h["word"], h["term"], h["edits"]): h["evidence"] for h in row}
        for row in table["hits"].to_pylist()
    ]
    return hits, table["toxic"].to_numpy()


def _find_false_positive_words(
    hits: Sequence[Hits], toxic: np.ndarray
) -> frozenset[str]:
    """The near misses that stand in more clean texts than toxic ones."""
    balance = Counter()
    for found, label in zip(hits, toxic):
        balance.update({word: -1 if label else 1 for word, _, edits in found if edits})
    return frozenset(word for word, surplus in balance.items() if surplus > 0)


def _fit_model(
    hits: Sequence[Hits], toxic: np.ndarray, prior: ToxicityModel, l1: float = 0.0
) -> ToxicityModel:
    column = {feature: index for index, feature in enumerate(prior.weights)}
    entries = [
        (row, column[term, edits], evidence)
        for row, found in enumerate(hits)
        for (word, term, edits), evidence in found.items()
        if word not in prior.innocent
    ]
    rows, features, values = np.array(entries).reshape(-1, 3).T
    design = SparseDesignMatrix(rows.astype(int), features.astype(int), values)
    start = np.array([prior.intercept, *prior.weights.values()])
    intercept, *weights = fit_logistic(
        design, toxic, np.ones(len(toxic)), start, l2=0.1, l1=l1
    ).tolist()
    return ToxicityModel(intercept, dict(zip(column, weights)), prior.innocent)
