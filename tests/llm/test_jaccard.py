"""Tests for the tiled Jaccard join against a brute-force reference implementation."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.rows import values
from tickloom.llm import jaccard
from tickloom.llm.components import connected_components
from tickloom.llm.jaccard import SimilarityConfig


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_edges(texts, config):
    shingles = [shingle_set(text, config.width) for text in texts]
    pairs = (
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if shingles[a] and shingles[b]
    )
    scored = (
        (a, b, Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b])))
        for a, b in pairs
    )
    return [(a, b, float(score)) for a, b, score in scored if score >= config.threshold]


def brute_force_components(n_nodes, edges):
    component_ids = list(range(n_nodes))
    while any(component_ids[a] != component_ids[b] for a, b, *_ in edges):
        for a, b, *_ in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def make_near_duplicate_texts():
    """Generate chained and independent edits near the similarity threshold, across size bands.

    The result also includes exact duplicates and texts that share a passage.
    """
    rng, texts = random.Random(7), []
    for seed, length in enumerate([1, 3, 5, 9, 30, 34, 62, 66, 70, 128, 135, 260]):
        variants = [generate_words(seed, length)]
        for _ in range(24):
            words = list(rng.choice(variants[-3:] if seed % 2 else variants[:1]))
            for _ in range(rng.randrange(4)):
                pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randrange(3)] = generate_words(
                    rng.random(), rng.randrange(4)
                )
            variants.append(words)
        texts += [rng.choice(" \n").join(words) for words in variants]
    texts += [
        f"{generate_text('passage', 80)} {generate_text(n, n % 12)}" for n in range(40)
    ]
    texts += [texts[100].upper(), None, " "]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, Fraction(85, 100), cell_side=4),
        SimilarityConfig(2, Fraction(2, 5)),
    ],
)
def test_clusters_match_brute_force(documents, either_join, similarity):
    texts = make_near_duplicate_texts()
    component_ids = brute_force_components(
        len(texts), brute_force_edges(texts, similarity)
    )
    sizes = [len(shingle_set(text, similarity.width)) for text in texts]
    expected = [
        (i, sizes[i], component_ids[i], component_ids.count(component_ids[i]))
        for i in range(len(texts))
    ]
    assert (
        values(
            jaccard.cluster_near_duplicates(documents(texts).repartition(3), similarity)
        )
        == expected
    )


def test_pairs_match_brute_force(documents):
    texts = list(dict.fromkeys(make_near_duplicate_texts()))
    config = SimilarityConfig(cell_side=8)
    assert values(
        jaccard.find_similar_pairs(documents(texts), config)
    ) == brute_force_edges(texts, config)


def test_templated_texts_avoid_all_pairs_comparison(documents):
    texts = [
        " ".join(
            [generate_text("template", 100), *(f"w{n}x{k}" for k in range(n % 40 + 5))]
        )
        for n in range(400)
    ]
    join = jaccard._TileJoin(documents(texts).coalesce(1), SimilarityConfig())
    candidates = join.around_pivots()
    assert 0 < candidates.count() == join.verified(candidates).count() < 2 * len(texts)


def test_similarity_threshold_is_inclusive(documents):
    words = [f"w{n}" for n in range(20)]
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:]), "É", "é"]
    clusters = jaccard.cluster_near_duplicates(
        documents(texts), SimilarityConfig(1, Fraction(85, 100))
    )
    assert values(clusters, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(*[st.sets(st.integers(0, 3000), min_size=1, max_size=90)] * 2)
def test_bitmap_bound_never_underestimates_overlap(left, right):
    right = right | set(sorted(left)[::2])
    bitmaps = jaccard.fold_bitmaps(
        [jaccard.build_bitmap(np.array(sorted(hashes))) for hashes in (left, right)]
    )
    assert jaccard.compute_overlap_bounds(
        bitmaps, np.array([len(left), len(right)]), 0, np.array([1])
    ) >= len(left & right)


def test_connected_components_of_long_shuffled_path_and_star(frame):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        (300, 300),
    ]
    expected = [
        (node, 0 if node < 200 else 200) for node in range(300) if node not in (0, 200)
    ]
    assert (
        values(connected_components(frame("left long, right long", edges))) == expected
    )


def test_handles_edge_case_rows(documents):
    rows = [
        *EDGE_CASE_ROWS,
        (11, LONG_TEXT + " more"),
        (12, generate_text(1)),
        (None, generate_text(4)),
    ]
    clusters = jaccard.cluster_near_duplicates(
        with_conflicting_columns(documents(rows), "key", "node", "root", "size")
    )
    expected = [
        (None, None),
        (None, 12),
        (1, 1),
        (2, 2),
        (3, 3),
        *[(5, 5)] * 3,
        (8, 8),
        (9, 9),
        (10, 10),
        (11, 8),
        (12, 12),
    ]
    assert values(clusters, "doc_id", "component_id") == expected
    assert jaccard.cluster_near_duplicates(documents([])).collect() == []


def test_deduplication_keeps_one_row_per_cluster(documents):
    rows = [
        (1, None),
        (1, None),
        (None, generate_text(1)),
        (7, generate_text(1)),
        *[(5, generate_text(2))] * 3,
        (5, generate_text(3)),
        (9, generate_text(3) + " x"),
    ]
    docs = with_conflicting_columns(documents(rows), "key", "root", "count")
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id", "text") == [
        (1, None),
        (1, None),
        *sorted([(5, generate_text(2)), (5, generate_text(3))]),
        (7, generate_text(1)),
    ]
