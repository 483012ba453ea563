"""Tests for scaled hash-threshold sketches (FracMinHash) and fingerprints."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import values
from tickloom.llm import fingerprints


@pytest.fixture
def side_by_side(documents):
    """Return a function that pivots the sketches of the given texts into one row with columns s0, s1, etc."""

    def pivot_sketches(*texts, **options):
        sketches = fingerprints.with_sketches(documents(list(texts)), **options)
        return sketches.agg(
            *(
                F.max(when(col("doc_id") == n, col("sketch"))).alias(f"s{n}")
                for n in range(len(texts))
            )
        )

    return pivot_sketches


def shingle_set(text):
    return {
        text[i : i + fingerprints.SHINGLE_BYTES]
        for i in range(len(text) - fingerprints.SHINGLE_BYTES + 1)
    }


@pytest.mark.parametrize("scale, tolerance", [(1, 1e-12), (32, 0.08)])
def test_estimates_approximate_brute_force_for_very_different_text_lengths(
    side_by_side, scale, tolerance
):
    short_text = f"{LONG_TEXT[100_000:106_000].strip()} {generate_text(5, 350)}"
    short_set = shingle_set(short_text)
    long_set = shingle_set(LONG_TEXT)
    metrics = (
        fingerprints.containment("s0", "s1"),
        fingerprints.estimate_jaccard("s0", "s1"),
        size("s1") * scale / len(long_set),
    )
    actual = side_by_side(short_text, LONG_TEXT, scale=scale).select(*metrics).first()
    assert tuple(actual) == pytest.approx(
        (
            len(short_set & long_set) / len(short_set),
            len(short_set & long_set) / len(short_set | long_set),
            1,
        ),
        abs=tolerance,
    )


def test_sketch_contains_all_hashes_below_threshold(side_by_side):
    all_hashes, sketch = (
        side_by_side(generate_text(1, 500), scale=scale).first().s0 for scale in (1, 32)
    )
    assert sketch == [value for value in all_hashes if value < 2**63 // 32]


@pytest.mark.parametrize("length", [20, 40, 5000])
def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(
    side_by_side, length
):
    text = LONG_TEXT.replace(" ", "_")[:length]
    split_index = (length - fingerprints.SHINGLE_BYTES) // 2
    sketches = side_by_side(
        text[: split_index + fingerprints.SHINGLE_BYTES], text[split_index:], text
    )
    assert sketches.select(
        fingerprints.merge_sketches("s0", "s1") == col("s2")
    ).first()[0]


@pytest.mark.parametrize("length", [30, 50, 100])
def test_exact_excerpt_containment_is_one_or_null_for_empty_sketch(documents, length):
    full_sketch = (
        fingerprints.with_sketches(documents([LONG_TEXT[:9000]]))
        .select("sketch")
        .scalar()
    )
    excerpts = fingerprints.with_sketches(
        documents([LONG_TEXT[i : i + length] for i in range(0, 8800, 22)])
    )
    actual = excerpts.select(
        size("sketch") > 0, fingerprints.containment("sketch", full_sketch)
    ).distinct()
    assert values(actual) == [(False, None), (True, 1)]


def test_similarity_is_defined_for_short_and_empty_texts(frame):
    pairs = [
        ("Hi", "Hi"),
        ("Hi", "bye"),
        ("Hi", ""),
        ("", None),
        (generate_text(1).upper() + "\n", generate_text(1)),
        ("", generate_text(1)),
    ]
    pairs_df = frame(
        "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    df = pairs_df.withColumns(
        {name: fingerprints.compute_fingerprint(name) for name in "ab"}
    )
    is_equal = fingerprints.format_fingerprint(df.a) == fingerprints.format_fingerprint(
        df.b
    )
    actual = [
        row[1:]
        for row in values(
            df.select("n", fingerprints.fingerprint_similarity(df.a, df.b), is_equal)
        )
    ]
    assert actual == [
        (1, True),
        (0, False),
        (0, False),
        (1, True),
        (1, False),
        (0, False),
    ]


def test_handles_edge_case_rows(odd_documents, documents):
    sketches = fingerprints.with_sketches(
        with_conflicting_columns(odd_documents, "sketch"), scale=1
    )
    assert values(sketches, "size(sketch) > 0") == [False] * 3 + [True] * (
        len(EDGE_CASE_ROWS) - 3
    )
    assert fingerprints.with_sketches(documents([])).collect() == []
