"""Tests for joins that avoid shuffling wide rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.rows import values
from tickloom.llm import frames, jaccard, secret_scans

WIDE_ROWS = [(n, f"text {n}") for n in range(100)] + [
    (None, "no id"),
    (3, "text 3"),
    (6, None),
]
NARROW_ROWS = [(n, -n) for n in range(0, 150, 3)] + [(None, 1), (9, 2)]


@pytest.fixture
def broadcast_rows(spark):
    """Yield a function that sets the broadcast row limit."""
    yield lambda limit: spark.conf.set(frames.BROADCAST_ROWS_CONF_KEY, str(limit))
    spark.conf.unset(frames.BROADCAST_ROWS_CONF_KEY)


@pytest.mark.parametrize(
    "limit", [100, 4, 1], ids=["broadcast", "bloom filter", "shuffle"]
)
def test_all_join_strategies_match_plain_join(frame, broadcast_rows, limit):
    broadcast_rows(limit)
    wide = frame("id long, text string", WIDE_ROWS)
    narrow = frame("id int, value int", NARROW_ROWS)
    matched = [
        (*row, value)
        for row in WIDE_ROWS
        for key, value in NARROW_ROWS
        if key == row[0]
    ]
    unmatched = [row for row in WIDE_ROWS if row[0] not in dict(NARROW_ROWS)]
    expected = {
        "inner": matched,
        "left": matched + [(*row, None) for row in unmatched],
        "left_anti": unmatched,
    }
    for how, rows in expected.items():
        joined = frames.sparse_join(wide, narrow, {"id": col("id")}, how)
        assert Counter(map(tuple, joined.collect())) == Counter(rows)


def test_handles_empty_inputs_and_rejects_full_join(frame):
    wide = frame("id long, text string", WIDE_ROWS)
    narrow = frame("id int, value int", NARROW_ROWS)
    join_keys = {"id": col("id")}
    assert frames.sparse_join(wide, narrow.limit(0), join_keys, "left").count() == len(
        WIDE_ROWS
    )
    assert frames.sparse_join(wide.limit(0), narrow, join_keys, "left").isEmpty()
    with pytest.raises(ValueError):
        frames.sparse_join(wide, narrow, join_keys, "full")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, rejected = frames._split_by_bloom_filter(
        spark.range(20_000), ["id"], spark.range(0, 20_000, 20), n_words=250
    )
    assert rejected.filter("id % 20 = 0").isEmpty()
    assert 1_000 <= candidates.count() == 20_000 - rejected.count() < 1_400


def test_deduplication_and_redaction_with_bloom_filter_join(documents, broadcast_rows):
    # These are fake test credentials.
    texts = [
        f"{generate_text(n)} token=q7Zp{n}Lm4Xv9Rt2Kw" if n < 4 else generate_text(n)
        for n in range(8)
    ]
    rows = [
        *texts,
        *(f"{text} too" for text in texts[:5]),
        (7, texts[7], "en", "web"),
        None,
    ]
    docs = with_conflicting_columns(documents(rows), "key", "root")
    broadcast_rows(2)
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes and values(deduplicated, "doc_id") == [
        *range(8),
        14,
    ]
    masked = secret_scans.redact_secrets(docs)
    assert masked.dtypes == docs.dtypes and masked.count() == len(rows)
    assert values(masked.filter("text LIKE '%[SECRET]%'"), "doc_id") == [
        0,
        1,
        2,
        3,
        8,
        9,
        10,
        11,
    ]
