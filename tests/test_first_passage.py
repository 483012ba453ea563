"""Tests for finding the first close outside a price band, checked against a linear scan."""

import random

import pytest
from pyspark.sql.functions import col

from tests.metrics import output_rows
from tests.rows import at, make_bar, values
from tickloom.operators.first_passage import find_first_passages

WATCH_SCHEMA = (
    "ticker string, start timestamp, end timestamp, floor double, ceiling double"
)


def outside(close):
    return ~close.between(col("floor"), col("ceiling"))


@pytest.mark.parametrize("fan_out", [3, 64])
def test_first_passages_match_linear_scan(frame, fan_out):
    rng = random.Random(fan_out)
    lengths = {"A": 243, "B": 65, "C": 1, "UNPRICED": 0}
    closes = {
        ticker: [rng.gauss(0, 1) for _ in range(length)]
        for ticker, length in lengths.items()
    }
    watches = [
        (
            ticker,
            start,
            start + rng.choice([0, 1, 9, 300]),
            -rng.uniform(1, 3.5),
            rng.uniform(1, 3.5),
        )
        for ticker, length in lengths.items()
        for start in range(-2, length + 1)
    ]
    watches += watches[:5]

    def scan_closes(ticker, start, end, floor, ceiling):
        window = [
            (at(minute), close)
            for minute, close in enumerate(closes[ticker])
            if start < minute <= end
        ]
        passage = next(
            ((time, close) for time, close in window if not floor <= close <= ceiling),
            None,
        )
        return (
            ticker,
            at(start),
            at(end),
            floor,
            ceiling,
            bool(passage),
            *(passage or [(None, None), *window][-1]),
        )

    expected = sorted(scan_closes(*watch) for watch in watches)
    bars = frame(
        "bars",
        [
            make_bar(*item, ticker)
            for ticker, series in closes.items()
            for item in enumerate(series)
        ],
    )
    assert (
        values(
            find_first_passages(
                frame(WATCH_SCHEMA, [row[:5] for row in expected]),
                bars,
                outside,
                fan_out,
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(frame):
    assert (
        find_first_passages(
            frame(WATCH_SCHEMA, []), frame("bars", []), outside
        ).collect()
        == []
    )


def test_join_output_scales_linearly_for_skewed_ticker(spark):
    def count_joined_rows(n_watches, n_closes):
        closes = spark.range(n_closes).selectExpr(
            "'HOT' AS ticker", "timestamp_seconds(id) AS time", "id AS close"
        )
        watches = spark.range(n_watches).selectExpr(
            "'HOT' AS ticker",
            "timestamp_seconds(id) AS start",
            f"timestamp_seconds({n_closes}) AS end",
            "0 AS floor",
            f"{n_closes} - id - 2 AS ceiling",
        )
        with output_rows(spark, "Join") as counts:
            passages = find_first_passages(watches, closes, outside)
            assert (
                values(passages, "passed AND close = ceiling + 1") == [True] * n_watches
            )
        return sum(counts)

    # A naive join would produce 10 million rows in the first case, and two and four times as many in the others.
    baseline = count_joined_rows(500, 20_000)
    assert 20_000 < baseline < 30_000
    assert count_joined_rows(1000, 20_000) - baseline < 12 * 500
    # A series this long is split into slices, which adds a few lookups per row.
    assert count_joined_rows(500, 80_000) < 6 * 80_000
