"""Order-dependent operators on skewed keys, checked against brute-force results.

'HOT' holds most rows and is split into slices; the other keys are not split.
"""

import random
from collections import Counter, deque
from fractions import Fraction
from operator import itemgetter
from statistics import median

import pandas as pd
import pytest

from tests.rows import at, make_trade, values
from tickloom.operators import joins
from tickloom.operators.equity import max_drawdown
from tickloom.operators.joins import asof_join, fan_out_join
from tickloom.operators.ranking import exact_medians, with_global_row_number
from tickloom.operators.series import running
from tickloom.operators.trades import match_round_trips

pytestmark = pytest.mark.usefixtures("tiny_slices")

ROWS_PER_TICKER = {"HOT": 400, "A": 20, "B": 1}


@pytest.fixture
def chance():
    return random.Random(7)


def test_running_aggregates_span_slices_and_ignore_nulls(frame, chance):
    series = {
        key: [chance.choice([None, chance.randint(-99, 99)]) for _ in range(size)]
        for key, size in ROWS_PER_TICKER.items()
    }
    series["HOT"][:40] = [None] * 40
    rows = [
        (key, step, *[value] * 5)
        for key, items in series.items()
        for step, value in enumerate(items)
    ]
    chance.shuffle(rows)
    aggregations = {"a": "sum", "b": "min", "c": "max", "d": "first", "e": "last"}
    schema = "key string, step int, a long, b long, c long, d long, e long"
    result_df = running(frame(schema, rows), ["key"], ["step"], aggregations)

    def compute_aggregates(items):
        non_null = [item for item in items if item is not None]
        return (
            (sum(non_null), min(non_null), max(non_null), non_null[0], non_null[-1])
            if non_null
            else (None,) * 5
        )

    assert values(result_df) == [
        (key, step, *compute_aggregates(series[key][: step + 1]))
        for key in sorted(series)
        for step in range(ROWS_PER_TICKER[key])
    ]


def test_hot_key_is_distributed_across_partitions(frame):
    df = frame(
        "key string, step int, value long", [("HOT", step, 1) for step in range(3000)]
    )
    partition_sizes = Counter(
        values(running(df, ["key"], ["step"], {"value": "sum"}), "spark_partition_id()")
    )
    assert (
        sum(partition_sizes.values()) == 3000 and max(partition_sizes.values()) < 1500
    )


def test_running_sum_is_exact_for_keys_with_uneven_slice_counts(spark):
    key_expr = "CASE WHEN id < 40000 THEN 0 WHEN id < 41000 THEN 40000 ELSE 41000 END AS first_id"
    df = spark.range(41_200).selectExpr(key_expr, "id", "1 AS seen")
    result_df = running(df, ["first_id"], ["id"], {"seen": "sum"})
    assert values(result_df, "count(*)", "count_if(seen = id - first_id + 1)") == [
        (41_200, 41_200)
    ]


@pytest.mark.parametrize("since", [None, 50])
def test_asof_join_matches_latest_row_and_breaks_ties_by_id(frame, chance, since):
    left = [
        (key, at(chance.randint(50, 99)), index)
        for key, size in ROWS_PER_TICKER.items()
        for index in range(size)
    ]
    right = [
        (
            chance.choice(["HOT", "HOT", "A", "C"]),
            at(chance.randint(0, 120)),
            index,
            index,
        )
        for index in range(90)
    ]
    joined_df = asof_join(
        frame("ticker string, time timestamp, probe long", left),
        frame("ticker string, time timestamp, id long, value long", right),
        left_id="probe",
        right_id="id",
        since=since and at(since),
    )

    def get_latest_value(key, time):
        candidates = [
            (right_time, value)
            for right_key, right_time, _, value in right
            if right_key == key and right_time <= time
        ]
        return max(candidates)[1] if candidates else None

    assert values(joined_df) == sorted(
        (key, time, probe, get_latest_value(key, time)) for key, time, probe in left
    )


def test_fan_out_join_emits_each_matching_pair_once(frame):
    left = [("HOT", index) for index in range(9)] + [
        ("HOT", 0),
        ("A", 1),
        ("only left", 1),
        (None, 1),
    ]
    right = [("HOT", index) for index in range(5)] + [
        ("A", 2),
        ("only right", 1),
        (None, 1),
    ]
    joined_df = fan_out_join(
        frame("key string, a int", left), frame("key string, b int", right), "key"
    )
    assert values(joined_df) == sorted(
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key and key == right_key
    )


def test_global_row_numbers_have_no_gaps(frame, chance):
    rows = [
        (chance.randint(0, 3), f"{chance.choice('aZé')}{index}") for index in range(300)
    ]
    numbered_df = with_global_row_number(
        frame("size int, name string", rows), ["size", "name"]
    )
    assert values(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(sorted(rows), 1)
    ]


def test_medians_are_exact(frame, chance):
    rows = [
        (chance.random(), chance.random() if index else None, float(index % 2), None)
        for index in range(300)
    ]
    medians = exact_medians(
        frame("even double, odd double, tied double, none double", rows),
        ["even", "odd", "tied", "none"],
    )
    assert medians == {
        "even": median(row[0] for row in rows),
        "odd": median(row[1] for row in rows[1:]),
        "tied": 0.5,
    }


def test_drawdown_uses_peak_from_earlier_slice(frame):
    points = [(1, at(step), 100.0 + step % 7) for step in range(300)]
    points += [
        (1, at(3), 200.0),
        (1, at(250), 50.0),
        (1, at(280), 50.0),
        (2, at(0), 0.0),
        (3, at(0), 5.0),
    ]
    actual = values(max_drawdown(frame("equity_points", points), at(999)))
    assert actual == [(1, 0.75, at(250), 50.0, 200.0), (3, 0.0, at(0), 5.0, 5.0)]


def test_round_trips_are_matched_in_fifo_order(frame, chance):
    tickers = [key for key, size in ROWS_PER_TICKER.items() for _ in range(size)]
    sides = ("buy", "sell")
    quantities = (0.1, 0.3, 1.0, 25.0)
    trades = [
        make_trade(
            index,
            chance.randint(0, 99),
            chance.choice(sides),
            chance.choice(quantities),
            9.0,
            key,
        )
        for index, key in enumerate(tickers)
    ]
    invalid_trades = [
        make_trade(-1, 0, "BUY", 1.0, 9.0),
        make_trade(-2, 0, "buy", 1e-9, 9.0),
        make_trade(-3, 0, "sell", 1.0, None),
    ]
    expected = []
    for key in ROWS_PER_TICKER:
        sorted_trades = sorted(
            (row for row in trades if row["ticker"] == key),
            key=itemgetter("time", "trade_id"),
        )
        buys, sells = (
            deque(
                [row["trade_id"], Fraction(str(row["qty"]))]
                for row in sorted_trades
                if row["side"] == side
            )
            for side in sides
        )
        while buys and sells:
            matched_qty = min(buys[0][1], sells[0][1])
            expected.append((buys[0][0], sells[0][0], float(matched_qty)))
            for queue in (buys, sells):
                queue[0][1] -= matched_qty
                if not queue[0][1]:
                    queue.popleft()
    round_trips_df = match_round_trips(
        frame("trades", trades + trades[:50] + invalid_trades), at(999)
    )
    assert values(round_trips_df, "buy_trade_id", "sell_trade_id", "qty") == sorted(
        expected
    )


@pytest.mark.usefixtures("no_small_tables")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_above_broadcast_limit_matches_plain_join_without_skew(
    spark, frame, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    monkeypatch.setattr(joins, "MAX_SPREAD_KEYS", 2)
    skewed_df = spark.range(600, numPartitions=6).selectExpr(
        "nullif(if(id < 500, 0, id % 9), 8) AS key", "id"
    )
    lookup_df = frame(
        "key long, value long", [(key, 10 * key) for key in range(6)] + [(None, 7)]
    )
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], how)
    assert values(joined_df) == values(skewed_df.join(lookup_df, "key", how))
    assert max(Counter(values(joined_df, "spark_partition_id()")).values()) <= 100
