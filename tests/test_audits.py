"""Tests for bar audits, source downgrades and account rebalancing, with hand-computed expected results."""

import math
from datetime import date

from tests.rows import DAY, at, make_bar, make_payload, make_signal, stopped_at, values
from tickloom.jobs import audits, trading


def make_ohlc_bar(minutes, ticker="A", **prices):
    return {**make_bar(minutes, 10.0, ticker, open=10.0, high=11.0, low=9.0), **prices}


def test_invalid_bars_are_quarantined_and_reported_as_gaps(warehouse_with):
    # The market opens at minute -90. The previous Friday was before the DST change, so it opened an hour later in UTC.
    friday_close = 360 - 4 * DAY
    invalid_bars = [
        make_ohlc_bar(-75, open=math.nan, low=-1.0),
        make_ohlc_bar(-60, low=0.0, close=99.0),
        make_ohlc_bar(0, close=11.5),
    ]
    valid_bars = [
        make_ohlc_bar(friday_close - 31),
        make_ohlc_bar(friday_close),
        make_ohlc_bar(-3 * DAY),
        make_ohlc_bar(-90),
        make_ohlc_bar(-31),
    ]
    warehouse = warehouse_with(
        bars=[*invalid_bars, *valid_bars, make_ohlc_bar(-91, "B")]
    )
    holidays = [date(2024, 3, 11)]
    with stopped_at(warehouse["bar_gaps"], "publish"):
        audits.audit_bars(warehouse, holidays)
    assert [
        (ticker, day.day, *counts)
        for ticker, day, *counts in values(audits.audit_bars(warehouse, holidays))
    ] == [
        ("A", 8, 2, 0, 0, 0, 3, 2, 2),
        ("A", 9, 1, 0, 0, 0, 0, 0, 0),
        ("A", 12, 5, 1, 1, 1, 7, 5, 3),
        ("B", 12, 1, 0, 0, 0, 0, 0, 0),
    ]
    gaps = [(friday_close - 30, friday_close), (-75, -45), (-30, 15)]
    assert values(warehouse.read("bar_gaps")) == [
        ("A", at(start), at(end), (end - start) / 15) for start, end in gaps
    ]
    assert values(warehouse.read("quarantined_bars"), "fault") == [
        "missing_price",
        "nonpositive_price",
        "out_of_range",
    ]
    assert (warehouse.read("sound_bars").count(), warehouse.read("bars").count()) == (
        6,
        9,
    )
    monday_audit = audits.audit_bars(warehouse, []).filter("day(local_date) = 11")
    assert values(monday_audit, "bar_count", "expected_slots", "longest_gap") == [
        (0, 26, 26)
    ]


def test_source_is_downgraded_after_two_outliers_and_recovers_after_one_day(
    warehouse_with,
):
    def make_quotes(minutes, listfeed_price):
        bodies = {
            "flatfeed": {"c": 1000},
            "seriesfeed": {"price": 998},
            "listfeed": [{"price": listfeed_price}],
        }
        return [
            make_payload(10 * minutes + n, "quote", *item, minutes=minutes)
            for n, item in enumerate(bodies.items())
        ]

    # A 0.5% deviation is not an outlier, nor is any deviation when only two sources report.
    quotes = [
        *make_quotes(0, 1005),
        *make_quotes(5, 1006),
        *make_quotes(10, 5000)[1:],
        *make_quotes(15, 1006),
        *make_quotes(20, 1001),
    ]
    quotes += [*make_quotes(25, 1)[2:], *make_quotes(DAY + 5, 1001)]
    warehouse = warehouse_with(payloads=quotes + quotes[:4])
    for _ in range(2):
        prices = audits.downgrade_sources(warehouse)
    assert values(prices.filter("excluded_sources != ''")) == [
        (at(20), "A", 1000, "listfeed", 2, 999),
        (at(25), "A", 1, "listfeed", 0, None),
        (at(DAY + 5), "A", 1000, "listfeed", 2, 999),
    ]
    assert values(warehouse.read("downgraded_sources")) == [
        (at(DAY + 5), "listfeed", 3, 2)
    ]
    assert (
        prices.count(),
        warehouse.read("source_drift").count(),
        warehouse.read("bars").count(),
    ) == (7, 42, 0)

    later_warehouse = warehouse_with(payloads=quotes + make_quotes(DAY + 10, 1001))
    assert values(audits.downgrade_sources(later_warehouse))[-1] == (
        at(DAY + 10),
        "A",
        1000,
        "",
        3,
        1000,
    )
    assert later_warehouse.read("downgraded_sources").isEmpty()
    assert set(
        values(audits.downgrade_sources(later_warehouse, share=0.7), "excluded_sources")
    ) == {""}


def test_rebalancing_trims_and_diversifies_while_keeping_cash_reserve(warehouse_with):
    holdings = [
        ("LONG", "long", 30),
        ("SHORT", "short", -26),
        ("EDGE", "long", 25),
        ("SOLD", "long", 0),
    ]
    scores = {
        "LONG": 1.0,
        "UNPRICED": 1.0,
        "BARRED": 0.99,
        "SOLD": 0.9,
        "TIED": 0.9,
        "LAST": 0.85,
        "EDGE": 0.84,
    }
    recommendations = [
        make_signal(n, 0, "recommendations", ticker, score=score)
        for n, (ticker, score) in enumerate(scores.items())
    ]
    warehouse = warehouse_with(
        account_settings=[
            {"account_id": 1, "excluded_tickers": ["BARRED", None]},
            (2,),
            (3,),
        ],
        position_history=[(1, at(0), *holding) for holding in holdings]
        + [(2, at(0), "UNPRICED", "long", 9)],
        equity_points=[
            (1, at(0), None, 19_000.0),
            (2, at(0), None, 100_000.0),
            (3, at(0), None, 9_999.0),
        ],
        bars=[
            make_bar(-1, 1000.0, ticker)
            for ticker in (*scores, "SHORT")
            if ticker != "UNPRICED"
        ]
        + [make_bar(0, 0.0, "LONG")],
        signals=[
            *recommendations,
            make_signal(-1, 0, "recommendations", "EDGE", score=1.0),
        ],
    )
    assert values(
        trading.propose_rebalancing(warehouse, at(0)).drop("price", "worth")
    ) == [
        (1, "LONG", "sell", "trim", 10),
        (1, "SHORT", "buy", "trim", 6),
        (1, "SOLD", "buy", "diversify", 7),
        (1, "TIED", "buy", "diversify", 7),
        *(
            (2, ticker, "buy", "diversify", 20)
            for ticker in ("BARRED", "LONG", "SOLD", "TIED")
        ),
    ]
    trading.propose_rebalancing(
        warehouse, at(0), drift=0.5, positions=1, cash_reserve=0
    )
    assert values(warehouse.read("rebalancing_orders")) == [
        (3, "LONG", "buy", "diversify", 1, 1000, 9_999)
    ]
