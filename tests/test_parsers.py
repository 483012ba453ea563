"""Tests for parsing raw API responses. All bodies, including malformed ones and chat replies, are synthetic."""

import json
from functools import partial

import pytest

from tests.rows import DAY, at, make_payload, make_advisor_reply, values
from tickloom.functions import json as json_functions
from tickloom.operators.consensus import (
    deduplicate_readings,
    mean_consensus,
    median_consensus,
    source_stats,
)
from tickloom.operators.orders import get_closed_order_history
from tickloom.operators.portfolio import get_open_positions
from tickloom.sources import advice, broker
from tickloom.sources.history import history_entries
from tickloom.sources.payloads import (
    summarize_outcomes,
    filter_valid_entries,
    get_failed_ticker_outcomes,
)
from tickloom.sources.quotes import batch_entries, quote_entries


def test_only_single_complete_json_value_is_valid(frame):
    valid = [
        '{"a": 1}',
        " [1, 2]\n",
        "null",
        "7",
        '"text"',
        "{}",
        "[]",
        '{"a": 1, "a": 2}',
    ]
    malformed = [
        None,
        "",
        " ",
        "[1] x",
        "[1]]",
        '{"a": 1},{"b": 2}',
        "[1],[2]",
        "1,2",
        '{"a": 1',
        "{'a': 1}",
        "[NaN]",
    ]
    malformed += ["[1,]", "<html>", "[" * 5000]
    parsed_df = json_functions.with_parsed_json(
        frame("text string", [(text,) for text in valid + malformed]), "text"
    )
    assert dict(values(parsed_df, "text", "is_json")) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(malformed, False)


def test_as_double_accepts_only_json_numbers_and_quoted_decimals(frame):
    cases = {
        '"+2.4"': 2.4,
        "-3": -3,
        "1e5": 1e5,
        "1e-7": 1e-7,
        "12345678901.5": 12345678901.5,
    }
    cases |= dict.fromkeys(
        [
            '"2.4%"',
            '" 1"',
            '"1\\n"',
            '""',
            '"NaN"',
            '"1e5"',
            '"1d"',
            "true",
            "null",
            "[1]",
        ]
    )
    cases |= dict.fromkeys(['"1.0E5"', '"~5"'])
    documents_df = frame(
        "value string, text string", [(value, f'{{"x": {value}}}') for value in cases]
    )
    numbers_df = json_functions.with_parsed_json(documents_df, "text").select(
        "value", json_functions.as_double("members.x")
    )
    assert dict(values(numbers_df)) == cases


def test_json_parsing_preserves_string_values_and_keys(frame):
    texts = ["", "~", 'a "b": "c', "\\", "$1 é😀\n", '{"x": "y"}', "\\" * 40_000]
    documents_df = frame(
        "text string",
        [(json.dumps({"a": [1, "b"], f"k{text}": text}, indent=1),) for text in texts],
    )
    entries_df = (
        json_functions.with_parsed_json(documents_df, "text")
        .selectExpr("explode(members)")
        .filter("key != 'a'")
    )
    assert values(entries_df.select("key", json_functions.string("value"))) == sorted(
        (f"k{text}", text) for text in texts
    )


def make_mistyped_variants(item, string_field=None, numeric_field=None):
    """Return mistyped variants of a valid JSON object.

    The variants are the object encoded as a string and, when the fields are given, copies with a non-string
    ``string_field`` or a quoted exponent in ``numeric_field``.
    """
    variants = [json.dumps(item)]
    variants += (
        [{**item, string_field: value} for value in (True, [], 5)]
        if string_field
        else []
    )
    return variants + ([{**item, numeric_field: "1.0E0"}] if numeric_field else [])


NOON = "2024-03-12 12:00:00"
BAR = {"date": NOON, "datetime": NOON, "open": 1, "high": 1, "low": 1, "close": 1}
ADVICE = {"ticker": "A", "symbol": "B", "gain": 1, "sentiment": 1}
read_history = partial(history_entries, as_of=at(0))


def in_reply(item):
    return {"choices": [{"message": {"content": json.dumps([item])}}]}


@pytest.mark.parametrize(
    ("parser", "kind", "layouts"),
    [
        (
            quote_entries,
            "quote",
            [
                ("flatfeed", lambda item: item, {"c": 1}, None, "c"),
                (
                    "seriesfeed",
                    lambda item: {"values": [item]},
                    {"close": 1},
                    None,
                    "close",
                ),
                ("listfeed", lambda item: [item], {"price": 1}, None, "price"),
                ("mapfeed", lambda item: {"prices": item}, {"A": 1}, None, "A"),
                ("eodfeed", lambda item: {"data": [item]}, {"close": 1}, None, "close"),
                (
                    "keyedfeed",
                    lambda item: {"Time Series (15min)": {NOON: item}},
                    {"4. close": 1},
                    None,
                    "4. close",
                ),
            ],
        ),
        (
            batch_entries,
            "batch",
            [
                (
                    "listfeed",
                    lambda item: [item],
                    {"symbol": "A", "price": 1},
                    "symbol",
                    "price",
                )
            ],
        ),
        (
            read_history,
            "history",
            [
                ("listfeed", lambda item: [item], BAR, "date", "close"),
                (
                    "seriesfeed",
                    lambda item: {"values": [item]},
                    BAR,
                    "datetime",
                    "close",
                ),
                (
                    "keyedfeed",
                    lambda item: {"Time Series (Daily)": {NOON[:10]: item}},
                    {},
                    None,
                    "4. close",
                ),
            ],
        ),
        (
            broker.position_entries,
            "positions",
            [("broker", lambda item: [item], {"symbol": "A"}, "symbol", None)],
        ),
        (
            broker.order_entries,
            "orders",
            [("broker", lambda item: [item], {"id": "1"}, None, None)],
        ),
        (
            broker.account_entries,
            "account",
            [("broker", lambda item: item, {"cash": 1}, None, "cash")],
        ),
        (
            advice.pick_entries,
            "picks",
            [("advisor", in_reply, ADVICE, "ticker", "gain")],
        ),
        (
            advice.sentiment_entries,
            "sentiment",
            [("advisor", in_reply, ADVICE, "ticker", "sentiment")],
        ),
        (
            advice.recommendation_entries,
            "recommendations",
            [("advisor", in_reply, ADVICE, "ticker", None)],
        ),
    ],
)
def test_parsers_reject_mistyped_json_values(frame, parser, kind, layouts):
    rows, valid_ids = [], []
    for source, wrap, item, string_field, numeric_field in layouts:
        valid_ids.append(len(rows))
        for variant in (
            item,
            *make_mistyped_variants(item, string_field, numeric_field),
        ):
            rows.append(
                make_payload(
                    len(rows), kind, source, json.dumps(wrap(variant)), account_id=1
                )
            )
    assert (
        values(filter_valid_entries(parser(frame("payloads", rows))), "payload_id")
        == valid_ids
    )


def test_parses_readings_from_each_quote_format(frame):
    bars = {
        "2024-03-12 15:00:00": {"4. close": "6", "2. high": "7"},
        "2024-03-12 14:00:00": {"4. close": "99"},
    }
    series = {
        "B": {
            "status": "ok",
            "values": [{"close": "2", "volume": "3.9"}, {"close": "99"}],
            "change": "99",
        },
        "C": {"status": "ok", "values": [], "price": "2.5", "change": "0.5"},
        "D": {"status": "error", "price": "99"},
        "E": {"status": "ok", "values": [None], "price": "99"},
    }
    rows = [
        make_payload(
            1, "quote", "flatfeed", {"c": 1, "h": "n/a", "d": 0.1, "v": 5_000_000_000}
        ),
        make_payload(2, "quote", "seriesfeed", series, ticker=None),
        make_payload(3, "quote", "listfeed", [{"price": 3, "high": 99}, {"price": 99}]),
        make_payload(
            4,
            "quote",
            "mapfeed",
            {"prices": {"A": "4", "B": 0, "C": "n/a", "": 1}},
            ticker=None,
        ),
        make_payload(5, "quote", "eodfeed", {"data": [{"close": 5}, {"close": 99}]}),
        make_payload(6, "quote", "keyedfeed", {"Time Series (15min)": bars}),
    ]
    readings_df = filter_valid_entries(quote_entries(frame("payloads", rows + rows)))
    assert values(
        readings_df, "payload_id", "ticker", "price", "high", "change", "volume"
    ) == [
        (1, "A", 1, None, 0.1, 5_000_000_000),
        (2, "B", 2, None, None, 3),
        (2, "C", 2.5, None, 0.5, 0),
        (3, "A", 3, 3, None, 0),
        (4, "A", 4, 4, None, 0),
        (5, "A", 5, 5, None, 0),
        (6, "A", 6, 7, None, 0),
    ]


def test_every_failed_response_has_an_outcome(frame):
    cases = [
        ("exception", "flatfeed", {"c": 1}, None),
        ("http_error", "flatfeed", {"c": 1}, 500),
        ("parse_error", "flatfeed", '{"c": 1', 200),
        ("parse_error", "flatfeed", None, 200),
        (
            "rate_limit",
            "keyedfeed",
            {"Note": None, "Time Series (15min)": {"x": {"4. close": 1}}},
            200,
        ),
        ("api_error", "seriesfeed", {"status": "error", "message": "no " * 200}, 200),
        ("empty", "flatfeed", [{"c": 1}], 200),
        ("empty", "listfeed", {"price": 1}, 200),
        ("empty", "newfeed", {"c": 1}, 200),
    ]
    rows = [
        make_payload(index, "quote", *case[1:3], http_status=case[3])
        for index, case in enumerate(cases)
    ]
    entries_df = quote_entries(frame("payloads", rows))
    outcomes = values(
        summarize_outcomes(entries_df),
        "payload_id",
        "status",
        "record_count",
        "coalesce(length(note), 0) <= 160",
    )
    assert outcomes == [(index, case[0], 0, True) for index, case in enumerate(cases)]
    assert values(get_failed_ticker_outcomes(entries_df), "ticker", "status") == [
        ("A", "failed_all")
    ]
    assert values(source_stats(entries_df), "served", "failed") == [(0, 1)]


def test_consensus_uses_latest_valid_retry_and_one_fallback_source(frame):
    rows = [
        make_payload(1, "quote", "flatfeed", {"c": 1}),
        make_payload(2, "quote", "flatfeed", {"c": 100}),
        make_payload(3, "quote", "flatfeed", {"c": 0}),
        make_payload(4, "quote", "seriesfeed", {"price": 102, "open": 99}),
        make_payload(5, "quote", "listfeed", [{"price": 110}]),
        make_payload(
            6, "quote", "mapfeed", {"prices": {"A": 101, "B": 7}}, ticker=None
        ),
        make_payload(7, "quote", "eodfeed", {"data": [{"close": 500}]}),
    ]
    readings_df = filter_valid_entries(quote_entries(frame("payloads", rows)))
    assert values(deduplicate_readings(readings_df), "payload_id") == [2, 4, 5, 6, 6, 7]
    assert values(
        median_consensus(readings_df),
        "ticker",
        "price",
        "open",
        "sources_used",
        "deviations[0].delta_pct",
    ) == [
        (
            "A",
            101.5,
            None,
            "flatfeed,seriesfeed,listfeed,mapfeed",
            pytest.approx(-0.014778, abs=1e-6),
        ),
        ("B", 7, 7, "mapfeed", 0),
    ]


def test_batch_consensus_averages_sources_with_valid_readings(frame):
    rows = [
        make_payload(1, "batch", "flatfeed", {"c": 100, "o": 99}),
        make_payload(
            2,
            "batch",
            "listfeed",
            [{"symbol": "A", "price": 1}, 7, {"symbol": "A", "price": 110, "pe": "20"}],
        ),
        make_payload(3, "batch", "eodfeed", "<html>"),
    ]
    consensus_df = mean_consensus(
        filter_valid_entries(batch_entries(frame("payloads", rows)))
    )
    assert values(consensus_df, "price", "open", "pe_ratio", "sources_used") == [
        (105, None, 20, "listfeed,flatfeed")
    ]


def test_history_drops_invalid_bars_and_keeps_rest_of_payload(frame):
    valid_bar = {"date": f"{at(0):%F %T}", "open": 1, "high": "1", "low": 0, "close": 1}
    epoch_seconds = int(at(0).timestamp())
    invalid_overrides = [
        {"low": None},
        {"volume": "n/a"},
        {"date": "soon"},
        {"date": "2024-02-30 10:00:00"},
    ]
    invalid_overrides += [
        {"date": f"{at(1):%F %T}"},
        {"date": f"{at(-60 * DAY - 1):%F %T}"},
    ]
    daily_bars = {
        "2024-03-11": {"4. close": "5"},
        "2024-03-08": {"4. close": None},
        "2024-03-07": 5,
        "x": {},
    }
    ragged_arrays = {
        "s": "ok",
        "t": [epoch_seconds, None, 1e300, epoch_seconds],
        "c": [2, 9, 9],
        "v": ["x"],
    }
    rows = [
        make_payload(1, "history", "flatfeed", ragged_arrays),
        make_payload(
            2, "history", "flatfeed", {"s": "no_data", "t": [epoch_seconds], "c": [9]}
        ),
        make_payload(
            3,
            "history",
            "listfeed",
            [
                *({**valid_bar, **override} for override in invalid_overrides),
                7,
                {**valid_bar, "volume": ""},
            ],
        ),
        make_payload(
            4,
            "history",
            "seriesfeed",
            {"values": [{**valid_bar, "datetime": valid_bar["date"], "volume": "7.9"}]},
        ),
        make_payload(5, "history", "keyedfeed", {"Time Series (Daily)": daily_bars}),
        make_payload(6, "history", "listfeed", [valid_bar], ticker=None),
    ]
    bars_df = filter_valid_entries(history_entries(frame("payloads", rows), at(0)))
    assert values(bars_df, "payload_id", "time", "close", "volume") == [
        (1, at(0), None, None),
        (1, at(0), 2, None),
        (3, at(0), 1, 0),
        (4, at(0), 1, 7),
        (5, at(-DAY - 15 * 60), 5, 0),
    ]


def test_picks_are_extracted_from_free_text_and_validated(frame):
    def make_pick(ticker, **fields):
        return {"ticker": ticker, "expected_gain": 1, "sentiment": 0.5, **fields}

    items = [
        make_pick(" aaa ", expected_gain=200, reason=" two  words\xa0"),
        make_pick(
            "",
            symbol="b",
            expected_gain="2.4%",
            gain="2.675",
            explanation="word\n" * 51,
        ),
        *(
            make_pick("BRK.B"),
            make_pick("TOOLONG"),
            make_pick("C", expected_gain=200.01),
            make_pick("D", sentiment=1.001),
            None,
            7,
        ),
    ]
    inline_json = json.dumps([make_pick("DECOY")])
    fenced_json = json.dumps([*items, make_pick("E")])
    rows = [
        make_advisor_reply(
            1, "picks", f"Like {inline_json}, here:\n```json\n{fenced_json}\n```"
        ),
        make_advisor_reply(
            2,
            "picks",
            json.dumps(
                [make_pick("X.X")] + [make_pick(f"T{index}") for index in range(12)]
            ),
        ),
        make_advisor_reply(3, "picks", json.dumps([make_pick("A")]) + " [1]"),
        make_advisor_reply(4, "picks", "[{" * 50_000),
    ]
    picks_df = filter_valid_entries(advice.pick_entries(frame("payloads", rows)))
    assert values(
        picks_df, "payload_id", "item_no", "ticker", "expected_gain", "reason"
    ) == [
        (1, 1, "AAA", 200, "two  words"),
        (1, 2, "B", 2.68, " ".join(["word"] * 50)),
        (1, 3, "E", 1, ""),
        *((2, index + 1, f"T{index}", 1, "") for index in range(10)),
    ]


def test_sentiment_is_neither_trimmed_nor_range_checked(frame):
    items = [
        {
            "ticker": " a",
            "sentiment": "-7.125",
            "explanation_de": "",
            "explanation": " so  so ",
        }
    ]
    items += [
        {"ticker": "TOOLONG", "sentiment": 1},
        {"ticker": "B", "sentiment": "high"},
    ]
    rows = [
        make_advisor_reply(1, "sentiment", f"Here: {json.dumps(items)}."),
        make_advisor_reply(2, "sentiment", json.dumps({"items": items})),
    ]
    result_df = filter_valid_entries(advice.sentiment_entries(frame("payloads", rows)))
    assert values(result_df, "payload_id", "ticker", "sentiment", "reason") == [
        (1, " A", -7.13, " so  so ")
    ]


def test_recommendations_preserve_item_numbers_and_require_string_ticker(frame):
    items = [
        "none",
        {"ticker": 5},
        {"ticker": "5", "score": "high"},
        {"ticker": "", "score": "9"},
    ]
    rows = [
        make_payload(1, "recommendations", "advisor", items),
        make_advisor_reply(2, "recommendations", f"\n{json.dumps(items[2:3])} "),
        make_advisor_reply(3, "recommendations", f"Here: {json.dumps(items)}"),
    ]
    result_df = filter_valid_entries(
        advice.recommendation_entries(frame("payloads", rows))
    )
    expected = [(1, 3, "5", None), (1, 4, "", 9), (2, 1, "5", None)]
    assert values(result_df, "payload_id", "item_no", "ticker", "score") == expected


def test_accounts_default_missing_amounts_and_reject_non_numeric_ones(frame):
    bodies = [
        {"equity": 0, "trading_blocked": True},
        {"cash": "5", "trading_blocked": "true"},
        {"cash": None},
        {},
        "{",
    ]
    rows = [
        make_payload(index, "account", "broker", body, account_id=1)
        for index, body in enumerate(bodies)
    ]
    entries_df = broker.account_entries(
        frame("payloads", [*rows, make_payload(9, "account", "broker", bodies[0])])
    )
    assert values(
        filter_valid_entries(entries_df),
        "payload_id",
        "cash",
        "trading_blocked",
        "equity_point",
    ) == [
        (0, 0, True, True),
        (1, 5, False, False),
    ]
    reasons = [
        (2, "non_numeric_figure"),
        (3, "wrong_shape"),
        (4, "parse_error"),
        (9, "no_account"),
    ]
    assert (
        values(broker.get_rejected_entries(entries_df), "payload_id", "reason")
        == reasons
    )


def test_empty_latest_snapshot_means_no_open_positions(frame):
    positions = [
        {"qty": "1"},
        {"symbol": "A", "qty": "-2.9", "unrealized_plpc": "0.25"},
    ]
    polls = [
        (1, 0, positions),
        (1, 1, []),
        (2, 0, positions),
        (2, 1, {"error": "busy"}),
        (2, 9, []),
    ]
    rows = [
        make_payload(
            index, "positions", "broker", body, minutes=minutes, account_id=account_id
        )
        for index, (account_id, minutes, body) in enumerate(polls)
    ]
    result_df = get_open_positions(frame("payloads", rows), at(5))
    columns = ("account_id", "item_no", "side", "quantity", "unrealized_pnl_percent")
    assert values(result_df, *columns) == [(2, 2, "long", -2, 25)]


def test_order_history_filters_by_ticker_before_applying_limit(frame):
    def make_order(order_id, symbol, filled_at):
        return {"id": order_id, "symbol": symbol, "filled_at": filled_at}

    initial_orders = [
        make_order("1", "A", "never"),
        make_order("2", "B", "2024-03-12T16:00:00Z"),
        make_order("3", "A", None),
    ]
    rows = [make_payload(1, "orders", "broker", initial_orders, account_id=1)]
    rows.append(
        make_payload(
            2,
            "orders",
            "broker",
            [make_order("1", "A", "2024-03-12T15:00:00.6Z")],
            account_id=1,
        )
    )
    result_df = get_closed_order_history(
        filter_valid_entries(broker.order_entries(frame("payloads", rows))),
        limit=1,
        ticker="a",
    )
    assert values(result_df, "broker_order_id", "filled_at") == [("1", at(0.01))]
