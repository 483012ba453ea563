"""Tests for forecast settlement, evaluation, labelling, migration and export."""

import pytest

from tests.rows import at, make_bar, make_forecast, make_signal, values
from tickloom.operators import documents, forecasts
from tickloom.operators.signals import get_latest_signals, with_signals_asof


def test_trading_signal_uses_strongest_horizon(frame):
    rows = [
        make_forecast(1, 0, 101.0, horizon=15),
        make_forecast(2, 0, 104.0, horizon=30),
        make_forecast(3, 0, 1.0),
    ]
    rows += [
        make_forecast(4, 0, 94.0),
        make_forecast(5, -15, 500.0),
        make_forecast(6, 0, 103.0, "B"),
        make_forecast(7, 0, 1.0, "C"),
    ]
    bars = frame(
        "bars", [make_bar(0, 100.0), make_bar(0, 100.0, "B"), make_bar(0, 0.0, "C")]
    )
    labelled = forecasts.label_forecasts(
        forecasts.current_forecasts(frame("forecasts", rows), at(0)), bars, at(0)
    )
    columns = ("ticker", "action", "strength", "risk_level", "stop_loss", "expires_at")
    assert values(forecasts.trading_signals(labelled, at(0)), *columns) == [
        ("A", "SELL", pytest.approx(0.492), "MEDIUM", 105, at(60)),
        ("B", "HOLD", 0.5, "MEDIUM", None, None),
    ]


def test_document_round_trip_is_lossless_and_skips_malformed_input(frame):
    rows = [
        make_forecast(1, 0.0001, 1 / 3, 'Ä"', 15, current_price=5.0),
        make_forecast(2, 0.0001, 1e-300, 'Ä"', 30),
    ]
    (text,) = values(documents.build_forecast_documents(frame("forecasts", rows)))
    # The malformed documents are synthetic.
    texts = [
        text,
        "",
        None,
        text[:-1],
        text + "x",
        "[]",
        '{"ticker": "A", "horizons": 7}',
    ]
    parsed = documents.parse_forecast_documents(
        frame("document string", [(item,) for item in texts])
    )
    assert values(parsed) == [
        ('Ä"', 15, at(0.0001), None, 1 / 3, None, at(15.0001)),
        ('Ä"', 30, at(0.0001), None, 1e-300, None, at(30.0001)),
    ]


def test_null_signal_overrides_older_values(frame):
    signals = frame(
        "signals",
        [
            make_signal(1, 0, sentiment=0.4),
            make_signal(2, 60),
            make_signal(3, 0, "picks", sentiment=0.9),
        ],
    )
    bars = frame(
        "ticker string, time timestamp",
        [("A", at(minutes)) for minutes in (-1, 0, 30, 90)],
    )
    assert [
        sentiment
        for _, sentiment in values(
            with_signals_asof(bars, signals), "time", "sentiment"
        )
    ] == [None, 0.4, 0.4, None]
    assert values(
        get_latest_signals(signals, at(90)), "sentiment", "sentiment_feed"
    ) == [(None, "sentiment")]
