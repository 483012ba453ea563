"""Tests for the CLI, the trading-day job, the shared directory and Spark query plans."""

import json
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from tests.rows import at, make_bar, values
from tickloom import cli
from tickloom.jobs.trading_day import run_trading_day
from tickloom.operators.trades import get_latest_trades
from tickloom.plans import accounts, ingestion, market, trading
from tickloom.plans.defaults import AS_OF
from tickloom.session import run_concurrently, new_scratch_path, get_shared_dir
from tickloom.sources.warehouse import read_input


def test_cli_runs_job_with_options(spark, deliver, tmp_path, capsys):
    deliver(
        tmp_path / "bars.parquet", "bars", [make_bar(0, 12.5), make_bar(0, 99.5, "B")]
    )
    path_args = ["--warehouse", str(tmp_path / "tables"), "--inputs", str(tmp_path)]
    with patch.object(cli, "build_session", return_value=spark):
        cli.main(
            [
                "last-candles",
                *path_args,
                "--as-of",
                "2024-03-12T18:00:00Z",
                "--tickers",
                "a",
                "--timeframes",
                "1day",
            ]
        )
    stdout = capsys.readouterr().out
    assert "12.5" in stdout and "99.5" not in stdout


@pytest.mark.parametrize("options", [[], ["--as-of", "soon"]])
def test_cli_rejects_missing_or_invalid_as_of(options, capsys):
    with pytest.raises(SystemExit):
        cli.main(["settle-forecasts", "--warehouse", "unused", *options])
    assert "--as-of" in capsys.readouterr().err


def test_read_does_not_modify_session_config(spark, data_root):
    session = spark.newSession()
    session.conf.unset("spark.sql.codegen.hugeMethodLimit")
    original_conf = session.conf.getAll
    market.chart_candles(session, f"{data_root}/sf0.001")
    assert session.conf.getAll == original_conf


def test_scratch_path_is_under_shared_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_shared_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_concurrent_actions_complete_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query):
        query(spark, f"{data_root}/sf0.001").explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    "query",
    [
        accounts.round_trips,
        ingestion.source_coverage,
        market.intraday_macd,
        market.ohlcv_sql_access,
        trading.order_candidates,
    ],
)
def test_plans_avoid_nested_loop_joins_cross_joins_and_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert not [
        node
        for node in ("NestedLoop", "Cartesian", "EvalPython", "InPandas", "InArrow")
        if node in plan
    ]


def test_scan_pushes_down_time_filters_and_prunes_columns(plan_of):
    plan = plan_of(market.top_movers)
    assert "GreaterThan(time," in plan and "LessThanOrEqual(time," in plan
    assert (
        "ReadSchema: struct<time:timestamp,ticker:string,high:double,low:double,close:double>"
        in plan
    )


def test_chart_and_trade_queries_apply_window_group_limit_before_shuffle(
    spark, data_root, capsys
):
    trades_df = read_input(spark, f"{data_root}/sf0.001", "trades")
    for df in (
        market.chart_candles(spark, f"{data_root}/sf0.001"),
        get_latest_trades(trades_df, AS_OF, 200),
    ):
        df.explain()
        last_shuffle = capsys.readouterr().out.split("Exchange")[1].splitlines()
        assert "WindowGroupLimit" in last_shuffle[1] and "Partial" in last_shuffle[1]
