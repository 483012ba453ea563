"""Queries that replay full input tables through the streaming jobs in batches, restarting between batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import training
from tickloom.operators.candles import OHLCV
from tickloom.plans.defaults import AS_OF, HOLIDAYS, create_empty_warehouse
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import forecasts, market, trading
from tickloom.streaming.replay import replay_tables


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bars and return the live candles after a final refresh."""
    return market.close_live_candles(
        _replay_stream(spark, data_dir, market.stream_candles, "bars")
    ).drop("bar_count")


def stream_bar_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all history responses and return the new bars, deduplicated against those already stored."""
    warehouse = _replay_stream(
        spark, data_dir, partial(market.stream_history, as_of=AS_OF), "payloads"
    )
    return (
        warehouse["bars"]
        .read_written()
        .selectExpr("ticker", "time", "payload_id", *OHLCV)
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all quote responses and return each ticker's latest consensus quote."""
    return (
        _replay_stream(spark, data_dir, market.stream_latest_quotes, "payloads")
        .read("latest_quotes")
        .drop("deviations")
    )


def stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train pooled models, score the full bar stream with them and return the current forecasts."""
    history = create_empty_warehouse(spark, data_dir)
    live = create_empty_warehouse(spark, data_dir, ignore=["bars"])
    context = training.load_context(history)
    training.train_pooled_models(
        history, AS_OF, model_location=live.root, context=context
    )
    replay_tables(
        partial(forecasts.stream_forecasts, context=context), live, data_dir, ["bars"]
    )
    return live.read("live_forecasts").drop("change_pct", "model_version")


def stream_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all forecasts and bars and return the forecast settlements."""
    warehouse = _replay_stream(
        spark,
        data_dir,
        partial(forecasts.stream_settlements, as_of=AS_OF),
        "forecasts",
        "bars",
    )
    return warehouse.read("live_settlements").drop("time", "model_version", "drift")


def stream_forecast_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all forecasts and return error metrics per horizon over 24-hour windows sliding every 30 minutes."""
    job = partial(forecasts.stream_forecast_quality, as_of=AS_OF)
    return _replay_stream(spark, data_dir, job, "forecasts").read("live_quality")


def stream_retrain_debounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all signals and return each ticker's retraining requests."""
    return forecasts.read_retrain_requests(
        _replay_stream(spark, data_dir, forecasts.stream_retrain_requests, "signals")
    )


def stream_risk_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all forecasts and return the accepted orders."""
    job = partial(trading.stream_orders, holidays=HOLIDAYS)
    return _replay_stream(spark, data_dir, job, "forecasts").read("live_orders")


def stream_daily_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trades and return each account's daily totals."""
    return (
        _replay_stream(spark, data_dir, trading.stream_trade_stats, "trades")
        .read("live_trade_stats")
        .drop("time")
    )


def _replay_stream(
    spark: SparkSession, data_dir: str, job: Callable[..., None], *tables: str
) -> Warehouse:
    warehouse = create_empty_warehouse(spark, data_dir, ignore=tables)
    replay_tables(job, warehouse, data_dir, tables)
    return warehouse
