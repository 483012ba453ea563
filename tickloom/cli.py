"""Command-line interface for running jobs against a warehouse. Options are derived from each job's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from tickloom.functions.times import as_utc
from tickloom.jobs import (
    advice,
    audits,
    broker,
    charts,
    emergencies,
    forecast_loop,
    forecasting,
    history,
    indicators,
    prices,
    quotes,
    reports,
    rollups,
    storage,
    trading,
    trading_day,
    training,
)
from tickloom.models.scoring import SCORERS
from tickloom.operators.candles import TIMEFRAMES
from tickloom.operators.signals import FEEDS
from tickloom.session import build_session
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import forecasts as forecast_streams
from tickloom.streaming import market as market_streams
from tickloom.streaming import trading as trading_streams
from tickloom.streaming.runner import Pace

JOBS = (
    trading_day.run_trading_day,
    quotes.ingest_quotes,
    quotes.store_readings,
    quotes.merge_batch_quotes,
    quotes.log_responses,
    quotes.recent_log,
    history.load_history,
    history.backfill_history,
    history.scan_for_backfill,
    audits.audit_bars,
    audits.downgrade_sources,
    broker.sync_positions,
    broker.sync_accounts,
    advice.ingest_advice,
    advice.publish_universe,
    rollups.build_rollups,
    rollups.refresh_rollups,
    rollups.refresh_stale_rollups,
    rollups.load_late_history,
    charts.last_candles,
    charts.candle_range,
    prices.refresh_day_ends,
    prices.latest_prices,
    indicators.publish_indicators,
    indicators.publish_ticker_documents,
    training.build_training_set,
    training.train_pooled_models,
    training.retrain_if_needed,
    training.train_ticker_models,
    training.walk_forward,
    forecasting.generate_forecasts,
    forecasting.settle_forecasts,
    forecasting.publish_forecast_quality,
    forecasting.publish_trading_signals,
    forecasting.export_forecast_documents,
    forecasting.upgrade_forecasts,
    forecast_loop.run_forecast_loop,
    trading.auto_trade,
    trading.backtest_auto_trades,
    trading.close_expired_positions,
    trading.propose_rebalancing,
    trading.screen_manual_orders,
    emergencies.handle_emergencies,
    emergencies.emergency_cancel,
    emergencies.emergency_liquidate,
    reports.publish_active_orders,
    reports.publish_recent_trades,
    reports.publish_trading_performance,
    reports.publish_portfolio_summary,
    storage.import_series,
    storage.compact_series,
    storage.compact_change_logs,
    storage.table_stats,
    storage.data_freshness,
    market_streams.stream_candles,
    market_streams.close_live_candles,
    market_streams.stream_history,
    market_streams.stream_latest_quotes,
    forecast_streams.stream_forecasts,
    forecast_streams.stream_settlements,
    forecast_streams.read_pending,
    forecast_streams.stream_forecast_quality,
    forecast_streams.stream_retrain_requests,
    trading_streams.stream_orders,
    trading_streams.stream_trade_stats,
)

# argparse settings for each job parameter. Parameters that are not listed keep their defaults.
OPTIONS = {
    **dict.fromkeys(("as_of", "start", "end"), {"type": as_utc, "metavar": "ISO_TIME"}),
    **dict.fromkeys(
        ("since", "first", "last"), {"type": date.fromisoformat, "metavar": "DATE"}
    ),
    **dict.fromkeys(
        (
            "days",
            "hours",
            "limit",
            "min_bars",
            "budget",
            "retain_days",
            "shown",
            "kept",
        ),
        {"type": int},
    ),
    **dict.fromkeys(
        (
            "source",
            "model_location",
            *(
                f"{dataset}_folder"
                for dataset in ("bar", "payload", "forecast", "signal", "trade")
            ),
        ),
        {"metavar": "FOLDER"},
    ),
    **dict.fromkeys(
        (
            "stop_loss",
            "take_profit",
            "threshold",
            "share",
            "max_weight",
            "drift",
            "min_score",
        ),
        {"type": float, "metavar": "FRACTION"},
    ),
    "cash_reserve": {"type": float, "metavar": "AMOUNT"},
    "positions": {"type": int},
    "cause": {},
    "feeds": {"nargs": "+", "choices": FEEDS},
    "holidays": {"nargs": "*", "type": date.fromisoformat, "metavar": "DATE"},
    "kind": {"choices": tuple(SCORERS)},
    "tickers": {"nargs": "+"},
    "timeframe": {"choices": tuple(TIMEFRAMES)},
    "timeframes": {"nargs": "+", "choices": tuple(TIMEFRAMES)},
    "pace": {
        "type": Pace,
        "metavar": "INTERVAL",
        "help": "keep running with a batch every INTERVAL, as '5 minutes'",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market data, forecasting and portfolio jobs."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job).replace("`", "")
        name = job.__name__.replace("_", "-")
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    job, root, inputs, master, num_rows = (
        options.pop(name) for name in ("job", "warehouse", "inputs", "master", "show")
    )
    result = job(Warehouse(build_session(master), root, inputs), **options)
    if result is not None and num_rows > 0:
        result.show(num_rows, truncate=40)


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., object]
) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="where the jobs keep their tables",
    )
    subparser.add_argument(
        "--inputs",
        metavar="FOLDER",
        help="delivered tables, named NAME.parquet; only read",
    )
    subparser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default 20)",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name in OPTIONS:
            required = parameter.default is inspect.Parameter.empty
            flag = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                flag, required=required, default=argparse.SUPPRESS, **OPTIONS[name]
            )
