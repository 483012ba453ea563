"""The end-to-end pipeline for a trading day, run as a single resumable job."""

import logging
from collections.abc import Callable
from datetime import date, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickloom.functions.times import as_utc, start_of_day
from tickloom.jobs import (
    advice,
    broker,
    emergencies,
    forecasting,
    history,
    indicators,
    prices,
    quotes,
    reports,
    rollups,
    trading,
    training,
)
from tickloom.operators.market_hours import Holidays
from tickloom.session import run_concurrently
from tickloom.sources.files import Folder
from tickloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class Step(NamedTuple):
    """A pipeline step: a job, its arguments other than the warehouse, and its main output table."""

    job: Callable[..., DataFrame]
    arguments: dict[str, object]
    table: str

    @property
    def name(self) -> str:
        return self.job.__name__


# A stage's chains run concurrently. Steps that depend on each other or write the same table share a sequential chain.
Stage = list[list[Step]]


def run_trading_day(
    warehouse: Warehouse,
    as_of: datetime,
    since: date | None = None,
    holidays: Holidays = None,
) -> DataFrame:
    """Ingest, backfill, train, forecast, settle, generate orders and publish reports for the day of ``as_of``.

    Emergency actions and manual orders are handled before any automatic order. ``since`` limits ingestion to the
    polls with responses that landed on or after that date. Each step writes a completion marker, so a rerun for the
    same ``as_of`` skips completed steps. Returns each step's main output table and its row count.
    """
    markers = Folder(
        warehouse.spark, f"{warehouse.root}/trading_days/{as_utc(as_of):%Y%m%dT%H%M%S}"
    )

    def run_chain(chain: list[Step]) -> None:
        for step in chain:
            if markers.child(step.name).exists():
                logger.info("%s is already done", step.name)
                continue
            step.job(warehouse, **step.arguments)
            markers.mark(step.name)
            logger.info("%s finished", step.name)

    def run_stage(stage: Stage) -> None:
        run_concurrently(
            warehouse.spark, *(partial(run_chain, chain) for chain in stage)
        )

    ingestion = _build_ingestion_stage(as_of, since)
    context, _ = run_concurrently(
        warehouse.spark,
        partial(training.load_context, warehouse),
        partial(run_stage, ingestion),
    )
    analysis = _build_analysis_stage(as_of, context)
    decisions = _build_decision_stage(as_of, holidays)
    run_stage(analysis)
    run_stage(decisions)

    def summarize_step(step: Step) -> DataFrame:
        label_exprs = (f"'{step.name}' AS step", f"'{step.table}' AS table_name")
        return warehouse.read(step.table).selectExpr(
            *label_exprs, "count(*) AS row_count"
        )

    summary_tasks = (
        partial(summarize_step, step)
        for chain in ingestion + analysis + decisions
        for step in chain
    )
    return reduce(
        DataFrame.unionByName, run_concurrently(warehouse.spark, *summary_tasks)
    )


def _build_ingestion_stage(as_of: datetime, since: date | None) -> Stage:
    as_of_args = {"as_of": as_of}
    since_args = {"since": since}
    return [
        [
            Step(quotes.ingest_quotes, since_args, "latest_quotes"),
            Step(history.backfill_history, as_of_args | since_args, "bars"),
        ],
        [
            Step(advice.ingest_advice, since_args, "signals"),
            Step(quotes.merge_batch_quotes, since_args, "batch_quotes"),
        ],
        [
            Step(broker.sync_positions, since_args, "positions"),
            Step(broker.sync_accounts, since_args, "account_history"),
        ],
    ]


def _build_analysis_stage(as_of: datetime, context: DataFrame) -> Stage:
    as_of_args = {"as_of": as_of}
    return [
        [
            Step(
                training.train_pooled_models,
                {**as_of_args, "cause": "daily", "context": context},
                "pooled_models",
            ),
            Step(
                forecasting.generate_forecasts,
                {**as_of_args, "context": context},
                "current_forecasts",
            ),
        ],
        [
            Step(rollups.refresh_stale_rollups, {}, "candles_15min"),
            Step(prices.refresh_day_ends, as_of_args, "day_ends"),
            Step(indicators.publish_indicators, {}, "indicators"),
            Step(history.scan_for_backfill, as_of_args, "backfill_requests"),
        ],
        [
            Step(emergencies.handle_emergencies, as_of_args, "emergency_log"),
            Step(trading.screen_manual_orders, {}, "orders_to_submit"),
            Step(reports.publish_active_orders, as_of_args, "active_orders"),
        ],
        [
            Step(advice.publish_universe, as_of_args, "universe"),
            Step(reports.publish_recent_trades, as_of_args, "recent_trades"),
            Step(
                reports.publish_trading_performance, as_of_args, "trading_performance"
            ),
            Step(reports.publish_portfolio_summary, as_of_args, "portfolio_summary"),
        ],
    ]


def _build_decision_stage(as_of: datetime, holidays: Holidays) -> Stage:
    as_of_args = {"as_of": as_of}
    return [
        [Step(forecasting.settle_forecasts, as_of_args, "settlements")],
        [
            Step(forecasting.publish_forecast_quality, as_of_args, "forecast_quality"),
            Step(forecasting.publish_trading_signals, as_of_args, "trading_signals"),
        ],
        [
            Step(
                trading.auto_trade,
                {"start": start_of_day(as_of), "end": as_of, "holidays": holidays},
                "risk_state",
            ),
            Step(trading.close_expired_positions, as_of_args, "orders"),
        ],
    ]
