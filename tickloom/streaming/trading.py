"""Streaming jobs that generate orders and aggregate daily trade statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.functions.times import date_to_timestamp, timestamp_literal
from tickloom.jobs.prices import refreshed_pricing_bars
from tickloom.operators import risk
from tickloom.operators.market_hours import Holidays
from tickloom.operators.ranking import min_timestamp
from tickloom.operators.trades import daily_trade_stats
from tickloom.session import run_concurrently
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.runner import Pace, read_input_stream, start, await_queries


def stream_orders(
    warehouse: Warehouse,
    forecast_folder: str,
    holidays: Holidays = None,
    pace: Pace = Pace(),
) -> None:
    """Ingest forecasts and generate accepted orders subject to each account's risk limits.

    Each micro-batch recomputes orders from its earliest forecast onward, only for the dates it contains. Earlier
    orders provide the initial risk state. A late-arriving forecast therefore recomputes the rest of its day and may
    remove previously accepted orders.
    """
    forecasts_table = warehouse["forecasts"]
    orders_table = warehouse["live_orders"]

    def process_batch(batch_df: DataFrame) -> None:
        start_time, batch_dates, _ = run_concurrently(
            warehouse.spark,
            lambda: min_timestamp(batch_df),
            lambda: forecasts_table.dates_of(batch_df),
            lambda: forecasts_table.append_new(batch_df.distinct()),
        )
        if start_time is None:
            return
        bars_df = refreshed_pricing_bars(warehouse, batch_dates, "order_day_ends")
        settings_df = warehouse.read("account_settings")
        candidates_df = risk.build_order_candidates(
            forecasts_table.read_dates(batch_dates), bars_df, settings_df, start_time
        )
        existing_orders_df = orders_table.read_dates(batch_dates)
        is_final = col("run_time") < timestamp_literal(start_time)
        orders_table.replace(
            existing_orders_df.filter(~is_final),
            risk.get_accepted_orders(
                candidates_df, holidays, existing_orders_df.filter(is_final)
            ),
        )

    await_queries(
        start(
            warehouse,
            "orders",
            read_input_stream(warehouse, "forecasts", forecast_folder, pace),
            process_batch,
            pace,
        )
    )


def stream_trade_stats(
    warehouse: Warehouse, trade_folder: str, pace: Pace = Pace()
) -> None:
    """Ingest and deduplicate trades, then upsert daily statistics for the affected accounts.

    Statistics are recomputed from the stored trades for each micro-batch's dates, so late-arriving trades are
    included and no trade is counted twice.
    """
    trades_table = warehouse["trades"]
    stats_table = warehouse["live_trade_stats"]

    def process_batch(batch_df: DataFrame) -> None:
        batch_dates, _ = run_concurrently(
            warehouse.spark,
            lambda: trades_table.dates_of(batch_df),
            lambda: trades_table.append_new(batch_df.distinct()),
        )
        account_trades_df = trades_table.read_dates(batch_dates).join(
            batch_df.selectExpr("account_id").distinct(), "account_id", "left_semi"
        )
        stats_table.upsert(
            daily_trade_stats(account_trades_df).withColumn(
                "time", date_to_timestamp("trade_date")
            )
        )

    await_queries(
        start(
            warehouse,
            "trade_stats",
            read_input_stream(warehouse, "trades", trade_folder, pace),
            process_batch,
            pace,
        )
    )
