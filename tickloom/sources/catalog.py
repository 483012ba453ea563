"""Table catalog defining each table's name, schema, keys and storage type."""

from collections.abc import Callable
from functools import partial

from tickloom.sources.tables import (
    OverlaySnapshotTable,
    ChangeLogTable,
    DatePartitionedTable,
    SnapshotTable,
    Table,
)

_OHLCV_SCHEMA = "open double, high double, low double, close double, volume bigint"

# Schemas of the input tables, which are delivered as NAME.parquet or as files in a landing directory.
INPUT_SCHEMAS = {
    "bars": f"time timestamp, ticker string, {_OHLCV_SCHEMA}",
    "daily_bars": f"ticker string, trade_date date, {_OHLCV_SCHEMA}",
    "payloads": """payload_id bigint, kind string, source string, ticker string, account_id bigint,
        poll_time timestamp, landed_at timestamp, http_status int, body string""",
    "companies": """ticker string, info string,
        news array<struct<title: string, publisher: string, publish_time: bigint>>""",
    "signals": """signal_id bigint, time timestamp, feed string, ticker string, sentiment double,
        expected_gain double, score double, reason string""",
    "forecasts": """forecast_id bigint, time timestamp, ticker string, horizon int, horizon_minutes int,
        predicted_price double, current_price double, eta string, model_version string""",
    "training_runs": """run_id bigint, time timestamp, cause string, ticker string, horizon int, status string,
        mae double, mape double, r2 double, row_count bigint, features array<string>, error string""",
    "account_settings": """account_id bigint, enabled boolean, emergency_stop boolean, buy_threshold double,
        sell_threshold double, trade_qty int, daily_cap double, per_ticker int, per_run int, cooldown_minutes int,
        max_hold_hours int, watchlist array<string>, excluded_tickers array<string>, emergency_action string""",
    "equity_points": "account_id bigint, time timestamp, equity_value double, cash double, buying_power double",
    "position_history": """account_id bigint, time timestamp, ticker string, side string, qty int,
        avg_entry_price double, market_value double, unrealized_pl double, unrealized_pl_pct double""",
    "trades": """trade_id bigint, account_id bigint, time timestamp, ticker string, side string, qty double,
        current_price double, source string, order_response string""",
    "manual_orders": """order_id bigint, account_id bigint, ticker string, side string, quantity int, filled_qty int,
        order_type string, limit_price double, status string, created_at timestamp, submitted_at timestamp,
        filled_at timestamp""",
}

_CANDLES_SCHEMA = f"ticker string, bucket timestamp, {_OHLCV_SCHEMA}, bar_count bigint, first_time timestamp, last_time timestamp"
_QUOTE_FIELDS_SCHEMA = "price double, open double, high double, low double, change double, change_pct double, volume bigint"
_OUTCOME_SCHEMA = """payload_id bigint, kind string, source string, ticker string, poll_time timestamp, http_status int,
    status string, record_count bigint, note string"""
_MODELS_SCHEMA = """ticker string, horizon int, model_version string, features array<string>, scales array<double>,
    weights array<double>, signal_fills map<string, double>, ticker_effect double, penalty double,
    validation_mae double, move_scale double, trees string"""
_METRICS_SCHEMA = "row_count bigint, baseline_mae double, mae double, mape double"
_SETTLEMENTS_SCHEMA = """forecast_id bigint, time timestamp, ticker string, horizon int, due_time timestamp,
    model_version string, predicted double, actual double, deviation double, drift boolean"""
_CURRENT_FORECASTS_SCHEMA = """ticker string, horizon int, time timestamp, eta timestamp, current_price double,
    predicted_price double, change_pct double, model_version string"""
_QUALITY_SCHEMA = (
    "horizon int, forecast_count bigint, mae double, mape double, rmse double"
)
_SOURCE_DRIFT_SCHEMA = (
    "poll_time timestamp, source string, compared bigint, strayed bigint"
)
_BARS_SCHEMA = f"{INPUT_SCHEMAS['bars']}, payload_id bigint"
_MANUAL_ORDERS_SCHEMA = f"""{INPUT_SCHEMAS["manual_orders"]}, rejection_reason string, canceled_at timestamp, cancel_reason string,
    request_id string"""
_EMERGENCIES_SCHEMA = """time timestamp, account_id bigint, request_id string, action string, reason string, status string,
    order_count bigint"""
_AUTOMATIC_ORDER_SCHEMA = (
    "account_id bigint, run_time timestamp, ticker string, side string, qty int"
)
# Current-state change logs store all rows in one date partition so that compaction sees every version of a key.
_DEFAULT_TIMESTAMP_EXPR = "timestamp_seconds(0)"

TableFactory = Callable[..., Table]


def _define_partitioned_table(
    schema: str, *keys: str, by: str = "time", lookup: str | None = None
) -> TableFactory:
    return partial(
        DatePartitionedTable, schema=schema, keys=keys, time_column=by, lookup=lookup
    )


def _define_change_log_table(schema: str, *keys: str, by: str = "time") -> TableFactory:
    return partial(ChangeLogTable, schema=schema, keys=keys, time_column=by)


def _define_snapshot_table(schema: str, *keys: str) -> TableFactory:
    return partial(SnapshotTable, schema=schema, keys=keys)


def _define_overlay_table(
    schema: str, key: str, amendable: str, holds_while: str = "true"
) -> TableFactory:
    return partial(
        OverlaySnapshotTable,
        schema=schema,
        keys=[key],
        amendable=amendable.split(),
        holds_while=holds_while,
    )


_define_json_lines_table = partial(
    SnapshotTable, schema="document string", file_format="text"
)

TABLES: dict[str, TableFactory] = {
    # Input tables. Rows appended by jobs reference their source payload.
    "bars": _define_partitioned_table(_BARS_SCHEMA, "ticker", "time", lookup="ticker"),
    "daily_bars": _define_snapshot_table(INPUT_SCHEMAS["daily_bars"]),
    "payloads": _define_partitioned_table(
        INPUT_SCHEMAS["payloads"], "payload_id", by="poll_time"
    ),
    "companies": _define_snapshot_table(INPUT_SCHEMAS["companies"], "ticker"),
    "signals": _define_partitioned_table(
        f"{INPUT_SCHEMAS['signals']}, payload_id bigint, item_no int", "signal_id"
    ),
    "forecasts": _define_partitioned_table(
        INPUT_SCHEMAS["forecasts"], "forecast_id", lookup="ticker"
    ),
    "training_runs": _define_partitioned_table(
        INPUT_SCHEMAS["training_runs"], "run_id", "ticker", "horizon"
    ),
    "account_settings": _define_overlay_table(
        INPUT_SCHEMAS["account_settings"], "account_id", "enabled emergency_stop"
    ),
    "equity_points": _define_partitioned_table(
        f"{INPUT_SCHEMAS['equity_points']}, payload_id bigint", "payload_id"
    ),
    "position_history": _define_partitioned_table(
        INPUT_SCHEMAS["position_history"], "account_id", "time", "ticker"
    ),
    "trades": _define_partitioned_table(INPUT_SCHEMAS["trades"], "trade_id"),
    "manual_orders": _define_overlay_table(
        _MANUAL_ORDERS_SCHEMA,
        "order_id",
        "status rejection_reason canceled_at cancel_reason request_id",
        holds_while="status IN ('PENDING', 'SUBMITTED')",
    ),
    # Quotes and history.
    "ingest_log": _define_partitioned_table(
        f"entry_id string, {_OUTCOME_SCHEMA}", "entry_id", by="poll_time"
    ),
    "quote_readings": _define_partitioned_table(
        f"poll_time timestamp, ticker string, source string, payload_id bigint, {_QUOTE_FIELDS_SCHEMA}",
        by="poll_time",
    ),
    "latest_quotes": _define_snapshot_table(
        """ticker string, time timestamp, price double, change double, change_pct double, sources_used string,
        deviations array<struct<source: string, price: double, delta_pct: double>>""",
        "ticker",
    ),
    "source_stats": _define_partitioned_table(
        """poll_time timestamp, flatfeed bigint, seriesfeed bigint, listfeed bigint, mapfeed bigint, eodfeed bigint,
        keyedfeed bigint, served bigint, failed bigint""",
        by="poll_time",
    ),
    "batch_quotes": _define_snapshot_table(
        f"""poll_time timestamp, ticker string, {_QUOTE_FIELDS_SCHEMA}, market_cap double, pe_ratio double,
        primary_source string, sources_count int, sources_used string"""
    ),
    "batch_results": _define_partitioned_table(
        "poll_time timestamp, source string, success_count bigint, error_count bigint",
        by="poll_time",
    ),
    "history_log": _define_partitioned_table(
        "time timestamp, job string, ticker string, source string, status string, offered bigint, inserted bigint",
        "time",
        "job",
        "ticker",
        "source",
    ),
    "backfill_requests": _define_partitioned_table(
        "time timestamp, ticker string, days int", "time", "ticker"
    ),
    "backfill_scans": _define_partitioned_table(
        "time timestamp, ticker string, row_count bigint, place bigint, triggered boolean, remaining_budget int",
        "time",
        "ticker",
    ),
    # Audits.
    "sound_bars": _define_partitioned_table(
        _BARS_SCHEMA, "ticker", "time", lookup="ticker"
    ),
    "quarantined_bars": _define_snapshot_table(f"{_BARS_SCHEMA}, fault string"),
    "bar_gaps": _define_snapshot_table(
        "ticker string, gap_start timestamp, gap_end timestamp, slots int"
    ),
    "source_drift": _define_partitioned_table(
        f"{_SOURCE_DRIFT_SCHEMA}, downgraded boolean", by="poll_time"
    ),
    "downgraded_sources": _define_snapshot_table(_SOURCE_DRIFT_SCHEMA),
    "trusted_prices": _define_partitioned_table(
        """poll_time timestamp, ticker string, median_price double, excluded_sources string, trusted_count int,
        trusted_price double""",
        by="poll_time",
    ),
    # Broker data and advice.
    "rejected_positions": _define_partitioned_table(
        "payload_id bigint, item_no int, account_id bigint, poll_time timestamp, reason string",
        "payload_id",
        "item_no",
        by="poll_time",
    ),
    "rejected_accounts": _define_partitioned_table(
        "payload_id bigint, account_id bigint, poll_time timestamp, reason string",
        "payload_id",
        by="poll_time",
    ),
    "positions": _define_snapshot_table(
        """account_id bigint, ticker string, qty bigint, avg_price double, side string, updated_at timestamp,
        origin string, payload_id bigint, position int"""
    ),
    "account_history": _define_partitioned_table(
        """payload_id bigint, account_id bigint, time timestamp, portfolio_value double, cash double,
        buying_power double, equity double, day_trade_buying_power double, daytrade_count int,
        trading_blocked boolean, account_blocked boolean, pattern_day_trader boolean, equity_point boolean""",
        "payload_id",
    ),
    "advice_log": _define_partitioned_table(
        _OUTCOME_SCHEMA, "payload_id", by="poll_time"
    ),
    "universe": _define_snapshot_table(
        "ticker string, watched boolean, held boolean, advised boolean"
    ),
    # Candles and indicators.
    "day_ends": _define_partitioned_table(
        _BARS_SCHEMA, "ticker", "time", lookup="ticker"
    ),
    "candles_15min": _define_partitioned_table(
        _CANDLES_SCHEMA, by="bucket", lookup="ticker"
    ),
    "candles_1hour": _define_partitioned_table(
        _CANDLES_SCHEMA, by="bucket", lookup="ticker"
    ),
    "candles_1day": _define_partitioned_table(
        _CANDLES_SCHEMA, by="bucket", lookup="ticker"
    ),
    "indicators": _define_snapshot_table(
        f"""ticker string, trade_date date, {_OHLCV_SCHEMA}, sma_20 double, sma_50 double, sma_200 double, rsi double,
        macd double, macd_signal double, macd_histogram double, bb_upper double, bb_lower double,
        volume_ratio double"""
    ),
    "ticker_documents": _define_json_lines_table,
    "ticker_document_status": _define_snapshot_table(
        "success_count bigint, error_count bigint"
    ),
    # Training.
    "training_set": _define_snapshot_table(
        f"""ticker string, time timestamp, {_OHLCV_SCHEMA}, prev_close double, prev_close_5 double, prev_close_15 double,
        price_change double, price_change_5 double, price_change_15 double, volatility double, hour_of_day int,
        day_of_week int, sentiment double, expected_gain double, sentiment_missing int, expected_gain_missing int,
        target_15 double, target_30 double, target_60 double"""
    ),
    "training_set_reports": _define_partitioned_table(
        """time timestamp, recent_rows bigint, eligible_rows bigint, labelled_rows bigint, degraded_mode boolean,
        sentiment_median double, expected_gain_median double""",
        "time",
    ),
    "training_coverage": _define_partitioned_table(
        """time timestamp, ticker string, row_count bigint, first_time timestamp, last_time timestamp,
        included boolean, degraded_mode boolean""",
        "time",
        "ticker",
    ),
    "pooled_models": _define_snapshot_table(_MODELS_SCHEMA),
    "pooled_runs": _define_partitioned_table(
        f"""time timestamp, cause string, status string, degraded_mode boolean, horizon int, split string,
        {_METRICS_SCHEMA}, r2 double""",
        "time",
        "cause",
        "status",
    ),
    "ticker_models": _define_snapshot_table(_MODELS_SCHEMA, "ticker", "horizon"),
    "ticker_run_status": _define_partitioned_table(
        """time timestamp, run_id bigint, total_tickers bigint, completed_tickers bigint, completed_models bigint,
        error_count bigint, progress_percent int""",
        "run_id",
    ),
    "test_metrics": _define_snapshot_table(
        f"test_date date, horizon int, {_METRICS_SCHEMA}"
    ),
    "retrain_requests": _define_partitioned_table(
        "time timestamp, cause string, drift_count bigint", "time", "cause"
    ),
    # Forecasts.
    "current_forecasts": _define_snapshot_table(_CURRENT_FORECASTS_SCHEMA),
    "pending_forecasts": _define_snapshot_table(
        INPUT_SCHEMAS["forecasts"], "forecast_id"
    ),
    "distant_forecasts": _define_partitioned_table(
        INPUT_SCHEMAS["forecasts"], "forecast_id"
    ),
    "upgraded_forecasts": _define_partitioned_table(
        """forecast_id bigint, ticker string, time timestamp, horizon int, predicted_price double, eta timestamp,
        upgraded boolean, current_price double, model_version string""",
        "forecast_id",
    ),
    "forecast_documents": _define_json_lines_table,
    "settlements": _define_partitioned_table(_SETTLEMENTS_SCHEMA, "forecast_id"),
    "forecast_quality": _define_snapshot_table(_QUALITY_SCHEMA),
    "forecast_quality_history": _define_partitioned_table(
        f"time timestamp, {_QUALITY_SCHEMA}", "time", "horizon"
    ),
    "forecast_loop_log": _define_partitioned_table(
        """time timestamp, settled_count bigint, drift_count bigint, max_deviation double, retrain_cause string,
        model_version string, forecast_count bigint""",
        "time",
    ),
    "trading_signals": _define_snapshot_table(
        """ticker string, price double, action string, strength double, risk_level string, horizon int,
        confidence double, predicted_return double, target_price double, stop_loss double, expires_at timestamp"""
    ),
    # Orders.
    "orders": _define_change_log_table(
        """account_id bigint, time timestamp, ticker string, side string, qty bigint, price double, notional double,
        order_type string, status string, reason string, request_id string""",
        "account_id",
        "time",
        "ticker",
        "reason",
    ),
    "trade_decisions": _define_partitioned_table(
        f"{_AUTOMATIC_ORDER_SCHEMA}, price double, notional double, decision string, spent double, order_no int",
        "account_id",
        "run_time",
        "ticker",
        by="run_time",
    ),
    "backtests": _define_snapshot_table(
        f"{_AUTOMATIC_ORDER_SCHEMA}, entry_price double, outcome string, exit_time timestamp, exit_price double, pnl double"
    ),
    "risk_state": _define_partitioned_table(
        """account_id bigint, trade_date date, spent double, order_count bigint, last_order timestamp,
        cooldowns map<string, timestamp>""",
        by="last_order",
    ),
    "orders_to_submit": _define_snapshot_table(_MANUAL_ORDERS_SCHEMA),
    "rebalancing_orders": _define_snapshot_table(
        "account_id bigint, ticker string, side string, reason string, qty bigint, price double, worth double"
    ),
    "standing_requests": _define_snapshot_table(
        "account_id bigint, document string, request_id string, action string, reason string"
    ),
    "emergency_log": _define_partitioned_table(
        _EMERGENCIES_SCHEMA, "account_id", "request_id"
    ),
    "recent_emergencies": _define_snapshot_table(f"{_EMERGENCIES_SCHEMA}, place int"),
    # Account reports.
    "active_orders": _define_snapshot_table(
        """order_id bigint, account_id bigint, ticker string, side string, quantity int, filled_qty int,
        status string, updated_at timestamp, estimated_value double, fees double"""
    ),
    "recent_trades": _define_snapshot_table(
        """account_id bigint, place int, trade_id bigint, ticker string, side string, quantity double, price double,
        trade_value double, fees double, executed_at timestamp, source string"""
    ),
    "trimmed_trade_log": _define_snapshot_table(
        f"{INPUT_SCHEMAS['trades']}, place int"
    ),
    "trading_performance": _define_snapshot_table(
        """account_id bigint, proxy_daily_pnl double, proxy_weekly_pnl double, proxy_monthly_pnl double,
        proxy_total_pnl double, total_trades bigint, winning_trades bigint, losing_trades bigint,
        proxy_win_rate double"""
    ),
    "portfolio_summary": _define_snapshot_table(
        """account_id bigint, positions_count bigint, invested double, cash double, total_value double,
        buying_power double, day_change double, day_change_pct double, diversification_score double"""
    ),
    # Tables maintained by streaming jobs.
    "live_candles_15min": _define_change_log_table(
        _CANDLES_SCHEMA, "ticker", "bucket", by="bucket"
    ),
    "live_candles_1hour": _define_change_log_table(
        _CANDLES_SCHEMA, "ticker", "bucket", by="bucket"
    ),
    "live_candles_1day": _define_change_log_table(
        _CANDLES_SCHEMA, "ticker", "bucket", by="bucket"
    ),
    "stored_bar_tails": _define_snapshot_table(INPUT_SCHEMAS["bars"]),
    "live_forecasts": _define_change_log_table(
        _CURRENT_FORECASTS_SCHEMA, "ticker", "horizon", by=_DEFAULT_TIMESTAMP_EXPR
    ),
    "settlement_day_ends": _define_partitioned_table(_BARS_SCHEMA, "ticker", "time"),
    "quality_day_ends": _define_partitioned_table(_BARS_SCHEMA, "ticker", "time"),
    "order_day_ends": _define_partitioned_table(_BARS_SCHEMA, "ticker", "time"),
    "live_settlements": _define_change_log_table(
        _SETTLEMENTS_SCHEMA, "forecast_id", by="due_time"
    ),
    "live_errors": _define_partitioned_table(
        _SETTLEMENTS_SCHEMA, "forecast_id", by="due_time"
    ),
    "live_error_sums": _define_partitioned_table(
        """slot timestamp, horizon int, forecast_count bigint, absolute double, squared double,
        relative_count bigint, relative double""",
        by="slot",
    ),
    "live_quality": _define_change_log_table(
        f"window_end timestamp, {_QUALITY_SCHEMA}",
        "window_end",
        "horizon",
        by="window_end",
    ),
    "live_orders": _define_change_log_table(
        f"{_AUTOMATIC_ORDER_SCHEMA}, notional double, spent double, order_no int",
        "account_id",
        "run_time",
        "ticker",
        by="run_time",
    ),
    "live_retrain_requests": _define_change_log_table(
        "ticker string, time timestamp", "ticker", "time"
    ),
    "live_trade_stats": _define_change_log_table(
        "account_id bigint, trade_date date, trade_count bigint, total_volume double, time timestamp",
        "account_id",
        "trade_date",
    ),
}
