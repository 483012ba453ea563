"""Automated trading: build order candidates from forecasts and apply risk limits to accept or reject them."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    struct,
    unix_date,
    unix_micros,
    when,
)

from tickloom.functions.times import (
    MINUTE,
    add_minutes,
    between,
    timestamp_literal,
    to_micros,
    start_of_day,
    utc_date,
)
from tickloom.operators.joins import fan_out_join
from tickloom.operators.market_hours import Holidays, with_market_status
from tickloom.operators.prices import with_price_at
from tickloom.operators.ranking import top_n_per_key
from tickloom.operators.series import running
from tickloom.operators.trades import daily_trade_stats
from tickloom.session import materialize

# The preferred forecast horizon, used when available, and defaults for accounts without their own settings.
DECISION_HORIZON = 60
DEFAULT_THRESHOLD = 0.05
DEFAULT_QUANTITY = 1

SWITCH_COLUMNS = ("enabled", "emergency_stop")
LIMIT_COLUMNS = ("daily_cap", "per_run", "per_ticker", "cooldown_minutes")

# Evaluates to the first reason an account is blocked from trading, or null if there is none.
_GATE_SQL = """CASE WHEN NOT market_open THEN 'market_closed'
                WHEN enabled IS NOT TRUE THEN 'disabled'
                WHEN emergency_stop THEN 'risk_blocked' END"""
# Marks orders from previous runs, which count against the limits but are not re-evaluated.
_ISSUED = "issued"
_MINUTE_MICROS = to_micros(MINUTE)
_ORDER_FIELDS = {
    "account_id": "bigint",
    "run_time": "timestamp",
    "ticker": "string",
    "side": "string",
    "qty": "int",
    "price": "double",
    "notional": "double",
}


def evaluate_trading_gate(
    settings: DataFrame, trades: DataFrame, as_of: datetime, holidays: Holidays = None
) -> DataFrame:
    """Return each account's trading status at ``as_of``, given its switches and its traded volume that UTC day."""
    today_stats = daily_trade_stats(trades.filter(between(start_of_day(as_of), as_of)))
    accounts = settings.join(today_stats, "account_id", "left").withColumn(
        "time", timestamp_literal(as_of)
    )
    return with_market_status(accounts, holidays=holidays).selectExpr(
        "account_id",
        "coalesce(trade_count, 0) AS trades_today",
        "coalesce(total_volume, 0) AS day_volume",
        f"coalesce({_GATE_SQL}, if(daily_cap > 0 AND total_volume >= daily_cap, 'risk_blocked', 'active')) AS status",
    )


def build_order_candidates(
    forecasts: DataFrame,
    bars: DataFrame,
    settings: DataFrame,
    since: datetime | None = None,
) -> DataFrame:
    """Build a buy or sell per account, watched ticker and forecast cycle whose expected change reaches a threshold.

    Each row includes its account's `SWITCH_COLUMNS` and `LIMIT_COLUMNS`. Cycles before ``since`` are skipped.
    """
    valid_forecasts = forecasts.filter(between(since, None)).filter(
        "horizon IS NOT NULL"
    )
    priority_order = [
        expr(f"horizon != {DECISION_HORIZON}"),
        "horizon",
        desc("forecast_id"),
    ]
    selected_forecasts = top_n_per_key(
        valid_forecasts, ["ticker", "time"], priority_order, 1
    ).selectExpr(
        "ticker", "time AS run_time", "horizon", "predicted_price", "current_price"
    )
    price_changes = (
        with_price_at(selected_forecasts, bars, "run_time", since=since)
        .selectExpr(
            "* EXCEPT (price, current_price)",
            "if(price != 0, price, current_price) AS price",
        )
        .filter("price != 0 AND predicted_price != 0")
        .withColumn("change_pct", expr("try_divide(predicted_price - price, price)"))
    )
    watchlist_entries = settings.selectExpr(
        "account_id",
        "explode(array_distinct(array_compact(watchlist))) AS ticker",
        f"coalesce(buy_threshold, {DEFAULT_THRESHOLD}) AS buy_from",
        f"-coalesce(sell_threshold, {DEFAULT_THRESHOLD}) AS sell_from",
        f"coalesce(trade_qty, {DEFAULT_QUANTITY}) AS qty",
        *SWITCH_COLUMNS,
        *LIMIT_COLUMNS,
    )
    return (
        fan_out_join(price_changes, watchlist_entries, "ticker", like=valid_forecasts)
        .filter("change_pct >= buy_from OR change_pct <= sell_from")
        .selectExpr(
            "account_id",
            "run_time",
            "ticker",
            "horizon",
            "if(change_pct >= buy_from, 'buy', 'sell') AS side",
            "qty",
            "price",
            "predicted_price",
            "change_pct",
            "price * qty AS notional",
            *SWITCH_COLUMNS,
            *LIMIT_COLUMNS,
        )
    )


def apply_risk_limits(
    candidates: DataFrame,
    holidays: Holidays = None,
    issued_orders: DataFrame | None = None,
) -> DataFrame:
    """Add a ``decision`` and the daily running ``spent`` and ``order_no`` to each row from `build_order_candidates`.

    ``issued_orders`` holds orders from earlier runs on the same days, which count against the limits. Candidates
    blocked by a gate change no state, so they skip the sequential pass and their running totals are forward-filled.
    """
    gated_candidates = materialize(_with_gates(candidates, holidays, issued_orders))
    blocked = gated_candidates.filter("gate != ''").selectExpr(
        *_ORDER_FIELDS, "day", "gate AS decision"
    )
    decisions = _apply_limits_sequentially(gated_candidates, issued_orders).unionByName(
        blocked, allowMissingColumns=True
    )
    forward_fill_aggs = {"spent": "last", "order_no": "last"}
    totals = running(
        decisions,
        ["account_id", "day"],
        ["run_time", "ticker"],
        forward_fill_aggs,
        like=gated_candidates,
    )
    return (
        totals.filter(col("decision") != _ISSUED)
        .fillna(0, list(forward_fill_aggs))
        .drop("day")
    )


def get_accepted_orders(
    candidates: DataFrame,
    holidays: Holidays = None,
    issued_orders: DataFrame | None = None,
) -> DataFrame:
    """Return only the rows that `apply_risk_limits` would accept, using one shuffle instead of two."""
    return (
        _apply_limits_sequentially(
            _with_gates(candidates, holidays, issued_orders), issued_orders
        )
        .filter("decision = 'accepted'")
        .drop("day")
    )


def _with_gates(
    candidates: DataFrame, holidays: Holidays, issued_orders: DataFrame | None
) -> DataFrame:
    """Add the UTC ``day`` and ``gate``, the reason a candidate is blocked regardless of limits ('' if none)."""
    day = unix_date(utc_date("run_time")).alias("day")
    sort_key = struct("run_time", "ticker")
    df = with_market_status(candidates, "run_time", holidays).withColumn("day", day)
    gates = [expr(_GATE_SQL)]
    if issued_orders is not None:
        last_orders = issued_orders.groupBy("account_id", day).agg(
            F.max(sort_key).alias("last_order")
        )
        df = df.join(last_orders, ["account_id", "day"], "left")
        gates.append(when(sort_key <= col("last_order"), "too_late"))
    return df.select(
        *_ORDER_FIELDS, "day", coalesce(*gates, lit("")).alias("gate"), *LIMIT_COLUMNS
    )


def _apply_limits_sequentially(
    gated_candidates: DataFrame, issued_orders: DataFrame | None
) -> DataFrame:
    """Apply risk limits to the candidates that passed all gates. The result includes ``issued_orders``.

    A rejected candidate uses no budget, so this needs a sequential pass per account and UTC day rather than a
    running sum. The sorted rows are streamed, and a task holds only the current account and day's `DailyRiskLedger`.
    """
    df = gated_candidates.filter("gate = ''")
    if issued_orders is not None:
        prior_orders = issued_orders.selectExpr(
            "account_id", "run_time", "ticker", "notional", f"'{_ISSUED}' AS gate"
        )
        df = df.unionByName(
            prior_orders.withColumn("day", unix_date(utc_date("run_time"))),
            allowMissingColumns=True,
        )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ORDER_FIELDS.items()
    )
    return (
        df.withColumn("moment", unix_micros("run_time"))
        .fillna(0, list(LIMIT_COLUMNS))
        .repartition("account_id", "day")
        .sortWithinPartitions("account_id", "moment", "ticker")
        .mapInArrow(
            _apply_limits_to_batches,
            f"{schema}, day int, decision string, spent double, order_no int",
        )
    )


def daily_risk_state(accepted_orders: DataFrame, settings: DataFrame) -> DataFrame:
    """Aggregate accepted orders per account and UTC day into total spend, order count and cooldown end times."""
    per_ticker = accepted_orders.groupBy(
        "account_id", utc_date("run_time").alias("trade_date"), "ticker"
    ).agg(
        expr("sum(notional) AS spent"),
        expr("count(*) AS order_count"),
        expr("max(run_time) AS last_order"),
    )
    cooldowns_sql = (
        "collect_list(struct(ticker, cooled)) FILTER (WHERE cooldown_minutes > 0)"
    )
    return (
        per_ticker.join(
            settings.selectExpr("account_id", "cooldown_minutes"), "account_id", "left"
        )
        .withColumn("cooled", add_minutes("last_order", "cooldown_minutes"))
        .groupBy("account_id", "trade_date")
        .agg(
            expr("sum(spent) AS spent"),
            expr("sum(order_count) AS order_count"),
            expr("max(last_order) AS last_order"),
            expr(f"map_from_entries(sort_array({cooldowns_sql})) AS cooldowns"),
        )
    )


@dataclass(slots=True)
class DailyRiskLedger:
    """Running order totals for one account on one day. Times are microseconds since the Unix epoch."""

    spent: float = 0.0
    order_count: int = 0
    ticker_orders: Counter = field(default_factory=Counter)
    last_order: dict[str, int] = field(default_factory=dict)
    run_time: int | None = None
    run_orders: int = 0
    spent_before_run: float = 0.0

    def advance(self, run_time: int) -> None:
        if run_time != self.run_time:
            self.run_time, self.run_orders, self.spent_before_run = (
                run_time,
                0,
                self.spent,
            )

    def decide(
        self,
        ticker: str,
        notional: float,
        daily_cap: float,
        per_run: int,
        per_ticker: int,
        cooldown_minutes: int,
    ) -> str:
        """Return the first limit that the order would breach, or 'accepted'. Non-positive limits are disabled."""
        if 0 < daily_cap <= self.spent_before_run:
            return "risk_blocked"
        if 0 < per_run <= self.run_orders:
            return "run_full"
        if (
            ticker in self.last_order
            and self.run_time - self.last_order[ticker]
            < cooldown_minutes * _MINUTE_MICROS
        ):
            return "cooldown"
        if 0 < per_ticker <= self.ticker_orders[ticker]:
            return "ticker_limit"
        if 0 < daily_cap < self.spent + notional:
            return "daily_cap"
        return "accepted"

    def record(self, ticker: str, notional: float) -> None:
        self.spent += notional
        self.order_count += 1
        self.run_orders += 1
        self.ticker_orders[ticker] += 1
        self.last_order[ticker] = self.run_time


def _apply_limits_to_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    input_columns = (
        "account_id",
        "day",
        "moment",
        "gate",
        "ticker",
        "notional",
        *LIMIT_COLUMNS,
    )
    ledger, ledger_key = DailyRiskLedger(), None
    for batch in batches:
        decisions, spent_totals, order_counts = [], [], []
        columns = (
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in input_columns
        )
        for account_id, day, run_time_micros, gate, ticker, notional, *limits in zip(
            *columns
        ):
            if (account_id, day) != ledger_key:
                ledger = DailyRiskLedger()
                ledger_key = (account_id, day)
            ledger.advance(run_time_micros)
            decision = gate or ledger.decide(ticker, notional, *limits)
            if decision in ("accepted", _ISSUED):
                ledger.record(ticker, notional)
            decisions.append(decision)
            spent_totals.append(ledger.spent)
            order_counts.append(ledger.order_count)
        yield (
            batch.select([*_ORDER_FIELDS, "day"])
            .append_column("decision", pa.array(decisions, pa.string()))
            .append_column("spent", pa.array(spent_totals, pa.float64()))
            .append_column("order_no", pa.array(order_counts, pa.int32()))
        )
