"""Schema migration, latest-cycle selection, labelling and signal generation for stored forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from tickloom.functions.times import (
    add_minutes,
    from_iso,
    timestamp_literal,
    at_or_before,
)
from tickloom.operators.prices import with_latest_price
from tickloom.operators.ranking import last_per_key, top_n_per_key

# Thresholds on the expected change, as fractions of the price.
TREND_THRESHOLD = 0.02
HIGH_VOLATILITY_THRESHOLD = 0.05
SIGNAL_THRESHOLD = 0.03
# Confidence is the base plus twice the absolute expected change, capped at the maximum.
BASE_CONFIDENCE, MAX_CONFIDENCE = 0.7, 0.9
# The strength of a HOLD signal, and the strength bounds for medium risk.
HOLD_STRENGTH = 0.5
LOW_RISK_BELOW = 0.3
HIGH_RISK_ABOVE = 0.7
# Stop-loss levels as multiples of the price.
BUY_STOP, SELL_STOP = 0.95, 1.05


def migrate_forecast_schema(forecasts: DataFrame) -> DataFrame:
    """Migrate forecasts to the current schema, with a ``horizon`` and a timestamp ``eta``.

    Legacy rows have only ``horizon_minutes``. The migration is idempotent.
    """
    optional_columns = {
        "horizon": "int",
        "horizon_minutes": "int",
        "eta": "string",
        "upgraded": "boolean",
    }
    df = forecasts.withColumns(
        {
            name: lit(None).cast(data_type)
            for name, data_type in optional_columns.items()
            if name not in forecasts.columns
        }
    )
    is_legacy = F.expr("horizon IS NULL AND horizon_minutes IS NOT NULL")
    eta = from_iso("eta") if dict(df.dtypes)["eta"] == "string" else col("eta")
    return df.withColumns(
        {
            "horizon": coalesce("horizon", "horizon_minutes"),
            "eta": when(is_legacy, add_minutes("time", "horizon_minutes")).otherwise(
                eta
            ),
            "upgraded": is_legacy | F.expr("upgraded IS TRUE"),
        }
    ).drop("horizon_minutes")


def current_forecasts(forecasts: DataFrame, as_of: datetime) -> DataFrame:
    """Return the valid forecasts from each ticker's latest cycle, one per horizon."""
    valid = forecasts.filter(at_or_before(as_of)).filter(
        "horizon IS NOT NULL AND predicted_price IS NOT NULL"
    )
    latest_times = valid.groupBy("ticker").agg(F.expr("max(time) AS time"))
    return last_per_key(
        valid.join(latest_times, ["ticker", "time"], "left_semi"),
        ["ticker", "horizon"],
        ["forecast_id"],
    )


def label_forecasts(
    current_forecasts: DataFrame, bars: DataFrame, as_of: datetime
) -> DataFrame:
    """Derive ``change``, ``confidence``, ``trend`` and ``volatility`` by comparing forecasts with the latest price.

    Tickers with a missing or zero price are dropped.
    """
    label_exprs = {
        "change_percent": "change * 100",
        "confidence": f"least({MAX_CONFIDENCE}D, {BASE_CONFIDENCE}D + 2 * abs(change))",
        "trend": f"""CASE WHEN change > {TREND_THRESHOLD} THEN 'BULLISH'
                          WHEN change < -{TREND_THRESHOLD} THEN 'BEARISH' ELSE 'NEUTRAL' END""",
        "volatility": f"""CASE WHEN abs(change) > {HIGH_VOLATILITY_THRESHOLD} THEN 'HIGH'
                               WHEN abs(change) > {TREND_THRESHOLD} THEN 'MEDIUM' ELSE 'LOW' END""",
    }
    return (
        with_latest_price(current_forecasts, bars, as_of)
        .filter("price != 0")
        .selectExpr("ticker", "horizon", "price", "predicted_price")
        .withColumn("change", F.expr("try_divide(predicted_price - price, price)"))
        .withColumns({name: F.expr(expr) for name, expr in label_exprs.items()})
    )


def trading_signals(labelled_forecasts: DataFrame, as_of: datetime) -> DataFrame:
    """Generate one signal per ticker: BUY or SELL on its strongest expected change above the threshold, else HOLD."""
    scored = labelled_forecasts.withColumns(
        {
            "score": F.expr(
                f"CASE WHEN abs(change) > {SIGNAL_THRESHOLD} THEN confidence * abs(change) * 10 END"
            ),
            "now": timestamp_literal(as_of),
        }
    )
    top_forecasts = top_n_per_key(
        scored, ["ticker"], [desc("score"), "horizon"], 1
    ).withColumns(
        {
            "strength": F.expr(f"if(score IS NULL, {HOLD_STRENGTH}D, least(score, 1))"),
            "expires_at": add_minutes("now", "horizon"),
        }
    )
    trade_only_exprs = {
        "horizon": "horizon",
        "confidence": "confidence",
        "predicted_return": "change",
        "target_price": "predicted_price",
        "stop_loss": f"price * if(change > 0, {BUY_STOP}D, {SELL_STOP}D)",
        "expires_at": "expires_at",
    }
    return top_forecasts.selectExpr(
        "ticker",
        "price",
        "CASE WHEN score IS NULL THEN 'HOLD' WHEN change > 0 THEN 'BUY' ELSE 'SELL' END AS action",
        "strength",
        f"""CASE WHEN strength < {LOW_RISK_BELOW} THEN 'LOW'
                 WHEN strength > {HIGH_RISK_ABOVE} THEN 'HIGH' ELSE 'MEDIUM' END AS risk_level""",
        *(
            f"if(score IS NULL, NULL, {expr}) AS {name}"
            for name, expr in trade_only_exprs.items()
        ),
    )
