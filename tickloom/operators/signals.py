"""Query stored signals: point-in-time lookups, current values per ticker, and the latest entries per feed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tickloom.functions.times import DAY, in_lookback_window, at_or_before
from tickloom.operators.joins import asof_join
from tickloom.operators.ranking import top_n_per_key

FEEDS = ("picks", "recommendations", "sentiment")
# Feeds used as model features.
MODEL_FEEDS = ("sentiment", "picks")
# Signals older than this are treated as missing when scoring.
SIGNAL_MAX_AGE = 7 * DAY


def to_signal_updates(signals: DataFrame) -> DataFrame:
    """Reshape the model feeds for the right side of an as-of join, with a ``mood`` or ``pick`` struct per signal.

    Wrapping values in structs lets a signal with a null value supersede older signals.
    """
    return signals.filter(f"feed IN {MODEL_FEEDS}").selectExpr(
        "ticker",
        "time",
        "signal_id",
        "if(feed = 'sentiment', struct(time, signal_id, sentiment), NULL) AS mood",
        "if(feed = 'picks', struct(time, signal_id, expected_gain, sentiment), NULL) AS pick",
    )


def with_signals_asof(df: DataFrame, signals: DataFrame) -> DataFrame:
    """Add the latest sentiment and expected gain as of each row's time, along with their timestamps."""
    return asof_join(df, to_signal_updates(signals), right_id="signal_id").selectExpr(
        *df.columns,
        "mood.sentiment",
        "mood.time AS sentiment_time",
        "pick.expected_gain",
        "pick.time AS pick_time",
    )


def get_latest_signals(
    signals: DataFrame, as_of: datetime, max_age: timedelta = SIGNAL_MAX_AGE
) -> DataFrame:
    """Return one row per ticker, merging each model feed's latest signal within ``max_age`` using `coalesce_feeds`."""
    recent = to_signal_updates(signals.filter(in_lookback_window(as_of, max_age)))
    return coalesce_feeds(
        recent.groupBy("ticker").agg(
            expr("max(mood) AS mood"), expr("max(pick) AS pick")
        )
    )


def coalesce_feeds(df: DataFrame) -> DataFrame:
    """Flatten the ``mood`` and ``pick`` structs, falling back to the pick's sentiment only if ``mood`` is null."""
    return df.selectExpr(
        "* EXCEPT (mood, pick)",
        "if(mood IS NULL, pick.sentiment, mood.sentiment) AS sentiment",
        "CASE WHEN mood IS NOT NULL THEN 'sentiment' WHEN pick IS NOT NULL THEN 'picks' END AS sentiment_feed",
        "pick.expected_gain",
    )


def build_signal_feed(
    signals: DataFrame, as_of: datetime, limit: int = 20
) -> DataFrame:
    """Return the latest ``limit`` entries per feed, breaking ties by descending expected gain or score, nulls first."""
    ranking_score = expr(
        "CASE feed WHEN 'picks' THEN expected_gain WHEN 'recommendations' THEN score END"
    )
    available_signals = signals.filter(at_or_before(as_of)).filter(f"feed IN {FEEDS}")
    latest = top_n_per_key(
        available_signals,
        ["feed"],
        [desc("time"), ranking_score.desc_nulls_first(), "signal_id"],
        limit,
    )
    return latest.selectExpr(
        "feed",
        "place",
        "signal_id",
        "time",
        "ticker",
        "sentiment",
        "expected_gain",
        "score",
        "reason",
    ).withColumn("total_insights", expr("int(count(*) OVER ())"))
