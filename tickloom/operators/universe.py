"""Build the universe of tracked tickers and prioritise them for model training."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.functions.times import at_or_before
from tickloom.operators.ranking import with_global_row_number

INCLUSION_REASONS = ("watched", "held", "advised")


def get_watched_tickers(settings: DataFrame) -> DataFrame:
    """Return the distinct non-empty tickers across all watchlists, without normalising them."""
    return (
        settings.selectExpr("explode(watchlist) AS ticker")
        .filter("ticker != ''")
        .distinct()
    )


def tag_with_reason(tickers: DataFrame, reason: str) -> DataFrame:
    """Return ``tickers`` with a flag for each of `INCLUSION_REASONS`, true only for ``reason``."""
    return tickers.selectExpr(
        "ticker", *(f"{name == reason} AS {name}" for name in INCLUSION_REASONS)
    )


def merge_universes(*universes: DataFrame) -> DataFrame:
    """Merge ``universes`` into one row per non-empty ticker, combining the reason flags with a logical OR."""
    combined = reduce(DataFrame.unionByName, universes).filter("ticker != ''")
    return combined.groupBy("ticker").agg(
        *(expr(f"bool_or({name}) AS {name}") for name in INCLUSION_REASONS)
    )


def build_ticker_universe(
    settings: DataFrame, holdings: DataFrame, signals: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the ticker universe from watchlists, holdings and signals."""
    return merge_universes(
        tag_with_reason(settings.selectExpr("explode(watchlist) AS ticker"), "watched"),
        tag_with_reason(holdings, "held"),
        tag_with_reason(signals.filter(at_or_before(as_of)), "advised"),
    )


def get_training_candidates(
    holdings: DataFrame, signals: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per held or picked ticker, with its ``origin`` and a ``claim`` sort key (highest priority first)."""
    held = holdings.selectExpr(
        "ticker", "named_struct('tier', 0, 'age', 0L, 'id', account_id) AS claim"
    )
    picks = signals.filter(at_or_before(as_of)).filter("feed = 'picks'")
    picked = picks.selectExpr(
        "ticker",
        "named_struct('tier', 1, 'age', -unix_micros(time), 'id', signal_id) AS claim",
    )
    candidates = (
        held.unionByName(picked).groupBy("ticker").agg(expr("min(claim) AS claim"))
    )
    return candidates.withColumn(
        "origin", expr("if(claim.tier = 0, 'holding', 'pick')")
    )


def build_training_queue(
    holdings: DataFrame, signals: DataFrame, as_of: datetime
) -> DataFrame:
    """Rank the result of `get_training_candidates` from 1: holdings by account, then picks, newest first."""
    queue = with_global_row_number(
        get_training_candidates(holdings, signals, as_of), ["claim", "ticker"]
    )
    return queue.selectExpr("ticker", "place", "origin")
