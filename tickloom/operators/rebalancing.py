"""Proposing the orders that bring each account back to a few holdings of limited weight.

Recommended tickers are ranked once for everyone. An account works out which places in that ranking are open to it
and looks up only those, so accounts are never paired with all recommendations.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_set, expr, isnan

from tickloom.functions.times import up_to
from tickloom.operators.joins import fan_out_join
from tickloom.operators.ranking import last_per_key, number_all
from tickloom.session import materialize


@dataclass(frozen=True)
class Targets:
    """A holding whose weight is over ``max_weight`` by more than ``drift`` is trimmed back to it.

    An account with fewer than ``positions`` holdings buys tickers recommended with ``min_score`` or more, each up to
    that weight, from its cash beyond the ``cash_reserve``.
    """

    max_weight: float = 0.2
    drift: float = 0.05
    positions: int = 5
    min_score: float = 0.85
    cash_reserve: float = 5000

    def __post_init__(self):
        if (
            not 0 < self.max_weight <= 1
            or min(self.drift, self.positions, self.cash_reserve) < 0
        ):
            raise ValueError(
                "max_weight must be a positive fraction, and no other target may be negative"
            )


def rebalancing_orders(
    settings: DataFrame,
    held: DataFrame,
    cash: DataFrame,
    bars: DataFrame,
    signals: DataFrame,
    as_of: datetime,
    targets: Targets = Targets(),
) -> DataFrame:
    """One proposal per account and ticker to 'trim' or 'diversify', with its ``price`` and the account's ``worth``.

    Worth is cash plus the absolute value of the holdings at the newest positive closes, and accounts without any are
    left alone. Tickers without such a close are never traded, but still take up a position.
    """
    closes = bars.filter(up_to(as_of)).filter("close > 0 AND NOT isnan(close)")
    prices = materialize(
        closes.groupBy("ticker").agg(expr("max_by(close, time) AS price"))
    )
    positions = held.filter("qty != 0").selectExpr(
        "account_id", "ticker", "side", "abs(bigint(qty)) AS shares"
    )
    positions = materialize(positions.join(prices, "ticker", "left"))
    totals = positions.groupBy("account_id").agg(
        expr("count(*) AS held"), expr("sum(shares * price) AS invested")
    )
    accounts = (
        settings.join(totals, "account_id", "left")
        .join(cash, "account_id", "left")
        .selectExpr(
            "account_id",
            "excluded_tickers",
            f"int({targets.positions} - coalesce(held, 0)) AS vacancies",
            f"coalesce(cash, 0) - {targets.cash_reserve!r}D AS spendable",
            "coalesce(cash, 0) + coalesce(invested, 0) AS worth",
        )
    )
    accounts = materialize(accounts.filter("worth > 0 AND NOT isnan(worth)"))

    most = f"{targets.max_weight!r}D * worth"
    trims = (
        positions.join(accounts.select("account_id", "worth"), "account_id")
        .filter(
            f"round(shares * price / worth, 9) > {round(targets.max_weight + targets.drift, 9)!r}D"
        )
        .withColumn("side", expr("if(side = 'short', 'buy', 'sell')"))
        .selectExpr("*", "'trim' AS reason", f"shares - {_shares_for(most)} AS qty")
    )
    buys = _picks(
        accounts.filter("vacancies > 0"),
        positions,
        _ranking(signals, prices, as_of, targets),
    ).selectExpr(
        "*",
        "'buy' AS side",
        "'diversify' AS reason",
        f"{_shares_for(f'least({most}, spendable / vacancies)')} AS qty",
    )
    columns = "account_id", "ticker", "side", "reason", "qty", "price", "worth"
    return trims.select(*columns).unionByName(buys.select(*columns)).filter("qty > 0")


def _shares_for(amount: str) -> str:
    """SQL for the whole shares that an amount buys. Rounding first keeps 2.9999999999999996 from becoming 2."""
    return f"floor(round({amount} / price, 9))"


def _ranking(
    signals: DataFrame, prices: DataFrame, as_of: datetime, targets: Targets
) -> DataFrame:
    """The priced tickers whose newest recommendation is good enough, with their ``place`` from the best."""
    advised = signals.filter(up_to(as_of)).filter("feed = 'recommendations'")
    newest = last_per_key(advised, ["ticker"], ["time", "signal_id"])
    good = newest.filter((col("score") >= targets.min_score) & ~isnan("score")).join(
        prices, "ticker"
    )
    return materialize(
        number_all(
            good.selectExpr("ticker", "price", "-score AS doubt"), ["doubt", "ticker"]
        )
    )


def _picks(buyers: DataFrame, positions: DataFrame, ranking: DataFrame) -> DataFrame:
    """Each buyer with the best tickers that it neither holds nor excludes, one for each of its vacancies."""
    excluded = buyers.selectExpr("account_id", "explode(excluded_tickers) AS ticker")
    barred = excluded.unionByName(
        positions.join(buyers, "account_id", "left_semi").select(excluded.columns)
    )
    closed = (
        barred.join(ranking, "ticker")
        .groupBy("account_id")
        .agg(collect_set("place").alias("closed"))
    )
    open_places = "slice(array_except(sequence(1L, vacancies + size(closed)), closed), 1, vacancies)"
    wanted = (
        buyers.join(closed, "account_id", "left")
        .withColumn("closed", coalesce("closed", array()))
        .selectExpr(
            "account_id",
            "vacancies",
            "spendable",
            "worth",
            f"explode({open_places}) AS place",
        )
    )
    return fan_out_join(materialize(wanted), ranking, "place")
