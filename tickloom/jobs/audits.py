"""Data quality jobs for market data. They write to their own tables and never modify the source bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from tickloom.functions.times import HOUR
from tickloom.operators import bar_quality, source_trust
from tickloom.operators.consensus import median_consensus
from tickloom.operators.market_hours import Holidays
from tickloom.operators.source_trust import DriftTolerance
from tickloom.session import run_concurrently, materialize
from tickloom.sources.payloads import filter_valid_entries
from tickloom.sources.quotes import quote_entries
from tickloom.sources.warehouse import Warehouse


def audit_bars(warehouse: Warehouse, holidays: Holidays = None) -> DataFrame:
    """Split all bars into valid and quarantined sets, and list the gaps in trading hours that need a backfill.

    Returns the counts of faults and missing intervals per ticker and exchange date.
    """
    checked_bars = bar_quality.with_quality_check(warehouse.read("bars"))

    def publish_gaps() -> DataFrame:
        daily_audit = materialize(bar_quality.audit_daily_bars(checked_bars, holidays))
        warehouse["bar_gaps"].publish(daily_audit.select("ticker", inline("gaps")))
        return daily_audit.drop("gaps")

    report, _, _ = run_concurrently(
        warehouse.spark,
        publish_gaps,
        lambda: warehouse["quarantined_bars"].publish(
            checked_bars.filter("fault IS NOT NULL")
        ),
        lambda: warehouse["sound_bars"].replace_dates(
            checked_bars.filter("fault IS NULL")
        ),
    )
    return report


def downgrade_sources(
    warehouse: Warehouse,
    threshold: float = DriftTolerance.threshold,
    hours: int = 24,
    share: float = DriftTolerance.share,
) -> DataFrame:
    """Compute prices for every poll, excluding sources that drift from the consensus.

    A source is downgraded when the fraction of its readings in the last ``hours`` that deviate beyond ``threshold``
    exceeds ``share``. Also stores each source's counts and status per poll, and publishes the sources that are
    downgraded in the latest poll.
    """
    tolerance = DriftTolerance(threshold, hours * HOUR, share)
    quotes = median_consensus(filter_valid_entries(quote_entries(warehouse.payloads())))
    quotes = materialize(quotes.select("time", "ticker", "price", "deviations"))
    drift = materialize(source_trust.source_drift(quotes, tolerance))
    latest_drift = drift.filter(
        col("poll_time") == drift.select(F.max("poll_time")).scalar()
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse["source_drift"].replace_dates(drift),
        lambda: warehouse["downgraded_sources"].publish(
            latest_drift.filter("downgraded")
        ),
        lambda: warehouse["trusted_prices"].replace_dates(
            source_trust.compute_trusted_prices(quotes, drift)
        ),
    )
    return warehouse.read("trusted_prices")
