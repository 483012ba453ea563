"""Queries for the daily pipeline, table maintenance and data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import audits, storage
from tickloom.jobs.trading_day import run_trading_day
from tickloom.plans.defaults import AS_OF, HOLIDAYS, create_empty_warehouse
from tickloom.session import new_scratch_path
from tickloom.sources.warehouse import Warehouse


def trading_day_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline from ingestion to reporting and return each step's table and row count."""
    return run_trading_day(
        create_empty_warehouse(spark, data_dir), AS_OF, holidays=HOLIDAYS
    )


def series_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bars and forecasts partitioned by date, compact cold partitions, then read back and summarise each date."""
    warehouse = Warehouse(spark, new_scratch_path(spark))
    storage.import_series(warehouse, data_dir)
    return storage.compact_series(warehouse, AS_OF)


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, date coverage and size of each time-series table."""
    return storage.table_stats(create_empty_warehouse(spark, data_dir))


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of the latest data for each ticker and account."""
    return storage.data_freshness(create_empty_warehouse(spark, data_dir), AS_OF)


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid bars and 15-minute trading intervals without a valid bar, per ticker and exchange date."""
    return audits.audit_bars(create_empty_warehouse(spark, data_dir), HOLIDAYS)


def source_downgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each poll's price, excluding sources that deviated from consensus too often in the preceding day."""
    return audits.downgrade_sources(create_empty_warehouse(spark, data_dir))
