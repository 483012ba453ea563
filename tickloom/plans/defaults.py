"""Default parameters and shared helpers for the predefined queries."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import new_scratch_path
from tickloom.sources.warehouse import Warehouse, read_input

AS_OF = datetime(2024, 3, 12, 18, tzinfo=UTC)
HOLIDAYS = (date(2024, 1, 1), date(2024, 1, 15), date(2024, 2, 19))


def create_empty_warehouse(
    spark: SparkSession, data_dir: str, ignore: Collection[str] = ()
) -> Warehouse:
    """Create an empty warehouse backed by the input tables in ``data_dir``."""
    return Warehouse(spark, new_scratch_path(spark), data_dir, ignore)


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named input tables and return them in the same order."""
    return [read_input(spark, data_dir, name) for name in table_names]
