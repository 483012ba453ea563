"""Access to the tables that jobs read and write."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import between, start_of_day
from tickloom.sources.catalog import INPUT_SCHEMAS, TABLES
from tickloom.sources.files import Folder
from tickloom.sources.tables import ChangeLogTable, DatePartitionedTable, SnapshotTable


class Warehouse:
    """The catalog's tables, each stored in a subfolder of ``root``.

    ``inputs`` is an optional read-only folder of delivered tables, named ``NAME.parquet``. Reading a table that jobs
    append to returns both its delivered and appended rows. Tables in ``ignore`` start empty instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inputs: str | None = None,
        ignore: Collection[str] = (),
    ):
        self.spark = spark
        self.root = root
        self._inputs = None if inputs is None else Folder(spark, inputs)
        self._ignore = ignore
        self._tables = {}
        if self._inputs is not None and not self._inputs.exists():
            raise FileNotFoundError(f"no input folder at {inputs}")

    def __getitem__(
        self, name: str
    ) -> DatePartitionedTable | ChangeLogTable | SnapshotTable:
        if name not in self._tables:
            self._tables[name] = TABLES[name](
                self.spark, f"{self.root}/{name}", delivered=self._delivered(name)
            )
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table. The result is empty if the table has no delivered or written data."""
        return self[name].read()

    def payloads(self, since: date | None = None) -> DataFrame:
        """Read raw responses, optionally only for poll dates with a response that landed on or after ``since`` (UTC).

        Responses can land days after their poll. The whole poll is then reread so its results can be recomputed.
        """
        table = self["payloads"]
        if since is None:
            return table.read()
        return table.read_dates(
            table.dates_of(
                table.read().filter(between(start_of_day(since), None, "landed_at"))
            )
        )

    def _delivered(self, name: str) -> str | None:
        if self._inputs is None or name not in INPUT_SCHEMAS or name in self._ignore:
            return None
        location = self._inputs.child(f"{name}.parquet")
        return location.path if location.exists() else None


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, for read-only workloads."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
