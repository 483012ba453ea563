"""Three Parquet table types that make it safe to rerun an interrupted job.

* `DatePartitionedTable`: history partitioned by UTC date. Idempotent appends skip existing keys.
* `ChangeLogTable`: history that supports updates. Changes are appended and reads return the latest revision.
* `SnapshotTable`: current state. Each version is a new folder, and reads use the latest complete one. When an upstream
  system keeps delivering the state, an `OverlaySnapshotTable` applies the jobs' changes on top of its latest delivery.

Each table supports one writer at a time. It may be seeded from delivered input files, which are read-only.
"""

import random
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.types import StructType

from tickloom.functions.times import as_utc, between, on_dates, utc_date
from tickloom.operators.ranking import first_per_key, last_per_key
from tickloom.session import from_records
from tickloom.sources.files import Folder

# Small pages make column index pruning more selective, and a Bloom filter lets readers skip row groups whose
# cardinality is too high for dictionary encoding.
_PAGE_ROWS, _BLOOM_FILTER_VALUES = 2048, 200_000


@dataclass
class Table:
    """A storage path with a DDL schema and the non-null key columns that identify a row."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    delivered: str | None = None

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def types(self) -> dict[str, str]:
        """Mapping of column name to data type, in schema order."""
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Cast ``df`` to the table schema, filling missing columns with null, and append ``extra_exprs``."""
        input_columns = set(df.columns)
        cast_exprs = (
            f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in self.types.items()
        )
        return df.selectExpr(*cast_exprs, *extra_exprs)

    def empty(self) -> DataFrame:
        return self.conform(self.spark.range(0)).limit(0)

    def read_delivered(self) -> DataFrame:
        """Read the delivered input files that seed the table."""
        if self.delivered is None:
            return self.empty()
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.delivered)
            .selectExpr(*self.types)
        )


@dataclass
class SnapshotTable(Table):
    """A versioned table that is fully replaced on each write. An interrupted write leaves the prior version current."""

    file_format: str = "parquet"

    def current_path(self) -> str | None:
        """Return the path of the latest complete version, if any."""
        versions = (
            self.folder.child(name) for name in reversed(self.folder.names("version-"))
        )
        return next(
            (version.path for version in versions if version.is_complete()), None
        )

    def exists(self) -> bool:
        return self.delivered is not None or self.current_path() is not None

    def stamp(self) -> str:
        """Return a fingerprint that changes whenever the table's contents change."""
        path = self.current_path() or self.delivered
        return (
            "empty"
            if path is None
            else f"{path.rpartition('/')[2]}-{Folder(self.spark, path).delivery_stamp()}"
        )

    def read(self) -> DataFrame:
        path = self.current_path()
        return self.read_delivered() if path is None else self._read_version(path)

    def publish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version and return the stored rows. ``df`` may be derived from this table."""
        existing_versions = [
            int(name.removeprefix("version-")) for name in self.folder.names("version-")
        ]
        version = self.folder.child(
            f"version-{max(existing_versions, default=0) + 1:09d}"
        )
        version.write(self.conform(df), self.file_format)
        return self._read_version(version.path)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Merge ``df`` into the current rows by key and publish the result."""
        if not self.exists():
            return self.publish(df)
        combined_df = self.conform(df, "true AS _new").unionByName(
            self.conform(self.read(), "false AS _new")
        )
        return self.publish(last_per_key(combined_df, self.keys, ["_new"]))

    def _read_version(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).format(self.file_format).load(path)


@dataclass
class OverlaySnapshotTable(SnapshotTable):
    """A snapshot that tracks upstream deliveries and stores the jobs' changes to ``amendable`` columns separately.

    An amendment applies as long as its row is still delivered and satisfies the SQL predicate ``holds_while``.
    """

    amendable: Sequence[str] = ()
    holds_while: str = "true"

    @cached_property
    def amendments(self) -> SnapshotTable:
        schema = ", ".join(
            f"{name} {self.types[name]}" for name in (*self.keys, *self.amendable)
        )
        return SnapshotTable(self.spark, f"{self.path}.amendments", schema, self.keys)

    def read(self) -> DataFrame:
        base_df = super().read()
        if not self.amendments.exists():
            return base_df
        changes_df = self.amendments.read().select(
            *self.keys, struct(*self.amendable).alias("_new")
        )
        condition = f"_new IS NOT NULL AND ({self.holds_while})"
        amended_columns = {
            name: expr(f"if({condition}, _new.{name}, {name})")
            for name in self.amendable
        }
        return (
            base_df.join(changes_df, list(self.keys), "left")
            .withColumns(amended_columns)
            .select(base_df.columns)
        )

    def publish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version that supersedes any delivery, and clear all amendments."""
        published_df = super().publish(df)
        if self.amendments.exists():
            self.amendments.publish(self.amendments.empty())
        return published_df


@dataclass
class DatePartitionedTable(Table):
    """A table partitioned by the UTC date of ``time_column``. Reads list only the partitions they need.

    If ``lookup`` is set, files are sorted and indexed by that column so that filters on it skip most pages.
    """

    time_column: str = "time"
    lookup: str | None = None

    def dates(self) -> list[date]:
        """Return the unexpired partition dates written by jobs, in ascending order."""
        names = self.folder.names()
        retention_start = max(
            _parse_partition_dates("_kept-from-", names), default=date.min
        )
        return [
            day
            for day in _parse_partition_dates("date=", names)
            if day >= retention_start
        ]

    def date_path(self, day: date) -> str:
        return f"{self.path}/date={day}"

    def exists(self) -> bool:
        return self.delivered is not None or bool(self.dates())

    def read(
        self,
        start: datetime | str | None = None,
        end: datetime | str | None = None,
        skip: Collection[date] = (),
    ) -> DataFrame:
        """Read the rows in an inclusive time range (unbounded by default), excluding the dates in ``skip``."""
        condition = between(start, end, self.time_column)
        if skip:
            condition &= ~on_dates(skip, self.time_column)
        start_date = date.min if start is None else as_utc(start).date()
        end_date = date.max if end is None else as_utc(end).date()
        days = [
            day
            for day in self.dates()
            if start_date <= day <= end_date and day not in skip
        ]
        return self._with_delivered(days).filter(condition)

    def read_dates(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given UTC dates."""
        df = self._with_delivered([day for day in self.dates() if day in days])
        return (
            df
            if self.delivered is None
            else df.filter(on_dates(days, self.time_column))
        )

    def read_written(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the rows written by jobs, optionally limited to a subset of the table's `dates`."""
        days = self.dates() if days is None else days
        return self._scan(days, self.schema) if days else self.empty()

    def dates_of(self, df: DataFrame) -> set[date]:
        """Return the distinct partition dates of the rows in ``df``."""
        return {
            day for (day,) in df.select(utc_date(self.time_column)).distinct().collect()
        }

    def unseen(self, df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table. Only the dates present in ``df`` are checked."""
        if not self.exists():
            return df
        return df.join(
            self.read_dates(self.dates_of(df)), list(keys or self.keys), "left_anti"
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without checking for duplicate keys."""
        self.writer(self._by_date(self.conform(df))).mode("append").save()

    def append_new(self, df: DataFrame) -> None:
        """Append the rows of ``df`` whose keys are not in the table (first write wins)."""
        self.append(self.unseen(df))

    def append_distinct(self, df: DataFrame) -> None:
        """Like `append_new`, but also deduplicate ``df`` by key. Deduplication and file sorting share one shuffle."""
        existing_df = (
            self.read_dates(self.dates_of(df)) if self.exists() else self.empty()
        )
        existing_df = existing_df.selectExpr(*self.keys, "false AS _new").dropna()
        combined_df = self.conform(df, "true AS _new").unionByName(
            existing_df, allowMissingColumns=True
        )
        deduped_df = first_per_key(
            self.in_date_order(combined_df), ["date", *self.keys], ["_new"]
        )
        new_df = self.conform(deduped_df.filter("_new"), "date").sortWithinPartitions(
            "date", *self.keys
        )
        self.writer(new_df).mode("append").save()

    def in_date_order(self, df: DataFrame) -> DataFrame:
        """Add ``date`` and range-partition by date and keys, so grouping on them and writing need no extra shuffle."""
        return df.withColumn("date", utc_date(self.time_column)).repartitionByRange(
            "date", *self.keys
        )

    def append_records(self, *records: Mapping[str, object]) -> None:
        """Append a few in-memory records, such as a run status, using `append_new`."""
        self.append_new(from_records(self.spark, self.schema, records))

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df``. Intended for tables that can be rebuilt."""
        self.writer(self._by_date(self.conform(df))).mode("overwrite").save()

    def expire_before(self, day: date) -> None:
        """Exclude written partitions before ``day`` from all reads. Deleting their files is up to the storage owner."""
        self.folder.mark(f"_kept-from-{day}")

    def writer(
        self, partitioned_df: DataFrame, compression: str = "snappy"
    ) -> DataFrameWriter:
        """Return a writer for this table. The input must already have its ``date`` column and final sort order."""
        index_options = {
            "parquet.page.row.count.limit": _PAGE_ROWS,
            f"parquet.bloom.filter.enabled#{self.lookup}": True,
            f"parquet.bloom.filter.expected.ndv#{self.lookup}": _BLOOM_FILTER_VALUES,
        }
        return (
            partitioned_df.write.format("parquet")
            .partitionBy("date")
            .options(**(index_options if self.lookup else {}))
            .options(
                path=self.path,
                compression=compression,
                partitionOverwriteMode="dynamic",
            )
            # Use a random attempt ID: with a shared one, the commit would include task output left by a killed run.
            .option(
                "mapreduce.job.application.attempt.id",
                random.SystemRandom().randrange(1, 2**31),
            )
        )

    def _by_date(self, df: DataFrame) -> DataFrame:
        """Rebalance by date to avoid small files. Oversized dates are split across several files."""
        rebalanced = df.withColumn("date", utc_date(self.time_column)).hint(
            "rebalance", "date"
        )
        return (
            rebalanced.sortWithinPartitions("date", self.lookup, self.time_column)
            if self.lookup
            else rebalanced
        )

    def _scan(self, days: Sequence[date], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self.date_path, days))

    def _with_delivered(self, days: Sequence[date]) -> DataFrame:
        if self.delivered is None:
            return self.read_written(days)
        delivered_df = self.read_delivered()
        return (
            delivered_df.unionByName(self.read_written(days)) if days else delivered_df
        )


@dataclass
class ChangeLogTable(DatePartitionedTable):
    """A date-partitioned, merge-on-read table. Updates and deletes write only the affected rows."""

    def read_written(self, days: Sequence[date] | None = None) -> DataFrame:
        days = self.dates() if days is None else days
        if not days:
            return self.empty()
        latest_df = last_per_key(self._revisions(days), self.keys, ["revision"])
        return latest_df.filter("withdrawn IS NOT TRUE").drop("revision", "withdrawn")

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same keys."""
        self._revise(self.conform(df, "false AS withdrawn"))

    def replace(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Upsert ``new_df`` and write tombstones for the keys that appear only in ``old_df``."""
        combined_df = self.conform(
            new_df, "false AS withdrawn", "1 AS _rank"
        ).unionByName(self.conform(old_df, "true AS withdrawn", "0 AS _rank"))
        self._revise(last_per_key(combined_df, self.keys, ["_rank"]).drop("_rank"))

    def restate(self, df: DataFrame, days: Collection[date]) -> DataFrame:
        """Upsert ``df``, whose rows must fall on ``days``, and return all stored rows for those dates.

        If ``df`` has a ``date`` column, it is assumed to be partitioned by `in_date_order` and is not reshuffled. If
        it replaces every existing row, reading the result back needs no shuffle either.
        """
        previous_df = self.read_dates(days)
        revision = self._claim_revision()
        metadata = "false AS withdrawn", f"{revision}L AS revision"
        has_date = "date" in df.columns
        changes_df = (
            self.conform(df, *metadata, "date")
            if has_date
            else self._by_date(self.conform(df, *metadata))
        )
        self.writer(changes_df).mode("append").save()
        written_days = [day for day in self.dates() if day in days]
        if not written_days:
            return self.empty()
        new_df = self.conform(
            self._revisions(written_days).filter(f"revision = {revision}")
        )
        return (
            new_df
            if previous_df.join(new_df, list(self.keys), "left_anti").isEmpty()
            else self.read_dates(days)
        )

    def _revisions(self, days: Sequence[date]) -> DataFrame:
        return self._scan(days, f"{self.schema}, revision bigint, withdrawn boolean")

    def _revise(self, changes_df: DataFrame) -> None:
        revision = lit(self._claim_revision()).cast("long")
        self.writer(self._by_date(changes_df.withColumn("revision", revision))).mode(
            "append"
        ).save()

    def _claim_revision(self) -> int:
        """Reserve the next revision number before writing its rows, so a crash or clock skew cannot cause reuse."""
        revisions_folder = self.folder.child("_revisions")
        revision = revisions_folder.count() + 1
        revisions_folder.mark(str(revision))
        return revision


def _parse_partition_dates(prefix: str, names: Sequence[str]) -> list[date]:
    return [
        date.fromisoformat(name.removeprefix(prefix))
        for name in names
        if name.startswith(prefix)
    ]
