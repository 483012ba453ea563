"""Maintenance jobs for the time-series tables: import, compaction and profiling."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_extract, when

from tickloom.functions.times import DAY, as_utc, utc_date
from tickloom.operators import profiling
from tickloom.session import run_concurrently, clone_session
from tickloom.sources.catalog import TABLES
from tickloom.sources.changes import PartitionChangeTracker
from tickloom.sources.files import Folder
from tickloom.sources.tables import ChangeLogTable, DatePartitionedTable
from tickloom.sources.warehouse import Warehouse, read_input

SERIES_TABLES = (
    "bars",
    "forecasts",
    "signals",
    "equity_points",
    "position_history",
    "trades",
    "training_runs",
)
# Tables monitored for freshness, mapped to the entity column to group by.
FRESHNESS_ENTITIES = {
    "bars": "ticker",
    "forecasts": "ticker",
    "equity_points": "account_id",
    "position_history": "account_id",
}
COLD_CODEC = "zstd"

_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.useV1SourceList": "",
}


@dataclass(frozen=True)
class ColdStoragePolicy:
    """The age at which a partition becomes cold, measured from the end of its date, and its clustering columns."""

    age: timedelta
    cluster_by: tuple[str, ...]


COLD_STORAGE_POLICIES = {
    "bars": ColdStoragePolicy(7 * DAY, ("ticker",)),
    "forecasts": ColdStoragePolicy(3 * DAY, ("ticker", "horizon")),
}


def import_series(warehouse: Warehouse, source: str) -> None:
    """Import bars and forecasts from the ``source`` folder into the warehouse's date-partitioned storage."""
    spark = warehouse.spark
    import_tasks = (
        partial(warehouse[name].append_new, read_input(spark, source, name))
        for name in COLD_STORAGE_POLICIES
    )
    run_concurrently(spark, *import_tasks)


def compact_series(
    warehouse: Warehouse, as_of: datetime, retain_days: int | None = None
) -> DataFrame:
    """Compress and cluster cold bar and forecast partitions, and return statistics for every stored partition.

    If ``retain_days`` is set, older partitions expire and are no longer read by any job.
    """

    def compact_table(name: str, policy: ColdStoragePolicy) -> DataFrame:
        table = warehouse[name]
        if retain_days is not None:
            table.expire_before((as_utc(as_of) - retain_days * DAY).date())
        first_warm = (as_utc(as_of) - policy.age).date()
        _compact_partitions(table, first_warm, policy.cluster_by)
        return _describe_partitions(table).selectExpr(
            f"'{name}' AS table_name",
            "data_date",
            f"data_date < DATE '{first_warm}' AS cold",
            "* EXCEPT (data_date)",
        )

    reports = run_concurrently(
        warehouse.spark,
        *(partial(compact_table, *item) for item in COLD_STORAGE_POLICIES.items()),
    )
    return reduce(DataFrame.unionByName, reports)


def compact_change_logs(warehouse: Warehouse, as_of: datetime, days: int = 3) -> None:
    """Remove superseded rows from the order and streaming tables, for dates that ended at least ``days`` days ago.

    Do not run this concurrently with writers. A partition corrected later is compacted again on the next run.
    """
    first_warm = (as_utc(as_of) - days * DAY).date()
    change_logs = [
        warehouse[name]
        for name in TABLES
        if isinstance(warehouse[name], ChangeLogTable)
    ]
    run_concurrently(
        warehouse.spark,
        *(
            partial(_compact_partitions, log, first_warm, log.keys)
            for log in change_logs
        ),
    )


def table_stats(
    warehouse: Warehouse, tables: Sequence[str] = SERIES_TABLES
) -> DataFrame:
    """Return row, date, file and byte counts for each time-series table, largest first.

    Stored partitions are counted from Parquet footers, and timestamps are scanned only in the first and last one.
    Delivered files are not partitioned by date, so all of their timestamps are scanned.
    """

    def scan_table(name: str) -> DataFrame:
        table = warehouse[name]
        days = warehouse[name].dates()
        # Footer counts for a change log would include superseded rows.
        footer_days = [] if isinstance(table, ChangeLogTable) else days[1:-1]
        df = (
            table.read_delivered().unionByName(table.read_written([days[0], days[-1]]))
            if footer_days
            else table.read()
        )
        timestamps = df.selectExpr(
            f"'{name}' AS table_name", f"{table.time_column} AS time"
        )
        if not footer_days:
            return timestamps
        footer_counts = _count_from_footers(table, footer_days).withColumn(
            "table_name", lit(name)
        )
        return timestamps.unionByName(footer_counts, allowMissingColumns=True)

    def list_file_sizes() -> DataFrame:
        files = _list_data_files(*(warehouse[name] for name in tables)).selectExpr(
            "concat(path, '/') AS path", "length"
        )
        path = col("path")
        table_name_exprs = (
            when(path.startswith(root), name)
            for name in tables
            for root in _get_root_paths(warehouse[name])
        )
        return files.select(coalesce(*table_name_exprs).alias("table_name"), "length")

    stats_inputs = run_concurrently(
        warehouse.spark,
        list_file_sizes,
        *(partial(scan_table, name) for name in tables),
    )
    return profiling.table_stats(tables, stats_inputs)


def data_freshness(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the age of the latest row per ticker or account in each monitored table."""
    reports = (
        profiling.compute_freshness(warehouse.read(name), entity, as_of).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, entity in FRESHNESS_ENTITIES.items()
    )
    return reduce(DataFrame.unionByName, reports)


def _compact_partitions(
    table: DatePartitionedTable, first_warm: date, cluster_by: Sequence[str]
) -> None:
    """Compact the partitions before ``first_warm`` that have been written to since their last compaction.

    Partition overwrites are not atomic, so the rows are backed up until the overwrite has committed.
    """
    backups = Folder(table.spark, f"{table.path}.backups")
    _restore_from_backups(table, backups)
    days = sorted(
        day
        for day in PartitionChangeTracker(table, "compaction").written_dates
        if day < first_warm
    )
    if not days:
        return
    sort_keys = ["date", *cluster_by, expr(table.time_column).desc()]
    with backups.temporary_child() as backup:
        backup.write(table.read_written(days))
        backup_df = table.spark.read.schema(table.schema).parquet(backup.path)
        clustered_df = backup_df.withColumn(
            "date", utc_date(table.time_column)
        ).repartitionByRange(*sort_keys)
        table.writer(clustered_df.sortWithinPartitions(*sort_keys), COLD_CODEC).mode(
            "overwrite"
        ).save()
    PartitionChangeTracker(table, "compaction").record(days)


def _restore_from_backups(table: DatePartitionedTable, backups: Folder) -> None:
    """Restore rows that exist only in the backup of an interrupted compaction."""
    for backup in map(backups.child, backups.names()):
        if backup.is_complete() and not backup.child("_RESTORED").exists():
            table.append_new(table.spark.read.schema(table.schema).parquet(backup.path))
            backup.mark("_RESTORED")


def _count_from_footers(table: DatePartitionedTable, days: Sequence[date]) -> DataFrame:
    """Return the ``row_count`` per ``day`` from Parquet footers. A cloned session isolates the pushdown settings."""
    session = clone_session(table.spark, _AGGREGATE_PUSHDOWN_CONF)
    reader = session.read.schema(f"{table.time_column} timestamp, date date").option(
        "basePath", table.path
    )
    counts = (
        reader.parquet(*map(table.date_path, days))
        .groupBy("date")
        .count()
        .toDF("day", "row_count")
    )
    return table.spark.createDataFrame(counts.filter("row_count > 0").toArrow())


def _describe_partitions(table: DatePartitionedTable) -> DataFrame:
    row_stats = (
        table.read_written()
        .groupBy(utc_date("time").alias("data_date"))
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT ticker) AS ticker_count"),
            expr("min(time) AS first_time"),
            expr("max(time) AS last_time"),
        )
    )
    file_stats = (
        _list_data_files(table)
        .groupBy(
            regexp_extract("path", "/date=([^/]+)/[^/]+$", 1)
            .try_cast("date")
            .alias("data_date")
        )
        .agg(expr("count(*) AS file_count"), expr("sum(length) AS size_bytes"))
    )
    return row_stats.join(file_stats, "data_date")


def _list_data_files(*tables: DatePartitionedTable) -> DataFrame:
    """List the ``path`` and ``length`` of the tables' data files without reading their content."""
    spark = tables[0].spark
    paths = [
        path
        for table in tables
        for path in (*map(table.date_path, table.dates()), table.delivered)
        if path
    ]
    if not paths:
        return spark.range(0).selectExpr("'' AS path", "0L AS length")
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
        .selectExpr("path", "length")
    )


def _get_root_paths(table: DatePartitionedTable) -> list[str]:
    folders = (
        [table.folder, Folder(table.spark, table.delivered)]
        if table.delivered
        else [table.folder]
    )
    return [f"{folder.qualified_path()}/" for folder in folders]
