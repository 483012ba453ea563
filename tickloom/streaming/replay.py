"""Replay stored tables through a streaming job to bootstrap its tables or validate it against batch results."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from tickloom.session import run_concurrently
from tickloom.sources.warehouse import Warehouse, read_input

NUM_DELIVERIES = 3
# The column that defines each table's arrival order. Bars have no sequential ID, so they use the file row index.
ARRIVAL_ORDER = {
    "bars": "_metadata.row_index",
    "forecasts": "forecast_id",
    "payloads": "payload_id",
    "signals": "signal_id",
    "trades": "trade_id",
}


def replay_tables(
    job: Callable[..., None],
    warehouse: Warehouse,
    source: str,
    tables: Sequence[str],
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay all rows of ``tables`` from the ``source`` folder, unchanged and in arrival order, in several deliveries.

    After each delivery, ``job`` is called with the warehouse and one landing folder per table, and resumes from
    its checkpoint.
    """
    spark = warehouse.spark
    folders = [f"{warehouse.root}/landing/{table}" for table in tables]

    def split_table(table: str) -> list[DataFrame]:
        df = read_input(spark, source, table)
        arrival = expr(ARRIVAL_ORDER[table])
        quantiles = [index / num_deliveries for index in range(1, num_deliveries)]
        bounds = (
            df.select(arrival.alias("arrival")).approxQuantile(
                "arrival", quantiles, 0.01
            )
            if quantiles
            else []
        )
        delivery_index = sum(
            (when(arrival > int(bound), 1).otherwise(0) for bound in bounds), lit(0)
        )
        return [df.filter(delivery_index == index) for index in range(num_deliveries)]

    for index, chunks in enumerate(
        zip(
            *run_concurrently(spark, *(partial(split_table, table) for table in tables))
        )
    ):
        writes = (
            partial(chunk.write.parquet, f"{folder}/{index}")
            for chunk, folder in zip(chunks, folders)
        )
        run_concurrently(spark, *writes)
        job(warehouse, *folders)
