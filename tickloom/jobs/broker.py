"""Jobs that ingest broker responses. ``since`` limits a run to polls with responses landed on or after that date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tickloom.operators.portfolio import history_to_positions, upsert_positions
from tickloom.operators.ranking import last_per_key
from tickloom.session import run_concurrently, materialize
from tickloom.sources.broker import (
    account_entries,
    position_entries,
    get_rejected_entries,
)
from tickloom.sources.payloads import filter_valid_entries
from tickloom.sources.warehouse import Warehouse


def sync_positions(warehouse: Warehouse, since: date | None = None) -> DataFrame:
    """Upsert polled positions into the positions table and append snapshots to the position history."""
    entries = materialize(position_entries(warehouse.payloads(since)))
    positions_table = warehouse["positions"]
    history_table = warehouse["position_history"]
    existing_positions = (
        positions_table.read()
        if positions_table.exists()
        else history_to_positions(history_table.read())
    )
    snapshots = last_per_key(
        filter_valid_entries(entries), history_table.keys, ["payload_id", "position"]
    ).withColumns(
        {
            "qty": expr("try_cast(qty AS INT)"),
            "unrealized_pl_pct": col("unrealized_plpc"),
        }
    )
    updated_positions, _, _ = run_concurrently(
        warehouse.spark,
        lambda: positions_table.publish(
            upsert_positions(existing_positions, filter_valid_entries(entries))
        ),
        lambda: history_table.append_new(snapshots),
        lambda: warehouse["rejected_positions"].append_new(
            get_rejected_entries(entries)
        ),
    )
    return updated_positions.drop("payload_id", "position")


def sync_accounts(warehouse: Warehouse, since: date | None = None) -> DataFrame:
    """Append polled account snapshots to the account history and equity points tables."""
    entries = materialize(account_entries(warehouse.payloads(since)))
    snapshots = warehouse["account_history"].conform(filter_valid_entries(entries))
    equity_points = snapshots.filter("equity_point").withColumnRenamed(
        "equity", "equity_value"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse["account_history"].append_new(snapshots),
        lambda: warehouse["equity_points"].append_new(equity_points),
        lambda: warehouse["rejected_accounts"].append_new(
            get_rejected_entries(entries)
        ),
    )
    return snapshots
