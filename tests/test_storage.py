"""Tests for warehouse tables and their load jobs, including reruns and failure recovery."""

import json
import shutil
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.metrics import output_rows
from tests.rows import (
    DAY,
    at,
    make_bar,
    make_forecast,
    make_history_payload,
    make_payload,
    make_advisor_reply,
    make_signal,
    stopped_at,
    values,
)
from tickloom.jobs import advice, broker, quotes, rollups, storage
from tickloom.jobs import history as history_jobs
from tickloom.operators.candles import STORED_TIMEFRAMES, candles
from tickloom.sources.files import Folder
from tickloom.sources.warehouse import Warehouse


def list_files_by_date(table):
    return {
        day: sorted(Path(table.date_path(day)).glob("*.parquet"))
        for day in table.dates()
    }


def test_missing_input_dir_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path), str(tmp_path / "misspelt"))


def test_append_new_skips_existing_keys(warehouse_with, frame):
    bars = warehouse_with(bars=[make_bar(0, 1.0)])["bars"]
    bars.append_new(frame("bars", [make_bar(0, 2.0), make_bar(DAY, 2.0)]))
    bars.append_new(frame("bars", [make_bar(DAY, 3.0), make_bar(1, 3.0)]))
    bars.append_new(frame("bars", []))
    assert values(bars.read(), "time", "close") == [
        (at(0), 1),
        (at(1), 3),
        (at(DAY), 2),
    ]


def test_uncommitted_output_from_killed_run_is_not_published(
    warehouse_with, frame, deliver
):
    bars = warehouse_with()["bars"]
    deliver(
        Path(
            bars.path,
            "_temporary/0/task_1_0001_m_000000/date=2024-03-12/part-0.parquet",
        ),
        "bars",
        [make_bar(0, 1.0)],
    )
    bars.append_new(frame("bars", [make_bar(0, 1.0)]))
    assert bars.read().count() == 1


def test_failed_publish_preserves_previous_version(
    spark, warehouse_with, frame, deliver
):
    universe = warehouse_with()["universe"]
    universe.publish(frame("ticker string", [("A",)]))
    with pytest.raises(Exception, match="half way"):
        universe.publish(spark.range(1).selectExpr("raise_error('half way') AS ticker"))
    deliver(
        Path(universe.path, "version-000000009/part-0.parquet"),
        "ticker string",
        [("uncommitted",)],
    )
    assert values(universe.read(), "ticker") == ["A"]
    assert values(
        universe.publish(universe.read().selectExpr("ticker || 'B' AS ticker")),
        "ticker",
    ) == ["AB"]


def test_ingestion_is_idempotent(warehouse_with):
    # All payloads, including the chat reply, are synthetic test data.
    warehouse = warehouse_with(
        payloads=[
            make_payload(1, "quote", "flatfeed", {"c": 2}),
            make_payload(2, "quote", "flatfeed", {"c": 3}, minutes=5),
            make_payload(3, "quote", "flatfeed", "", ticker="B"),
            make_payload(
                4,
                "positions",
                "broker",
                [{"symbol": "A", "qty": "2"}, {"qty": 1}],
                account_id=1,
            ),
            make_payload(5, "account", "broker", {"equity": "7"}, account_id=1),
            make_advisor_reply(
                6, "picks", json.dumps([{"ticker": "n", "gain": 1, "sentiment": 1}] * 2)
            ),
            make_advisor_reply(7, "sentiment", "Nothing today."),
        ],
        bars=[make_bar(0, 1.0)],
        signals=[make_signal(41, 0)],
        position_history=[(1, at(0), "A", None, 1), (1, at(-9), "OLD", None, 1)],
    )
    for _ in range(2):
        for job in (
            quotes.ingest_quotes,
            broker.sync_positions,
            broker.sync_accounts,
            advice.ingest_advice,
        ):
            job(warehouse)
    expected = {
        ("bars", "close"): [1, 3],
        ("latest_quotes", "price"): [3],
        ("source_stats", "served", "failed"): [(1, 0), (1, 1)],
        ("ingest_log", "status"): ["failed_all", "ok", "ok", "parse_error"],
        ("positions", "ticker", "qty", "origin"): [
            ("A", 2, "payload"),
            ("OLD", 1, "stored"),
        ],
        ("position_history", "ticker"): ["A", "OLD"],
        ("rejected_positions", "item_no", "reason"): [(2, "no_symbol")],
        ("equity_points", "equity_value"): [7],
        ("signals", "signal_id", "ticker"): [(41, "A"), (42, "N"), (43, "N")],
        ("advice_log", "payload_id", "record_count"): [(6, 2), (7, 0)],
        ("universe", "ticker", "advised"): [("N", True)],
    }
    for (table, *columns), rows in expected.items():
        assert values(warehouse.read(table), *columns) == rows, table


def test_next_run_loads_payloads_arriving_a_day_late(warehouse_with, frame):
    warehouse, today = warehouse_with(), at(0).date()
    on_time_payloads = [
        make_payload(1, "quote", "flatfeed", {"c": 1}, minutes=-DAY),
        make_payload(2, "batch", "flatfeed", {"c": 5}),
    ]
    warehouse["payloads"].append(
        frame(
            "payloads",
            [
                *on_time_payloads,
                make_payload(0, "quote", "flatfeed", {"c": 9}, minutes=-5 * DAY),
            ],
        )
    )
    quotes.merge_batch_quotes(warehouse, today)
    late_payloads = [
        make_payload(3, "quote", "flatfeed", {"c": 2}, "B", -DAY),
        make_payload(4, "batch", "flatfeed", {"c": 7}, minutes=-DAY),
    ]
    warehouse["payloads"].append(
        frame("payloads", [{**row, "landed_at": at(DAY)} for row in late_payloads])
    )
    for job in (quotes.ingest_quotes, quotes.merge_batch_quotes):
        job(warehouse, at(DAY).date())
    assert values(warehouse.read("bars"), "close") == [1, 2]
    assert values(warehouse.read("source_stats"), "served") == [2]
    assert values(warehouse.read("batch_quotes"), "price") == [5]


def test_upsert_keeps_latest_revision_despite_clock_skew(warehouse_with, frame):
    table = warehouse_with()["live_trade_stats"]
    for count, clock_ns in ((1, 2000), (2, 1000)):
        with patch("time.time_ns", return_value=clock_ns):
            table.upsert(frame(table.schema, [(1, at(0).date(), count, 0.0, at(0))]))
    assert values(table.read(), "trade_count") == [2]


def test_compacted_change_log_keeps_only_current_rows_and_accepts_upserts(
    spark, warehouse_with, frame
):
    warehouse = warehouse_with()
    table = warehouse["live_trade_stats"]

    def make_trade_stats(count, *account_ids):
        return frame(
            table.schema,
            [
                (account_id, at(0).date(), count, 0.0, at(0))
                for account_id in account_ids
            ],
        )

    table.upsert(make_trade_stats(1, 1, 2, 3))
    table.replace(make_trade_stats(1, 2, 3), make_trade_stats(2, 2))
    storage.compact_change_logs(warehouse, at(4 * DAY))
    assert values(spark.read.parquet(table.path), "account_id", "trade_count") == [
        (1, 1),
        (2, 2),
    ]
    table.upsert(make_trade_stats(3, 1))
    assert values(table.read(), "account_id", "trade_count") == [(1, 3), (2, 2)]


def test_backfill_merges_per_bar_and_uses_daily_bars_only_for_sparse_history(
    warehouse_with,
):
    payloads = [
        make_history_payload(1, {0: 2, 1: 2, 2: 2}, "listfeed"),
        make_history_payload(2, {1: 3}),
        make_history_payload(3, {0: 4}, "keyedfeed"),
    ]
    payloads += [
        make_history_payload(4, dict.fromkeys(range(-100, 0), 5), ticker="B"),
        make_history_payload(5, {0: 6}, "keyedfeed", "B"),
    ]
    payloads += [
        make_payload(6, "history", "listfeed", None, "C", http_status=None),
        make_history_payload(7, {0: 7}, ticker="UNASKED"),
    ]
    warehouse = warehouse_with(payloads=payloads, bars=[make_bar(0, 1.0)])
    for _ in range(2):
        history_jobs.backfill_history(warehouse, at(9), tickers=["A", "B", "C"])
    assert values(warehouse.read("bars"), "close") == [1, 2, 3, 4, *[5] * 100]
    assert values(
        warehouse.read("history_log").filter("ticker != 'B'"),
        "source",
        "status",
        "offered",
        "inserted",
    ) == [
        ("*", "failed_all", 0, 0),
        ("flatfeed", "ok", 1, 1),
        ("keyedfeed", "ok", 1, 1),
        ("listfeed", "exception", 0, 0),
        ("listfeed", "ok", 3, 1),
    ]


def test_refresh_rewrites_only_partitions_with_new_bars(warehouse_with, frame):
    warehouse = warehouse_with(
        bars=[make_bar(days * DAY, 1.0) for days in (-2, -1, 0)],
        payloads=[make_history_payload(1, {0: 9, 1: 2})],
    )
    rollups.build_rollups(warehouse)
    files_before = list_files_by_date(warehouse["candles_1day"])
    with stopped_at(warehouse["bars"], "append"):
        rollups.load_late_history(warehouse, at(9))
    assert (
        values(
            rollups.load_late_history(warehouse, at(9)),
            "close",
            "bar_count",
            "late_count",
        )
        == [(2, 2, 1)] * 3
    )
    warehouse["bars"].append(frame("bars", [make_bar(1 - DAY, 5.0)]))
    assert values(rollups.refresh_stale_rollups(warehouse), "close") == [5] * 3
    files_after = list_files_by_date(warehouse["candles_1day"])
    assert [day for day in files_before if files_before[day] == files_after[day]] == [
        date(2024, 3, 10)
    ]
    for timeframe in STORED_TIMEFRAMES:
        assert values(warehouse.read(f"candles_{timeframe}")) == values(
            candles(warehouse.read("bars"), timeframe)
        )


def test_late_bars_merge_into_candles_once_without_reading_stored_bars(
    warehouse_with, frame
):
    warehouse = warehouse_with()
    bars = warehouse["bars"]

    def make_flat_bar(minutes, price):
        return make_bar(minutes, price, open=price, high=price, low=price, volume=1)

    def append_and_refresh(*rows):
        bars.append(frame("bars", rows))
        rollups.refresh_stale_rollups(warehouse)

    def assert_candles_match_full_rebuild():
        for timeframe in STORED_TIMEFRAMES:
            assert values(warehouse.read(f"candles_{timeframe}")) == values(
                candles(bars.read(), timeframe)
            )

    bars.append(
        frame(
            "bars",
            [
                make_flat_bar(5, 2.0),
                make_flat_bar(9, 3.0),
                make_flat_bar(20, 4.0),
                make_bar(5, 7.0, "B"),
            ],
        )
    )
    rollups.build_rollups(warehouse)
    with patch.object(
        bars, "read_written", side_effect=AssertionError("stored bars were read")
    ):
        append_and_refresh(make_flat_bar(1, None), make_flat_bar(7, 9.0))
        append_and_refresh(make_flat_bar(25, 1.0))
    assert_candles_match_full_rebuild()
    with stopped_at(warehouse["candles_1hour"], "replace_dates"):
        append_and_refresh(make_flat_bar(8, 6.0))
    append_and_refresh(make_flat_bar(10, 8.0), make_flat_bar(-DAY, 5.0))
    assert_candles_match_full_rebuild()

    bars.append(frame("bars", [make_flat_bar(11, 2.5)]))
    rollups.refresh_rollups(warehouse, at(0).date(), at(0).date())
    append_and_refresh(make_flat_bar(12, 3.5))
    assert_candles_match_full_rebuild()
    storage.compact_series(warehouse, at(9 * DAY))
    append_and_refresh(make_flat_bar(13, 4.5))
    assert_candles_match_full_rebuild()

    def list_with_concurrent_append(
        folder, since, original_added_since=Folder.added_since
    ):
        bars.append(frame("bars", [make_flat_bar(3, 0.5)]))
        return original_added_since(folder, since)

    with patch.object(Folder, "added_since", list_with_concurrent_append):
        append_and_refresh(make_flat_bar(14, 5.5))
    rollups.refresh_stale_rollups(warehouse)
    assert_candles_match_full_rebuild()


def test_rollup_parallelism_scales_with_candle_count(
    spark, warehouse_with, monkeypatch
):
    buckets = range(20 * (10 + spark.sparkContext.defaultParallelism))
    warehouse = warehouse_with(
        bars=[make_bar(15 * step, float(step), volume=1) for step in buckets]
        + [make_bar(1, 5.0)]
    )
    table = warehouse["candles_15min"]
    monkeypatch.setattr("tickloom.operators.candles.CANDLES_PER_TASK", 20)
    with patch.object(
        table, "replace_dates", wraps=table.replace_dates
    ) as replace_dates_spy:
        rollups.refresh_stale_rollups(warehouse)
    for timeframe in STORED_TIMEFRAMES:
        assert values(warehouse.read(f"candles_{timeframe}")) == values(
            candles(warehouse.read("bars"), timeframe)
        )
    rows_per_task = (
        replace_dates_spy.call_args.args[0]
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(values(rows_per_task, "count")) < len(buckets) / 5


def test_table_stats_reads_row_counts_from_parquet_footers(
    spark, warehouse_with, frame
):
    warehouse = warehouse_with(
        bars=[make_bar(-5 * DAY, 1.0, "B"), make_bar(-20 * DAY, 1.0, "B")]
    )
    rows = [
        make_bar(minutes - days * DAY, 1.0)
        for days in range(10)
        for minutes in range(100)
    ]
    warehouse["bars"].append(frame("bars", rows))
    warehouse["signals"].append(
        frame("signals", [make_signal(1, 0), make_signal(2, -3 * DAY)])
    )
    warehouse["signals"].expire_before(at(-DAY).date())
    with output_rows(spark, "Scan") as scan_counts:
        stats = values(
            storage.table_stats(warehouse).filter("row_count > 0").drop("size_bytes")
        )
    assert stats == [
        ("bars", 1002, 11, at(-20 * DAY), at(99), 11, 1),
        ("signals", 1, 1, at(0), at(0), 1, 2),
    ]
    assert 200 < sum(scan_counts) < 300


def test_compaction_recovers_from_interrupted_overwrite(warehouse_with, frame):
    warehouse = warehouse_with()
    table = warehouse["bars"]
    for ticker in "BA":
        table.append(
            frame(
                "bars",
                [
                    make_bar(days * DAY + step, 1.0, ticker)
                    for days in (-9, -8, -7)
                    for step in (0, 1)
                ],
            )
        )
    warehouse["forecasts"].append(
        frame("forecasts", [make_forecast(1, -4 * DAY, None, horizon=None)])
    )
    original_rows = values(table.read())
    files_before = list_files_by_date(table)
    with stopped_at(table, "writer"):
        storage.compact_series(warehouse, at(0))
    shutil.rmtree(table.date_path(date(2024, 3, 3)))
    report = storage.compact_series(warehouse, at(0))
    assert values(report, "table_name", "day(data_date)", "cold", "row_count") == [
        *(("bars", day, day < 5, 4) for day in (3, 4, 5)),
        ("forecasts", 8, True, 1),
    ]
    files_after = list_files_by_date(table)
    assert (
        values(table.read()) == original_rows
        and files_after[date(2024, 3, 5)] == files_before[date(2024, 3, 5)]
    )
    (compacted_file,) = files_after[date(2024, 3, 4)]
    assert pq.read_metadata(compacted_file).row_group(0).column(0).compression == "ZSTD"
    stored_keys = [
        (row["ticker"], row["time"].minute)
        for row in pq.read_table(compacted_file).to_pylist()
    ]
    assert stored_keys == [("A", 1), ("A", 0), ("B", 1), ("B", 0)]
    storage.compact_series(warehouse, at(0), retain_days=8)
    assert list_files_by_date(table) == {
        day: files for day, files in files_after.items() if day.day > 3
    }
