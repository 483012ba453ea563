"""Check the built-in queries against their reference SQL."""

import inspect
import json
import math
from concurrent.futures import ThreadPoolExecutor
from statistics import median

import pytest

from tests.compare import assert_same_rows, run_sql
from tickloom.plans import accounts, ingestion, market, operations, streams, trading
from tickloom.plans.cross_checks import has_sql, load_query_sql

QUERIES = {
    name: function
    for module in (streams, market, ingestion, trading, accounts, operations)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
# Maps queries with columns that SQL cannot reproduce to the reference SQL for their remaining columns.
PARTIAL_SQL_CHECKS = {
    "ingest_log": "response_outcomes",
    "series_compaction": "date_contents",
    "table_stats": "table_contents",
    "ticker_documents": "document_summaries",
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def started(request, spark, data_dir):
    """Run the selected tests' queries concurrently and yield their futures by query name.

    A single query leaves most cores idle at this scale factor.
    """
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started, name):
    return started[name].result()


@pytest.mark.parametrize("name", list(filter(has_sql, QUERIES)))
def test_query_matches_reference_sql(result, name, data_dir):
    assert result.num_rows > 0
    assert_same_rows(result, run_sql(load_query_sql(name), data_dir))


@pytest.mark.parametrize("name", PARTIAL_SQL_CHECKS)
def test_column_subset_matches_reference_sql(result, name, data_dir):
    expected = run_sql(load_query_sql(PARTIAL_SQL_CHECKS[name]), data_dir)
    assert_same_rows(result.select(expected.column_names), expected)


@pytest.mark.parametrize("name", ["stream_forecasts"])
def test_forecasts_are_close_but_not_equal_to_current_price(result, name):
    for horizon in (15, 30, 60):
        rows = [row for row in result.to_pylist() if row["horizon"] == horizon]
        assert len(rows) * 3 == result.num_rows
        assert all(math.isfinite(row["predicted_price"]) for row in rows)
        assert all(
            (row["eta"] - row["time"]).total_seconds() == 60 * horizon for row in rows
        )
        relative_changes = [
            abs(row["predicted_price"] / row["current_price"] - 1)
            for row in rows
            if row["current_price"]
        ]
        assert 0 < median(relative_changes) < 0.02


@pytest.mark.parametrize("name", ["ticker_documents"])
def test_documents_match_summary_columns(result, name):
    for row in result.to_pylist():
        document = json.loads(row["document"], parse_constant=pytest.fail)
        trade_dates = [day["trade_date"] for day in document["historical_data"]]
        assert (
            trade_dates == sorted(set(trade_dates))
            and len(trade_dates) == document["data_points"] == row["data_points"]
        )
        assert document["historical_data"][-1]["close"] == row["last_close"]
        assert (document["fundamentals"].get("sector"), len(document["news"])) == (
            row["sector"],
            row["news_count"],
        )


@pytest.mark.parametrize(
    ("name", "source", "keys", "value"),
    [
        (
            "source_deviation_quantiles",
            "source_deviation",
            "source",
            "if(source_count > 1, abs(delta_pct), NULL)",
        ),
    ],
)
def test_quantile_rank_error_is_within_half_a_percent(
    result, name, source, keys, value, data_dir
):
    reference = run_sql(
        f"""SELECT {keys}, list_sort(list({value})), count(DISTINCT ticker)
            FROM ({load_query_sql(source)}) WHERE {value} IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    groups = {
        tuple(key): (sorted_values, exact_ticker_count)
        for *key, sorted_values, exact_ticker_count in map(
            dict.values, reference.to_pylist()
        )
    }
    assert result.num_rows == len(groups)
    for *key, count, p50, p95, p99, ticker_count in map(
        dict.values, result.to_pylist()
    ):
        sorted_values, exact_ticker_count = groups[tuple(key)]
        assert count == len(sorted_values) and abs(
            ticker_count - exact_ticker_count
        ) <= max(2, 0.05 * exact_ticker_count)
        for quantile, estimate in ((0.5, p50), (0.95, p95), (0.99, p99)):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                sorted_values[min_rank - 1] - 1e-12
                <= estimate
                <= sorted_values[max_rank - 1] + 1e-12
            )


@pytest.mark.parametrize("name", ["table_stats", "series_compaction"])
def test_every_table_or_date_partition_has_files(result, name):
    assert all(
        row["file_count"] > 0 and row["size_bytes"] > 0 for row in result.to_pylist()
    )
