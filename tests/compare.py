"""Helpers for comparing Spark results with DuckDB reference queries."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.sources.catalog import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order and float rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    order = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    actual, expected = (
        table.sort_by([(field.name, "ascending") for field in order])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_timestamp(actual_col.type):
            actual_col = actual_col.cast(expected_col.type)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )
        assert not mismatches.size, (
            name,
            *(table.take(mismatches[:1]).to_pylist() for table in (actual, expected)),
        )
