"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from pitchlake.sources.schemas import FEED_TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the feed tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in FEED_TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        assert actual_field.type.id == expected_field.type.id, (
            actual_field,
            expected_field,
        )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            first_mismatch = np.flatnonzero(
                ~_compare_values(actual[name], expected[name])
            )[:1]
            assert (
                not first_mismatch.size
            ), f"{name}: {actual.take(first_mismatch).to_pylist()} != {expected.take(first_mismatch).to_pylist()}"


def _sort_rows(table: pa.Table) -> pa.Table:
    exact_keys = [
        f'"{field.name}"'
        for field in table.schema
        if not pa.types.is_floating(field.type)
    ]
    rounded_keys = [
        f'round("{field.name}", 6)'
        for field in table.schema
        if pa.types.is_floating(field.type)
    ]
    with duckdb.connect() as connection:
        return pa.table(
            connection.from_arrow(table).order(", ".join(exact_keys + rounded_keys))
        )


def _compare_values(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9
        )
        return is_close | (actual.is_null().to_numpy() & expected.is_null().to_numpy())
    return np.array(
        [a == b for a, b in zip(actual.to_pylist(), expected.to_pylist(), strict=True)],
        bool,
    )
