"""Helpers for comparing job output with reference SQL results."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitboss.sources.schemas import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a reference query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_arrow(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to Arrow with timezone-naive UTC timestamps, matching the reference queries."""
    table = df.toArrow()
    data_types = [
        pa.timestamp("us") if pa.types.is_timestamp(column.type) else column.type
        for column in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, data_types, strict=True)))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    table = to_arrow(df.select(*columns) if columns else df)
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, *, ordered: bool = False
) -> None:
    """Assert that columns, types and rows match, tolerating floating-point error from the order of operations."""
    assert [(column.name, column.type) for column in actual.schema] == [
        (column.name, column.type) for column in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    if not ordered:
        columns_floats_last = sorted(
            actual.schema, key=lambda column: pa.types.is_floating(column.type)
        )
        sort_keys = [(column.name, "ascending") for column in columns_floats_last]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_null_safe_equal(actual[name], expected[name]))
        if mismatches.size:
            actual_row, expected_row = (
                table.slice(mismatches[0], 1).to_pylist()[0]
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs in {mismatches.size} rows, first in\n{actual_row}\ninstead of\n{expected_row}"
            )


def _null_safe_equal(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return both_null | np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-11, atol=1e-11
        )
    return both_null | pc.equal(actual, expected).fill_null(False).to_numpy()


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, *, ordered: bool = False
) -> None:
    """Assert that the DataFrame matches the query result, which must be non-empty to avoid a vacuous pass."""
    expected = run_sql(data_dir, sql)
    assert expected.num_rows > 0, "the tables hold no case for this query"
    assert_tables_equal(to_arrow(df), expected, ordered=ordered)
