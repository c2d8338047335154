"""Helpers for comparing a DataFrame with the result of a reference SQL query."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    sort_columns = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    return table.sort_by([(column.name, "ascending") for column in sort_columns])


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, empty: bool = False
) -> None:
    """Assert that columns, types and rows match, including duplicates. Only floats are compared with a tolerance."""
    actual, expected = df.toArrow(), connect(data_dir).sql(sql).to_arrow_table()
    assert [(column.name, column.type) for column in actual.schema] == [
        (column.name, column.type) for column in expected.schema
    ], f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    assert (
        actual.num_rows == 0
    ) == empty, "the comparison was meant to be on other rows than these"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            actual_row, expected_row = next(
                (a, e)
                for a, e in zip(actual.to_pylist(), expected.to_pylist())
                if a[name] != e[name]
            )
            raise AssertionError(
                f"first difference in {name}:\n{actual_row}\nis not\n{expected_row}"
            )
