"""Helpers for comparing a DataFrame with DuckDB results computed from the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    return list(zip(*(column.to_pylist() for column in _as_arrow(table).columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort `rows` by their non-float values, nulls first."""
    return sorted(
        rows, key=lambda row: [(v is not None, v) for v in row if type(v) is not float]
    )


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples and sort them."""
    return sort_rows(collect_rows(table))


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the SQL result, within float tolerance."""
    actual, expected = _as_arrow(result), run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    if not ordered:
        keys = [
            (field.name, "ascending")
            for field in actual.schema
            if field.type != pa.float64()
        ]
        actual, expected = actual.sort_by(keys), expected.sort_by(keys)
    for actual_row, expected_row in zip(collect_rows(actual), collect_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table if isinstance(table, pa.Table) else table.toArrow()


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
