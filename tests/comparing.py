"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def records(table) -> list[dict]:
    """Convert a Spark DataFrame or an Arrow table to a list of dicts."""
    return (table if isinstance(table, pa.Table) else table.toArrow()).to_pylist()


def run_sql(warehouse: str, sql: str) -> pa.Table:
    """Run a DuckDB query with every warehouse table registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(warehouse).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    """Assert that two tables or lists of dicts have the same rows in any order, including duplicates."""
    actual_rows, expected_rows = (
        sorted(data if isinstance(data, list) else records(data), key=_row_sort_key)
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row.keys() == expected_row.keys()
        mismatched_cols = [
            name
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ: {actual_row} instead of {expected_row}"


def _row_sort_key(row: dict) -> tuple:
    cells = [row[name] for name in sorted(row)]
    exact_key = repr([cell for cell in cells if not isinstance(cell, (float, list))])
    return exact_key, [_format_cell(cell) for cell in cells]


def _format_cell(cell) -> str:
    if isinstance(cell, list):
        return repr(list(map(_format_cell, cell)))
    return f"{cell + 0.0:.7g}" if isinstance(cell, float) else repr(cell)


def _is_close(found, wanted) -> bool:
    if found == wanted:
        return True
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    both_numeric = isinstance(found, float) and isinstance(wanted, (int, float))
    return both_numeric and math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
