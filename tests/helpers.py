"""Test helpers for querying a data folder with DuckDB and comparing tables."""

import json
import math
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from featurelab.plans.tables_sql import SPARSE_LINES_AND_ENTRIES, VALID


@cache
def run_sql(sql, data_dir) -> pa.Table:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return pa.table(connection.sql(sql))


def to_column_arrays(table: pa.Table, *sort_columns) -> dict[str, np.ndarray]:
    """Sort a table and return its columns as NumPy arrays."""
    table = table.sort_by([(name, "ascending") for name in sort_columns])
    return {name: np.array(table[name].to_pylist()) for name in table.column_names}


def read_valid_lines(data_dir, table) -> dict[str, np.ndarray]:
    lines = run_sql(
        f"SELECT line_id, line_no, label, weight, features FROM {VALID[table]}",
        data_dir,
    )
    return to_column_arrays(lines, "line_id")


def read_valid_sparse_lines(data_dir) -> dict[str, np.ndarray]:
    """Read the valid sparse lines, with ``features`` as a dense matrix."""
    rows = run_sql(
        f"WITH {SPARSE_LINES_AND_ENTRIES} SELECT * FROM lines ORDER BY line_id",
        data_dir,
    ).to_pylist()
    features = np.zeros(
        (len(rows), int(max(max(row["indices"], default=0) for row in rows)))
    )
    for vector, row in zip(features, rows):
        vector[np.array(row["indices"], dtype=int) - 1] = row["amounts"]
    return {
        name: np.array([row[name] for row in rows]) for name in ("line_no", "label")
    } | {"features": features}


def read_json_lines(folder) -> list[dict]:
    return [
        json.loads(line)
        for part in sorted(Path(folder).rglob("part-*"))
        for line in part.read_text().splitlines()
    ]


def snapshot(folder) -> dict[Path, int]:
    """Map each file under a folder to its modification time, for checking that nothing was rewritten."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert that columns and rows match, ignoring row order and floating-point summation error."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def _sorted_rows(table):
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(actual, expected):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
