"""Helpers for comparing query results, ignoring row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from meterhouse.sql_definitions import read_sql_definition


def run_statement(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on a directory of Parquet tables and return its columns and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def run_sql(name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    return run_statement(read_sql_definition(name), data_dir)


def sql_records(name: str, data_dir: str) -> list[dict]:
    columns, rows = run_sql(name, data_dir)
    return [dict(zip(columns, row, strict=True)) for row in rows]


def _sort_key(row):
    return [(value is None, value) for value in row]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floats."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result_df, name: str, data_dir: str) -> None:
    columns, rows = run_sql(name, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows)


def largest_task_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
