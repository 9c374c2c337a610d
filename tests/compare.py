"""Helpers for querying the sample tables with DuckDB and comparing tables regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ratingshift.queries import sql


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def sql_frame(data_dir: str, name: str) -> pd.DataFrame:
    """Return the result of the named SQL statement, falling back to the stored table with that name."""
    return run_sql(
        data_dir,
        sql.load_statement(name) if name in sql.list_statements() else f"FROM {name}",
    ).to_pandas()


def to_tuples(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, rel: float = 1e-9, margin: float = 2e-9) -> None:
    """Compare two collections of rows as multisets, with a tolerance for floating-point values."""
    actual = sorted(to_tuples(actual), key=_sort_key)
    expected = sorted(to_tuples(expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = actual_row == expected_row or all(
            _is_close(*values, rel, margin)
            for values in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(data_dir, statement)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(actual, expected)


def _is_close(actual, expected, rel: float, margin: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=margin)
    return actual == expected


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (
            (0, 0)
            if value is None
            else (1, round(value, 5) if isinstance(value, float) else value)
        )
        for value in row
    ]
