"""Reshape DataFrames between wide and long formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from ratingshift.functions.aggregates import row_sum
from ratingshift.functions.sql import (
    Value,
    array,
    literal,
    aliased_columns,
    quoted,
    struct,
)


def explode_records(
    df: DataFrame, id_cols: Sequence[str], records: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per record of expressions. Unlike ``unpivot``, allows multiple value columns."""
    return df.selectExpr(
        *map(quoted, id_cols),
        f"inline({array(struct(**record) for record in records)})",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_label(
    label_col: str, dfs_by_label: Mapping[Value, DataFrame]
) -> DataFrame:
    """Union DataFrames by column name, prepending a column that identifies each row's source."""
    return union_all(
        df.selectExpr(f"{literal(label)} AS {quoted(label_col)}", "*")
        for label, df in dfs_by_label.items()
    )


def pivot_unique(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    value_col: str,
    output_cols: Mapping[Value, str],
) -> DataFrame:
    """Pivot values into ``output_cols`` without combining them.

    A cell is null if it has no source row or conflicting values. ``conflicts`` counts each row's conflicting cells.
    """
    value_exprs = {
        column: f"IF({quoted(pivot_col)} = {literal(pivot_value)}, {quoted(value_col)}, NULL)"
        for pivot_value, column in output_cols.items()
    }
    pivot_aggs = {
        column: f"IF(min({expr}) = max({expr}), min({expr}), NULL)"
        for column, expr in value_exprs.items()
    }
    conflict_count = row_sum(
        f"IF(min({expr}) <> max({expr}), 1, 0)" for expr in value_exprs.values()
    )
    return df.groupBy(*group_cols).agg(
        *aliased_columns(**pivot_aggs, conflicts=conflict_count)
    )
