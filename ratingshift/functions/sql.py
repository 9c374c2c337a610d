"""Building blocks for expression text: safe names and literals, and the common constructors."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Value = str | int | float | bool | None


def quoted(name: str) -> str:
    """Return a column name as an identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Value) -> str:
    """Return a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # A bare dollar sign could start a ${variable} substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return f"{value!r}D" if isinstance(value, float) else str(value)


def array(elements: Iterable[str]) -> str:
    """Return the array of some expressions."""
    return f"array({', '.join(elements)})"


def struct(**fields: str) -> str:
    """Return the struct of some named expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Test whether an expression has one of the values. Unlike ``IN``, null gives false."""
    return f"({expression} IS NOT NULL AND {expression} IN ({', '.join(map(literal, values))}))"


def recode(
    expression: str, mapping: Mapping[Value, Value], otherwise: str = "NULL"
) -> str:
    """Translate the listed values; all others give ``otherwise``."""
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return (
        f"CASE {expression} {branches} ELSE {otherwise} END" if mapping else otherwise
    )


def relabel(expression: str, mapping: Mapping[Value, Value]) -> str:
    """Translate the listed values and keep all others."""
    return recode(expression, mapping, otherwise=expression)


def level_position(expression: str, levels: Iterable[Value], start: int = 1) -> str:
    """Return the place of a value in a given order of levels, or null if it is not listed."""
    return recode(
        expression,
        {level: place for place, level in enumerate(levels, start)},
        "CAST(NULL AS INT)",
    )


def over(by: Sequence[str], order: str | None = None, frame: str = "") -> str:
    """Return the ``OVER`` clause of a window function."""
    partition = f"PARTITION BY {', '.join(map(quoted, by))}" if by else ""
    return (
        f"OVER ({partition} ORDER BY {quoted(order)} {frame})"
        if order
        else f"OVER ({partition})"
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a name like ``name`` that no column of the table has, in any case."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def aliased_columns(**expressions: str) -> list[Column]:
    """Return aliased columns for ``select`` or ``agg``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in a single projection."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )
