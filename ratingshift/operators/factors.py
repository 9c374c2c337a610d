"""Encode categorical columns as factors, using level codes or sum-to-zero contrasts."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ratingshift.functions.sql import (
    with_columns,
    level_position,
    literal,
    aliased_columns,
    is_in,
    quoted,
    recode,
)
from ratingshift.operators.ranks import running_counts


def level_codes(
    df: DataFrame, factors: Sequence[str], given_orders: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return a 1-based code and a row count for each non-null level of the given string columns.

    Levels are ordered by code point, regardless of cardinality. A factor in ``given_orders`` uses the order listed
    there instead, and its unlisted levels get a null code.
    """
    unpivoted_df = df.unpivot([], list(factors), "factor", "level").filter(
        "level IS NOT NULL"
    )
    levels_df = unpivoted_df.groupBy("factor", "level").agg(
        *aliased_columns(n_rows="count(*)")
    )
    code_expr = "below + 1"
    for factor, order in given_orders.items():
        code_expr = f"IF(factor = {literal(factor)}, {level_position('level', order)}, {code_expr})"
    ranked_df = running_counts(levels_df, "level", ["factor"], count="1")
    return ranked_df.select(
        "factor", "level", *aliased_columns(code=code_expr), "n_rows"
    )


def with_sum_coding(
    df: DataFrame,
    factor_levels: Mapping[str, Sequence[str]],
    interactions: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Add the sum-coded design matrix columns ``intercept``, ``x_<level>`` and ``x_<level>_<level>``.

    A factor's last level has no column and is coded -1 in the others. Rows with an unlisted level are dropped. If
    level names collide across factors, all levels of those factors are named ``<factor>_<level>``.

    Raises:
        ValueError: If column names still collide, such as when levels differ only in case.
    """
    name_counts = Counter(
        level.lower() for levels in factor_levels.values() for level in levels[:-1]
    )

    def encode_factor(factor: str) -> list[tuple[str, str]]:
        *coded_levels, last_level = factor_levels[factor]
        prefix = (
            f"{factor}_"
            if any(name_counts[level.lower()] > 1 for level in coded_levels)
            else ""
        )
        return [
            (
                f"{prefix}{level}".lower(),
                recode(quoted(factor), {level: 1, last_level: -1}, "0"),
            )
            for level in coded_levels
        ]

    terms = [term for factor in factor_levels for term in encode_factor(factor)]
    for factor_a, factor_b in interactions:
        terms += [
            (f"{name_a}_{name_b}", f"{expr_a} * {expr_b}")
            for name_a, expr_a in encode_factor(factor_a)
            for name_b, expr_b in encode_factor(factor_b)
        ]
    columns = {f"x_{name}": expr for name, expr in terms}
    if len(columns) < len(terms):
        raise ValueError(
            f"The levels of {', '.join(factor_levels)} do not give distinct column names"
        )
    filtered_df = df.filter(
        " AND ".join(
            is_in(quoted(factor), levels) for factor, levels in factor_levels.items()
        )
    )
    return with_columns(filtered_df, intercept="1", **columns)
