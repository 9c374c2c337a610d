"""Profile and validate raw cell values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratingshift.design import Design
from ratingshift.functions.cells import UNANSWERED, answer_number, number, text
from ratingshift.functions.sql import (
    array,
    with_columns,
    literal,
    aliased_columns,
    is_in,
    quoted,
)
from ratingshift.operators.columns import text_columns

# String values treated as boolean during type inference.
BOOLEAN_LITERALS = ("TRUE", "FALSE", "True", "False", "true", "false", "T", "F")


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Count each string column's blank, unanswered, numeric and other cells, and infer its type from all of them.

    Cells are classified and aggregated map-side, so only a few counters per column are shuffled.
    """
    columns = text_columns(df)
    # A zero-weight placeholder per column ensures it appears in the output even if the input is empty.
    placeholders_df = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0L"
    )
    cells_df = with_columns(_cells(df, columns), n="1L").union(placeholders_df)
    parsed_df = with_columns(
        cells_df,
        cell=text("cell"),
        value=f"IF(cell IS NULL, NULL, {answer_number('cell')})",
    )
    conditions = {
        "n_cells": "true",
        "n_filled": "cell IS NOT NULL",
        "n_sentinel": f"cell = {literal(UNANSWERED)}",
        "n_number": "value IS NOT NULL",
        "n_boolean": is_in("cell", BOOLEAN_LITERALS),
    }
    count_exprs = {
        name: f"sum(IF({condition}, n, 0))" for name, condition in conditions.items()
    }
    stats_df = parsed_df.groupBy("index").agg(
        *aliased_columns(
            **count_exprs, min_number="min(value)", max_number="max(value)"
        )
    )
    return stats_df.selectExpr(
        f"{array(map(literal, columns))}[index] AS column_name",
        "n_cells - n_filled AS n_blank",
        "n_sentinel",
        "n_number",
        "n_filled - n_sentinel - n_number AS n_text",
        "min_number",
        "max_number",
        "CASE n_filled WHEN n_boolean THEN 'boolean' WHEN n_sentinel + n_number THEN 'double' ELSE 'string' END"
        " AS guessed_type",
    )


def find_invalid_ratings(
    responses: DataFrame, design: Design, key: Sequence[str]
) -> DataFrame:
    """Return each distinct response's answered ratings that are non-numeric, out of range or fractional."""
    columns = design.rating_columns
    min_rating, max_rating = design.rating_range
    valid_values = [UNANSWERED, *map(str, range(min_rating, max_rating + 1))]
    candidates_df = _cells(responses, columns, key).filter(
        f"cell IS NOT NULL AND NOT {is_in('cell', valid_values)}"
    )
    parsed_df = with_columns(
        candidates_df, cell=text("cell"), value=number("cell")
    ).filter(f"cell <> {literal(UNANSWERED)}")
    problem_expr = (
        "CASE WHEN value IS NULL THEN 'not_a_number'"
        f" WHEN value < {min_rating} OR value > {max_rating} THEN 'out_of_range'"
        " WHEN value <> rint(value) THEN 'fraction' END"
    )
    classified_df = parsed_df.select(
        *key,
        *aliased_columns(
            column_name=f"{array(map(literal, columns))}[index]",
            cell="cell",
            problem=problem_expr,
        ),
    )
    return classified_df.filter("problem IS NOT NULL").distinct()


def _cells(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot through a single array column, since whole-stage codegen is disabled for wide rows."""
    packed_df = df.select(*id_cols, *aliased_columns(cells=array(map(quoted, columns))))
    # posexplode_outer stops Spark from inferring a filter that would build the array a second time.
    return packed_df.selectExpr(
        *map(quoted, id_cols), "posexplode_outer(cells) AS (index, cell)"
    )
