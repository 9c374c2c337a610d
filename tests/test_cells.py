"""Tests for parsing raw cell values. The malformed values are synthetic."""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingshift.functions import cells
from ratingshift.functions.aggregates import (
    row_mean,
    row_sum,
    standard_error,
    strict_mean,
    strict_sum,
)
from ratingshift.functions.sql import level_position, literal, is_in, quoted, relabel


def evaluate(spark, expression, values):
    df = spark.createDataFrame(
        list(enumerate(values)), "place INT, cell STRING"
    ).selectExpr("place", expression)
    return [value for _, value in sorted(df.collect())]


CASES = {
    cells.text: {
        " a\t": "a",
        "": None,
        " NA ": None,
        "na": "na",
        "-1": "-1",
        "a\n": "a\n",
        None: None,
    },
    cells.answer_text: {" -1": None, "-1.0": "-1.0", "NA": None, "x": "x"},
    cells.number: {
        **{"5": 5, " 5.0\t": 5, "3.": 3, ".5": 0.5, "+2": 2, "-1": -1, "11": 11},
        **dict.fromkeys(
            [
                "3,5",
                "7 - Wholly",
                "1e3",
                "NaN",
                "Infinity",
                "5d",
                ".",
                "1.2.3",
                "5\n",
                "x",
                "٣",
                "",
                None,
            ]
        ),
    },
    cells.answer_number: {"-1": None, " -1 ": None, "-1.0": -1, "-12": -12, "0": 0},
    cells.leading_number: {
        **{
            "4 - In between": 4,
            "3. Somewhat": 3,
            " 4.5 ": 4.5,
            "2 (barely)": 2,
            ".5x": 0.5,
            "12": 12,
        },
        **dict.fromkeys(
            ["-1", "NA", "Just like me (7)", "...", "1.2.3", "3..", "", None]
        ),
    },
    cells.leading_date: {
        **{
            " 3/5/2024 10:00": date(2024, 3, 5),
            "2024-3-05 09:25": date(2024, 3, 5),
            "02/29/2024": date(2024, 2, 29),
        },
        **dict.fromkeys(
            [
                "2/29/2025",
                "13/1/2024",
                "3/5/24",
                "2024-03",
                "2024-03-05T10:00",
                "1/1/0000",
                "####",
                None,
            ]
        ),
    },
}


@pytest.mark.parametrize("read", CASES, ids=lambda parser: parser.__name__)
def test_cell_parsers(spark, read):
    assert evaluate(spark, read("cell"), CASES[read]) == list(CASES[read].values())


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text("0123456789.+- \te,\n", max_size=6), min_size=50))
def test_number_accepts_only_plain_decimals(spark, texts):
    decimal_pattern = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)")
    expected = [
        float(text) if decimal_pattern.fullmatch(text.strip(" \t")) else None
        for text in texts
    ]
    assert evaluate(spark, cells.number("cell"), texts) == expected


def test_literals_and_identifiers_escape_special_characters(spark):
    values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "line\nbreak",
        "\\u0041",
        "%_",
        1.5e-300,
        7,
        True,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).toDF("a.b`c d").selectExpr(quoted("a.b`c d")).first()[0] == 0


def test_recoding_and_membership_treat_unlisted_values_differently(spark):
    values = ["a", "z", None]
    assert evaluate(spark, relabel("cell", {"a": "A"}), values) == ["A", "z", None]
    assert evaluate(spark, level_position("cell", ["b", "a"]), values) == [
        2,
        None,
        None,
    ]
    assert evaluate(spark, is_in("cell", ["a"]), values) == [True, False, False]


def test_aggregate_null_handling(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, 5.0)], "a DOUBLE, b DOUBLE")
    row_agg_df = df.selectExpr(
        row_sum("ab"), row_sum("ab", skip_nulls=True), row_mean("ab"), row_mean("b")
    )
    assert row_agg_df.collect() == [(None, 1, 1, None), (8, 8, 4, 5)]
    column_agg_df = df.selectExpr(
        *(
            agg_func(column)
            for agg_func in (strict_sum, strict_mean, standard_error)
            for column in "ab"
        )
    )
    assert column_agg_df.first() == (4, None, 2, None, 1, None)
