"""Check join, rank and reshape operators against brute-force results on the small-table and large-table paths."""

import random

import numpy as np
import pandas as pd
import pytest

from ratingshift.operators import joins, quantiles
from ratingshift.operators.factors import level_codes, with_sum_coding
from ratingshift.operators.quantiles import exact_quantiles
from ratingshift.operators.ranks import Ranking, running_counts, with_average_ranks
from ratingshift.operators.reshape import pivot_unique
from ratingshift.operators.totals import sum_by_key_with_attribute
from ratingshift.operators.waves import upsert
from ratingshift.sources.schemas import SchemaError
from ratingshift.stats.correlation import spearman_test
from tests import textbook
from tests.compare import assert_same_rows


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="module")
def skewed():
    """Return (site, x, y) rows with one hot key, a null key and many tied values."""
    rng = random.Random(7)
    groups = rng.choices(["big", "a", "b", None], weights=[12, 2, 1, 2], k=600)
    rows = [
        (group, rng.choice([0.0, 0.0, 1.5, rng.gauss(0, 1)]), float(rng.randrange(5)))
        for group in groups
    ]
    return [*rows, ("lone", 1.0, 1.0)]


def make_dataframe(spark, rows):
    return spark.createDataFrame(rows, "site STRING, x DOUBLE, y DOUBLE")


def by_site(rows):
    groups = pd.DataFrame(rows, columns=["site", "x", "y"]).groupby(
        "site", dropna=False
    )
    return {site if isinstance(site, str) else None: group for site, group in groups}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_null_keys_and_preserves_duplicates(
    spark, any_size, skewed, how
):
    lookup = {"big": 1, None: 2, "a": 3, "unused": 4}
    expected = {
        "inner": [(*row, lookup[row[0]]) for row in skewed if row[0] in lookup],
        "left": [(*row, lookup.get(row[0])) for row in skewed],
        "left_semi": [row for row in skewed if row[0] in lookup],
        "left_anti": [row for row in skewed if row[0] not in lookup],
    }
    lookup_df = spark.createDataFrame(list(lookup.items()), "site STRING, code INT")
    assert_same_rows(
        joins.join_lookup(make_dataframe(spark, skewed), lookup_df, ["site"], how),
        expected[how],
    )


@pytest.mark.parametrize("rows_per_key", [None, "n"])
def test_hot_key_is_distributed_across_partitions(spark, as_if_huge, rows_per_key):
    df = spark.range(64_000, numPartitions=64).selectExpr(
        "IF(id % 10 < 9, 0, id) AS key"
    )
    lookup_df = spark.range(64_000).selectExpr(
        "id AS key", "IF(id = 0, 57600, int(id % 10 = 9)) AS n"
    )
    joined_df = joins.join_lookup(df, lookup_df, ["key"], rows_per_key=rows_per_key)
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task").toPandas().value_counts()
    )
    assert sum(partition_sizes) == 64_000
    assert max(partition_sizes) < 64_000 / 3


def test_average_ranks(spark, any_size, skewed):
    ranked_df = with_average_ranks(
        make_dataframe(spark, skewed),
        {"overall": Ranking("x"), "own": Ranking("x", ["site"])},
    )
    overall_ranks = pd.Series([row[1] for row in skewed]).rank()
    site_ranks = pd.concat(group["x"].rank() for group in by_site(skewed).values())
    assert_same_rows(
        ranked_df,
        [(*row, overall_ranks[i], site_ranks[i]) for i, row in enumerate(skewed)],
    )


def test_exact_quantiles(spark, any_size, skewed):
    probs = {"lowest": 0, "low": 0.07, "median": 0.5, "high": 0.99, "highest": 1}
    expected = [
        (site, len(group), *np.quantile(group["x"], list(probs.values())))
        for site, group in by_site(skewed).items()
    ]
    df = make_dataframe(spark, [*skewed, ("a", None, None), ("blank", None, None)])
    assert_same_rows(exact_quantiles(df, "x", probs, ["site"]), expected)


@pytest.mark.parametrize(
    "value",
    ["sin(id) * id", "double(floor(3 * sin(id)))"],
    ids=["all distinct", "heavily tied"],
)
def test_quantiles_are_exact_without_full_sort(spark, monkeypatch, value):
    sorted_row_counts = []

    def running_counts_spy(runs_df, *args):
        sorted_row_counts.append(runs_df.count())
        return running_counts(runs_df, *args)

    monkeypatch.setattr(quantiles, "running_counts", running_counts_spy)
    df = spark.range(200_000, numPartitions=16).selectExpr(f"{value} AS x")
    probs = {"lowest": 0, "third": 1 / 3, "median": 0.5, "highest": 1}
    expected = np.quantile(df.toPandas()["x"], list(probs.values()))
    assert_same_rows(exact_quantiles(df, "x", probs), [(200_000, *expected)])
    assert sorted_row_counts[0] < 2000


def test_rank_correlation(spark, any_size, skewed):
    expected = [
        (site, *result)
        for site, group in by_site(skewed).items()
        for result in textbook.spearman_test(group[["x", "y"]])
    ]
    assert_same_rows(
        spearman_test(make_dataframe(spark, [*skewed, ("a", None, 1.0)]), ["site"]),
        expected,
    )


def test_levels_are_numbered_by_code_point(spark, any_size):
    levels = sorted(
        ["", " a", "B", "a", "b", "é", "\uffff", "🙂", *(f"p{i}" for i in range(40))]
    )
    df = spark.createDataFrame(
        [(level, "cat") for level in levels] + [(None, "dog")],
        "id STRING, agent STRING",
    )
    expected = [("id", level, code, 1) for code, level in enumerate(levels, 1)]
    expected += [("agent", "dog", 2, 1), ("agent", "cat", None, len(levels))]
    assert_same_rows(
        level_codes(df, ["id", "agent"], {"agent": ["robot", "dog"]}), expected
    )


def test_factors_with_shared_levels_get_distinct_design_columns(spark):
    df = spark.createDataFrame([("C", "E"), ("S", "R")], ["pushed", "measured"])
    design_df = with_sum_coding(df, {"pushed": "CERS", "measured": "CERS"}).drop(
        "pushed", "measured", "intercept"
    )
    assert design_df.columns == [
        f"x_{factor}_{level}" for factor in ("pushed", "measured") for level in "cer"
    ]
    assert_same_rows(design_df, [(1, 0, 0, 0, 1, 0), (-1, -1, -1, 0, 0, 1)])
    with pytest.raises(ValueError, match="distinct column names"):
        with_sum_coding(df, {"pushed": "CcS"})


def test_pivot_does_not_aggregate_values(spark):
    rows = [(1, "A", 2.0), (1, "A", 2.0), (1, "B", 1.0), (1, "B", 3.0), (2, "Z", 9.0)]
    df = spark.createDataFrame(rows, "id INT, name STRING, value DOUBLE")
    pivoted_df = pivot_unique(df, ["id"], "name", "value", {"A": "a", "B": "b"})
    assert_same_rows(pivoted_df, [(1, 2.0, None, 1), (2, None, None, 0)])


def test_sum_by_key_repeats_total_for_each_attribute_value(spark):
    rows = [
        (1, "up", 1.0),
        (1, "up", 2.0),
        (1, None, 4.0),
        (2, "up", None),
        (2, "down", 1.0),
    ]
    totals_df = sum_by_key_with_attribute(
        spark.createDataFrame(rows, "id INT, way STRING, value DOUBLE"),
        ["id"],
        "way",
        ["value"],
    )
    assert_same_rows(
        totals_df,
        [
            (1, "up", 3, 7.0),
            (1, None, 3, 7.0),
            (2, "up", 2, None),
            (2, "down", 2, None),
        ],
    )


def test_upsert_is_idempotent_and_preserves_null_keys(spark, any_size):
    def make_table(rows):
        return spark.createDataFrame(rows, "id STRING, faulty BOOLEAN")

    unchanged = [("kept", False), ("kept", False), (None, True)]
    updates = [("back", True), ("fresh", False)]
    upserted_df = upsert(
        make_table([*unchanged, ("gone", True), ("gone", False), ("back", False)]),
        make_table(updates),
        "id",
        "faulty",
    )
    assert_same_rows(upserted_df, unchanged + updates)
    assert_same_rows(
        upsert(upserted_df, make_table(updates), "id", "faulty"), unchanged + updates
    )
    with pytest.raises(SchemaError, match="faulty"):
        upsert(
            upserted_df,
            make_table(updates).selectExpr("id", "string(faulty) AS faulty"),
            "id",
            "faulty",
        )
