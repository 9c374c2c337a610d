"""Check computations shared by report sections, and their results on both execution paths, using synthetic data."""

import io
import re
from contextlib import redirect_stdout

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingshift.operators import joins
from ratingshift.operators.quantiles import exact_quantiles
from ratingshift.operators.totals import deduplicate_values_per_key
from ratingshift.plans.exp2_analysis import Exp2Analysis
from ratingshift.sources.schemas import EXP2_ARCHIVE
from tests.compare import assert_same_rows


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def test_quantiles_of_small_and_large_groups_compute_each_value_once(spark):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def compute_value(row_id):
        call_count.add(1)
        return row_id * 7919 % 10007 / 3

    df = spark.range(25_000).select(
        F.expr("CASE WHEN id < 1 THEN 1 WHEN id < 99 THEN 2 END AS site"),
        compute_value("id"),
    )
    probs = {"lowest": 0, "third": 1 / 3, "median": 0.5, "highest": 1}
    groups = zip(
        [1, 2, None],
        np.split(np.arange(25_000) * 7919 % 10007 / 3, [1, 99]),
        strict=True,
    )
    expected = [
        (site, len(values), *np.quantile(values, list(probs.values())))
        for site, values in groups
    ]
    assert_same_rows(
        exact_quantiles(df.toDF("site", "x"), "x", probs, ["site"]), expected
    )
    assert call_count.value == 25_000


@pytest.mark.parametrize("dominant_id", [False, True])
def test_stories_are_partitioned_by_participant_unless_skewed(
    spark, monkeypatch, dominant_id
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    rows = [
        {
            "site_id": 1,
            "participant_id": "p" if dominant_id else f"p{n // 4}",
            "scenario_num": n,
            "delta": n - 9.0,
        }
        for n in range(40)
    ]
    analysis = Exp2Analysis(
        spark.createDataFrame(rows, EXP2_ARCHIVE.schema),
        ["site_id"],
        reuse=True,
        condense=True,
    )
    with analysis.caching():
        stories_df = analysis.stories
        counts_df = analysis.valence_counts()
        post_cache_plan = get_query_plan(counts_df).partition("InMemoryRelation")[0]
        assert (
            bool(re.search("Exchange .*participant_id", post_cache_plan)) == dominant_id
        )
        assert_same_rows(
            counts_df, [(1, None, "negative", 10), (1, None, "positive", 30)]
        )
    assert not stories_df.storageLevel.useDisk


def test_deduplication_merges_only_values_repeated_within_key(spark):
    rows = [("a", 5, 1.0, 2.0), (None, 2, 1.0, 2.0), (None, 3, 1.0, 4.0)]
    deduplicated_df = deduplicate_values_per_key(
        spark.createDataFrame(rows, ["key", "n", "x", "y"]), ["key"], ["x", "y"], "n"
    )
    assert_same_rows(
        deduplicated_df,
        [rows[0], (None, 5, 1.0, None), (None, 2, None, 2.0), (None, 3, None, 4.0)],
    )


def test_lookup_just_above_broadcast_threshold_uses_shuffled_hash_join(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    df = spark.range(20).selectExpr("nullif(id % 10, 0) AS key")
    joined_df = joins.join_lookup(
        df, spark.range(9).selectExpr("nullif(id, 0) AS key", "id"), ["key"], "left"
    )
    assert "ShuffledHashJoin" in get_query_plan(joined_df)
    assert_same_rows(
        joined_df, [(key or None, key if key < 9 else None) for key in range(10)] * 2
    )
