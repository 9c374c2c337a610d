"""Check the physical plan properties that the queries need to scale to large data."""

import io
import re
from contextlib import redirect_stdout

import pytest

from ratingshift.queries.catalog import QUERIES


def get_query_plan(spark, data_dir: str, name: str) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        QUERIES[name](spark, data_dir).explain("formatted")
    return stdout.getvalue()


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "exp1_clean_export",
        "exp1_long_items",
        "exp2_presentation_order",
        "exp2_subscale_scores",
        "paired_phase_scores",
        "complete_case_change",
        "exp2_summed_scores",
        "delta_matrix",
    ],
)
def test_scoring_uses_one_shuffle_and_no_python_udfs(spark, small_dir, name):
    operators = get_plan_operators(get_query_plan(spark, small_dir, name))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")
    assert not [
        op for op in operators if re.search("Join|Python|Arrow|Pandas|Window", op)
    ]


def test_each_rating_is_parsed_once(spark, small_dir):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = get_query_plan(spark, small_dir, "export_change_by_direction")
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count("array(s1b_rate_1#") == 1
    assert "feedback" not in plan and "pas_rate" not in plan


def test_column_profile_does_not_shuffle_raw_text(spark, small_dir):
    plan = get_query_plan(spark, small_dir, "export_column_profile")
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan, re.MULTILINE
    )
    assert len(shuffle_inputs) == get_plan_operators(plan).count("Scan") == 3
    assert set(re.findall(r"(\w+)#", " ".join(shuffle_inputs))) == {
        "index",
        "sum",
        "min",
        "max",
    }


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_query_plan(spark, small_dir, "exp2_change_chart")
    assert (
        "ReadSchema: struct<push_direction:string,delta:double,measured_dimension:string,agent:string>"
        in plan
    )
    assert "In(push_direction, [DOWN,UP])" in plan
    assert "_rate_" not in get_query_plan(spark, small_dir, "attention_rule_comparison")


@pytest.mark.parametrize(
    "name", ["exp1_subscale_model", "exp2_subscale_model", "site_mixed_models"]
)
def test_model_is_fitted_once_and_only_from_aggregates(spark, small_dir, name):
    plan = get_query_plan(spark, small_dir, name)
    operators = get_plan_operators(plan)
    assert plan.count(") Scan parquet") == operators.count("ArrowEvalPython") == 1
    pre_shuffle_ops = [
        operators[i - 1]
        for i, op in enumerate(operators[: operators.index("ArrowEvalPython")])
        if op == "Exchange"
    ]
    assert len(pre_shuffle_ops) == 4 and all(
        op.endswith("Aggregate") for op in pre_shuffle_ops
    )


@pytest.mark.parametrize(
    "name",
    [
        "site_average_ranks",
        "factor_level_codes",
        "exp2_covariate_spearman",
        "exp2_residual_quartiles",
    ],
)
def test_large_tables_avoid_broadcasts_and_single_partition_sorts(
    spark, small_dir, as_if_huge, name
):
    plan = get_query_plan(spark, small_dir, name)
    assert not re.search("Broadcast|Cartesian", plan)
    assert all(
        "_slice" in window
        for window in re.findall(r"windowspecdefinition\(([^(]*)", plan)
    )
