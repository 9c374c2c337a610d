"""Test the statistical functions against reference values and degenerate inputs."""

import pytest

from ratingshift.functions.distributions import (
    chi_square_p_value,
    f_p_value,
    t_critical,
    t_p_value,
)
from ratingshift.functions.studentized_range import tukey_critical, tukey_p_value
from ratingshift.stats.anova import additive_anova, one_way_anova
from ratingshift.stats.correlation import pearson_test, spearman_test
from ratingshift.stats.paired import paired_t_tests
from ratingshift.stats.repeated import WithinSubjectTest, repeated_measures
from tests import textbook
from tests.compare import assert_same_rows
from tests.scores import SIX_SUBJECTS, make_long_scores

CONDITION_TEST = [WithinSubjectTest("condition", ("a", "b", "c"), "score")]


def approx_six_places(*values):
    return pytest.approx(values, abs=1e-6)


def make_pairs(spark, rows):
    return spark.createDataFrame(
        [(float(x), float(y)) for x, y, *_ in rows], "x DOUBLE, y DOUBLE"
    )


def test_critical_values_match_reference_tables(spark):
    row = (
        spark.range(1)
        .selectExpr(*map(t_critical, ["1", "5", "30", "1e15", "double(NULL)"]))
        .first()
    )
    assert row == pytest.approx(
        (12.706205, 2.570582, 2.042272, 1.959964, 1.959964), abs=1e-6
    )
    cases_df = spark.createDataFrame(
        [(3, 10.0), (2, 1.0), (5, 20.0), (10, None)], "means INT, df DOUBLE"
    ).coalesce(1)
    critical_values = [
        row[0] for row in cases_df.select(tukey_critical("means", "df")).collect()
    ]
    assert critical_values == pytest.approx([3.877, 17.969, 4.232, 4.474], abs=1e-3)


def test_p_values_match_reference_over_wide_range(spark):
    cases = [
        (x, df) for x in (0.001, 0.7, 2.0, 4.5, 60.0) for df in (1.0, 2.5, 17.0, 4000.0)
    ]
    cases_df = spark.createDataFrame(cases, "x DOUBLE, df DOUBLE").withColumn(
        "range", tukey_p_value("x", "4", "df")
    )
    p_values_df = cases_df.selectExpr(
        "*",
        t_p_value("x", "df"),
        f_p_value("x", "2.7D", "df"),
        chi_square_p_value("x", "df"),
    )
    expected = [
        (
            *(x, df, textbook.studentized_range_tail(x, 4, df), textbook.t_tail(x, df)),
            *(textbook.f_tail(x, 2.7, df), textbook.chi_square_tail(x, df)),
        )
        for x, df in cases
    ]
    assert_same_rows(p_values_df, expected, rel=1e-7, margin=0)


def test_p_values_handle_extreme_and_null_inputs(spark):
    edge_cases = [
        t_p_value("0", "5"),
        t_p_value("1e200", "5"),
        t_p_value("NULL", "5"),
        t_p_value("2", "NULL"),
    ]
    edge_cases += [
        chi_square_p_value("0", "2"),
        chi_square_p_value("1e14", "8"),
        chi_square_p_value("0", "0"),
    ]
    assert spark.range(1).selectExpr(*edge_cases).first() == (
        1,
        2.2e-16,
        None,
        None,
        1,
        2.2e-16,
        None,
    )
    assert spark.range(1).selectExpr(
        t_p_value("2", "1e13")
    ).first() == approx_six_places(0.0455)


def test_paired_t_test_matches_reference_values(spark):
    result_df = paired_t_tests(
        make_long_scores(spark, SIX_SUBJECTS), "condition", ("a", "b"), ["score"]
    )
    assert result_df.select("mean_diff", "t", "df", "p").first() == approx_six_places(
        -1, -1.936492, 5, 0.110567
    )


def test_paired_t_test_requires_two_pairs_with_varying_differences(spark):
    def run_t_test(scores):
        return paired_t_tests(
            make_long_scores(spark, scores), "condition", ("a", "b"), ["score"]
        )

    assert run_t_test([(1, 2), (3,)]).isEmpty()
    constant_diff_pairs = [(start / 3, (start + 1) / 3) for start in range(20)]
    assert run_t_test(constant_diff_pairs).select(
        "n", "t", "p", "ci_low", "ci_high"
    ).collect() == [(20, None, None, None, None)]


def test_correlations_match_reference_values(spark):
    pairs_df = make_pairs(spark, SIX_SUBJECTS)
    assert pearson_test(pairs_df).select(
        "r", "t", "df", "p"
    ).first() == approx_six_places(0.777817, 2.475193, 4, 0.068564)
    assert spearman_test(pairs_df).first() == approx_six_places(
        6, 0.716498, 9.922580, 0.109167
    )


def test_correlations_handle_degenerate_inputs(spark):
    constant_df = make_pairs(spark, [(0.1, y) for y in range(7)])
    decreasing_df = make_pairs(spark, [(x / 3, -x / 7) for x in range(7)])
    assert pearson_test(constant_df).collect() == [(7, None, None, 5, None, None, None)]
    assert pearson_test(decreasing_df).collect() == [(7, -1, None, 5, None, None, None)]
    assert spearman_test(constant_df).collect() == [(7, None, None, None)]
    assert spearman_test(decreasing_df).collect() == [(7, -1, 112, 2.2e-16)]
    result = pearson_test(make_pairs(spark, [(1, 1), (2, 3), (3, 2)])).first()
    assert (result.r, result.ci_low, result.ci_high) == (pytest.approx(0.5), None, None)
    assert (
        pearson_test(decreasing_df.limit(2)).isEmpty()
        and spearman_test(decreasing_df.limit(2)).isEmpty()
    )


def test_one_way_anova_matches_reference_values(spark):
    anova = one_way_anova(make_long_scores(spark, SIX_SUBJECTS), "score", "condition")
    expected_table = [
        ("condition", 2, 19, 9.5, 4.014085, 0.040155),
        ("residuals", 15, 35.5, 35.5 / 15, None, None),
    ]
    assert_same_rows(anova.table(), expected_table, margin=1e-6)
    expected_contrasts = [
        ("a", "b", 1, 0.5135),
        ("a", "c", 2.5, 0.0330),
        ("b", "c", 1.5, 0.2416),
    ]
    assert_same_rows(
        anova.tukey_hsd().drop("ci_low", "ci_high"), expected_contrasts, margin=1e-4
    )


def test_one_way_anova_handles_degenerate_inputs(spark):
    def run_anova(scores):
        return one_way_anova(make_long_scores(spark, scores), "score", "condition")

    assert (
        run_anova([(1,), (2,)]).table().isEmpty()
        and run_anova([(1, 2)]).table().isEmpty()
    )
    perfect_fit = run_anova([(0.1, 0.7)] * 3)
    assert_same_rows(
        perfect_fit.table().select("term", "f", "p"),
        [("condition", None, None), ("residuals", None, None)],
    )
    assert (
        perfect_fit.tukey_hsd().isEmpty() and run_anova([(1, 2)]).tukey_hsd().isEmpty()
    )


def test_additive_anova_omits_terms_with_zero_degrees_of_freedom(spark):
    scores_df = make_long_scores(spark, SIX_SUBJECTS).selectExpr(
        "*", "upper(condition) AS copy"
    )
    terms_df = additive_anova(
        scores_df, "score", ["condition", "copy", "participant_id"]
    ).select("term", "df", "sum_sq")
    assert_same_rows(
        terms_df,
        [
            ("condition", 2, 19),
            ("participant_id", 5, 155 / 6),
            ("residuals", 10, 29 / 3),
        ],
    )
    saturated_df = additive_anova(
        make_long_scores(spark, [(1, 2)]), "score", ["condition"]
    )
    assert_same_rows(saturated_df, [("condition", 1, 0.5, 0.5, None, None)])


def test_repeated_measures_excludes_subjects_with_missing_or_duplicate_scores(spark):
    extra_subjects_df = make_long_scores(spark, [(9, 9), (7, 1, 4)], first_id=100)
    scores_df = (
        make_long_scores(spark, SIX_SUBJECTS)
        .union(extra_subjects_df)
        .union(extra_subjects_df.filter("condition = 'c'"))
    )
    results = repeated_measures(scores_df, CONDITION_TEST)
    assert results.anova().first()[2:] == approx_six_places(
        6, 2, 10, 9.827586, 0.004360, 0.348624
    )
    assert results.sphericity().first()[2:7] == approx_six_places(
        0.271106, 0.073498, 0.578404, 0.019417, 0.642806
    )


def test_repeated_measures_handles_degenerate_inputs(spark):
    constant_diff_scores = [
        (start / 3, (start + 1) / 3, (start + 5) / 3) for start in range(9)
    ]
    assert (
        repeated_measures(make_long_scores(spark, constant_diff_scores), CONDITION_TEST)
        .anova()
        .isEmpty()
    )
    assert (
        repeated_measures(make_long_scores(spark, SIX_SUBJECTS[:1]), CONDITION_TEST)
        .anova()
        .isEmpty()
    )
    two_subject_results = repeated_measures(
        make_long_scores(spark, SIX_SUBJECTS[:2]), CONDITION_TEST
    )
    assert (
        two_subject_results.anova().count() == 1
        and two_subject_results.sphericity().isEmpty()
    )
