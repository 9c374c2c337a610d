"""Property-based tests of statistical invariants."""

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from ratingshift.stats.anova import additive_anova
from ratingshift.stats.mixed import ModelSpec, fit_mixed_model
from ratingshift.stats.paired import paired_t_tests
from ratingshift.stats.repeated import WithinSubjectTest, repeated_measures
from tests.compare import assert_same_rows
from tests.scores import make_long_scores

ratings = st.integers(0, 21).map(lambda n: n / 3)
ragged_subjects = st.lists(
    st.lists(ratings, min_size=1, max_size=3), min_size=6, max_size=25
)
few_examples = settings(max_examples=5, deadline=None, derandomize=True)


@few_examples
@given(st.lists(st.tuples(ratings, ratings), min_size=3, max_size=20))
def test_two_level_f_statistic_equals_paired_t_squared(spark, subjects):
    assume(len({round(a - b, 9) for a, b in subjects}) > 1)
    df = make_long_scores(spark, subjects)
    paired = paired_t_tests(df, "condition", ("a", "b"), ["score"]).first()
    anova = (
        repeated_measures(df, [WithinSubjectTest("condition", ("a", "b"), "score")])
        .anova()
        .first()
    )
    assert (anova.f, anova.p) == pytest.approx((paired.t**2, paired.p))


@few_examples
@given(ragged_subjects)
def test_sequential_sums_of_squares_add_up_to_total(spark, subjects):
    scores = sum(subjects, [])
    terms = additive_anova(
        make_long_scores(spark, subjects), "score", ["condition", "participant_id"]
    ).collect()
    assert sum(term.df for term in terms) == len(scores) - 1
    total_sum_sq = sum((score - sum(scores) / len(scores)) ** 2 for score in scores)
    assert sum(term.sum_sq for term in terms) == pytest.approx(total_sum_sq)


@few_examples
@given(ragged_subjects, st.integers(2, 7))
def test_model_fit_is_invariant_to_row_order_and_partitioning(
    spark, subjects, num_partitions
):
    df = make_long_scores(spark, subjects)
    spec = ModelSpec("score", ("condition",))
    repartitioned_df = df.repartition(num_partitions, "score").sortWithinPartitions(
        "score"
    )
    assert_same_rows(
        fit_mixed_model(repartitioned_df, spec).coefficients(),
        fit_mixed_model(df, spec).coefficients(),
    )
