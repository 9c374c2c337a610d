"""Mixed model tests: closed-form results on balanced data, a dense reference fit on unbalanced data, and edge cases."""

import os
import random
import subprocess
import sys
from functools import partial
from pathlib import Path

import pandas as pd
import pytest

import ratingshift
from ratingshift.plans import sites
from ratingshift.plans.exp2_analysis import Exp2Analysis
from ratingshift.sources.schemas import EXP2_ARCHIVE
from ratingshift.sources.tables import read_table
from ratingshift.stats.mixed import ModelSpec, fit_mixed_model
from tests import textbook
from tests.compare import assert_same_rows
from tests.scores import SIX_SUBJECTS, make_long_scores

CONDITION_MODEL_SPEC = ModelSpec("score", ("condition",))
assert_fit_close = partial(assert_same_rows, rel=2e-5, margin=1e-6)


def test_balanced_fit_matches_closed_form_results(spark):
    model = fit_mixed_model(
        make_long_scores(spark, SIX_SUBJECTS), CONDITION_MODEL_SPEC
    ).checkpointed()
    fits_df = model.fits.select("residual_var", "participant_var", "reml_criterion")
    assert_same_rows(fits_df, [(29 / 30, 1.4, 58.012782)], margin=1e-6)
    assert_fit_close(
        model.wald_tests().where("effect = 'condition'").select("chisq", "df"),
        [(19.655172, 2)],
    )
    lrt_df = model.likelihood_ratio_test(ModelSpec("score", ()), CONDITION_MODEL_SPEC)
    assert_fit_close(
        lrt_df.select("variant", "chisq", "df"),
        [("smaller", None, None), ("larger", 13.044618, 2)],
    )
    expected_dof = [("intercept", 5), ("condition=a", 10), ("condition=b", 10)]
    assert_fit_close(model.coefficient_tests().select("term", "df"), expected_dof)
    assert_same_rows(
        model.contrasts(["condition"]).select("estimate", "se", "df", "p_adj"),
        [
            (-1.0, 0.567646, 10, 0.2312),
            (-2.5, 0.567646, 10, 0.0034),
            (-1.5, 0.567646, 10, 0.0588),
        ],
        margin=1e-4,
    )


@pytest.fixture(scope="module")
def unbalanced():
    """Return rows for four sites with varying levels and subject variance. One subject has about a third of each site's rows."""
    rng = random.Random(11)
    rows = []
    for site, subject_sd, conditions in [
        ("north", 1, "abc"),
        ("flat", 0, "abc"),
        ("far", 40, "abc"),
        (None, 1, "ac"),
    ]:
        for subject_id in range(24):
            intercept = rng.gauss(100, subject_sd)
            arm = rng.choice("xy")
            for _ in range(60 if subject_id == 0 else rng.randint(1, 9)):
                condition = rng.choice(conditions)
                rows.append(
                    (
                        site,
                        f"p{subject_id}",
                        arm,
                        condition,
                        intercept + (condition == "a") + rng.gauss(0, 1),
                    )
                )
    return [
        *rows,
        ("north", None, "x", "a", 1.0),
        ("north", "p1", None, "a", 1.0),
        ("north", "p1", "x", "a", None),
    ]


@pytest.mark.parametrize("size", ["small", "huge"])
def test_each_group_matches_dense_reference_fit(spark, request, unbalanced, size):
    if size == "huge":
        request.getfixturevalue("as_if_huge")
    df = spark.createDataFrame(
        unbalanced, ["site", "participant_id", "arm", "condition", "y"]
    )
    spec = ModelSpec("y", ("arm", "condition"), interactions=(("arm", "condition"),))
    model = fit_mixed_model(df, spec, ["site"]).checkpointed()
    reference_fits = {
        site: textbook.MixedModel(
            pd.DataFrame(
                [row for row in unbalanced if row[0] == site], columns=df.columns
            ),
            "y",
            spec.factors,
            True,
        )
        for site in {row[0] for row in unbalanced}
    }

    def build_expected(get_rows):
        return [
            (site, *row)
            for site, fit in reference_fits.items()
            for row in get_rows(fit)
        ]

    assert_fit_close(
        model.coefficients(), build_expected(textbook.MixedModel.coefficients)
    )
    assert_fit_close(
        model.coefficient_tests(), build_expected(textbook.MixedModel.coefficient_tests)
    )
    assert_fit_close(model.wald_tests(), build_expected(textbook.MixedModel.wald_tests))
    assert_fit_close(
        model.marginal_means(["arm"]),
        build_expected(lambda fit: fit.marginal_means("arm")),
    )
    assert_fit_close(
        model.contrasts(["condition"]).drop("factor"),
        build_expected(lambda fit: fit.contrasts("condition")),
    )
    assert_fit_close(
        model.random_intercepts(),
        build_expected(lambda fit: fit.random_intercepts().itertuples()),
    )
    assert_fit_close(
        model.scaled_residuals().select("site", "residual"),
        build_expected(lambda fit: zip(fit.scaled_residuals())),
    )


def test_identical_subject_means_give_zero_participant_variance(spark):
    model = fit_mixed_model(
        make_long_scores(spark, [(1, 5, 3), (5, 1, 3), (2, 2, 5), (4, 4, 1)]),
        CONDITION_MODEL_SPEC,
    )
    assert model.fits.first().participant_var == 0
    assert {row.df for row in model.coefficient_tests().collect()} == {12 - 3}


def test_fit_is_numerically_stable_with_large_offset(spark):
    shifted_scores = [[score + 1e7 for score in scores] for scores in SIX_SUBJECTS]
    fits_df = fit_mixed_model(
        make_long_scores(spark, shifted_scores), CONDITION_MODEL_SPEC
    ).fits
    assert_same_rows(
        fits_df.select("residual_var", "participant_var"), [(29 / 30, 1.4)], rel=1e-7
    )


@pytest.mark.parametrize(
    "subjects",
    [
        [],
        [(1,), (2,), (4,)],
        [(4, 4, 4), (2, 2, 2)],
        [(start / 3, (start + 2) / 3) for start in range(9)],
    ],
    ids=["no rows", "one row each", "constant within subjects", "exactly additive"],
)
def test_zero_residual_variance_gives_no_fit(spark, subjects):
    model = fit_mixed_model(make_long_scores(spark, subjects), CONDITION_MODEL_SPEC)
    assert model.coefficients().isEmpty() and model.scaled_residuals().isEmpty()
    assert model.predict(make_long_scores(spark, [(1,)])).select(
        "seen_before", "predicted"
    ).collect() == [(False, None)]


def test_rank_deficient_design_gives_no_fit(spark):
    df = make_long_scores(spark, SIX_SUBJECTS).selectExpr(
        "*", "upper(condition) AS copy"
    )
    model = fit_mixed_model(df, ModelSpec("score", ("condition", "copy")))
    assert model.fits.select("n_rows", "n_participants", "residual_var").collect() == [
        (18, 6, None)
    ]
    assert model.interaction_test("condition", "copy").isEmpty()


def test_single_level_factor_adds_no_terms(spark):
    df = make_long_scores(spark, SIX_SUBJECTS).selectExpr("*", "'only' AS arm")
    model = fit_mixed_model(df, ModelSpec("score", ("arm", "condition"))).checkpointed()
    assert {row.effect for row in model.wald_tests().collect()} == {
        "intercept",
        "condition",
    }
    assert model.contrasts(["arm"]).isEmpty()
    interaction_df = model.interaction_test("arm", "condition").where(
        "variant = 'interaction'"
    )
    assert interaction_df.select("chisq", "df", "p").collect() == [(0, 0, None)]


def test_predict_handles_seen_and_unseen_participants_and_levels(spark):
    model = fit_mixed_model(make_long_scores(spark, SIX_SUBJECTS), CONDITION_MODEL_SPEC)
    random_intercept = (8 / 3 - 25 / 6) * 4.2 / (4.2 + 29 / 30)
    expected = [
        ("p0", "a", True, 3 + random_intercept),
        ("p9", "a", False, 3),
        ("p0", "z", True, None),
        (None, None, False, None),
    ]
    input_df = spark.createDataFrame(
        [row[:2] for row in expected], ["participant_id", "condition"]
    )
    assert_same_rows(model.predict(input_df), expected)


def test_sites_with_disjoint_levels_are_fitted_independently(spark):
    replicated_df = make_long_scores(spark, SIX_SUBJECTS).selectExpr(
        "*", "explode(sequence(1, 1400)) AS site"
    )
    df = replicated_df.selectExpr(
        "site",
        "participant_id",
        "concat(site, condition) AS condition",
        "score * site AS score",
    )
    fits_df = fit_mixed_model(df, CONDITION_MODEL_SPEC, ["site"]).fits
    assert_same_rows(
        fits_df.select("site", "participant_var"),
        [(site, 1.4 * site**2) for site in range(1, 1401)],
    )


def test_intercept_only_model_estimates_variance_components(spark):
    model = fit_mixed_model(
        make_long_scores(spark, SIX_SUBJECTS), ModelSpec("score", ())
    )
    within_var = (19 + 29 / 3) / 12
    expected = [("intercept", 25 / 6, (155 / 30 - within_var) / 3, within_var)]
    assert_same_rows(
        model.coefficients().select(
            "term", "estimate", "participant_var", "residual_var"
        ),
        expected,
    )


def test_unknown_factor_or_interaction_raises(spark):
    model = fit_mixed_model(make_long_scores(spark, SIX_SUBJECTS), CONDITION_MODEL_SPEC)
    with pytest.raises(ValueError, match="no factor arm"):
        model.marginal_means(["arm"])
    with pytest.raises(ValueError, match="no interaction"):
        model.contrasts(["condition"], within="arm")


def test_high_cardinality_factor_in_excluded_rows_does_not_affect_fits(
    spark, small_dir
):
    facts_df = read_table(spark, small_dir, EXP2_ARCHIVE)
    extra_levels_df = spark.range(5000).selectExpr(
        "-1L AS site_id",
        "string(id) AS agent",
        "'R' AS measured_dimension",
        "double(id % 7) AS change_magnitude",
    )
    with_null_ids_df = facts_df.unionByName(extra_levels_df, allowMissingColumns=True)
    with_single_id_df = facts_df.unionByName(
        extra_levels_df.selectExpr("*", "'lone' AS participant_id"),
        allowMissingColumns=True,
    )
    assert_same_rows(
        sites.fit_additive_models(with_single_id_df),
        sites.fit_additive_models(facts_df),
    )
    assert_same_rows(
        Exp2Analysis(with_null_ids_df).subscale_coefficients(),
        Exp2Analysis(facts_df).subscale_coefficients(),
    )


@pytest.mark.parametrize("subjects", [1000, 1001])
def test_kenward_roger_correction_is_skipped_only_above_explicit_row_limit(
    spark, subjects
):
    rng = random.Random(12)
    scores = [
        [rng.gauss(subject_id % 5, 1) for _ in range(3)]
        for subject_id in range(subjects)
    ]
    model = fit_mixed_model(
        make_long_scores(spark, scores), CONDITION_MODEL_SPEC
    ).checkpointed()
    expected_dof = 2 * (subjects - 1)
    assert_fit_close(model.contrasts(["condition"]).select("df"), [(expected_dof,)] * 3)
    contrasts_df = model.contrasts(["condition"], kenward_roger_rows=3000)
    assert_fit_close(
        contrasts_df.select("df"), [(expected_dof if subjects == 1000 else None,)] * 3
    )


def test_queries_run_without_package_installed_on_executors(small_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(ratingshift.__file__).parents[1])!r})
from ratingshift.queries.exp1_results import species_anova
from ratingshift.queries.exp2_results import exp2_agent_contrasts, exp2_interaction_tests
from ratingshift.session import build_session
spark = build_session({{"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}})
for query in (exp2_agent_contrasts, exp2_interaction_tests, species_anova):
    assert query(spark, {small_dir!r}).collect()
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=300
    )
