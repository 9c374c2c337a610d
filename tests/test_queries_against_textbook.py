"""Check the statistical queries against brute-force reference implementations on the sample tables.

The studies stop applying their corrections at 3,000 rows. Fits on the smallest tables are below this; others are above.
"""

from functools import cache, partial

import numpy as np
import pytest

from ratingshift.queries import exp1_results, exp2_results
from tests import textbook
from tests.compare import assert_same_rows, sql_frame
from tests.conftest import get_sample_folder

ORDER = ["first", "second", "third", "fourth", "fifth"]
MEASURES = ["baseline_score", "magnitude_change_score"]
EXP1_MODELS = {
    "total": ("exp1_cohort_totals", "change_score", ["push_direction", "scenario"]),
    "subscale": (
        "exp1_cohort_changes",
        "delta",
        ["push_direction", "pushed_dimension", "measured_dimension"],
    ),
}
EXP2_MODELS = {
    "total": (
        "exp2_summed_scores",
        "magnitude_change_score",
        ["push_direction", "agent"],
    ),
    "subscale": ("exp2_archive", "change_magnitude", ["agent", "measured_dimension"]),
}
MODEL_TABLES = [
    "coefficient_tests",
    "estimate_correlations",
    "wald_tests",
    "residual_quartiles",
]

table = cache(sql_frame)
assert_close = partial(assert_same_rows, rel=1e-7, margin=1e-8)
# Use looser tolerances because the reference fit computes its optimum and derivatives numerically.
assert_fit_close = partial(assert_same_rows, rel=2e-5, margin=1e-6)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return get_sample_folder(request.param)


@cache
def exp1_models(folder):
    return {
        (model, cohort): textbook.MixedModel(group, response, factors)
        for model, (source, response, factors) in EXP1_MODELS.items()
        for cohort, group in table(folder, source).groupby("cohort")
    }


@cache
def exp2_models(folder):
    return {
        model: textbook.MixedModel(
            table(folder, source), response, factors, interaction=model == "subscale"
        )
        for model, (source, response, factors) in EXP2_MODELS.items()
    }


def test_social_t_tests(spark, folder):
    cohorts = table(folder, "exp1_cohort_totals").groupby("cohort")
    assert_close(
        exp1_results.exp1_social_t_tests(spark, folder),
        [
            (name, measure, *textbook.paired_t_test(group, measure))
            for name, group in cohorts
            for measure in MEASURES
        ],
    )
    assert_close(
        exp2_results.exp2_social_t_tests(spark, folder),
        [
            (
                measure,
                *textbook.paired_t_test(table(folder, "exp2_summed_scores"), measure),
            )
            for measure in MEASURES
        ],
    )


def test_exp1_repeated_measures(spark, folder):
    tests = [("scenario_num", [1, 2, 3, 4], measure) for measure in MEASURES]
    tests += [
        ("scenario_order", ORDER[:4], measure)
        for measure in ("change_score", "baseline_score")
    ]
    expected = {
        (cohort, factor, measure): textbook.repeated_measures(
            group, factor, levels, measure
        )
        for cohort, group in table(folder, "exp1_cohort_totals").groupby("cohort")
        for factor, levels, measure in tests
    }
    assert_close(
        exp1_results.exp1_repeated_anova(spark, folder),
        [key + rows[0] for key, rows in expected.items()],
    )
    assert_close(
        exp1_results.exp1_sphericity(spark, folder),
        [key + rows[1] for key, rows in expected.items()],
    )


def test_exp2_repeated_measures(spark, folder):
    expected = {
        (measure,): textbook.repeated_measures(
            table(folder, "exp2_summed_scores"), "scenario_order", ORDER, measure
        )
        for measure in ("change_score", "baseline_score")
    }
    assert_close(
        exp2_results.exp2_order_anova(spark, folder),
        [key + rows[0] for key, rows in expected.items()],
    )
    assert_close(
        exp2_results.exp2_order_sphericity(spark, folder),
        [key + rows[1] for key, rows in expected.items()],
    )


def test_species_anova(spark, folder):
    expected = [
        (cohort, *term)
        for cohort, group in table(folder, "species_comparison_table").groupby("cohort")
        for term in textbook.sequential_anova(group, "score", ["dimension", "species"])
    ]
    assert_close(exp1_results.species_anova(spark, folder), expected)


def test_agent_anova_and_tukey(spark, folder):
    means = table(folder, "exp2_mean_baselines").dropna()
    anova = textbook.sequential_anova(means, "baseline_score", ["agent"])
    assert_close(exp2_results.exp2_agent_anova(spark, folder), anova)
    assert_close(
        exp2_results.exp2_agent_tukey(spark, folder),
        textbook.tukey_hsd(means, "baseline_score", "agent"),
    )


def test_exp1_correlations(spark, folder):
    cohorts = table(folder, "exp1_participant_profile").groupby("cohort")
    pearson = [
        (cohort, measure, *textbook.pearson_test(group[["pas_sum", measure]]))
        for cohort, group in cohorts
        for measure in MEASURES
    ]
    assert_close(exp1_results.exp1_attitude_pearson(spark, folder), pearson)
    spearman = _rank_correlations(cohorts, ["experience_rate", "knowledgeable"])
    assert_close(exp1_results.exp1_covariate_spearman(spark, folder), spearman)


def test_exp2_correlations(spark, folder):
    agents = table(folder, "exp2_participant_profile").groupby("agent")
    spearman = _rank_correlations(agents, ["experience", "knowledge"])
    assert_close(exp2_results.exp2_covariate_spearman(spark, folder), spearman)


def _rank_correlations(groups, covariates):
    return [
        (name, covariate, measure, *result)
        for name, group in groups
        for covariate in covariates
        for measure in MEASURES
        for result in textbook.spearman_test(group[[covariate, measure]])
    ]


def test_site_spearman(spark, folder):
    key_cols = ["site_id", "participant_id"]
    totals = (
        table(folder, "exp2_summed_scores")
        .dropna(subset=["site_id", "agent"])
        .query("agent != 'person'")
    )
    means = (
        totals.groupby(key_cols, as_index=False)["baseline_score"]
        .mean()
        .round({"baseline_score": 9})
    )
    experience = table(folder, "exp2_archive")[
        [*key_cols, "experience", "knowledge"]
    ].drop_duplicates()
    profiles = (
        totals[[*key_cols, "agent"]].drop_duplicates().merge(means).merge(experience)
    )
    expected = [
        (int(site), agent, n, rho, p)
        for (site, agent), group in profiles.groupby(["site_id", "agent"])
        for n, rho, _, p in textbook.spearman_test(
            group[["experience", "baseline_score"]]
        )
    ]
    assert_close(exp2_results.site_spearman(spark, folder), expected)


@pytest.mark.parametrize("model", ["total", "subscale"])
def test_model_estimates(spark, folder, model):
    fits = exp1_models(folder)
    exp1_expected = [
        (cohort, *row)
        for cohort in ("all", "original")
        for row in fits[model, cohort].coefficients()
    ]
    assert_fit_close(
        getattr(exp1_results, f"exp1_{model}_model")(spark, folder), exp1_expected
    )
    assert_fit_close(
        getattr(exp2_results, f"exp2_{model}_model")(spark, folder),
        exp2_models(folder)[model].coefficients(),
    )


@pytest.mark.parametrize("name", MODEL_TABLES)
def test_model_tables(spark, folder, name):
    exp1_expected = [
        key + row
        for key, model in exp1_models(folder).items()
        for row in getattr(model, name)()
    ]
    assert_fit_close(
        getattr(exp1_results, f"exp1_{name}")(spark, folder), exp1_expected
    )
    exp2_expected = [
        (key, *row)
        for key, model in exp2_models(folder).items()
        for row in getattr(model, name)()
    ]
    assert_fit_close(
        getattr(exp2_results, f"exp2_{name}")(spark, folder), exp2_expected
    )


def test_interaction_tests(spark, folder):
    exp1_expected = [
        (model, *row)
        for model, (source, response, factors) in EXP1_MODELS.items()
        for row in textbook.interaction_test(
            table(folder, source).query("cohort == 'all'"), response, factors
        )
    ]
    assert_close(exp1_results.exp1_interaction_tests(spark, folder), exp1_expected)
    exp2_expected = [
        (model, *row)
        for model, (source, response, factors) in EXP2_MODELS.items()
        for row in textbook.interaction_test(table(folder, source), response, factors)
    ]
    assert_close(exp2_results.exp2_interaction_tests(spark, folder), exp2_expected)


def test_exp1_marginal_means_and_contrasts(spark, folder):
    families = [
        (cohort, factor, fit)
        for (_, cohort), fit in exp1_models(folder).items()
        for factor in list(fit.levels)[1:]
    ]
    means = [
        (cohort, *row)
        for cohort, factor, fit in families
        for row in fit.marginal_means(factor, 3000)
    ]
    assert_fit_close(exp1_results.exp1_marginal_means(spark, folder), means)
    contrasts = [
        (cohort, factor, *row[:2], *row[4:])
        for cohort, factor, fit in families
        for row in fit.contrasts(factor, 3000)
    ]
    assert_fit_close(exp1_results.exp1_pairwise_contrasts(spark, folder), contrasts)


def test_exp2_contrasts(spark, folder):
    total_model, subscale_model = exp2_models(folder).values()
    assert_fit_close(
        exp2_results.exp2_agent_contrasts(spark, folder),
        total_model.contrasts("agent", 3000),
    )
    conditional_contrasts = [
        (dimension, *row)
        for dimension in subscale_model.levels["measured_dimension"]
        for row in subscale_model.contrasts("agent", 3000, measured_dimension=dimension)
    ]
    assert_fit_close(
        exp2_results.exp2_conditional_contrasts(spark, folder), conditional_contrasts
    )


def test_exp2_marginal_means(spark, folder):
    expected = [
        (name, *row)
        for name, model in exp2_models(folder).items()
        for factor in model.levels
        for row in model.marginal_means(factor)
    ]
    assert_fit_close(exp2_results.exp2_marginal_means(spark, folder), expected)


def test_exp2_contrasts_within_directions(spark, folder):
    source, response, factors = EXP2_MODELS["total"]
    model = textbook.MixedModel(
        table(folder, source), response, factors, interaction=True
    )
    expected = [
        (direction, *row)
        for direction in ("DOWN", "UP")
        for row in model.contrasts("agent", push_direction=direction)
    ]
    assert_fit_close(exp2_results.exp2_direction_contrasts(spark, folder), expected)


def test_participant_intercepts(spark, folder):
    expected = exp2_models(folder)["total"].random_intercepts().itertuples()
    assert_fit_close(exp2_results.participant_intercepts(spark, folder), expected)


def test_predictions_match_reference_and_outperform_training_mean(spark, folder):
    model = exp2_models(folder)["subscale"]
    new_wave = table(folder, "exp2_fact_table")
    intercept = new_wave["participant_id"].map(model.random_intercepts()["intercept"])
    is_known_agent = new_wave["agent"].isin(model.levels["agent"])
    predicted = (model.design(new_wave) @ model.estimates + intercept.fillna(0)).where(
        is_known_agent
    )
    expected = new_wave[
        [
            "participant_id",
            "scenario",
            "scenario_num",
            "measured_dimension",
            "change_magnitude",
        ]
    ].assign(
        seen_before=intercept.notna(),
        predicted=predicted.astype(object).where(predicted.notna(), None),
    )
    assert_fit_close(
        exp2_results.predict_new_wave_change(spark, folder),
        expected.itertuples(index=False),
    )
    observed = new_wave["change_magnitude"].where(predicted.notna())
    assert ((observed - predicted) ** 2).mean() < (
        (observed - model.y.mean()) ** 2
    ).mean()


def test_site_mixed_models(spark, folder):
    archive = table(folder, "exp2_archive").dropna(subset=["participant_id", "agent"])
    expected = []
    for site, group in archive.groupby("site_id"):
        if group["participant_id"].nunique() >= 10:
            model = textbook.MixedModel(
                group, "change_magnitude", ["agent", "measured_dimension"]
            )
            chisq = {effect: chisq for effect, chisq, _, _ in model.wald_tests()}.get(
                "agent"
            )
            variances = (model.participant_var, model.residual_var)
            expected.append(
                (
                    int(site),
                    len(group),
                    model.n_participants,
                    *variances,
                    group["agent"].nunique() - 1,
                    chisq,
                )
            )
    assert_fit_close(exp2_results.site_mixed_models(spark, folder), expected)


def test_approximate_percentiles_are_within_rank_error_tolerance(spark, folder):
    model = exp2_models(folder)["subscale"]
    indices_by_agent = model.rows.groupby("agent").indices
    residuals = {
        agent: np.sort(model.scaled_residuals()[indices])
        for agent, indices in indices_by_agent.items()
    }
    result = (
        exp2_results.approx_residual_quantiles(spark, folder)
        .toPandas()
        .sort_values("percent")
    )
    assert set(result["agent"]) == set(residuals)
    for agent, group in result.groupby("agent"):
        exact = residuals[agent]
        target_ranks = len(exact) * np.arange(1, 100) / 100
        tolerance = len(exact) / 1000 + 1
        assert (
            set(group["n_rows"]) == {len(exact)}
            and group["residual"].is_monotonic_increasing
        )
        assert np.all(
            np.searchsorted(exact, group["residual"] - 1e-5) <= target_ranks + tolerance
        )
        assert np.all(
            np.searchsorted(exact, group["residual"] + 1e-5) >= target_ranks - tolerance
        )


def test_approximate_participant_counts_are_within_five_percent(spark, folder):
    archive = (
        table(folder, "exp2_archive")
        .fillna({"site_id": 0, "agent": ""})
        .assign(overall="")
    )
    exact = {
        (grouping, level): (len(group), group["participant_id"].nunique())
        for grouping, column in {
            "site": "site_id",
            "agent": "agent",
            "overall": "overall",
        }.items()
        for level, group in archive.groupby(column)
    }
    result = exp2_results.approx_participant_counts(spark, folder).collect()
    assert len(result) == len(exact)
    for grouping, site, agent, n_rows, n_participants in result:
        expected_rows, expected_participants = exact[
            grouping, (site or 0) if grouping == "site" else (agent or "")
        ]
        assert n_rows == expected_rows
        assert abs(n_participants - expected_participants) <= max(
            2, 0.05 * expected_participants
        )
