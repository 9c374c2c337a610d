"""Result queries for experiment 2, which compares dogs, robots and people."""

from pyspark.sql import DataFrame, SparkSession

from ratingshift.operators.factors import level_codes
from ratingshift.operators.reshape import pivot_unique
from ratingshift.operators.summaries import (
    approximate_participant_counts,
    approximate_percentiles,
)
from ratingshift.operators.totals import condition_means
from ratingshift.plans import jobs, sites
from ratingshift.plans.exp2_analysis import Exp2Analysis
from ratingshift.plans.inputs import clean_exp2
from ratingshift.plans.reports import write_exp2_report
from ratingshift.session import run_concurrently
from ratingshift.sources.schemas import EXP2_ARCHIVE
from ratingshift.sources.scratch import checkpoint_table, new_scratch_path
from ratingshift.sources.tables import read_table
from ratingshift.studies import AGENTS, EXP2


def exp2_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every test, model and chart table for the archive and return their values in long format."""
    return write_exp2_report(
        _archive(spark, data_dir), new_scratch_path(spark, "exp2-report")
    )


def exp2_corrected_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full report with the transparent subscale restored to the baseline total."""
    return write_exp2_report(
        _archive(spark, data_dir),
        new_scratch_path(spark, "exp2-corrected"),
        corrected=True,
    )


def exp2_report_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full report for each site with at least ten participants, in a single run."""
    return write_exp2_report(
        _archive(spark, data_dir), new_scratch_path(spark, "exp2-sites"), by_site=True
    )


def exp2_export_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from both raw waves through the analysis file to the full report."""
    return jobs.run_exp2(spark, data_dir, new_scratch_path(spark, "exp2"))


def exp2_summed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the subscales once per participant and scenario: four for the baseline total and five for the final."""
    return _build_analysis(spark, data_dir).totals


def exp2_baseline_total_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean totals with and without the fifth subscale in the baseline total."""
    return _build_analysis(spark, data_dir).baseline_variants()


def social_class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the totals per participant and social scenario class, for participants who saw both classes."""
    measures = ("baseline_score", "final_score", "magnitude_change_score")
    return condition_means(
        _build_analysis(spark, data_dir).totals, "social_scenario", measures
    )


def exp2_participant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return experience, knowledge and mean totals for each participant who rated a dog or a robot."""
    return _build_analysis(spark, data_dir).profiles


def delta_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot deltas on pushed dimension for each participant and measured dimension, flagging conflicting values."""
    identified_df = _archive(spark, data_dir).filter("participant_id IS NOT NULL")
    pivot_columns = {
        letter: f"pushed_{letter.lower()}" for letter in sorted(EXP2.letters)
    }
    return pivot_unique(
        identified_df,
        ["participant_id", "measured_dimension"],
        "pushed_dimension",
        "delta",
        pivot_columns,
    )


def factor_level_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign level codes to the categorical columns, including participant. They determine signs and chart order."""
    factors = (
        "participant_id",
        "push_direction",
        "pushed_dimension",
        "measured_dimension",
        "agent",
    )
    return level_codes(
        _archive(spark, data_dir), factors, given_orders={"agent": AGENTS}
    )


def exp2_social_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run paired t-tests of baseline total and change magnitude between the two social scenario classes."""
    return _build_analysis(spark, data_dir).social_t_tests()


def exp2_agent_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether participants' mean baseline totals differ between dogs, robots and people."""
    return _build_analysis(spark, data_dir).agent_anova()


def exp2_agent_tukey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline totals between pairs of agents with Tukey's HSD test."""
    return _build_analysis(spark, data_dir).agent_tukey()


def exp2_descriptives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means and standard deviations reported with the tests, by agent and by push direction."""
    return _build_analysis(spark, data_dir).descriptives()


def exp2_valence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a scenario's ratings moved in the push direction; zero change counts as negative."""
    return _build_analysis(spark, data_dir).valence_counts()


def exp2_baseline_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bar chart data for baseline ratings by dimension and agent, with row- and scenario-level standard errors."""
    return _build_analysis(spark, data_dir).baseline_chart()


def exp2_change_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bar chart data and error bars for mean change by dimension, agent and push direction."""
    return _build_analysis(spark, data_dir).change_chart()


def exp2_order_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether totals depend on scenario order with a repeated-measures ANOVA."""
    return _build_analysis(spark, data_dir).order_anova()


def exp2_order_sphericity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the order ANOVAs for sphericity and return their corrected p-values."""
    return _build_analysis(spark, data_dir).order_sphericity()


def exp2_covariate_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the participants at each level of experience and knowledge, separately for dogs and robots."""
    return _build_analysis(spark, data_dir).covariate_frequencies()


def exp2_covariate_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test Spearman correlations of experience and knowledge with baseline totals and change magnitude, per agent."""
    return _build_analysis(spark, data_dir).covariate_spearman()


def exp2_total_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the mixed model of total change magnitude by push direction and agent."""
    return _build_analysis(spark, data_dir).total_coefficients()


def exp2_subscale_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the mixed model of subscale change magnitude by agent, dimension and their interaction."""
    return _build_analysis(spark, data_dir).subscale_coefficients()


def exp2_coefficient_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each coefficient of both models, with Satterthwaite's degrees of freedom."""
    return _build_analysis(spark, data_dir).coefficient_tests()


def exp2_estimate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlations between each model's estimates, which reveal imbalance in the design."""
    return _build_analysis(spark, data_dir).estimate_correlations()


def exp2_residual_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact five-number summary of each model's scaled residuals as a diagnostic."""
    return _build_analysis(spark, data_dir, reuse=True).residual_quartiles()


def exp2_interaction_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run likelihood-ratio tests for the interactions of agent with push direction and with measured dimension."""
    return _build_analysis(spark, data_dir).interaction_tests()


def exp2_wald_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a type III Wald chi-square test for each effect of both models, including the interaction."""
    return _build_analysis(spark, data_dir).wald_tests()


def exp2_agent_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total change magnitude between agents with Tukey-adjusted contrasts of marginal means."""
    return _build_analysis(spark, data_dir).agent_contrasts()


def exp2_conditional_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the agents within each measured dimension, with Tukey's adjustment per dimension."""
    return _build_analysis(spark, data_dir).conditional_contrasts()


def exp2_direction_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the agents within each push direction, as the post hoc test for a significant interaction."""
    return _build_analysis(spark, data_dir).direction_contrasts()


def exp2_marginal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate marginal means of change magnitude for each agent, direction and dimension, with confidence intervals."""
    return _build_analysis(spark, data_dir).marginal_means()


def participant_intercepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each participant's susceptibility to the push as their random intercept in the total change model."""
    return _build_analysis(spark, data_dir, reuse=True).total_model.random_intercepts()


def predict_new_wave_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the subscale model on the archive and predict on the new waves to check whether the findings generalise."""
    key_columns = ("participant_id", "scenario", "scenario_num", "measured_dimension")
    new_waves_df = (
        clean_exp2(spark, data_dir)
        .fact_table()
        .selectExpr(*key_columns, "agent", "change_magnitude AS observed")
    )
    analysis = _build_analysis(spark, data_dir, reuse=True)
    results = run_concurrently(
        spark,
        {
            "model": lambda: analysis.subscale_model,
            "rows": lambda: checkpoint_table(new_waves_df),
        },
    )
    return results["model"].predict(results["rows"]).drop("agent")


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the subscale model's residual percentiles per agent, to check normality and equal variance."""
    residuals = _build_analysis(
        spark, data_dir, reuse=True
    ).subscale_model.scaled_residuals()
    return approximate_percentiles(residuals, "residual", ["agent"])


def approx_participant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct participant counts per site, per agent and overall in a single pass."""
    return approximate_participant_counts(
        _archive(spark, data_dir),
        {"site": ["site_id"], "agent": ["agent"], "overall": []},
    )


def site_average_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank change magnitudes overall and within each site, averaging ties as rank tests require."""
    return sites.add_change_ranks(_archive(spark, data_dir)).select(
        "site_id",
        "participant_id",
        "scenario",
        "measured_dimension",
        "magnitude",
        "overall_rank",
        "site_rank",
    )


def site_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of experience and baseline totals per site and agent, to see where it holds."""
    return sites.compute_experience_spearman(_archive(spark, data_dir))


def site_mixed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the additive model of change magnitude and test the agent effect for each site."""
    return sites.fit_additive_models(_archive(spark, data_dir))


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXP2_ARCHIVE)


def _build_analysis(
    spark: SparkSession, data_dir: str, reuse: bool = False
) -> Exp2Analysis:
    return Exp2Analysis(_archive(spark, data_dir), reuse=reuse)
