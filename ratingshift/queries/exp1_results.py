"""Result queries for experiment 1. Most cover two cohorts: ``all`` participants and the ``original`` sample."""

from pyspark.sql import DataFrame, SparkSession

from ratingshift.operators.factors import with_sum_coding
from ratingshift.plans import jobs
from ratingshift.plans.exp1_analysis import FULL_SAMPLE, Exp1Analysis
from ratingshift.plans.reports import write_exp1_report
from ratingshift.sources.schemas import EXP1_ARCHIVE, ROBOT_STUDY
from ratingshift.sources.scratch import new_scratch_path
from ratingshift.sources.tables import read_table
from ratingshift.studies import DIRECTIONS, EXP1


def exp1_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all test, model and chart tables for the archive, and return their statistics in long format."""
    robot_ratings = read_table(spark, data_dir, ROBOT_STUDY)
    return write_exp1_report(
        _archive(spark, data_dir), robot_ratings, new_scratch_path(spark, "exp1-report")
    )


def exp1_export_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: clean the raw export, write the analysis table and build the report."""
    return jobs.run_exp1(spark, data_dir, new_scratch_path(spark, "exp1"))


def exp1_summed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the subscales into baseline and final totals, and compute the change per participant and story."""
    return _build_analysis(spark, data_dir).summed_scores


def exp1_participant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's attitude, experience, knowledge and mean totals."""
    return _build_analysis(spark, data_dir).profiles


def sum_coded_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sum-to-zero design matrix of direction by pushed dimension, for use with any model fitter."""
    levels = {"push_direction": DIRECTIONS, "scenario": sorted(EXP1.dimension_labels)}
    totals = exp1_summed_scores(spark, data_dir).select(
        "participant_id", "scenario_num", "change_score", *levels
    )
    return with_sum_coding(
        totals, levels, interactions=[("push_direction", "scenario")]
    ).drop(*levels)


def exp1_subscale_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subscale model's design matrix, including pushed and measured dimensions and the interaction."""
    dimension_codes = sorted(EXP1.dimension_labels)
    levels = {
        "push_direction": DIRECTIONS,
        "pushed": dimension_codes,
        "measured": dimension_codes,
    }
    valid_df = _archive(spark, data_dir).filter("participant_id IS NOT NULL")
    renamed_df = valid_df.withColumnsRenamed(
        {"pushed_dimension": "pushed", "measured_dimension": "measured"}
    )
    model_input_df = renamed_df.select(
        "participant_id", "scenario_num", "original_sample", "delta", *levels
    )
    return with_sum_coding(
        model_input_df, levels, interactions=[("push_direction", "pushed")]
    ).drop(*levels)


def exp1_repeated_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether totals differ by story or presentation order using repeated-measures ANOVA."""
    return _build_analysis(spark, data_dir).repeated_anova()


def exp1_sphericity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the repeated-measures tests for sphericity, and return their corrected p-values."""
    return _build_analysis(spark, data_dir).sphericity()


def exp1_social_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline totals and change magnitude between the two social story classes using paired t-tests."""
    return _build_analysis(spark, data_dir).social_t_tests()


def exp1_valence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a story's ratings changed in the push direction; zero change counts as negative."""
    return _build_analysis(spark, data_dir).valence_counts()


def exp1_change_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and spread of total change by push direction."""
    return _build_analysis(spark, data_dir).change_by_direction()


def exp1_change_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bar chart data for mean total change by pushed dimension and direction."""
    return _build_analysis(spark, data_dir).change_chart()


def species_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union this study's baseline dog ratings with an external study's robot ratings in long format."""
    return _build_analysis_with_robots(spark, data_dir).species_scores


def species_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics for dog and robot ratings by species, by dimension and by both."""
    return _build_analysis_with_robots(spark, data_dir).species_summaries()


def species_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether dogs and robots are rated differently, controlling for dimension."""
    return _build_analysis_with_robots(spark, data_dir).species_anova()


def species_baseline_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bar chart data, with error bars, comparing baseline ratings of dogs and robots."""
    return _build_analysis_with_robots(spark, data_dir).species_chart()


def exp1_attitude_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the Pearson correlation of pet attitude with baseline totals and change magnitude."""
    return _build_analysis(spark, data_dir).attitude_pearson()


def exp1_covariate_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count participants at each level of dog experience and knowledge."""
    return _build_analysis(spark, data_dir).covariate_frequencies()


def exp1_covariate_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the Spearman correlation of experience and knowledge with baseline totals and change magnitude."""
    return _build_analysis(spark, data_dir).covariate_spearman()


def exp1_total_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the primary mixed model: total change by push direction and pushed dimension."""
    return _build_analysis(spark, data_dir).total_coefficients()


def exp1_subscale_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the secondary mixed model: change per subscale by direction, pushed and measured dimension."""
    return _build_analysis(spark, data_dir).subscale_coefficients()


def exp1_coefficient_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each coefficient of both models, with Satterthwaite's degrees of freedom."""
    return _build_analysis(spark, data_dir).coefficient_tests()


def exp1_estimate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlations between each model's coefficient estimates, which reveal imbalance in the design."""
    return _build_analysis(spark, data_dir).estimate_correlations()


def exp1_residual_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact five-number summary of scaled residuals for both models."""
    return Exp1Analysis(_archive(spark, data_dir), reuse=True).residual_quartiles()


def exp1_interaction_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run likelihood-ratio tests for adding a direction-by-dimension interaction to each model."""
    return Exp1Analysis(
        _archive(spark, data_dir), cohorts=FULL_SAMPLE
    ).interaction_tests()


def exp1_wald_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each main effect of both models with a type III Wald chi-square."""
    return _build_analysis(spark, data_dir).wald_tests()


def exp1_marginal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal mean change for each pushed and each measured dimension."""
    return _build_analysis(spark, data_dir).marginal_means()


def exp1_pairwise_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare change between dimensions using Tukey-adjusted pairwise contrasts of their marginal means."""
    return _build_analysis(spark, data_dir).pairwise_contrasts()


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXP1_ARCHIVE)


def _build_analysis(spark: SparkSession, data_dir: str) -> Exp1Analysis:
    return Exp1Analysis(_archive(spark, data_dir))


def _build_analysis_with_robots(spark: SparkSession, data_dir: str) -> Exp1Analysis:
    return Exp1Analysis(
        _archive(spark, data_dir), read_table(spark, data_dir, ROBOT_STUDY)
    )
