"""Experiment 2 queries covering each stage from the two raw waves to the analysis table."""

from pyspark.sql import DataFrame, SparkSession

from ratingshift.operators.changes import change_scores, complete_case_summary
from ratingshift.operators.flow import presentation_order
from ratingshift.operators.ratings import unpivot_ratings, score_blocks, subscale_scores
from ratingshift.plans import jobs
from ratingshift.plans.exp2_cleaning import KEY, union_eligible_responses, clean, merge
from ratingshift.plans.inputs import clean_exp2, read_codebook, read_waves
from ratingshift.sources.schemas import EXP2_CODEBOOK
from ratingshift.sources.scratch import new_scratch_path
from ratingshift.studies import EXP2


def merge_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both waves with their own exclusion rules, selecting some shared and some wave-specific columns."""
    return merge(read_waves(spark, data_dir)).select(
        *(*KEY, "participant_id", "agent", "push_direction", "t_scenario"),
        *(
            "base_1t_reliable",
            "push_rate_t_reliable",
            "reviewer_note",
            "device",
            "feedback",
        ),
    )


def exp2_clean_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each cleaned response: conditions, covariates, attention, remaining answers and presentation order."""
    return clean_exp2(spark, data_dir).overview()


def exp2_masked_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned responses with all columns of both waves, the order decoded and failed scenarios masked."""
    return clean_exp2(spark, data_dir).wide_table()


def exp2_presentation_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dimension's presentation order. An unknown down-branch flow id falls back to the up branch."""
    responses = union_eligible_responses(read_waves(spark, data_dir))
    return presentation_order(
        responses, EXP2, read_codebook(spark, data_dir, EXP2_CODEBOOK), KEY
    )


def exp2_long_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rating left after screening and masking, with its scenario, adjective and subscale."""
    return unpivot_ratings(_load_cleaned_responses(spark, data_dir), EXP2, KEY).drop(
        "masked"
    )


def exp2_subscale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five subscale means per response, scenario and phase, with the participant's conditions."""
    return subscale_scores(
        _load_cleaned_responses(spark, data_dir),
        EXP2,
        KEY,
        carry=["participant_id", "agent", "push_direction"],
    )


def paired_phase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair baseline and push scores per subscale, keeping unmatched push ratings to expose missing baselines."""
    scored_df = score_blocks(
        _load_cleaned_responses(spark, data_dir).select(*KEY, "ratings"), EXP2
    ).dropDuplicates(list(KEY))
    return change_scores(scored_df, EXP2, keep_lost_baselines=True).drop(
        "baseline_scores", "push_scores"
    )


def complete_case_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each response's change scores both as a complete case and over its available scenarios."""
    return complete_case_summary(
        paired_phase_scores(spark, data_dir), [*KEY, "measured_dimension"]
    )


def exp2_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the long-format before/after fact table from both waves, write it as CSV and return the written rows."""
    return jobs.write_fact_table(
        clean_exp2(spark, data_dir), new_scratch_path(spark, "exp2-facts")
    ).facts


def replacement_wave_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the replacement wave into a stored copy of the archive and return the outcome per participant."""
    return jobs.apply_replacement_wave(
        spark, data_dir, new_scratch_path(spark, "exp2-stored")
    )


def _load_cleaned_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_waves(spark, data_dir), codebook={}).responses
