"""Queries for each stage of the experiment 1 pipeline, from raw export to analysis table."""

from pyspark.sql import DataFrame, SparkSession

from ratingshift.operators.flow import list_decoded_cells, presentation_order
from ratingshift.operators.likert import item_scores
from ratingshift.operators.ratings import (
    unpivot_ratings,
    mask_failed_stories,
    pack_ratings,
    subscale_scores,
)
from ratingshift.operators.summaries import mean_and_se, round_columns
from ratingshift.plans import jobs
from ratingshift.plans.exp1_cleaning import (
    KEY_COLUMNS,
    clean,
    filter_finished_responses,
    get_flow_id_columns,
)
from ratingshift.plans.inputs import clean_exp1, read_codebook
from ratingshift.sources.schemas import EXP1_ARCHIVE, EXP1_CODEBOOK, EXP1_EXPORT
from ratingshift.sources.scratch import new_scratch_path
from ratingshift.sources.tables import read_table
from ratingshift.studies import EXP1, PET_ATTITUDE


def exp1_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each finished response after cleaning: cohort, covariates, attention, remaining answers and order."""
    return clean_exp1(spark, data_dir).overview()


def exp1_masked_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished responses with all columns cleaned and decoded, masking stories with failed attention checks."""
    return clean_exp1(spark, data_dir).wide_table()


def decode_flow_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the randomizer's single-id cells with decoded headers and values, leaving unknown ids unchanged."""
    responses = _read_finished_responses(spark, data_dir)
    return list_decoded_cells(
        responses,
        get_flow_id_columns(responses),
        read_codebook(spark, data_dir, EXP1_CODEBOOK),
        KEY_COLUMNS,
    )


def exp1_presentation_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dimension's presentation order. A down-branch flow id overrides the up branch's even if unknown."""
    return presentation_order(
        _read_finished_responses(spark, data_dir),
        EXP1,
        read_codebook(spark, data_dir, EXP1_CODEBOOK),
        KEY_COLUMNS,
    )


def attitude_scale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pet attitude scale item and compute the total, which requires all 17 answers."""
    return item_scores(
        _read_finished_responses(spark, data_dir),
        PET_ATTITUDE,
        KEY_COLUMNS,
        total="pas_sum",
    )


def exp1_long_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot answered ratings with their story, item and subscale, flagging stories with failed attention checks."""
    return unpivot_ratings(
        pack_ratings(_read_finished_responses(spark, data_dir), EXP1), EXP1, KEY_COLUMNS
    )


def exp1_subscale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four subscale means per response, story and phase."""
    return subscale_scores(
        mask_failed_stories(
            pack_ratings(_read_finished_responses(spark, data_dir), EXP1), EXP1
        ),
        EXP1,
        KEY_COLUMNS,
    )


def exp1_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the long-format before/after analysis table, write it as CSV and read it back."""
    return jobs.write_fact_table(
        clean_exp1(spark, data_dir), new_scratch_path(spark, "exp1-facts")
    ).facts


def export_change_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean change by push direction and measured dimension directly from the raw export."""
    facts = clean(read_table(spark, data_dir, EXP1_EXPORT), codebook={}).fact_table()
    means = mean_and_se(
        facts, "delta", ["push_direction", "measured_dimension"], "mean_delta"
    )
    return round_columns(means, "mean_delta")


def analysis_csv_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the analysis table through CSV, as between cleaning and reporting, preserving precision and nulls."""
    return jobs.hand_off(
        read_table(spark, data_dir, EXP1_ARCHIVE),
        EXP1_ARCHIVE,
        new_scratch_path(spark, "hand-off"),
    )


def _read_finished_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finished_responses(read_table(spark, data_dir, EXP1_EXPORT))
