"""Cleaning rules for experiment 1."""

from pyspark.sql import DataFrame

from ratingshift.design import BASELINE, PUSH
from ratingshift.functions.cells import answer_number, answer_text, trim_cell
from ratingshift.functions.sql import with_columns, recode, struct
from ratingshift.operators.attention import strict_attention_total
from ratingshift.operators.columns import map_text_columns, columns_with_prefix
from ratingshift.operators.flow import (
    Codebook,
    branch_sequences,
    decode_cells,
    decode_column_names,
    order_as_columns,
    shown_sequence,
)
from ratingshift.operators.likert import scale_answers, scale_total
from ratingshift.operators.ratings import mask_failed_stories, pack_ratings
from ratingshift.operators.screening import filter_eligible
from ratingshift.plans.clean_export import CleanExport
from ratingshift.sources.schemas import EXP1_ARCHIVE
from ratingshift.studies import EXP1, ORIGINAL_SAMPLE_BY_FIRST_CHARACTER, PET_ATTITUDE

KEY_COLUMNS = ("response_id",)
ATTRIBUTE_COLUMNS = (
    "site_id",
    "original_sample",
    "push_direction",
    "pas_sum",
    "knowledgeable",
    "experience_rate",
)

# This rule also filters out the export's extra header rows.
INCLUSION_RULES = {"unfinished": f"{trim_cell('finished')} = 'TRUE'"}


def filter_finished_responses(export_df: DataFrame) -> DataFrame:
    """Return only completed responses."""
    return filter_eligible(export_df, INCLUSION_RULES)


def get_flow_id_columns(export_df: DataFrame) -> list[str]:
    """Return the names of the randomiser columns that hold a single flow id."""
    return [
        column
        for column in columns_with_prefix(export_df, "fl_")
        if column not in EXP1.order_columns
    ]


def clean(export_df: DataFrame, codebook: Codebook) -> CleanExport:
    """Filter to finished responses, decode the randomisation, sum the attitude scale and flag the cohort.

    A failed attention check masks only the affected story; the participant is not dropped.
    """
    masked_df = mask_failed_stories(
        pack_ratings(filter_finished_responses(export_df), EXP1), EXP1
    )
    enriched_df = with_columns(
        masked_df,
        original_sample=recode(
            f"left({trim_cell('start_date')}, 1)", ORIGINAL_SAMPLE_BY_FIRST_CHARACTER
        ),
        pas_sum=scale_total(PET_ATTITUDE, scale_answers(PET_ATTITUDE)),
        knowledgeable=answer_number("knowledgeable"),
        experience_rate=answer_number("experience_rate"),
        base_attn=strict_attention_total(EXP1, BASELINE),
        push_attn=strict_attention_total(EXP1, PUSH),
        branches=struct(**branch_sequences(EXP1, codebook)),
        shown=shown_sequence(EXP1, codebook),
    )
    flow_cols = get_flow_id_columns(export_df)
    decoded_df = map_text_columns(
        decode_cells(enriched_df, flow_cols, codebook), answer_text, leave=KEY_COLUMNS
    )
    renamed_df = decode_column_names(
        decoded_df, flow_cols, codebook, reserved=order_as_columns(EXP1)
    )
    return CleanExport(renamed_df, EXP1, KEY_COLUMNS, ATTRIBUTE_COLUMNS, EXP1_ARCHIVE)
