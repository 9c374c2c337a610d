"""Cleaning rules for experiment 2, which was collected in a first wave and a replacement wave."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ratingshift.design import BASELINE, PUSH
from ratingshift.functions.cells import (
    answer_number,
    answer_text,
    number,
    text,
    trim_cell,
)
from ratingshift.functions.sql import with_columns, literal, struct
from ratingshift.operators.attention import lenient_attention_total
from ratingshift.operators.columns import map_text_columns
from ratingshift.operators.flow import Codebook, branch_sequences, shown_sequence
from ratingshift.operators.ratings import mask_failed_stories, pack_ratings
from ratingshift.operators.screening import filter_eligible
from ratingshift.operators.waves import union_waves
from ratingshift.plans.clean_export import CleanExport
from ratingshift.sources.schemas import EXP2_ARCHIVE, EXP2_EXPORT, EXP2_REPLACEMENT
from ratingshift.studies import EXP2, FAULTY_LETTER, FAULTY_STORY

FIRST_WAVE = "first"
REPLACEMENT_WAVE = "replacement"
WAVE_TABLES = {FIRST_WAVE: EXP2_EXPORT, REPLACEMENT_WAVE: EXP2_REPLACEMENT}

KEY = ("wave", "response_id")
ATTRIBUTES = ("site_id", "agent", "push_direction", "experience", "knowledge")

_ASSIGNED_STORY_COLUMN = f"{FAULTY_LETTER.lower()}_scenario"
_ATTENTION_TOTALS = {
    "base_attn": lenient_attention_total(EXP2, BASELINE),
    "push_attn": lenient_attention_total(EXP2, PUSH),
}

# First-wave responses with an unknown story are also excluded, as the participant may have seen the faulty one.
WAVE_INCLUSION_RULES = {
    "excluded": f"{trim_cell('exclude_flag')} = 'N'",
    "faulty_story": (
        f"wave <> {literal(FIRST_WAVE)}"
        f" OR ({text(_ASSIGNED_STORY_COLUMN)} IS NOT NULL AND NOT {number(_ASSIGNED_STORY_COLUMN)} <=> {FAULTY_STORY})"
    ),
}
REQUIREMENTS = {
    **WAVE_INCLUSION_RULES,
    "inattentive": " AND ".join(
        f"{total_expr} >= 1" for total_expr in _ATTENTION_TOTALS.values()
    ),
}


def union_eligible_responses(waves: Mapping[str, DataFrame]) -> DataFrame:
    """Union the waves and apply each wave's inclusion rules, leaving raw values unchanged."""
    return filter_eligible(union_waves(waves), WAVE_INCLUSION_RULES)


def merge(waves: Mapping[str, DataFrame]) -> DataFrame:
    """Return eligible responses deduplicated by key, with all columns from both waves as cleaned text."""
    return map_text_columns(
        union_eligible_responses(waves), answer_text, leave=KEY
    ).dropDuplicates(list(KEY))


def clean(waves: Mapping[str, DataFrame], codebook: Codebook) -> CleanExport:
    """Keep eligible responses that passed an attention check in each phase, and mask stories with failed checks."""
    masked_df = mask_failed_stories(
        pack_ratings(filter_eligible(union_waves(waves), REQUIREMENTS), EXP2), EXP2
    )
    enriched_df = with_columns(
        masked_df,
        experience=answer_number("experience"),
        knowledge=answer_number("knowledge"),
        **_ATTENTION_TOTALS,
        branches=struct(**branch_sequences(EXP2, codebook)),
        shown=shown_sequence(EXP2, codebook),
    )
    return CleanExport(
        map_text_columns(enriched_df, answer_text, leave=KEY),
        EXP2,
        KEY,
        ATTRIBUTES,
        EXP2_ARCHIVE,
    )
