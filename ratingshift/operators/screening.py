"""Apply a study's inclusion criteria and report the disposition of every response.

``requirements`` maps each exclusion reason to the condition a response must meet to be included. The same
mapping drives both filtering and reporting, so the two cannot drift apart.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ratingshift.design import Design
from ratingshift.functions.cells import answer_text
from ratingshift.functions.sql import with_columns, literal, aliased_columns
from ratingshift.operators.changes import complete_story_count
from ratingshift.operators.identity import with_id_problem
from ratingshift.operators.ratings import (
    mask_failed_stories,
    pack_ratings,
    score_blocks,
)
from ratingshift.sources.scratch import checkpoint_table


def filter_eligible(export_df: DataFrame, requirements: Mapping[str, str]) -> DataFrame:
    """Keep the rows that meet all requirements."""
    return export_df.filter(
        " AND ".join(f"({condition})" for condition in requirements.values())
    )


def classify_responses(
    export_df: DataFrame,
    design: Design,
    requirements: Mapping[str, str],
    key: Sequence[str],
) -> DataFrame:
    """Return each response's input row count (``copies``), its disposition and the number of stories used.

    The ``disposition`` is the first unmet requirement, otherwise ``no_id``, ``shared_id``, ``no_complete_story`` or
    ``used``.
    """
    when_clauses = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN {literal(reason)}"
        for reason, rule in requirements.items()
    )
    scored_df = score_blocks(
        mask_failed_stories(pack_ratings(export_df, design), design), design
    )
    screened_df = with_columns(
        scored_df,
        participant_id=answer_text("participant_id"),
        unmet=f"CASE {when_clauses} END",
        stories=complete_story_count(design),
    )
    deduplicated_df = screened_df.groupBy(*key, "participant_id", "unmet").agg(
        *aliased_columns(copies="count(*)", stories="max(stories)")
    )
    classified_df = with_columns(
        with_id_problem(checkpoint_table(deduplicated_df), key, among="unmet IS NULL"),
        disposition="coalesce(unmet, id_problem, IF(stories = 0, 'no_complete_story', 'used'))",
    )
    return classified_df.select(
        *key,
        "copies",
        "disposition",
        *aliased_columns(stories_used="IF(disposition = 'used', stories, 0)"),
    )
