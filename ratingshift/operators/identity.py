"""Detect responses that cannot be attributed to one person because their participant id is missing or shared.

A response is identified by its ``key`` columns. Rows with the same key are duplicates and count once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratingshift.functions.sql import with_columns, aliased_columns, quoted
from ratingshift.operators.joins import join_lookup


def deduplicate_responses(responses: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate responses and drop those whose participant id is null or shared with another response.

    A single aggregation handles both duplicates and shared ids. Partial aggregation also limits skew: a placeholder
    id used by many responses is reduced to one row per task before the shuffle.
    """
    payload_aggs = {
        name: f"first({quoted(name)})"
        for name in responses.columns
        if name not in ("participant_id", *key)
    }
    participants_df = _aggregate_by_participant(responses, key, **payload_aggs)
    return participants_df.filter("NOT shared").drop("shared")


def with_id_problem(
    responses: DataFrame, key: Sequence[str], among: str = "true"
) -> DataFrame:
    """Add ``id_problem``: ``no_id``, ``shared_id`` or null. Only rows matching ``among`` determine shared ids."""
    shared_ids_df = _aggregate_by_participant(responses.filter(among), key).filter(
        "shared"
    )
    flagged_df = join_lookup(responses, shared_ids_df, ["participant_id"], "left")
    problem_expr = (
        "CASE WHEN participant_id IS NULL THEN 'no_id' WHEN shared THEN 'shared_id' END"
    )
    return with_columns(flagged_df, id_problem=problem_expr).drop("shared")


def _aggregate_by_participant(
    responses: DataFrame, key: Sequence[str], /, **aggregates: str
) -> DataFrame:
    is_shared = " OR ".join(
        f"min({quoted(column)}) <> max({quoted(column)})" for column in key
    )
    identified_df = responses.filter("participant_id IS NOT NULL")
    return identified_df.groupBy("participant_id").agg(
        *aliased_columns(shared=is_shared, **aggregates)
    )
