"""Data quality checks that flag participants with duplicate, incomplete or conflicting rows in an analysis table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratingshift.design import Design
from ratingshift.functions.sql import (
    with_columns,
    literal,
    aliased_columns,
    over,
    quoted,
    recode,
)

# Absolute tolerance for comparing stored and recomputed score changes.
TOLERANCE = 1e-9

# Target partition size, small enough for a task to compare full rows in memory.
ROWS_PER_TASK = 250_000


def audit_participants(
    facts: DataFrame, design: Design, attribute_cols: Sequence[str]
) -> DataFrame:
    """Return one row per participant id, including null, with counts of data quality violations.

    ``repeated_rows`` counts exact duplicates. A story is *incomplete* if it has no row for one of the design's
    dimensions, and *conflicting* if its rows disagree on a score. ``attribute_sets`` counts the distinct combinations
    of ``attribute_cols``, which should be constant per participant. ``wrong_rows`` counts rows with an unknown
    dimension or a change that is inconsistent with their scores. ``sound`` is true if the participant has a non-null
    id and no violations.

    Runs an eager count to size the only shuffle of full rows. Later shuffles exclude the score columns.
    """
    delta_cases = " ".join(
        f"WHEN {literal(subscale.letter)} THEN {subscale.push_score} - {subscale.score}"
        for subscale in design.subscales
    )
    is_valid_expr = (
        f"abs(delta - CASE measured_dimension {delta_cases} END) <= {literal(TOLERANCE)}"
        f" AND abs(change_magnitude - abs(delta)) <= {literal(TOLERANCE)}"
    )
    dimension_bits = {
        subscale.letter: 1 << index for index, subscale in enumerate(design.subscales)
    }
    score_cols = [
        column
        for subscale in design.subscales
        for column in (subscale.score, subscale.push_score)
    ]
    story_cols = ["scenario", "scenario_num"]
    score_key_cols = ["participant_id", *story_cols, *score_cols]

    # The hash only selects a partition; rows are still compared by value. Hashing the scores mitigates id skew.
    num_partitions = max(
        facts.count() // ROWS_PER_TASK + 1,
        facts.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = with_columns(
        facts, _route=f"hash({', '.join(score_key_cols)})"
    ).repartition(num_partitions, "_route")
    deduplicated_df = partitioned_df.groupBy("_route", *map(quoted, facts.columns)).agg(
        *aliased_columns(copies="count(*)")
    )
    score_groups_df = deduplicated_df.groupBy(
        "_route", *score_key_cols, *attribute_cols
    ).agg(
        *aliased_columns(
            n_rows="sum(copies)",
            repeated="sum(copies - 1)",
            measured=f"bit_or({recode('measured_dimension', dimension_bits, '0')})",
            wrong=f"sum(IF({is_valid_expr}, 0, copies))",
        )
    )
    flagged_df = with_columns(
        score_groups_df,
        new_scores=f"row_number() {over(['_route', *score_key_cols], 'n_rows')} = 1",
    )
    grouping_sets = [
        ["participant_id", *story_cols],
        ["participant_id", *attribute_cols],
    ]
    subtotals_df = flagged_df.groupingSets(
        grouping_sets, "participant_id", *story_cols, *attribute_cols
    ).agg(
        *aliased_columns(
            is_story="grouping(scenario) = 0",
            n_rows="sum(n_rows)",
            repeated="sum(repeated)",
            incomplete=f"bit_or(measured) != {sum(dimension_bits.values())}",
            conflicting="count_if(new_scores) > 1",
            wrong="sum(wrong)",
        )
    )
    audit_df = subtotals_df.groupBy("participant_id").agg(
        *aliased_columns(
            n_rows="sum(n_rows) FILTER (WHERE is_story)",
            repeated_rows="sum(repeated) FILTER (WHERE is_story)",
            stories="count_if(is_story)",
            incomplete_stories="count_if(is_story AND incomplete)",
            conflicting_stories="count_if(is_story AND conflicting)",
            attribute_sets="count_if(NOT is_story)",
            wrong_rows="sum(wrong) FILTER (WHERE is_story)",
        )
    )
    violation_count_expr = (
        "repeated_rows + incomplete_stories + conflicting_stories + wrong_rows"
    )
    return with_columns(
        audit_df,
        sound=f"participant_id IS NOT NULL AND attribute_sets = 1 AND {violation_count_expr} = 0",
    )
