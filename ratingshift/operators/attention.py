"""Attention check scoring. There is one check per story and phase, and an answer of 1 passes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratingshift.design import BASELINE, PUSH, Design
from ratingshift.functions.aggregates import row_sum
from ratingshift.functions.cells import UNANSWERED, answer_number, number
from ratingshift.functions.sql import with_columns, aliased_columns, quoted


def story_passed(design: Design, story: int) -> str:
    """Return a SQL predicate that is true if both of a story's checks equal 1. A missing check counts as failed."""
    check_cols = (
        quoted(design.attention_column(phase, story)) for phase in (BASELINE, PUSH)
    )
    return "(" + " AND ".join(f"{number(column)} <=> 1" for column in check_cols) + ")"


def strict_attention_total(design: Design, phase: str) -> str:
    """Return a SQL expression summing a phase's raw check values, so an unanswered check subtracts one point.

    The total is null if any check is non-numeric, or if the total itself equals the ``UNANSWERED`` sentinel.
    """
    total = row_sum(
        number(quoted(column)) for column in design.attention_columns(phase)
    )
    return f"nullif({total}, {UNANSWERED})"


def lenient_attention_total(design: Design, phase: str) -> str:
    """Return a SQL expression summing a phase's checks that have a numeric answer, or 0 if there are none."""
    return row_sum(
        (answer_number(quoted(column)) for column in design.attention_columns(phase)),
        skip_nulls=True,
    )


def failed_story_count(design: Design) -> str:
    """Return a SQL expression counting the stories in which a response failed an attention check."""
    return row_sum(
        f"int(NOT {story_passed(design, story)})" for story in design.stories
    )


def compare_exclusion_rules(
    responses_df: DataFrame,
    design: Design,
    key_cols: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Compare the fraction of data lost by excluding participants who fail any story versus only failed stories."""
    failures_df = responses_df.select(
        *key_cols, *group_cols, *aliased_columns(failed=failed_story_count(design))
    ).distinct()
    counts_df = failures_df.groupBy(*group_cols).agg(
        *aliased_columns(
            responses="count(*)",
            responses_failing="count_if(failed > 0)",
            stories_failing="sum(failed)",
        )
    )
    return with_columns(
        counts_df,
        loss_by_person="responses_failing / responses",
        loss_by_story=f"stories_failing / ({len(design.stories)} * responses)",
    )
