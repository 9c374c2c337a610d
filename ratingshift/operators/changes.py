"""Pair baseline and push scores. Both phases are in the same response row, so no join is needed."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from ratingshift.design import BASELINE, PUSH, Design
from ratingshift.functions.aggregates import (
    round_off_noise,
    row_sum,
    strict_mean,
    strict_sum,
)
from ratingshift.functions.sql import (
    array,
    with_columns,
    literal,
    aliased_columns,
    relabel,
    struct,
)
from ratingshift.operators.flow import position_word, shown_position


class _BlockPair(NamedTuple):
    """A baseline block and the push block with the same letter, as indices into ``design.blocks``."""

    scenario: str
    scenario_num: int | None
    baseline_block: int | None
    push_block: int


def complete_story_count(design: Design) -> str:
    """Return an expression counting the baseline blocks in ``scored`` that have a matching push block."""
    return row_sum(
        f"int(scored[{pair.baseline_block}] IS NOT NULL AND scored[{pair.push_block}] IS NOT NULL)"
        for pair in _pairs(design)
    )


def change_scores(
    responses: DataFrame, design: Design, keep_lost_baselines: bool = False
) -> DataFrame:
    """Return one row per ``scored`` response, complete story and subscale, with the change from baseline to push.

    With ``keep_lost_baselines``, push blocks with no matching baseline are included with null baseline values.
    """
    pairs, baseline_filter = _pairs(design), "baseline_scores IS NOT NULL"
    if keep_lost_baselines:
        has_baseline = " OR ".join(
            f"(push_block = {pair.push_block} AND scored[{pair.baseline_block}] IS NOT NULL)"
            for pair in pairs
        )
        baseline_filter = (
            f"IF(baseline_block IS NULL, NOT ({has_baseline}), {baseline_filter})"
        )
        pairs += dict.fromkeys(
            pair._replace(scenario_num=None, baseline_block=None) for pair in pairs
        )
    pair_structs = array(
        struct(**{name: literal(value) for name, value in pair._asdict().items()})
        for pair in pairs
    )
    stories_df = with_columns(
        responses.selectExpr("*", f"inline({pair_structs})"),
        baseline_scores="get(scored, baseline_block)",
        push_scores="scored[push_block]",
    ).filter(f"push_scores IS NOT NULL AND {baseline_filter}")
    letters = array(literal(subscale.letter) for subscale in design.subscales)
    return stories_df.selectExpr(
        "*", f"posexplode({letters}) AS (index, measured_dimension)"
    ).selectExpr(
        "* EXCEPT (scored, baseline_block, push_block, index)",
        "baseline_scores[index] AS baseline",
        "push_scores[index] AS push",
        "push_scores[index] - baseline_scores[index] AS delta",
        "abs(push_scores[index] - baseline_scores[index]) AS change_magnitude",
    )


def complete_case_summary(
    changes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Summarise ``delta`` per group with a null-propagating sum and mean, and the mean of the non-null values."""
    return changes_df.groupBy(*group_cols).agg(
        *aliased_columns(
            n_pairs="count(*)",
            n_missing="count_if(delta IS NULL)",
            strict_sum=round_off_noise(strict_sum("delta")),
            strict_mean=round_off_noise(strict_mean("delta")),
            available_mean=round_off_noise("avg(delta)"),
        )
    )


def build_fact_rows(responses: DataFrame, design: Design) -> DataFrame:
    """Build the analysis table rows from scored responses that include the ``shown`` sequence.

    Each row holds one change score, along with all of its story's scores and the story's presentation order.
    """
    indexed_subscales = list(enumerate(design.subscales))
    pushed_dimension = relabel("scenario", design.renamed_letters)
    facts_df = with_columns(
        change_scores(responses, design),
        **{
            subscale.score: f"baseline_scores[{index}]"
            for index, subscale in indexed_subscales
        },
        **{
            subscale.push_score: f"push_scores[{index}]"
            for index, subscale in indexed_subscales
        },
        delta_name="concat('delta_', measured_dimension)",
        scenario_order=position_word(design, shown_position("shown", "scenario")),
        scenario=pushed_dimension,
        pushed_dimension=pushed_dimension,
    )
    return facts_df.drop("shown", "baseline_scores", "push_scores", "baseline", "push")


def _pairs(design: Design) -> list[_BlockPair]:
    indexed_blocks = list(enumerate(design.blocks))
    push_index_by_letter = {
        block.letter: index for index, block in indexed_blocks if block.phase == PUSH
    }
    return [
        _BlockPair(block.letter, block.story, index, push_index_by_letter[block.letter])
        for index, block in indexed_blocks
        if block.phase == BASELINE
    ]
