"""Score a summed Likert scale whose answers may include text labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratingshift.design import LikertScale
from ratingshift.functions.cells import leading_number
from ratingshift.functions.sql import (
    array,
    with_columns,
    aliased_columns,
    is_in,
    quoted,
)


def scale_answers(scale: LikertScale) -> str:
    """Return an array expression with each answer's leading number, or null where there is none."""
    return f"transform({array(map(quoted, scale.columns))}, cell -> {leading_number('cell')})"


def item_score(scale: LikertScale, item: str, answer: str) -> str:
    """Return an expression that reverse-scores negatively worded items and leaves other answers unchanged."""
    return f"IF({is_in(item, scale.reversed_items)}, {scale.lowest + scale.highest} - {answer}, {answer})"


def scale_scores(scale: LikertScale, answers: str) -> str:
    """Return an expression that converts an array of answers to item scores."""
    return f"transform({answers}, (answer, index) -> {item_score(scale, 'index + 1', 'answer')})"


def scale_total(scale: LikertScale, answers: str) -> str:
    """Return an expression for the total score of an array of answers, which is null if any answer is missing."""
    return f"aggregate({scale_scores(scale, answers)}, 0D, (total, score) -> total + score)"


def scored_answers(
    responses: DataFrame, scale: LikertScale, key: Sequence[str]
) -> DataFrame:
    """Return one row per distinct response with the ``items``, as strings, and their scores as ``answers``."""
    scores_df = responses.select(
        *key, *aliased_columns(answers=scale_scores(scale, scale_answers(scale)))
    )
    items_expr = f"CAST(sequence(1, {len(scale.columns)}) AS ARRAY<STRING>) AS items"
    return scores_df.dropDuplicates(list(key)).selectExpr(items_expr, "answers")


def item_scores(
    responses: DataFrame, scale: LikertScale, key: Sequence[str], total: str
) -> DataFrame:
    """Return one row per distinct response and item, with the scale total in the column named by ``total``."""
    answers_df = responses.select(
        *key, *aliased_columns(answers=scale_answers(scale))
    ).dropDuplicates(list(key))
    totals_df = with_columns(answers_df, **{total: scale_total(scale, "answers")})
    items_df = with_columns(
        totals_df.selectExpr("*", "posexplode(answers) AS (index, answer)"),
        item="index + 1",
    )
    return items_df.select(
        *key,
        "item",
        "answer",
        *aliased_columns(item_score=item_score(scale, "item", "answer")),
        total,
    )
