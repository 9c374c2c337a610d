"""Compute subscale scores from hundreds of rating columns without a shuffle.

Each response fills only a few of an export's blocks. ``pack_ratings`` packs them into one nested column, so that
masking and scoring are expressions on a narrow row and nothing has to be unpivoted and regrouped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratingshift.design import Block, Design
from ratingshift.functions.aggregates import row_mean, row_sum
from ratingshift.functions.cells import answer_number
from ratingshift.functions.sql import (
    array,
    with_columns,
    literal,
    aliased_columns,
    quoted,
    struct,
)
from ratingshift.operators.attention import story_passed


def pack_ratings(export_df: DataFrame, design: Design) -> DataFrame:
    """Replace the rating columns with ``ratings``: an array of answers per design block, or null if it is empty."""

    def pack_block(block: Block) -> str:
        columns = ", ".join(map(quoted, block.columns))
        return f"IF(coalesce({columns}) IS NULL, NULL, array({columns}))"

    parse_lambda = f"cells -> transform(cells, cell -> {answer_number('cell')})"
    rating_cols = set(design.rating_columns)
    other_cols = (
        quoted(column) for column in export_df.columns if column not in rating_cols
    )
    return export_df.selectExpr(
        *other_cols,
        f"transform({array(map(pack_block, design.blocks))}, {parse_lambda}) AS ratings",
    )


def mask_failed_stories(responses: DataFrame, design: Design) -> DataFrame:
    """Null out the baseline ``ratings`` of stories with a failed attention check. Push ratings are never masked."""
    when_clauses = " ".join(
        f"WHEN {story} THEN {story_passed(design, story)}" for story in design.stories
    )
    is_valid = f"answers IS NOT NULL AND CASE {_block_attribute(design, 'story')} {when_clauses} ELSE true END"
    return with_columns(
        responses,
        ratings=f"transform(ratings, (answers, block) -> IF({is_valid}, answers, NULL))",
    )


def unpack_ratings(responses: DataFrame, design: Design) -> DataFrame:
    """Flatten ``ratings`` back into the export's rating columns, with numeric values."""
    rating_exprs = (
        f"ratings[{block_index}][{item_index}] AS {quoted(column)}"
        for block_index, block in enumerate(design.blocks)
        for item_index, column in enumerate(block.columns)
    )
    return responses.selectExpr("* EXCEPT (ratings)", *rating_exprs)


def answer_count(design: Design, phase: str) -> str:
    """Return an expression counting the non-null ``ratings`` in one phase."""
    blocks = array(
        f"ratings[{index}]"
        for index, block in enumerate(design.blocks)
        if block.phase == phase
    )
    return f"array_size(array_compact(flatten(array_compact({blocks}))))"


def unpivot_ratings(
    responses: DataFrame, design: Design, key: Sequence[str]
) -> DataFrame:
    """Return one row per distinct response and answered rating, with the design attributes its column name encodes.

    A rating is ``masked`` if ``mask_failed_stories`` would set it to null.
    """
    failed_stories = array(
        f"IF({story_passed(design, story)}, NULL, {story})" for story in design.stories
    )
    deduplicated_df = responses.select(
        *key, "ratings", *aliased_columns(failed=failed_stories)
    ).dropDuplicates(list(key))
    blocks_df = _explode_blocks(deduplicated_df, design, "ratings", "answers")
    answers_df = blocks_df.selectExpr(
        "*", "posexplode(answers) AS (index, rating)"
    ).filter("rating IS NOT NULL")
    subscale_by_item = {
        item: subscale.name for subscale in design.subscales for item in subscale.items
    }
    return answers_df.selectExpr(
        *map(quoted, key),
        f"{array(map(literal, design.rating_columns))}[block * {len(design.items)} + index] AS column_name",
        *("phase", "scenario", "scenario_num"),
        f"{array(map(literal, design.items))}[index] AS item",
        f"{array(literal(subscale_by_item.get(item)) for item in design.items)}[index] AS subscale",
        "rating",
        "array_contains(failed, scenario_num) IS TRUE AS masked",
    )


def subscale_answers(
    responses: DataFrame, design: Design, key: Sequence[str]
) -> DataFrame:
    """Return ``phase``, ``items`` and ``answers`` for each distinct response, non-empty block and ``scale``."""
    blocks_df = _explode_blocks(
        responses.select(*key, "ratings").dropDuplicates(list(key)),
        design,
        "ratings",
        "given",
    )
    subscale_structs = (
        struct(
            scale=literal(subscale.name),
            items=array(literal(str(item)) for item in subscale.items),
            answers=array(
                f"given[{design.items.index(item)}]" for item in subscale.items
            ),
        )
        for subscale in design.subscales
    )
    return blocks_df.selectExpr("phase", f"inline({array(subscale_structs)})")


def score_blocks(responses: DataFrame, design: Design) -> DataFrame:
    """Replace ``ratings`` with ``scored``: each block's subscale means, or null if any subscale has no answers."""
    subscale_means = array(
        row_mean(f"answers[{design.items.index(item)}]" for item in subscale.items)
        for subscale in design.subscales
    )
    block_scores = (
        f"transform(ratings, answers -> IF(answers IS NULL, NULL, {subscale_means}))"
    )
    sum_of_means = row_sum(f"means[{index}]" for index in range(len(design.subscales)))
    complete_scores = f"transform({block_scores}, means -> IF(means IS NULL OR {sum_of_means} IS NULL, NULL, means))"
    return with_columns(responses, scored=complete_scores).drop("ratings")


def subscale_scores(
    responses: DataFrame, design: Design, key: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct response and scored block, with a column per subscale."""
    deduplicated_df = score_blocks(
        responses.select(*key, *carry, "ratings"), design
    ).dropDuplicates(list(key))
    return _explode_blocks(deduplicated_df, design, "scored", "scores").selectExpr(
        *map(quoted, key),
        f"{_block_attribute(design, 'name')} AS block",
        *map(quoted, carry),
        *("phase", "scenario", "scenario_num"),
        *(
            f"scores[{index}] AS {quoted(subscale.score)}"
            for index, subscale in enumerate(design.subscales)
        ),
    )


def _explode_blocks(
    responses: DataFrame, design: Design, array_col: str, output_col: str
) -> DataFrame:
    """Explode a per-block array into one row per non-null element and add the block's design attributes."""
    blocks_df = responses.selectExpr(
        "*", f"posexplode({array_col}) AS (block, {output_col})"
    ).filter(f"{output_col} IS NOT NULL")
    attributes = {"phase": "phase", "scenario": "letter", "scenario_num": "story"}
    return with_columns(
        blocks_df,
        **{
            column: _block_attribute(design, attribute)
            for column, attribute in attributes.items()
        },
    )


def _block_attribute(design: Design, attribute: str) -> str:
    return (
        f"{array(literal(getattr(block, attribute)) for block in design.blocks)}[block]"
    )
