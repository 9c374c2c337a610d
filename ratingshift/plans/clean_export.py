"""Tables derived from screened and cleaned responses, common to both experiments."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame

from ratingshift.design import BASELINE, PUSH, Design
from ratingshift.functions.sql import with_columns, aliased_columns
from ratingshift.operators.changes import build_fact_rows
from ratingshift.operators.flow import order_as_columns, shown_letters
from ratingshift.operators.identity import deduplicate_responses, with_id_problem
from ratingshift.operators.ratings import answer_count, score_blocks, unpack_ratings
from ratingshift.sources.schemas import Table
from ratingshift.sources.scratch import checkpoint_table


@dataclass(frozen=True)
class CleanExport:
    """An experiment's eligible responses, cleaned and masked.

    Attributes:
        responses: All columns of the export, with the ratings packed, and the decoded ``branches`` and ``shown``
            sequence added. Cleaning is row-wise, so it also supports streaming. May contain duplicates: each
            derived table deduplicates after selecting the columns it needs.
        design: The experiment's design.
        key: The columns that identify a response.
        attributes: The condition and covariate columns included in the fact table alongside the participant id.
        analysis_table: The schema definition of the experiment's fact table.
    """

    responses: DataFrame
    design: Design
    key: tuple[str, ...]
    attributes: tuple[str, ...]
    analysis_table: Table

    def wide_table(self) -> DataFrame:
        """Return one row per response with all columns. Ratings are numeric, and masked ratings are null.

        The ``decoded_order`` columns replace the order strings and any unused marker column named after a letter.
        """
        with_order_df = with_columns(self.responses, **order_as_columns(self.design))
        drop_cols = ("branches", "shown", *self.design.order_columns)
        return unpack_ratings(
            self._distinct(with_order_df.drop(*drop_cols)), self.design
        )

    def decoded_order(self) -> DataFrame:
        """Return the wide table's key and order columns: each branch's entry by position, and each letter's position."""
        return self.wide_table().select(*self.key, *order_as_columns(self.design))

    def overview(self) -> DataFrame:
        """Return one row per response with its attributes, attention totals, answer counts and presentation order."""
        derived_cols = aliased_columns(
            baseline_answers=answer_count(self.design, BASELINE),
            push_answers=answer_count(self.design, PUSH),
            shown_order=shown_letters(self.design, "shown"),
        )
        return self._distinct(
            self._with_attributes("base_attn", "push_attn", *derived_cols)
        )

    def scored(self) -> DataFrame:
        """Return the responses with block scores, keeping only the columns that the fact table needs."""
        return score_blocks(self._with_attributes("shown", "ratings"), self.design)

    def fact_table(self) -> DataFrame:
        """Return the fact table: one row per participant, complete story and measured dimension."""
        facts = build_fact_rows(
            deduplicate_responses(self.scored(), self.key), self.design
        )
        return facts.selectExpr(*self.analysis_table.columns)

    @cached_property
    def identities(self) -> DataFrame:
        """One row per response with its participant id. Computed once, scanning only the screening columns."""
        return checkpoint_table(
            self.responses.select(*self.key, "participant_id").distinct()
        )

    def set_aside(self) -> DataFrame:
        """Return the responses excluded from the fact table, with the reason in ``id_problem``."""
        return with_id_problem(self.identities, self.key).filter(
            "id_problem IS NOT NULL"
        )

    def _with_attributes(self, *columns: str | Column) -> DataFrame:
        return self.responses.select(
            *self.key, "participant_id", *self.attributes, *columns
        )

    def _distinct(self, df: DataFrame) -> DataFrame:
        return df.dropDuplicates(list(self.key))
