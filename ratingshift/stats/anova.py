"""Between-subject analysis of variance (ANOVA) and Tukey's honest significant difference (HSD) test."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingshift.functions.aggregates import has_variance
from ratingshift.functions.distributions import f_p_value
from ratingshift.functions.sql import (
    array,
    with_columns,
    literal,
    aliased_columns,
    quoted,
    struct,
)
from ratingshift.functions.studentized_range import tukey_critical, tukey_p_value
from ratingshift.sources.scratch import checkpoint_table

RESIDUALS = "residuals"


@dataclass(frozen=True)
class OneWayAnova:
    """A one-way ANOVA. ``moments`` has one row per group, with the count and mean of each factor level."""

    moments: DataFrame
    factor: str
    by: tuple[str, ...]

    def checkpointed(self) -> "OneWayAnova":
        """Checkpoint the moments so that multiple result tables share one pass over the data."""
        return replace(self, moments=checkpoint_table(self.moments))

    def table(self) -> DataFrame:
        """Return the ANOVA table, with a factor row and a residuals row per group."""
        terms = array(
            [
                struct(term=literal(self.factor), df="means - 1", sum_sq="ss_between"),
                struct(term=literal(RESIDUALS), df="df_error", sum_sq="ss_within"),
            ]
        )
        return _build_anova_table(with_columns(self.moments, terms=terms), self.by)

    def tukey_hsd(self) -> DataFrame:
        """Return pairwise comparisons (``level_b`` minus ``level_a``) with Tukey-Kramer confidence intervals."""
        testable_df = with_columns(self.moments, mse="ss_within / df_error").where(
            has_variance("mse", "grand_mean")
        )
        pairs_df = (
            testable_df.withColumn("critical", tukey_critical("means", "df_error"))
            .selectExpr("*", "explode(cells) AS a")
            .selectExpr(
                "*", "explode(filter(cells, later -> later.levels > a.levels)) AS b"
            )
        )
        return with_columns(
            pairs_df,
            diff="b.mean - a.mean",
            spread="sqrt(mse / 2 * (1 / a.n + 1 / b.n))",
        ).select(
            *self.by,
            *aliased_columns(
                level_a="a.levels[0]",
                level_b="b.levels[0]",
                diff="diff",
                ci_low="diff - critical * spread",
                ci_high="diff + critical * spread",
            ),
            tukey_p_value("abs(diff) / spread", "means", "df_error").alias("p_adj"),
        )


def one_way_anova(
    input_df: DataFrame, value_col: str, factor: str, by: Sequence[str] = ()
) -> OneWayAnova:
    """Run a one-way ANOVA of ``value_col``. A group needs at least two levels and more observations than levels."""
    moments_df = with_columns(
        _aggregate_cell_moments(input_df, value_col, [factor], by),
        means="bigint(array_size(cells))",
        df_error="n - array_size(cells)",
        ss_between="aggregate(cells, 0D, (total, cell) -> total + cell.n * pow(cell.mean - grand_mean, 2))",
    )
    return OneWayAnova(
        moments_df.where("means > 1 AND df_error > 0"), factor, tuple(by)
    )


def additive_anova(
    input_df: DataFrame, value_col: str, factors: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run a main-effects ANOVA of ``value_col`` with sequential (type I) sums of squares.

    The design may be unbalanced. Weighted least squares on the cell means is equivalent to fitting the raw rows.
    """

    def compute_sequential_terms(cells: pd.DataFrame, ss_within: float) -> list[dict]:
        weights = np.sqrt(cells["n"].to_numpy(float))
        target = weights * (
            cells["mean"].to_numpy() - np.average(cells["mean"], weights=cells["n"])
        )
        design = weights[:, None]
        rank = 1
        residuals = target
        terms = []
        for index, factor in enumerate(factors):
            indicators = pd.get_dummies(cells["levels"].str[index]).to_numpy(float)
            design = np.hstack([design, weights[:, None] * indicators])
            solution, _, new_rank, _ = np.linalg.lstsq(design, target, rcond=1e-10)
            new_residuals = target - design @ solution
            terms.append(
                {
                    "term": factor,
                    "df": int(new_rank - rank),
                    "sum_sq": np.sum((residuals - new_residuals) ** 2),
                }
            )
            rank, residuals = new_rank, new_residuals
        return [
            *terms,
            {
                "term": RESIDUALS,
                "df": int(cells["n"].sum() - rank),
                "sum_sq": ss_within + np.sum(residuals**2),
            },
        ]

    @F.pandas_udf("array<struct<term: string, df: bigint, sum_sq: double>>")
    def terms_udf(cells: pd.Series, ss_within: pd.Series) -> pd.Series:
        cell_tables = (pd.DataFrame(list(group)) for group in cells)
        return pd.Series(list(map(compute_sequential_terms, cell_tables, ss_within)))

    return _build_anova_table(
        _aggregate_cell_moments(input_df, value_col, factors, by).withColumn(
            "terms", terms_udf("cells", "ss_within")
        ),
        by,
    )


def _aggregate_cell_moments(
    input_df: DataFrame, value_col: str, factors: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per group, with the count and mean of each combination of levels in ``cells``."""
    value_expr = quoted(value_col)
    cells_df = (
        input_df.dropna(subset=[value_col, *factors])
        .groupBy(*by, *factors)
        .agg(
            *aliased_columns(
                n="count(*)",
                mean=f"avg({value_expr})",
                ss_within=f"count(*) * var_pop({value_expr})",
            )
        )
    )
    cell_struct = struct(
        levels=array(f"string({quoted(factor)})" for factor in factors),
        n="n",
        mean="mean",
    )
    groups_df = cells_df.groupBy(*by).agg(
        *aliased_columns(
            cells=f"sort_array(collect_list({cell_struct}))",
            grand_mean="sum(n * mean) / sum(n)",
            ss_within="sum(ss_within)",
            n="sum(n)",
        )
    )
    return groups_df.where("n > 0")


def _build_anova_table(groups_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode each group's ``terms`` array and add F-tests. The last element must be the residual term."""
    terms_df = (
        with_columns(groups_df, error="element_at(terms, -1)")
        .selectExpr("*", "inline_outer(terms)")
        .where("df > 0")
    )
    mean_squares_df = with_columns(
        terms_df, mean_sq="sum_sq / df", mse="try_divide(error.sum_sq, error.df)"
    )
    f_expr = f"IF(term <> {literal(RESIDUALS)} AND {has_variance('mse', 'grand_mean')}, try_divide(mean_sq, mse), NULL)"
    return with_columns(mean_squares_df, f=f_expr).selectExpr(
        *map(quoted, by),
        "term",
        "df",
        "sum_sq",
        "mean_sq",
        "f",
        f"{f_p_value('f', 'df', 'error.df')} AS p",
    )
