"""Repeated-measures analysis of variance with one within-subject factor, and its sphericity checks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from ratingshift.functions.aggregates import row_sum, has_variance
from ratingshift.functions.distributions import chi_square_p_value, f_p_value
from ratingshift.functions.sql import (
    Value,
    array,
    with_columns,
    literal,
    aliased_columns,
    quoted,
    struct,
)
from ratingshift.sources.scratch import checkpoint_table

# The contrast covariance matrix is treated as singular if any pivot is at most this fraction of its trace.
_SINGULARITY_TOLERANCE = 1e-10


class WithinSubjectTest(NamedTuple):
    """Specification of a test for within-subject differences in ``measure`` across the given levels of ``factor``."""

    factor: str
    levels: tuple[Value, ...]
    measure: str


@dataclass(frozen=True)
class RepeatedMeasures:
    """Repeated-measures tests.

    Attributes:
        moments: One row per group, ``within_factor`` and ``measure``. The columns ``cov_<i>_<j>`` hold the
            covariance matrix of the orthonormal contrasts between levels.
        contrasts: The number of contrasts, equal to the number of levels minus one.
        by: The columns that identify a group.
    """

    moments: DataFrame
    contrasts: int
    by: tuple[str, ...]

    def checkpointed(self) -> "RepeatedMeasures":
        """Checkpoint the moments so that several result tables share one pass over the data."""
        return replace(self, moments=checkpoint_table(self.moments))

    def anova(self) -> DataFrame:
        """Return the uncorrected F test and the generalised eta squared, ``ges``."""
        return self._select(
            self.moments,
            *("n", "df_effect", "df_error", "f"),
            f"{f_p_value('f', 'df_effect', 'df_error')} AS p",
            "ss_effect / (ss_effect + ss_subject + (n - 1) * trace) AS ges",
        )

    def sphericity(self) -> DataFrame:
        """Return Mauchly's test with Greenhouse-Geisser and Huynh-Feldt corrections, skipping singular covariances."""
        d = self.contrasts
        sum_of_squares = row_sum(
            f"pow({_covariance_column(i, j)}, 2)" for i in range(d) for j in range(d)
        )
        reduced_df = _gaussian_eliminate(
            with_columns(
                self.moments,
                eps_gg=f"try_divide(pow(trace, 2), {d} * {sum_of_squares})",
            ),
            d,
        )
        pivots = [_covariance_column(i, i) for i in range(d)]
        nonsingular_df = reduced_df.filter(
            " AND ".join(
                f"{pivot} > {literal(_SINGULARITY_TOLERANCE)} * trace"
                for pivot in pivots
            )
        )
        sphericity_df = with_columns(
            nonsingular_df,
            mauchly_w=" * ".join(f"({d} * {pivot} / trace)" for pivot in pivots),
            eps_hf=f"try_divide(n * {d} * eps_gg - 2, {d} * (n - 1 - {d} * eps_gg))",
        )
        statistic = (
            f"(n - 1 - {literal((2 * d * d + d + 2) / (6 * d))}) * abs(ln(mauchly_w))"
        )

        def corrected_p_expr(epsilon: str) -> str:
            return f_p_value(
                "f",
                f"df_effect * least({epsilon}, 1)",
                f"df_error * least({epsilon}, 1)",
            )

        return self._select(
            sphericity_df,
            "mauchly_w",
            f"{chi_square_p_value(statistic, str(d * (d + 1) // 2 - 1))} AS mauchly_p",
            "eps_gg",
            f"{corrected_p_expr('eps_gg')} AS p_gg",
            "eps_hf",
            f"{corrected_p_expr('eps_hf')} AS p_hf",
        )

    def _select(self, results_df: DataFrame, *columns: str) -> DataFrame:
        return results_df.selectExpr(
            *map(quoted, self.by), "within_factor", "measure", *columns
        )


def repeated_measures(
    df: DataFrame,
    tests: Sequence[WithinSubjectTest],
    by: Sequence[str] = (),
    subject_col: str = "participant_id",
) -> RepeatedMeasures:
    """Run several tests, all with the same number of levels, in one pass.

    Each test uses only subjects with exactly one value at each of its levels. Tests with fewer than two such
    subjects, or with no residual variance, are omitted.
    """
    level_counts = {len(test.levels) for test in tests}
    if len(level_counts) != 1 or min(level_counts) < 2:
        raise ValueError(
            "Tests that run together need the same number of levels, and at least two"
        )
    k = level_counts.pop()
    d = k - 1

    subject_groups = df.filter(f"{quoted(subject_col)} IS NOT NULL").groupBy(
        *by, subject_col
    )
    profiles_df = subject_groups.agg(
        *aliased_columns(tests=array(map(_subject_profile_expr, tests)))
    ).selectExpr("*", "inline_outer(tests)")
    contrasts_df = with_columns(
        profiles_df.filter("complete"),
        subject_mean=f"{row_sum(f'scores[{level}]' for level in range(k))} / {k}",
        **{f"contrast_{i}": _helmert_contrast(i + 1) for i in range(d)},
    )
    covariances = {
        _covariance_column(i, j): f"covar_samp(contrast_{i}, contrast_{j})"
        for i in range(d)
        for j in range(i, d)
    }
    moments_df = contrasts_df.groupBy(*by, "within_factor", "measure").agg(
        *aliased_columns(
            n="count(*)",
            grand_mean="avg(subject_mean)",
            ss_effect=f"count(*) * {row_sum(f'pow(avg(contrast_{i}), 2)' for i in range(d))}",
            ss_subject=f"count(*) * {k} * var_pop(subject_mean)",
            trace=row_sum(covariances[_covariance_column(i, i)] for i in range(d)),
            **covariances,
        )
    )
    testable_df = moments_df.filter(f"n >= 2 AND {has_variance('trace', 'grand_mean')}")
    results_df = with_columns(
        testable_df, df_effect=f"{d}L", df_error=f"{d} * (n - 1)", f="ss_effect / trace"
    )
    return RepeatedMeasures(results_df, d, tuple(by))


def _subject_profile_expr(test: WithinSubjectTest) -> str:
    """Build an aggregate expression for a subject's value at each level and whether every level has exactly one."""
    values = [
        f"IF({quoted(test.factor)} = {literal(level)}, {quoted(test.measure)}, NULL)"
        for level in test.levels
    ]
    return struct(
        within_factor=literal(test.factor),
        measure=literal(test.measure),
        complete=" AND ".join(f"count({value}) = 1" for value in values),
        scores=array(f"double(max({value}))" for value in values),
    )


def _helmert_contrast(level: int) -> str:
    """Build the Helmert contrast of one level against all earlier levels, scaled to unit length."""
    differences = row_sum(
        f"(scores[{earlier_level}] - scores[{level}])" for earlier_level in range(level)
    )
    return f"{differences} / {literal(math.sqrt(level * (level + 1)))}"


def _covariance_column(i: int, j: int) -> str:
    return f"cov_{min(i, j)}_{max(i, j)}"


def _gaussian_eliminate(moments_df: DataFrame, size: int) -> DataFrame:
    """Row-reduce the covariance matrix so its diagonal holds the pivots, whose product is the determinant."""
    for pivot in range(size - 1):
        schur_complement = {
            _covariance_column(i, j): (
                f"{_covariance_column(i, j)}"
                f" - try_divide({_covariance_column(i, pivot)} * {_covariance_column(j, pivot)}, {_covariance_column(pivot, pivot)})"
            )
            for i in range(pivot + 1, size)
            for j in range(i, size)
        }
        moments_df = with_columns(moments_df, **schur_complement)
    return moments_df
