"""Internal consistency of scales: Cronbach's alpha and item statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratingshift.functions.aggregates import has_variance
from ratingshift.functions.sql import with_columns, aliased_columns, over, quoted


def item_reliability(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute reliability statistics for each ``item`` of each scale, using only observations with no null answers.

    ``alpha`` is the scale's alpha, ``alpha_without`` is alpha with the item dropped, and ``item_rest_r`` is the
    item-rest correlation. Each is null if a variance in its denominator is zero. Scales with fewer than two observations
    are omitted. Only three variances and a covariance are aggregated per item, so no covariance matrix is built.

    Args:
        df: Observations with the parallel arrays ``items`` (item names) and ``answers``.
        by: The columns that identify a scale.
    """
    complete_df = df.filter("forall(answers, answer -> answer IS NOT NULL)")
    totals_df = with_columns(
        complete_df, total="aggregate(answers, 0D, (total, answer) -> total + answer)"
    )
    answers_df = totals_df.selectExpr(
        *map(quoted, by),
        "total",
        "inline(arrays_zip(items, answers)) AS (item, answer)",
    )

    def variance_expr(value: str) -> str:
        return f"IF({has_variance(f'var_samp({value})', f'avg({value})')}, var_samp({value}), 0D)"

    moments_df = answers_df.groupBy(*by, "item").agg(
        *aliased_columns(
            n="count(*)",
            item_mean="avg(answer)",
            own=variance_expr("answer"),
            rest=variance_expr("total - answer"),
            whole=variance_expr("total"),
            shared="covar_samp(answer, total - answer)",
        )
    )
    scale_stats_df = with_columns(
        moments_df.filter("n >= 2"),
        k=f"count(*) {over(by)}",
        summed=f"sum(own) {over(by)}",
    )
    return scale_stats_df.select(
        *(*by, "item", "n", "item_mean"),
        *aliased_columns(
            item_sd="sqrt(own)",
            alpha=_cronbach_alpha_expr("k", "summed", "whole"),
            alpha_without=_cronbach_alpha_expr("k - 1", "summed - own", "rest"),
            item_rest_r="try_divide(shared, sqrt(own * rest))",
        ),
    )


def _cronbach_alpha_expr(
    item_count: str, summed_variances: str, total_variance: str
) -> str:
    return f"try_divide({item_count}, {item_count} - 1) * (1 - try_divide({summed_variances}, {total_variance}))"
