"""Paired t-tests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratingshift.functions.aggregates import has_variance
from ratingshift.functions.distributions import t_critical, t_p_value
from ratingshift.functions.sql import (
    Value,
    array,
    with_columns,
    literal,
    aliased_columns,
    quoted,
    struct,
)


def paired_t_tests(
    df: DataFrame,
    condition_col: str,
    levels: tuple[Value, Value],
    measures: Sequence[str],
    by: Sequence[str] = (),
    subject_col: str = "participant_id",
) -> DataFrame:
    """Run a paired t-test per ``measure`` on the first level of a condition minus the second.

    Each subject's rows are averaged per level, and subjects missing a level are excluded. Tests with fewer than two
    pairs are omitted. If the differences have zero variance, ``t``, ``p`` and the 95% confidence interval are null.
    """

    def level_mean_expr(measure: str, level: Value) -> str:
        return f"avg(IF({quoted(condition_col)} = {literal(level)}, {quoted(measure)}, NULL))"

    means_expr = array(
        struct(
            measure=literal(measure),
            one=level_mean_expr(measure, levels[0]),
            two=level_mean_expr(measure, levels[1]),
        )
        for measure in measures
    )
    subject_means_df = (
        df.filter(f"{quoted(subject_col)} IS NOT NULL")
        .groupBy(*by, subject_col)
        .agg(*aliased_columns(averages=means_expr))
    )
    pairs_df = subject_means_df.selectExpr("*", "inline_outer(averages)").filter(
        "one IS NOT NULL AND two IS NOT NULL"
    )
    moments_df = pairs_df.groupBy(*by, "measure").agg(
        *aliased_columns(
            n="count(*)",
            mean_1="avg(one)",
            sd_1="stddev_samp(one)",
            mean_2="avg(two)",
            sd_2="stddev_samp(two)",
            mean_diff="avg(one - two)",
            variance="var_samp(one - two)",
        )
    )
    se_expr = f"IF({has_variance('variance', 'abs(mean_1) + sd_1')}, sqrt(variance / n), NULL)"
    stats_df = with_columns(moments_df.filter("n >= 2"), df="n - 1", se=se_expr)
    return with_columns(
        stats_df, t="mean_diff / se", margin=f"se * {t_critical('df')}"
    ).selectExpr(
        *map(quoted, by),
        *("measure", "n", "mean_1", "sd_1", "mean_2", "sd_2", "mean_diff", "t", "df"),
        f"{t_p_value('t', 'df')} AS p",
        "mean_diff - margin AS ci_low",
        "mean_diff + margin AS ci_high",
    )
