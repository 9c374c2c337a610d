"""Pearson and Spearman correlation tests on rows where both ``x`` and ``y`` are present."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratingshift.functions.distributions import NORMAL_CRITICAL, MIN_P_VALUE, t_p_value
from ratingshift.functions.sql import with_columns, literal, aliased_columns, quoted
from ratingshift.operators.ranks import Ranking, with_average_ranks
from ratingshift.operators.reshape import explode_records

# Treat correlations this close to 1 or -1 as perfect, to allow for floating-point error.
_PERFECT_CORRELATION_THRESHOLD = 1 - 1e-14


def build_covariate_pairs(
    input_df: DataFrame,
    covariates: Sequence[str],
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot into every pair of ``covariate`` (``x``) and ``measure`` (``y``), so all can be tested in one pass."""
    records = (
        {
            "covariate": literal(covariate),
            "measure": literal(measure),
            "x": quoted(covariate),
            "y": quoted(measure),
        }
        for covariate in covariates
        for measure in measures
    )
    return explode_records(input_df, by, records)


def pearson_test(pairs_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return Pearson's ``r`` for each group, with its t-test and 95% Fisher z confidence interval.

    Groups with fewer than three pairs are dropped. ``r`` is null if either column is constant, and the test results
    are null for a perfect correlation.
    """
    r_expr = _correlation_expr("covar_pop(x, y)", "var_pop(x)", "var_pop(y)")
    moments_df = (
        pairs_df.dropna(subset=["x", "y"])
        .groupBy(*by)
        .agg(*aliased_columns(n="count(*)", r=r_expr))
        .filter("n >= 3")
    )
    margin_expr = f"IF(abs(r) < 1, try_divide({NORMAL_CRITICAL}, sqrt(n - 3)), NULL)"
    return with_columns(
        moments_df, t=_t_statistic_expr("r"), df="n - 2", margin=margin_expr
    ).selectExpr(
        *map(quoted, by),
        *("n", "r", "t", "df"),
        f"{t_p_value('t', 'df')} AS p",
        "tanh(atanh(r) - margin) AS ci_low",
        "tanh(atanh(r) + margin) AS ci_high",
    )


def spearman_test(pairs_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``rho``, test statistic ``s`` and ``p``, using the t approximation to allow for ties.

    Groups with fewer than three pairs are dropped, and results are null if either column is constant. Duplicate pairs
    are aggregated to counts before ranking, so later stages scale only with the number of distinct pairs.
    """
    pair_counts_df = (
        pairs_df.dropna(subset=["x", "y"])
        .groupBy(*by, "x", "y")
        .agg(*aliased_columns(copies="count(*)"))
    )
    ranked_df = with_average_ranks(
        pair_counts_df,
        {"x_rank": Ranking("x", by), "y_rank": Ranking("y", by)},
        count="copies",
    )

    def comoment_expr(left_col: str, right_col: str) -> str:
        return f"(sum(copies * {left_col} * {right_col}) - sum(copies) * pow((sum(copies) + 1) / 2, 2))"

    rho_expr = _correlation_expr(
        comoment_expr("x_rank", "y_rank"),
        comoment_expr("x_rank", "x_rank"),
        comoment_expr("y_rank", "y_rank"),
    )
    moments_df = (
        ranked_df.groupBy(*by)
        .agg(*aliased_columns(n="sum(copies)", rho=rho_expr))
        .filter("n >= 3")
    )
    return with_columns(
        moments_df,
        s="(pow(n, 3) - n) * (1 - rho) / 6",
        p=f"IF(abs(rho) = 1, {literal(MIN_P_VALUE)}, {t_p_value(_t_statistic_expr('rho'), 'n - 2')})",
    )


def _correlation_expr(xy: str, xx: str, yy: str) -> str:
    r = f"try_divide({xy}, sqrt({xx} * {yy}))"
    return f"IF(min(x) < max(x) AND min(y) < max(y), IF(abs({r}) > {literal(_PERFECT_CORRELATION_THRESHOLD)}, sign({r}), {r}), NULL)"


def _t_statistic_expr(r: str) -> str:
    return f"{r} * sqrt(try_divide(n - 2, 1 - {r} * {r}))"
