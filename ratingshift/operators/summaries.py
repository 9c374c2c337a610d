"""Descriptive statistics and aggregations for bar charts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from ratingshift.functions.aggregates import (
    round_off_noise,
    standard_error,
    weighted_mean,
    weighted_sum_of_squares,
)
from ratingshift.functions.sql import (
    array,
    with_columns,
    literal,
    aliased_columns,
    quoted,
    recode,
)

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8% and are nearly exact at low cardinality.
SKETCH_PRECISION = 14

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5000


def mean_and_sd(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    mean_col: str = "mean",
    sd_col: str = "sd",
) -> DataFrame:
    """Return each group's ``n``, mean and sample standard deviation, ignoring nulls."""
    value_col = quoted(value_col)
    return df.groupBy(*by).agg(
        *aliased_columns(
            n=f"count({value_col})",
            **{mean_col: f"avg({value_col})", sd_col: f"stddev_samp({value_col})"},
        )
    )


def mean_and_se(
    df: DataFrame, value_col: str, by: Sequence[str], mean_col: str = "mean"
) -> DataFrame:
    """Return each group's ``n``, mean and standard error ``se``, ignoring nulls."""
    value_col = quoted(value_col)
    return df.groupBy(*by).agg(
        *aliased_columns(
            n=f"count({value_col})",
            **{mean_col: f"avg({value_col})"},
            se=standard_error(value_col),
        )
    )


def pooled_mean_and_sd(
    partials_df: DataFrame,
    by: Sequence[str],
    n_col: str,
    mean_col: str,
    sum_sq_col: str,
) -> DataFrame:
    """Compute ``mean_and_sd`` from partial aggregates: each subgroup's count, mean and sum of squares."""
    variance = f"try_divide(sum({sum_sq_col}) + {weighted_sum_of_squares(mean_col, n_col)}, sum({n_col}) - 1)"
    return partials_df.groupBy(*by).agg(
        *aliased_columns(
            n=f"sum({n_col})",
            mean=weighted_mean(mean_col, n_col),
            sd=f"sqrt({variance})",
        )
    )


def with_error_bars(means_df: DataFrame, mean_col: str) -> DataFrame:
    """Add error bar bounds at the mean plus or minus one standard error ``se``."""
    return with_columns(
        means_df,
        bar_low=f"{quoted(mean_col)} - se",
        bar_high=f"{quoted(mean_col)} + se",
    )


def round_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Round the given columns to remove floating-point noise."""
    return with_columns(
        df, **{column: round_off_noise(quoted(column)) for column in columns}
    )


def count_frequencies(
    df: DataFrame, covariates: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows at each non-null ``level`` of each ``covariate``."""
    long_df = df.unpivot(list(by), list(covariates), "covariate", "level").filter(
        "level IS NOT NULL"
    )
    return long_df.groupBy(*by, "covariate", "level").agg(
        *aliased_columns(n="count(*)")
    )


def aggregate_grouping_sets(
    df: DataFrame,
    grouping_sets: Mapping[str, Sequence[str]],
    aggregates: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate over several grouping sets in one pass; ``grouped_by`` names each result row's grouping set."""
    columns = list(
        dict.fromkeys(
            column for group_cols in grouping_sets.values() for column in group_cols
        )
    )

    def grouping_id(group_cols: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in group_cols
        )

    grouping_label = recode(
        "grouping_id()",
        {grouping_id(group_cols): name for name, group_cols in grouping_sets.items()},
    )
    grouped = df.groupingSets(
        [[*by, *group_cols] for group_cols in grouping_sets.values()], *by, *columns
    )
    result_df = grouped.agg(*aliased_columns(grouped_by=grouping_label), *aggregates)
    return result_df.select(
        *by,
        "grouped_by",
        *(name for name in result_df.columns if name not in (*by, "grouped_by")),
    )


def approximate_percentiles(
    df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Return each group's exact ``n_rows`` and percentiles 1 to 99 of ``value_col``, estimated from a mergeable sketch."""
    probabilities = array(literal(percent / 100) for percent in range(1, 100))
    percentiles = f"percentile_approx({quoted(value_col)}, {probabilities}, {PERCENTILE_ACCURACY})"
    aggregated_df = df.groupBy(*by).agg(
        *aliased_columns(n_rows=f"count({quoted(value_col)})", percentiles=percentiles)
    )
    exploded_df = aggregated_df.selectExpr(
        "*", f"posexplode(percentiles) AS (index, {quoted(value_col)})"
    )
    return exploded_df.select(
        *by, *aliased_columns(percent="index + 1"), "n_rows", value_col
    )


def approximate_participant_counts(
    df: DataFrame, grouping_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return exact row counts and approximate distinct participant counts for each grouping set.

    The input is scanned once, at the finest grain. Coarser groupings merge the resulting HyperLogLog sketches.
    """
    grain_cols = dict.fromkeys(
        column for group_cols in grouping_sets.values() for column in group_cols
    )
    # Hash the ids because hll_sketch_agg ignores empty strings.
    participant_hash = "IF(participant_id IS NULL, NULL, xxhash64(participant_id))"
    sketches_df = df.groupBy(*grain_cols).agg(
        *aliased_columns(
            n_rows="count(*)",
            sketch=f"hll_sketch_agg({participant_hash}, {SKETCH_PRECISION})",
        )
    )
    merge_aggregates = aliased_columns(
        n_rows="sum(n_rows)", participants="hll_sketch_estimate(hll_union_agg(sketch))"
    )
    return aggregate_grouping_sets(sketches_df, grouping_sets, merge_aggregates)
