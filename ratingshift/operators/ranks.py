"""Exact ranks for groups of any size.

Rows are first counted per distinct value, so ties add no cost. A group with too many distinct values for one
task is then range-partitioned, and each partition only needs the total count of the preceding ones as an offset.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from ratingshift.functions.sql import with_columns, aliased_columns, over
from ratingshift.operators.joins import join_lookup
from ratingshift.operators.reshape import union_all
from ratingshift.sources.scratch import SizedCheckpoint, checkpoint_table, measure

WINDOW_ROWS = 1_000_000

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class Ranking(NamedTuple):
    """An ascending ranking of ``value`` within each group of the ``by`` columns."""

    value: str
    by: Sequence[str] = ()


def running_counts(
    counts: DataFrame, value: str, group_cols: Sequence[str], count: str
) -> DataFrame:
    """Add ``below``, the cumulative count of smaller values in the group, and ``total``, the group's total count.

    Args:
        counts: One row per group and distinct value.
        value: The column to order by.
        group_cols: The columns that identify a group.
        count: An expression for each row's weight.
    """
    checkpoint = measure(counts)
    if _groups_fit_one_partition(checkpoint, group_cols):
        return _with_cumulative_counts(checkpoint.table, value, group_cols, count)
    n_partitions = max(
        checkpoint.rows // WINDOW_ROWS + 1,
        counts.sparkSession.sparkContext.defaultParallelism,
    )
    # Range boundaries are non-deterministic, so checkpoint the partitions before both branches below read them.
    partitioned_df = checkpoint_table(
        with_columns(
            checkpoint.table.repartitionByRange(n_partitions, *group_cols, value),
            _slice="spark_partition_id()",
        )
    )
    partition_cols = [*group_cols, "_slice"]
    partition_counts_df = _with_cumulative_counts(
        partitioned_df.groupBy(*partition_cols).agg(
            *aliased_columns(_size=f"sum({count})")
        ),
        "_slice",
        group_cols,
        "_size",
    )
    # Pass each partition's offset to its window as one extra row to avoid a join.
    offsets_df = partition_counts_df.select(
        *partition_cols, *aliased_columns(_offset="below", total="total")
    )
    combined_df = union_all(
        [with_columns(partitioned_df, _count=count), offsets_df]
    ).repartitionById(n_partitions, "_slice")
    running_window, full_window = (
        over(partition_cols, value, frame)
        for frame in (_CUMULATIVE_FRAME, _FULL_PARTITION_FRAME)
    )
    cumulative_df = with_columns(
        combined_df,
        below=f"max(_offset) {full_window} + sum(_count) {running_window} - _count",
        total=f"max(total) {full_window}",
    )
    return cumulative_df.filter("_offset IS NULL").drop("_slice", "_count", "_offset")


def with_average_ranks(
    rows: DataFrame, rankings: Mapping[str, Ranking], count: str = "1"
) -> DataFrame:
    """Add a column per ranking, assigning ties their average rank. Each row represents ``count`` observations."""
    checkpoint = measure(rows)
    ranked_df = checkpoint.table
    for name, (value, group_cols) in rankings.items():
        if _groups_fit_one_partition(checkpoint, group_cols):
            cumulative_count = (
                f"sum({count}) {over(group_cols, value, 'RANGE UNBOUNDED PRECEDING')}"
            )
            tie_count = f"sum({count}) {over(group_cols, value, 'RANGE CURRENT ROW')}"
            ranked_df = with_columns(
                ranked_df, **{name: f"{cumulative_count} - ({tie_count} - 1) / 2"}
            )
        else:
            counts_df = checkpoint.table.groupBy(*group_cols, value).agg(
                *aliased_columns(_ties=f"sum({count})")
            )
            rank_lookup_df = with_columns(
                running_counts(counts_df, value, group_cols, "_ties"),
                **{name: "below + (_ties + 1) / 2"},
            )
            ranked_df = join_lookup(
                ranked_df,
                rank_lookup_df.select(*group_cols, value, name),
                [*group_cols, value],
            )
    return ranked_df


def _groups_fit_one_partition(
    measured: SizedCheckpoint, group_cols: Sequence[str]
) -> bool:
    if measured.rows <= WINDOW_ROWS:
        return True
    return (
        bool(group_cols)
        and measured.table.groupBy(*group_cols)
        .count()
        .filter(f"count > {WINDOW_ROWS}")
        .isEmpty()
    )


def _with_cumulative_counts(
    rows: DataFrame, order_col: str, group_cols: Sequence[str], count: str
) -> DataFrame:
    running_window, full_window = (
        over(group_cols, order_col, frame)
        for frame in (_CUMULATIVE_FRAME, _FULL_PARTITION_FRAME)
    )
    return with_columns(
        rows,
        below=f"sum({count}) {running_window} - {count}",
        total=f"sum({count}) {full_window}",
    )
