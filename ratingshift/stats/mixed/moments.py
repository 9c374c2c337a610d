"""Aggregate a mixed model's observations to sufficient statistics.

A *cell* is a combination of factor levels. The first stage computes the row count and mean response per subject and
cell. The second sums the within-subject products of cells by subject size (row count). Cells are stored as values
rather than pivoted to columns, so a group's cost depends only on its own cells. Every step uses map-side
aggregation, so a skewed group or subject does not overload a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratingshift.functions.sql import with_columns, aliased_columns, quoted, struct
from ratingshift.stats.mixed.coding import ModelSpec


def aggregate_subject_moments(
    observations_df: DataFrame, spec: ModelSpec, by: Sequence[str]
) -> DataFrame:
    """Return each subject's row count (``size``), ``mean``, centred sum of ``squares`` and ``cells`` array.

    Each cell contains its hex-encoded, comma-separated ``levels``, their hash as ``id``, and the subject's ``n`` and
    ``mean`` in that cell.
    """
    # collect_list sorts by the grouping keys, which is much faster with a high-cardinality column first.
    group_keys = [spec.subject, *by]
    level_exprs = {
        f"_level_{index}": f"string({quoted(factor)})"
        for index, factor in enumerate(spec.factors)
    }
    projected_df = observations_df.select(
        *group_keys,
        *aliased_columns(**level_exprs, _response=f"double({quoted(spec.response)})"),
    )
    cells_df = projected_df.groupBy(*group_keys, *level_exprs).agg(
        *aliased_columns(
            _n="count(*)",
            _mean="avg(_response)",
            _squares="count(*) * var_pop(_response)",
        )
    )
    encoded_df = with_columns(
        cells_df,
        _levels=f"concat_ws(',', {', '.join(f'hex({level_col})' for level_col in level_exprs) or 'NULL'})",
    )
    cell_struct = struct(
        id="xxhash64(_levels)", levels="_levels", n="double(_n)", mean="_mean"
    )
    subjects_df = encoded_df.groupBy(*group_keys).agg(
        *aliased_columns(
            size="sum(_n)",
            mean="sum(_n * _mean) / sum(_n)",
            squares="sum(_squares)",
            cells=f"collect_list({cell_struct})",
        )
    )
    return with_columns(
        subjects_df,
        squares="aggregate(cells, squares, (sum, cell) -> sum + cell.n * pow(cell.mean - mean, 2))",
    )


def aggregate_group_moments(subjects_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group with ``n_rows``, ``n_participants`` and two arrays of aggregates.

    ``size_moments`` has five values per subject size: the size, the subject count, the mean and variance of the
    subject means, and the within-subject sum of squares. ``cell_moments`` has one entry per size and pair of cells
    observed for the same subject: the two cell ids and the summed ``products`` of the subjects' row counts. Diagonal
    entries also have the cell's ``levels`` and two sums over its observations: ``deviations`` from the subject
    mean, and the subject ``means``.
    """
    cell_arrays_df = with_columns(subjects_df, ids="cells.id", counts="cells.n")
    # Append a null sentinel cell to give each subject one extra row, used to aggregate the size moments.
    cells_df = cell_arrays_df.selectExpr(
        "*", "explode(array_append(cells, NULL)) AS cell"
    )
    pairs_df = cells_df.selectExpr(
        "*", "posexplode_outer(IF(cell IS NULL, NULL, ids)) AS (place, partner)"
    )
    keyed_df = with_columns(
        pairs_df.filter("cell IS NULL OR cell.id <= partner"),
        whole="cell IS NULL",
        one="coalesce(cell.id, 0)",
        other="coalesce(partner, 0)",
        levels="IF(cell.id = partner, cell.levels, '')",
    )
    sums_df = keyed_df.groupBy(*by, "size", "whole", "one", "other", "levels").agg(
        *aliased_columns(
            subjects="count(*)",
            of_size="array(size, count(*), avg(mean), var_pop(mean), sum(squares))",
            products="sum(cell.n * counts[place])",
            deviations="sum(cell.n * (cell.mean - mean))",
            means="sum(cell.n * mean)",
        )
    )
    pair_struct = "struct(size, one, other, levels, products, deviations, means)"
    groups_df = sums_df.groupBy(*by).agg(
        *aliased_columns(
            n_rows="sum(IF(whole, size * subjects, 0))",
            n_participants="sum(IF(whole, subjects, 0))",
            size_moments="flatten(sort_array(collect_list(IF(whole, of_size, NULL))))",
            cell_moments=f"sort_array(collect_list(IF(whole, NULL, {pair_struct})))",
        )
    )
    return groups_df.filter("n_rows > 0")
