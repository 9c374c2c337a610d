"""Exact quantiles by selection: a sketch bounds each target rank, and only values within the bounds are sorted."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ratingshift.functions.aggregates import row_sum
from ratingshift.functions.sql import (
    array,
    with_columns,
    literal,
    aliased_columns,
    quoted,
)
from ratingshift.operators.joins import with_group_value
from ratingshift.operators.ranks import running_counts
from ratingshift.operators.reshape import union_all
from ratingshift.session import run_concurrently
from ratingshift.sources.scratch import cached, checkpoint_table

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY. Each bracket extends twice that on either side.
SKETCH_ACCURACY = 2000

# For groups up to this multiple of SKETCH_ACCURACY, a sketch retains much of the data, so sorting is cheaper.
_SKETCH_GAIN = 10


def exact_quantiles(
    rows: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return, per group, ``n_rows`` and the linearly interpolated quantile of ``value`` for each probability.

    The values are computed once and cached. Small groups are sorted. Large groups avoid a full shuffle: one pass
    brackets each quantile, and a second counts the rows per distinct value inside the brackets and per gap outside.
    """
    with cached(
        rows.select(*group_cols, *aliased_columns(_value=quoted(value)))
    ) as cached_df:
        values_df = cached_df.filter("_value IS NOT NULL")
        if not group_cols:
            return _quantiles_by_selection(values_df, probabilities, group_cols)
        group_sizes_df = values_df.groupBy(*group_cols).agg(
            *aliased_columns(_rows="count(*)", _large="true")
        )
        large_groups_df = group_sizes_df.filter(
            f"_rows > {_SKETCH_GAIN * SKETCH_ACCURACY}"
        )
        flagged_df = with_group_value(
            values_df, large_groups_df, group_cols, "_large", rows_per_key="_rows"
        )
        steps = {
            "large": lambda: _quantiles_by_selection(
                flagged_df.filter("_large"), probabilities, group_cols
            ),
            "small": lambda: checkpoint_table(
                _quantiles_by_sorting(
                    flagged_df.filter("_large IS NULL"), probabilities, group_cols
                )
            ),
        }
        return union_all(run_concurrently(rows.sparkSession, steps).values())


def _quantiles_by_sorting(
    values_df: DataFrame, probabilities: Mapping[str, float], group_cols: Sequence[str]
) -> DataFrame:
    def build_quantile_expr(probability: float) -> str:
        index = f"{literal(float(probability))} * (n_rows - 1)"
        low = f"_sorted[int(floor({index}))]"
        high = f"_sorted[int(ceil({index}))]"
        return f"{low} + ({index} - floor({index})) * ({high} - {low})"

    groups_df = values_df.groupBy(*group_cols).agg(
        *aliased_columns(n_rows="count(*)", _sorted="sort_array(collect_list(_value))")
    )
    return groups_df.select(
        *group_cols,
        "n_rows",
        *aliased_columns(
            **{name: build_quantile_expr(p) for name, p in probabilities.items()}
        ),
    )


def _quantiles_by_selection(
    values_df: DataFrame, probabilities: Mapping[str, float], group_cols: Sequence[str]
) -> DataFrame:
    def get_value_at_rank(index: str) -> str:
        # Interpolation may need the value just outside a bracket, which is the min or max of the adjacent gap.
        case_clauses = f"CASE WHEN {index} = below THEN _low WHEN {index} = below + _n - 1 OR _low = _high THEN _high"
        value_expr = f"{case_clauses} ELSE raise_error('The values changed between two passes') END"
        return f"max(IF({index} >= below AND {index} < below + _n, {value_expr}, NULL))"

    def build_quantile_expr(probability: float) -> str:
        index = f"{literal(float(probability))} * (total - 1)"
        low = get_value_at_rank(f"floor({index})")
        high = get_value_at_rank(f"ceil({index})")
        return f"{low} + max({index} - floor({index})) * ({high} - {low})"

    runs_df = running_counts(
        _bracketed_runs(values_df, list(probabilities.values()), group_cols),
        "_low",
        group_cols,
        "_n",
    )
    quantile_exprs = {name: build_quantile_expr(p) for name, p in probabilities.items()}
    return (
        runs_df.groupBy(*group_cols)
        .agg(*aliased_columns(n_rows="sum(_n)", **quantile_exprs))
        .filter("n_rows > 0")
    )


def _bracketed_runs(
    values_df: DataFrame, probabilities: Sequence[float], group_cols: Sequence[str]
) -> DataFrame:
    """Bucket each group's values into runs of ``_n`` rows ranging from ``_low`` to ``_high``.

    A run is either one distinct value inside a bracket or an entire gap outside the brackets.
    """
    margin = 2 / SKETCH_ACCURACY
    bounds = [
        bound
        for p in probabilities
        for bound in (max(p - margin, 0.0), min(p + margin, 1.0))
    ]
    sketch_expr = (
        f"percentile_approx(_value, {array(map(literal, bounds))}, {SKETCH_ACCURACY})"
    )
    brackets_df = values_df.groupBy(*group_cols).agg(
        *aliased_columns(_ends=sketch_expr, _rows="count(*)")
    )
    lower_bound_indices = range(0, len(bounds), 2)
    in_bracket = " OR ".join(
        f"(_value >= _ends[{i}] AND _value <= _ends[{i + 1}])"
        for i in lower_bound_indices
    )
    bucketed_df = with_columns(
        with_group_value(
            values_df, brackets_df, group_cols, "_ends", rows_per_key="_rows"
        ),
        _gap=row_sum(f"int(_value > _ends[{i}])" for i in lower_bound_indices),
        _tie=f"IF({in_bracket}, _value, NULL)",
    )
    runs_df = bucketed_df.groupBy(*group_cols, "_gap", "_tie").agg(
        *aliased_columns(_low="min(_value)", _high="max(_value)", _n="count(*)")
    )
    return runs_df.drop("_gap", "_tie")
