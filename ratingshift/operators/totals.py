"""Aggregations of the fact table into story totals and participant means."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ratingshift.functions.aggregates import (
    round_off_noise,
    row_sum,
    strict_mean,
    strict_sum,
)
from ratingshift.functions.sql import (
    array,
    with_columns,
    literal,
    aliased_columns,
    over,
    quoted,
    relabel,
)
from ratingshift.operators.joins import join_lookup, join_null_safe, key_fingerprint

TOTAL_COLUMNS = (
    "baseline_score",
    "final_score",
    "change_score",
    "magnitude_change_score",
)


def explode_cohorts(df: DataFrame, cohorts: Mapping[str, str]) -> DataFrame:
    """Emit each row once per matching ``cohort``, so that all cohorts can be analysed in one pass."""
    exploded_df = df.selectExpr(
        f"explode({array(map(literal, cohorts))}) AS cohort", "*"
    )
    return exploded_df.filter(
        " OR ".join(
            f"(cohort = {literal(name)} AND {predicate})"
            for name, predicate in cohorts.items()
        )
    )


def aggregate_by_story(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate across measured dimensions to story grain, with the row count ``n_rows`` and summed ``delta``."""
    measure_cols = {
        "measured_dimension",
        "delta_name",
        "delta",
        "change_magnitude",
    }.difference(by)
    story_cols = [
        quoted(column) for column in facts.columns if column not in measure_cols
    ]
    return facts.groupBy(*story_cols).agg(
        *aliased_columns(n_rows="count(*)", delta=strict_sum("delta"))
    )


def deduplicate_values_per_key(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], weight_col: str
) -> DataFrame:
    """Deduplicate each value column within each key, summing ``weight_col`` over the duplicates.

    Rows with a unique key pass through unchanged. The rest are reshaped to one row per key, column and distinct
    value, with nulls in the other value columns. The input is scanned three times.
    """
    keyed_df = df.select(
        *keys, weight_col, *value_cols, *aliased_columns(_key=key_fingerprint(keys))
    )
    duplicate_keys_df = (
        keyed_df.groupBy("_key")
        .agg(*aliased_columns(_rows="count(*)", _shared="true"))
        .filter("_rows > 1")
    )
    flagged_df = join_lookup(
        keyed_df, duplicate_keys_df, ["_key"], "left", rows_per_key="_rows"
    )
    long_df = flagged_df.filter("_shared").unpivot(
        [*keys, weight_col], list(value_cols), "_column", "_value"
    )
    deduplicated_df = long_df.groupBy(*keys, "_column", "_value").agg(
        *aliased_columns(**{weight_col: f"sum({quoted(weight_col)})"})
    )
    wide_cols = aliased_columns(
        **{
            column: f"IF(_column = {literal(column)}, _value, NULL)"
            for column in value_cols
        }
    )
    return (
        flagged_df.filter("_shared IS NULL")
        .drop("_key", "_shared")
        .unionByName(deduplicated_df.select(*keys, weight_col, *wide_cols))
    )


def summed_scores(
    facts: DataFrame,
    baseline_subscales: Sequence[str],
    final_subscales: Sequence[str],
    social_class_by_story: Mapping[int, int],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Sum subscales into baseline and final totals, with their signed and absolute change, once per story.

    Args:
        facts: The fact table. Rows with a null participant id are excluded.
        baseline_subscales: The subscales of the baseline total, in summation order.
        final_subscales: The subscales of the final total.
        social_class_by_story: Maps story numbers to ``social_scenario``. Unmapped stories keep their own number.
        passthrough_cols: Additional columns to keep. Rows that differ in any of them are not deduplicated.
    """
    total_cols = aliased_columns(
        baseline_score=row_sum(
            quoted(f"{subscale}_score") for subscale in baseline_subscales
        ),
        final_score=row_sum(
            quoted(f"push_{subscale}_score") for subscale in final_subscales
        ),
    )
    identified_df = facts.filter("participant_id IS NOT NULL")
    return with_columns(
        identified_df.select(
            "participant_id", "scenario", "scenario_num", *passthrough_cols, *total_cols
        ).distinct(),
        social_scenario=relabel("scenario_num", social_class_by_story),
        change_score="final_score - baseline_score",
        magnitude_change_score="abs(final_score - baseline_score)",
    )


def condition_means(
    totals_df: DataFrame, condition: str, measures: Sequence[str]
) -> DataFrame:
    """Average totals per participant and condition, keeping only participants with more than one condition."""
    means_df = totals_df.groupBy("participant_id", condition).agg(
        *aliased_columns(
            n_stories="count(*)",
            **{measure: strict_mean(quoted(measure)) for measure in measures},
        )
    )
    counted_df = with_columns(
        means_df, conditions=f"count(*) {over(['participant_id'])}"
    )
    return counted_df.filter("conditions > 1").drop("conditions")


def sum_by_key_with_attribute(
    df: DataFrame, keys: Sequence[str], attribute_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and ``attribute_col`` value, with ``n_rows`` and null-propagating sums over the whole key.

    Use this for attributes that should be constant per key, such as a participant's condition, but can vary
    when a participant took the survey twice. The window runs over one pre-aggregated row per attribute value.
    """
    partials_df = df.groupBy(*keys, attribute_col).agg(
        *aliased_columns(
            n_rows="count(*)",
            **{column: strict_sum(quoted(column)) for column in value_cols},
        )
    )
    window = over(keys)
    sum_exprs = {
        column: f"IF(any({quoted(column)} IS NULL) {window}, NULL, sum({quoted(column)}) {window})"
        for column in value_cols
    }
    return with_columns(partials_df, n_rows=f"sum(n_rows) {window}", **sum_exprs)


def participant_profile(
    totals_df: DataFrame,
    covariates_df: DataFrame,
    by: Sequence[str] = (),
    condition: str | None = None,
) -> DataFrame:
    """Join each participant's distinct covariates to the rounded means of all their story totals.

    Both sides are reduced to participant grain before the join to avoid fan-out. Both grow with the
    data, so neither is broadcast.

    Args:
        totals_df: Story totals.
        covariates_df: The ``by`` columns, ``participant_id`` and the covariates. May contain duplicates.
        by: The grouping columns. Each group is profiled separately.
        condition: A column of ``totals_df`` to keep, with one row for each of a participant's distinct values.
    """
    keys = [*by, "participant_id"]
    if condition:
        sums_df = sum_by_key_with_attribute(totals_df, keys, condition, TOTAL_COLUMNS)
    else:
        sums_df = totals_df.groupBy(*keys).agg(
            *aliased_columns(
                n_rows="count(*)",
                **{column: strict_sum(column) for column in TOTAL_COLUMNS},
            )
        )
    means_df = with_columns(
        sums_df,
        **{column: round_off_noise(f"{column} / n_rows") for column in TOTAL_COLUMNS},
    )
    covariate_cols = [column for column in covariates_df.columns if column not in keys]
    return join_null_safe(
        means_df, covariates_df.distinct().hint("merge"), keys
    ).select(
        *keys,
        *([condition] if condition else []),
        *covariate_cols,
        *aliased_columns(n_stories="n_rows"),
        *TOTAL_COLUMNS,
    )


def valence_counts(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count stories by push direction and the sign of their summed change. Zero counts as negative."""
    identified_df = facts.filter("participant_id IS NOT NULL")
    stories_df = sum_by_key_with_attribute(
        identified_df,
        [*by, "participant_id", "scenario_num"],
        "push_direction",
        ["delta"],
    )
    valence_df = with_columns(
        stories_df.filter("delta IS NOT NULL"),
        valence=f"IF({round_off_noise('delta')} > 0, 'positive', 'negative')",
    )
    return valence_df.groupBy(*by, "push_direction", "valence").agg(
        *aliased_columns(n="count(*)")
    )
