"""Report writers that save each result table of an analysis by name and return all results in long format."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType, NumericType, StructField

from ratingshift.functions.cells import MISSING
from ratingshift.functions.sql import literal, quoted
from ratingshift.operators.reshape import union_all
from ratingshift.plans.analysis import Analysis
from ratingshift.plans.exp1_analysis import Exp1Analysis
from ratingshift.plans.exp2_analysis import CorrectedExp2Analysis, Exp2Analysis
from ratingshift.plans.sites import SITE_KEY, filter_reportable_sites
from ratingshift.session import run_concurrently
from ratingshift.sources.versions import new_version


class ReportSection(NamedTuple):
    """A report table, defined by the method that computes it and its key columns."""

    compute: Callable[[Analysis], DataFrame]
    key: tuple[str, ...]


EXP1_SECTIONS = {
    "exp1_repeated_anova": ReportSection(
        Exp1Analysis.repeated_anova, ("cohort", "within_factor", "measure")
    ),
    "exp1_sphericity": ReportSection(
        Exp1Analysis.sphericity, ("cohort", "within_factor", "measure")
    ),
    "exp1_social_t_tests": ReportSection(
        Exp1Analysis.social_t_tests, ("cohort", "measure")
    ),
    "exp1_valence_counts": ReportSection(
        Exp1Analysis.valence_counts, ("cohort", "push_direction", "valence")
    ),
    "exp1_change_by_direction": ReportSection(
        Exp1Analysis.change_by_direction, ("cohort", "push_direction")
    ),
    "exp1_change_chart": ReportSection(
        Exp1Analysis.change_chart, ("pushed_label", "push_direction")
    ),
    "species_summaries": ReportSection(
        Exp1Analysis.species_summaries, ("cohort", "grouped_by", "species", "dimension")
    ),
    "species_anova": ReportSection(Exp1Analysis.species_anova, ("cohort", "term")),
    "species_baseline_chart": ReportSection(
        Exp1Analysis.species_chart, ("species", "dimension")
    ),
    "exp1_attitude_pearson": ReportSection(
        Exp1Analysis.attitude_pearson, ("cohort", "measure")
    ),
    "exp1_covariate_frequencies": ReportSection(
        Exp1Analysis.covariate_frequencies, ("cohort", "covariate", "level")
    ),
    "exp1_covariate_spearman": ReportSection(
        Exp1Analysis.covariate_spearman, ("cohort", "covariate", "measure")
    ),
    "exp1_total_model": ReportSection(
        Exp1Analysis.total_coefficients, ("cohort", "term")
    ),
    "exp1_subscale_model": ReportSection(
        Exp1Analysis.subscale_coefficients, ("cohort", "term")
    ),
    "exp1_coefficient_tests": ReportSection(
        Exp1Analysis.coefficient_tests, ("model", "cohort", "term")
    ),
    "exp1_estimate_correlations": ReportSection(
        Exp1Analysis.estimate_correlations, ("model", "cohort", "term_a", "term_b")
    ),
    "exp1_residual_quartiles": ReportSection(
        Exp1Analysis.residual_quartiles, ("model", "cohort")
    ),
    "exp1_interaction_tests": ReportSection(
        Exp1Analysis.interaction_tests, ("model", "variant")
    ),
    "exp1_wald_tests": ReportSection(
        Exp1Analysis.wald_tests, ("model", "cohort", "effect")
    ),
    "exp1_pairwise_contrasts": ReportSection(
        Exp1Analysis.pairwise_contrasts, ("cohort", "factor", "level_a", "level_b")
    ),
}

EXP2_SECTIONS = {
    "exp2_social_t_tests": ReportSection(Exp2Analysis.social_t_tests, ("measure",)),
    "exp2_agent_anova": ReportSection(Exp2Analysis.agent_anova, ("term",)),
    "exp2_agent_tukey": ReportSection(Exp2Analysis.agent_tukey, ("agent_a", "agent_b")),
    "exp2_descriptives": ReportSection(Exp2Analysis.descriptives, ("summary", "level")),
    "exp2_valence_counts": ReportSection(
        Exp2Analysis.valence_counts, ("push_direction", "valence")
    ),
    "exp2_baseline_chart": ReportSection(
        Exp2Analysis.baseline_chart, ("dimension", "agent")
    ),
    "exp2_change_chart": ReportSection(
        Exp2Analysis.change_chart, ("push_direction", "measured_dimension", "agent")
    ),
    "exp2_order_anova": ReportSection(Exp2Analysis.order_anova, ("measure",)),
    "exp2_order_sphericity": ReportSection(Exp2Analysis.order_sphericity, ("measure",)),
    "exp2_covariate_frequencies": ReportSection(
        Exp2Analysis.covariate_frequencies, ("agent", "covariate", "level")
    ),
    "exp2_covariate_spearman": ReportSection(
        Exp2Analysis.covariate_spearman, ("agent", "covariate", "measure")
    ),
    "exp2_total_model": ReportSection(Exp2Analysis.total_coefficients, ("term",)),
    "exp2_subscale_model": ReportSection(Exp2Analysis.subscale_coefficients, ("term",)),
    "exp2_coefficient_tests": ReportSection(
        Exp2Analysis.coefficient_tests, ("model", "term")
    ),
    "exp2_estimate_correlations": ReportSection(
        Exp2Analysis.estimate_correlations, ("model", "term_a", "term_b")
    ),
    "exp2_residual_quartiles": ReportSection(
        Exp2Analysis.residual_quartiles, ("model",)
    ),
    "exp2_interaction_tests": ReportSection(
        Exp2Analysis.interaction_tests, ("model", "variant")
    ),
    "exp2_wald_tests": ReportSection(Exp2Analysis.wald_tests, ("model", "effect")),
    "exp2_agent_contrasts": ReportSection(
        Exp2Analysis.agent_contrasts, ("agent_a", "agent_b")
    ),
    "exp2_conditional_contrasts": ReportSection(
        Exp2Analysis.conditional_contrasts, ("measured_dimension", "agent_a", "agent_b")
    ),
}


def write_exp1_report(
    facts: DataFrame, robot_ratings: DataFrame, location: str
) -> DataFrame:
    """Write the experiment 1 report as a new version under ``location``, and return it in long format."""
    return write_report(
        Exp1Analysis(facts, robot_ratings, reuse=True, condense=True),
        EXP1_SECTIONS,
        location,
    )


def write_exp2_report(
    facts: DataFrame, location: str, by_site: bool = False, corrected: bool = False
) -> DataFrame:
    """Write the experiment 2 report as a new version under ``location``, and return it in long format.

    Args:
        facts: The analysis table.
        location: Base directory for the report's versions.
        by_site: Whether to report on every site that has enough participants, instead of on the whole table.
        corrected: Whether baseline totals include the transparent subscale.
    """
    build_analysis = partial(
        CorrectedExp2Analysis if corrected else Exp2Analysis, reuse=True, condense=True
    )
    if not by_site:
        return write_report(build_analysis(facts), EXP2_SECTIONS, location)
    return write_report(
        build_analysis(filter_reportable_sites(facts), SITE_KEY),
        EXP2_SECTIONS,
        location,
        SITE_KEY,
    )


def write_report(
    analysis: Analysis,
    sections: Mapping[str, ReportSection],
    location: str,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Write the sections concurrently as Parquet tables, and read them back as one long-format table.

    Args:
        analysis: The analysis used to compute the sections.
        sections: Report sections, keyed by name.
        location: Base directory for the report's versions.
        group_columns: Grouping columns for a per-group report.

    Returns:
        One row per numeric non-key value in each section, with the grouping columns followed by
        ``section``, ``row_key``, ``statistic`` and ``result``.
    """
    spark = analysis.facts.sparkSession

    def write_section(name: str, section: ReportSection, output_dir: str) -> DataFrame:
        df = section.compute(analysis)
        df.write.parquet(f"{output_dir}/{name}")
        return _to_long_format(
            spark.read.schema(df.schema).parquet(f"{output_dir}/{name}"),
            name,
            section.key,
            group_columns,
        )

    with new_version(spark, location) as version, analysis.caching():
        tasks = {
            name: partial(write_section, name, section, version)
            for name, section in sections.items()
        }
        section_dfs = run_concurrently(spark, tasks)
    return union_all(section_dfs.values())


def _to_long_format(
    df: DataFrame,
    section_name: str,
    key_columns: Sequence[str],
    group_columns: Sequence[str],
) -> DataFrame:
    statistics = [
        f"{literal(field.name)}, double({quoted(field.name)})"
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in (*group_columns, *key_columns)
    ]
    key_sql = ", ".join(_format_key_expr(df.schema[column]) for column in key_columns)
    return df.selectExpr("*", f"concat_ws('|', {key_sql}) AS row_key").selectExpr(
        *map(quoted, group_columns),
        f"{literal(section_name)} AS section",
        "row_key",
        f"stack({len(statistics)}, {', '.join(statistics)}) AS (statistic, result)",
    )


def _format_key_expr(field: StructField) -> str:
    column = quoted(field.name)
    string_expr = f"string({column})"
    if isinstance(field.dataType, FractionalType):
        integer_expr = f"try_cast({column} AS DECIMAL(38, 0))"
        string_expr = (
            f"IF({column} = {integer_expr}, string({integer_expr}), {string_expr})"
        )
    return f"coalesce({string_expr}, {literal(MISSING)})"
