"""Data quality checks and audits for the raw exports and analysis files of both experiments."""

from pyspark.sql import DataFrame, SparkSession

from ratingshift.functions.sql import with_columns, literal, recode
from ratingshift.operators.attention import compare_exclusion_rules
from ratingshift.operators.likert import scored_answers
from ratingshift.operators.profiling import find_invalid_ratings, profile_text_columns
from ratingshift.operators.ratings import subscale_answers
from ratingshift.operators.reshape import union_with_label, union_all
from ratingshift.operators.screening import classify_responses
from ratingshift.operators.waves import union_waves
from ratingshift.plans import exp1_cleaning, exp2_cleaning, jobs
from ratingshift.plans.inputs import clean_exp1, clean_exp2, read_waves
from ratingshift.session import run_concurrently
from ratingshift.sources.schemas import EXP1_EXPORT, EXP2_EXPORT, EXP2_REPLACEMENT
from ratingshift.sources.scratch import new_scratch_path
from ratingshift.sources.tables import read_table, read_table_with_source_schema
from ratingshift.stats.reliability import item_reliability
from ratingshift.studies import EXP1, EXP2, PET_ATTITUDE

_EXPORTS = ((EXP1_EXPORT, EXP1), (EXP2_EXPORT, EXP2), (EXP2_REPLACEMENT, EXP2))

# The extra header rows in a source file have no recorded_at timestamp.
_IS_RESPONSE = "recorded_at IS NOT NULL"

_WAVE_SOURCE_EXPR = recode(
    "wave", {wave: table.name for wave, table in exp2_cleaning.WAVE_TABLES.items()}
)


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values of every string column and infer its type, as the basis for declaring a schema."""
    raw_dfs = {
        table.name: read_table_with_source_schema(spark, data_dir, table).filter(
            _IS_RESPONSE
        )
        for table, _ in _EXPORTS
    }
    return union_with_label(
        "source", {name: profile_text_columns(df) for name, df in raw_dfs.items()}
    )


def invalid_rating_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings that scoring would silently drop, or would use even though they are out of range."""
    invalid_by_source = {}
    for table, design in _EXPORTS:
        responses = read_table(spark, data_dir, table.needing("recorded_at")).filter(
            _IS_RESPONSE
        )
        invalid_by_source[table.name] = find_invalid_ratings(
            responses, design, ["response_id"]
        )
    return union_with_label("source", invalid_by_source)


def response_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw response is included in the analysis table and, if not, which rule excludes it."""

    def classify_exp1() -> DataFrame:
        export_df = read_table(spark, data_dir, EXP1_EXPORT)
        classified_df = classify_responses(
            export_df, EXP1, exp1_cleaning.INCLUSION_RULES, exp1_cleaning.KEY_COLUMNS
        )
        return classified_df.selectExpr(f"{literal(EXP1_EXPORT.name)} AS source", "*")

    def classify_exp2() -> DataFrame:
        waves_df = union_waves(read_waves(spark, data_dir))
        classified_df = classify_responses(
            waves_df, EXP2, exp2_cleaning.REQUIREMENTS, exp2_cleaning.KEY
        )
        return with_columns(classified_df, source=_WAVE_SOURCE_EXPR).drop("wave")

    return union_all(
        run_concurrently(spark, {1: classify_exp1, 2: classify_exp2}).values()
    )


def attention_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare, per site, how much experiment 1 data is retained under scenario-level and participant-level exclusion."""
    finished_df = exp1_cleaning.filter_finished_responses(
        read_table(spark, data_dir, EXP1_EXPORT)
    )
    return compare_exclusion_rules(
        finished_df, EXP1, exp1_cleaning.KEY_COLUMNS, ["site_id"]
    )


def clean_both_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both analysis files from the raw exports and return the counts of rows read, retained and written."""
    return jobs.clean_and_publish_experiments(
        spark, data_dir, new_scratch_path(spark, "cleaned")
    )


def decoded_order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's entries by position and each dimension's presentation order from both cleaned wide tables."""
    exp1_df = with_columns(
        clean_exp1(spark, data_dir).decoded_order(), source=literal(EXP1_EXPORT.name)
    )
    exp2_df = with_columns(
        clean_exp2(spark, data_dir).decoded_order(), source=_WAVE_SOURCE_EXPR
    )
    position_columns = (
        f"{branch}_{position + 1}"
        for branch in ("up", "down")
        for position in range(len(EXP2.letters))
    )
    order_exprs = (
        f"{letter} AS order_{letter}" for letter in map(str.lower, EXP2.letters)
    )
    return union_all([exp1_df, exp2_df]).selectExpr(
        "source", "response_id", *position_columns, *order_exprs
    )


def scale_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cronbach's alpha and item statistics to check the internal consistency of each scale."""
    export_df = read_table(spark, data_dir, EXP1_EXPORT)
    cleaned = {
        1: exp1_cleaning.clean(export_df, {}),
        2: exp2_cleaning.clean(read_waves(spark, data_dir), {}),
    }
    ratings = {
        experiment: subscale_answers(result.responses, result.design, result.key)
        for experiment, result in cleaned.items()
    }
    attitudes_df = scored_answers(
        exp1_cleaning.filter_finished_responses(export_df),
        PET_ATTITUDE,
        exp1_cleaning.KEY_COLUMNS,
    )
    labelled_df = with_columns(
        attitudes_df, experiment="1", phase="'attitude'", scale="'pas'"
    )
    observations = union_all([union_with_label("experiment", ratings), labelled_df])
    return item_reliability(observations, ["experiment", "phase", "scale"])


def analysis_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find participants with duplicate, incomplete or conflicting rows that the reports would silently use."""
    return jobs.audit_analysis_tables(spark, data_dir, new_scratch_path(spark, "audit"))
