"""Batch jobs that transform raw exports into output tables.

Each job takes a data directory and an output location, and publishes a new version only after all writes
succeed. A job can therefore be interrupted at any point and safely rerun.
"""

from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ratingshift.functions.sql import literal, aliased_columns
from ratingshift.operators.auditing import audit_participants
from ratingshift.operators.reshape import union_with_label, union_all
from ratingshift.operators.waves import upsert, upsert_outcomes
from ratingshift.plans import exp1_cleaning, exp2_cleaning
from ratingshift.plans.clean_export import CleanExport
from ratingshift.plans.inputs import clean_exp1, clean_exp2, read_codebook, read_waves
from ratingshift.plans.reports import write_exp1_report, write_exp2_report
from ratingshift.session import run_concurrently
from ratingshift.sources import files
from ratingshift.sources.csv_files import read_typed_csv, write_csv
from ratingshift.sources.schemas import (
    EXP1_ARCHIVE,
    EXP1_CODEBOOK,
    EXP1_EXPORT,
    EXP2_ARCHIVE,
    EXP2_CODEBOOK,
    EXP2_REPLACEMENT,
    ROBOT_STUDY,
    Table,
)
from ratingshift.sources.scratch import staged
from ratingshift.sources.tables import (
    csv_path,
    parquet_path,
    read_table_materialized,
    read_table,
)
from ratingshift.sources.versions import find_latest_version, new_version
from ratingshift.studies import EXP1, EXP2, FAULTY_LETTER, FAULTY_STORY

_ADDED_ROWS_FILE = "added_rows.parquet"
_REPLACEMENT_IDS = "replacement_ids.parquet"


class CleaningOutputs(NamedTuple):
    """The fact and quarantine tables of one experiment, read back from storage."""

    facts: DataFrame
    quarantine: DataFrame


def hand_off(facts: DataFrame, table: Table, location: str) -> DataFrame:
    """Publish an analysis table as CSV and read it back with the same schema."""
    with new_version(facts.sparkSession, location) as version:
        return _round_trip_csv(facts, csv_path(version, table))


def write_fact_table(export: CleanExport, location: str) -> CleaningOutputs:
    """Publish an experiment's analysis table and quarantined responses as CSV."""
    with new_version(export.responses.sparkSession, location) as version:
        return _write_cleaning_outputs(export, version)


def clean_and_publish_experiments(
    spark: SparkSession, data_dir: str, location: str
) -> DataFrame:
    """Publish both experiments' analysis tables as one version, and return summary counts for each.

    All five inputs are validated before anything is written.
    """
    export = read_table(spark, data_dir, EXP1_EXPORT)
    waves = read_waves(spark, data_dir)
    raw_dfs = {1: [export], 2: list(waves.values())}
    cleaned = {
        1: exp1_cleaning.clean(export, read_codebook(spark, data_dir, EXP1_CODEBOOK)),
        2: exp2_cleaning.clean(waves, read_codebook(spark, data_dir, EXP2_CODEBOOK)),
    }
    with new_version(spark, location) as version:
        outputs = run_concurrently(
            spark,
            {
                exp_id: partial(_write_cleaning_outputs, cleaned[exp_id], version)
                for exp_id in raw_dfs
            },
        )
    return union_with_label(
        "experiment",
        {
            exp_id: _summarize_counts(raw_dfs[exp_id], cleaned[exp_id], outputs[exp_id])
            for exp_id in raw_dfs
        },
    )


def run_exp1(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    """Write cleaned experiment 1 data to ``<location>/cleaned``, then build ``<location>/report`` from it."""
    robot_ratings = read_table(spark, data_dir, ROBOT_STUDY)
    outputs = write_fact_table(clean_exp1(spark, data_dir), f"{location}/cleaned")
    with staged(outputs.facts) as facts:
        return write_exp1_report(facts, robot_ratings, f"{location}/report")


def run_exp2(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    """Write cleaned experiment 2 data to ``<location>/cleaned``, then build ``<location>/report`` from it."""
    outputs = write_fact_table(clean_exp2(spark, data_dir), f"{location}/cleaned")
    with staged(outputs.facts) as facts:
        return write_exp2_report(facts, f"{location}/report")


def apply_replacement_wave(
    spark: SparkSession, data_dir: str, location: str
) -> DataFrame:
    """Upsert the replacement wave into the analysis table stored at ``location``.

    Participants who saw the faulty story are deleted, returning ones are replaced and new ones are inserted. The
    first run starts from the archive in the data directory, which is never modified. Replacement participants saw
    the corrected story, so their ids from every batch are stored alongside the table to exempt them from deletion
    in later runs.

    Returns:
        One row per participant id, with its ``outcome`` and its ``n_rows`` and ``magnitude_sum`` after the upsert.
    """
    previous_version = find_latest_version(spark, location)
    existing_df = read_table(spark, previous_version or data_dir, EXP2_ARCHIVE)
    exempt_ids = (
        _read_replacement_ids(spark, previous_version) if previous_version else None
    )
    replacement = exp2_cleaning.clean(
        {exp2_cleaning.REPLACEMENT_WAVE: read_table(spark, data_dir, EXP2_REPLACEMENT)},
        read_codebook(spark, data_dir, EXP2_CODEBOOK),
    )
    saw_faulty_story = (
        f"scenario = {literal(FAULTY_LETTER)} AND scenario_num = {FAULTY_STORY}"
    )

    def write_merged(version: str) -> DataFrame:
        replacement.fact_table().write.parquet(f"{version}/{_ADDED_ROWS_FILE}")
        updates_df = spark.read.parquet(f"{version}/{_ADDED_ROWS_FILE}")
        replacement_ids = union_all(
            df.select("participant_id")
            for df in (updates_df, exempt_ids)
            if df is not None
        )
        replacement_ids.distinct().write.parquet(f"{version}/{_REPLACEMENT_IDS}")
        upserted_df = upsert(
            existing_df, updates_df, "participant_id", saw_faulty_story, exempt_ids
        )
        upserted_df.write.parquet(parquet_path(version, EXP2_ARCHIVE))
        return updates_df

    with new_version(spark, location) as version:
        tasks = {
            "new": partial(write_merged, version),
            "quarantine": partial(_write_quarantine, replacement, version),
        }
        updates_df = run_concurrently(spark, tasks)["new"]
    merged_df = read_table(spark, version, EXP2_ARCHIVE)
    outcomes = upsert_outcomes(
        existing_df, updates_df, merged_df, "participant_id", "change_magnitude"
    )
    return outcomes.withColumnRenamed("total", "magnitude_sum")


def audit_analysis_tables(
    spark: SparkSession, data_dir: str, location: str
) -> DataFrame:
    """Publish and return per-participant data quality findings for both analysis tables."""
    audit_specs = (EXP1_ARCHIVE, EXP1, exp1_cleaning.ATTRIBUTE_COLUMNS), (
        EXP2_ARCHIVE,
        EXP2,
        exp2_cleaning.ATTRIBUTES,
    )
    with ExitStack() as stack, new_version(spark, location) as version:
        findings_by_table = {
            table.name: audit_participants(
                stack.enter_context(read_table_materialized(spark, data_dir, table)),
                *audit_args,
            )
            for table, *audit_args in audit_specs
        }
        union_with_label("source", findings_by_table).write.parquet(
            f"{version}/findings.parquet"
        )
    return spark.read.parquet(f"{version}/findings.parquet")


def _read_replacement_ids(spark: SparkSession, version: str) -> DataFrame:
    """Read replacement participant ids, falling back to the version's added rows if it has no id file."""
    has_id_file = files.exists(spark, f"{version}/{_REPLACEMENT_IDS}")
    return spark.read.parquet(
        f"{version}/{_REPLACEMENT_IDS if has_id_file else _ADDED_ROWS_FILE}"
    ).select("participant_id")


def _write_cleaning_outputs(export: CleanExport, version: str) -> CleaningOutputs:
    tasks = {
        "facts": lambda: _round_trip_csv(
            export.fact_table(), csv_path(version, export.analysis_table)
        ),
        "quarantine": lambda: _write_quarantine(export, version),
    }
    return CleaningOutputs(**run_concurrently(export.responses.sparkSession, tasks))


def _write_quarantine(export: CleanExport, version: str) -> DataFrame:
    return _round_trip_csv(
        export.set_aside(), f"{version}/{export.analysis_table.name}_quarantine.csv"
    )


def _round_trip_csv(rows: DataFrame, path: str) -> DataFrame:
    write_csv(rows, path)
    return read_typed_csv(rows.sparkSession, path, rows.schema)


def _summarize_counts(
    raw_dfs: list[DataFrame], export: CleanExport, written: CleaningOutputs
) -> DataFrame:
    """Aggregate counts from the input and output tables into a single summary row."""
    count_dfs = [
        *(df.selectExpr("count(*) AS rows_read") for df in raw_dfs),
        export.identities.selectExpr("count(*) AS responses_kept"),
        written.quarantine.selectExpr("count(*) AS responses_set_aside"),
        written.facts.selectExpr(
            "count(DISTINCT participant_id) AS participants",
            "count(*) AS fact_rows",
            "coalesce(sum(change_magnitude), 0) AS magnitude_sum",
        ),
    ]
    combined_df = union_all(count_dfs)
    return combined_df.select(
        *aliased_columns(**{column: f"sum({column})" for column in combined_df.columns})
    )
