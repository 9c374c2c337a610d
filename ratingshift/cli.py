"""The command line: clean exports, write reports, merge a replacement wave, follow fieldwork, or run a query."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from ratingshift.plans import jobs
from ratingshift.plans.reports import write_exp1_report, write_exp2_report
from ratingshift.queries.catalog import QUERIES
from ratingshift.session import build_session, default_settings, get_shuffle_settings
from ratingshift.sources import files
from ratingshift.sources.csv_files import (
    LINE_END_SETTING,
    LINE_ENDS,
    MULTI_LINE_SETTING,
    write_csv,
)
from ratingshift.sources.schemas import (
    EXP1_ARCHIVE,
    EXP2_ARCHIVE,
    ROBOT_STUDY,
    SchemaError,
)
from ratingshift.sources.tables import read_table_materialized
from ratingshift.sources.versions import (
    require_latest_version,
    find_latest_version,
    new_version,
)
from ratingshift.streaming import fieldwork

STREAMS = {
    "changes": fieldwork.replacement_changes,
    "change-means": fieldwork.change_means,
    "daily-attention": fieldwork.daily_attention,
    "design-cells": fieldwork.design_cell_counts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    spark = build_session()
    try:
        with default_settings(spark, _settings(spark, options)):
            options.command(spark, options)
    except (SchemaError, FileNotFoundError) as error:
        print(f"ratingshift: {error}", file=sys.stderr)
        return 1
    return 0


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn the raw exports of both experiments into their analysis files."""
    jobs.clean_and_publish_experiments(spark, options.input, options.output).show()
    print(require_latest_version(spark, options.output))


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the participants whose rows in the analysis files are doubled, incomplete or contradictory."""
    findings_df = jobs.audit_analysis_tables(
        spark, _resolve_input_dir(spark, options), options.output
    )
    findings_df.groupBy("source", "sound").count().show()
    print(require_latest_version(spark, options.output))


def _report_exp1(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write every result table of experiment 1, from a data folder or from the output of clean."""
    with (
        read_table_materialized(
            spark, _resolve_input_dir(spark, options), EXP1_ARCHIVE
        ) as facts_df,
        read_table_materialized(
            spark, options.robots or options.input, ROBOT_STUDY
        ) as robots_df,
    ):
        write_exp1_report(facts_df, robots_df, options.output)
    print(require_latest_version(spark, options.output))


def _report_exp2(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write every result table of experiment 2, from a data folder or from the output of clean."""
    with read_table_materialized(
        spark, _resolve_input_dir(spark, options), EXP2_ARCHIVE
    ) as facts_df:
        write_exp2_report(
            facts_df, options.output, options.by_site, options.corrected_baseline
        )
    print(require_latest_version(spark, options.output))


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean one experiment and write its report."""
    {"exp1": jobs.run_exp1, "exp2": jobs.run_exp2}[options.experiment](
        spark, options.input, options.output
    )
    print(require_latest_version(spark, f"{options.output}/report"))


def _merge_replacement(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the replacement wave into the stored analysis table of experiment 2."""
    jobs.apply_replacement_wave(spark, options.input, options.output).groupBy(
        "outcome"
    ).count().show()
    print(require_latest_version(spark, options.output))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current while files arrive."""
    STREAMS[options.table](spark, options.input).start(
        options.output, options.every
    ).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the result of one ready-made query as CSV."""
    result_df = QUERIES[options.name](spark, _resolve_input_dir(spark, options))
    with new_version(spark, options.output) as version_dir:
        write_csv(result_df, f"{version_dir}/{options.name}.csv")
    print(version_dir)


def _settings(spark: SparkSession, options: argparse.Namespace) -> dict[str, str]:
    """Return the Spark config defaults for a command.

    Streams get none: their partition count is fixed for their lifetime, so it should not depend on current input size.
    """
    if options.command is _stream:
        return {}
    settings = get_shuffle_settings(
        spark, files.get_total_bytes(spark, _resolve_input_dir(spark, options))
    )
    if options.single_line_cells:
        settings[MULTI_LINE_SETTING] = "false"
    if options.line_end:
        settings[LINE_END_SETTING] = options.line_end
    return settings


def _resolve_input_dir(spark: SparkSession, options: argparse.Namespace) -> str:
    """Return the latest version if the input is an earlier command's versioned output, otherwise the input path."""
    return find_latest_version(spark, options.input) or options.input


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratingshift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--input", required=True, help="the data folder")
        subparser.add_argument(
            "--output", required=True, help="where the output is kept"
        )
        if handler is not _stream:
            help_text = "declare CSV input free of line breaks in cells, so that large files are split among tasks"
            subparser.add_argument(
                "--single-line-cells", action="store_true", help=help_text
            )
            subparser.add_argument(
                "--line-end", choices=LINE_ENDS, help="what ends the rows of CSV input"
            )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("clean", _clean)
    add_command("audit", _audit)
    add_command("report-exp1", _report_exp1).add_argument(
        "--robots", help="the robot study's folder, if not the input"
    )
    exp2_parser = add_command("report-exp2", _report_exp2)
    exp2_parser.add_argument(
        "--by-site", action="store_true", help="report on every site apart"
    )
    exp2_parser.add_argument(
        "--corrected-baseline",
        action="store_true",
        help="put all five subscales into the baseline",
    )
    add_command("run", _run).add_argument("experiment", choices=["exp1", "exp2"])
    add_command("merge-replacement", _merge_replacement)
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("table", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    add_command("query", _query).add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    return parser
