"""Check how many times the reports scan the analysis table, using the event log of a separate Spark session."""

import json
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest

from ratingshift import cli
from ratingshift.operators import joins, ranks
from ratingshift.plans import jobs
from ratingshift.queries.catalog import QUERIES
from ratingshift.session import build_session
from ratingshift.sources.schemas import EXP2_ARCHIVE
from ratingshift.sources.tables import read_table

MAX_PASSES = {"exp1_report": 4, "exp2_report": 5, "exp2_baseline_chart": 1}


def run_logged(data_dir: str, work_dir: str) -> None:
    """Run a report from CSV, then each query on the large-table paths (the worst case for scans), logging events."""
    log_conf = {
        "enabled": "true",
        "dir": work_dir,
        "compress": "false",
        "rolling.enabled": "false",
    }
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.memory": "2g",
    }
    spark = build_session(
        {
            **settings,
            **{f"spark.eventLog.{name}": value for name, value in log_conf.items()},
        }
    )
    jobs.hand_off(
        read_table(spark, data_dir, EXP2_ARCHIVE), EXP2_ARCHIVE, f"{work_dir}/cleaned"
    )
    spark.sparkContext.setLocalProperty("run", "from_csv")
    cli.main(
        [
            "report-exp2",
            "--input",
            f"{work_dir}/cleaned",
            "--output",
            f"{work_dir}/report",
        ]
    )
    joins.BROADCAST_BYTES, ranks.WINDOW_ROWS = -1, 10
    for name in MAX_PASSES:
        spark.sparkContext.setLocalProperty("run", name)
        QUERIES[name](spark, data_dir).collect()
    spark.stop()


@pytest.fixture(scope="module")
def passes(spark, small_dir, tmp_path_factory):
    """Count full table scans per run and file format, based on the records read by each scan stage."""
    log_dir = tmp_path_factory.mktemp("events")
    script = f"from tests.test_passes import run_logged; run_logged({small_dir!r}, {str(log_dir)!r})"
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=600,
    )
    row_counts = {
        name: spark.read.parquet(f"{small_dir}/{name}_archive.parquet").count()
        for name in ("exp1", "exp2")
    }
    (log_file,) = log_dir.glob("local-*")
    run_by_stage, scan_counts = {}, Counter()
    for event in map(json.loads, log_file.read_text().splitlines()):
        stage = event.get("Stage Info")
        if event["Event"] == "SparkListenerStageSubmitted":
            run_by_stage[stage["Stage ID"]] = event["Properties"].get("run", "")
        elif event["Event"] == "SparkListenerStageCompleted":
            run = run_by_stage[stage["Stage ID"]]
            scopes = " ".join(rdd.get("Scope", "") for rdd in stage["RDD Info"])
            rows_read = sum(
                int(acc["Value"])
                for acc in stage["Accumulables"]
                if "input.recordsRead" in acc["Name"]
            )
            for fmt in ("parquet", "csv"):
                scan_counts[run, fmt] += (
                    (f"Scan {fmt}" in scopes)
                    * rows_read
                    // row_counts.get(run[:4], row_counts["exp2"])
                )
    return scan_counts


@pytest.mark.parametrize("name", MAX_PASSES)
def test_archive_scan_count_is_within_limit(passes, name):
    assert 1 <= passes[name, "parquet"] <= MAX_PASSES[name]


def test_report_parses_csv_once(passes):
    assert passes["from_csv", "csv"] == 1
