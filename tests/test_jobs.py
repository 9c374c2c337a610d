"""The stored output of the batch jobs and the command line, also after a stop. The responses are made up."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ratingshift import cli
from ratingshift.plans import jobs, reports
from ratingshift.plans.exp2_analysis import Exp2Analysis
from ratingshift.plans.inputs import clean_exp1
from ratingshift.sources.schemas import EXP1_ARCHIVE, EXP2_ARCHIVE
from ratingshift.sources.tables import read_table
from ratingshift.sources.versions import require_latest_version, find_latest_version
from tests.compare import assert_same_rows
from tests.exports import (
    exp1_response,
    exp1_story,
    exp2_response,
    exp2_story,
    write_data_folder,
)


@pytest.fixture
def exports(tmp_path):
    first = exp1_story(1, "r", 2, 5)
    second = exp2_story(1, "t", 4, 3)
    return write_data_folder(
        tmp_path / "in",
        exp1_export=[exp1_response("a", **first)] * 2
        + [exp1_response("b", **first, participant_id=" ")],
        exp2_replacement=[
            exp2_response("c", **second),
            exp2_response("d", **second, participant_id='x,"y"\nz'),
        ],
    )


def inject_quarantine_failure(patch):
    def stop(*_):
        raise InterruptedError

    patch.setattr(jobs, "_write_quarantine", stop)


def test_cleaning_restarts_without_lost_or_doubled_rows(
    spark, exports, tmp_path, monkeypatch
):
    location = f"{tmp_path}/out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_quarantine_failure(patch)
        jobs.clean_and_publish_experiments(spark, exports, location)
    assert find_latest_version(spark, location) is None

    for _ in range(2):
        assert_same_rows(
            jobs.clean_and_publish_experiments(spark, exports, location),
            [(1, 3, 2, 1, 1, 4, 12), (2, 2, 2, 0, 2, 10, 10)],
        )
    version = require_latest_version(spark, location)
    assert [
        read_table(spark, version, table).count()
        for table in (EXP1_ARCHIVE, EXP2_ARCHIVE)
    ] == [4, 10]
    lines = {
        line
        for part in Path(version).glob("exp1_*quarantine.csv/*.csv")
        for line in part.read_text().split()
    }
    assert lines == {"response_id,participant_id,id_problem", "R_b,NA,no_id"}


def test_a_broken_input_stops_cleaning_before_anything_is_written(
    spark, exports, tmp_path, capsys
):
    broken = Path(exports, "exp2_replacement.parquet", "part-0.parquet")
    pq.write_table(pq.read_table(broken).drop_columns("agent"), broken)
    assert cli.main(["clean", "--input", exports, "--output", f"{tmp_path}/out"]) == 1
    assert "exp2_replacement lacks needed columns: agent" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_merging_a_wave_again_or_after_a_stop_leaves_the_same_table(
    spark, small_dir, tmp_path, monkeypatch
):
    location = str(tmp_path)
    jobs.apply_replacement_wave(spark, small_dir, location)
    first = require_latest_version(spark, location)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_quarantine_failure(patch)
        jobs.apply_replacement_wave(spark, small_dir, location)
    assert require_latest_version(spark, location) == first

    assert (
        cli.main(["merge-replacement", "--input", small_dir, "--output", location]) == 0
    )
    second = require_latest_version(spark, location)
    assert second != first
    assert_same_rows(
        read_table(spark, second, EXP2_ARCHIVE), read_table(spark, first, EXP2_ARCHIVE)
    )


def test_a_wave_delivered_in_parts_leaves_the_same_table_as_the_whole_wave(
    spark, tmp_path
):
    wave = [exp2_response(name, **exp2_story(1, "t", 4, 3)) for name in "abc"]
    archive = [
        {"participant_id": "old", "scenario": "T", "scenario_num": 1},
        {"participant_id": "fine"},
    ]

    def merged(location: str, responses: list[dict]):
        folder = write_data_folder(
            tmp_path / location / "in", exp2_archive=archive, exp2_replacement=responses
        )
        jobs.apply_replacement_wave(spark, folder, f"{tmp_path}/{location}/out")
        return read_table(
            spark,
            require_latest_version(spark, f"{tmp_path}/{location}/out"),
            EXP2_ARCHIVE,
        )

    whole = merged("whole", wave)
    assert {row.participant_id for row in whole.collect()} == {"fine", *"abc"}
    *_, in_parts, again = (
        merged("parts", [response]) for response in [*wave, wave[-1]]
    )
    assert_same_rows(in_parts, whole)
    assert_same_rows(again, whole)


def test_a_stored_table_without_a_list_of_delivered_ids_spares_its_last_delivery(
    spark, tmp_path, monkeypatch
):
    def deliver(name: str) -> None:
        wave = [exp2_response(name, **exp2_story(1, "t", 4, 3))]
        folder = write_data_folder(
            tmp_path / name,
            exp2_archive=[{"participant_id": "fine"}],
            exp2_replacement=wave,
        )
        jobs.apply_replacement_wave(spark, folder, f"{tmp_path}/out")

    with monkeypatch.context() as unlisted:
        unlisted.setattr(jobs, "_REPLACEMENT_IDS", "elsewhere.parquet")
        deliver("a")
    deliver("b")
    merged = read_table(
        spark, require_latest_version(spark, f"{tmp_path}/out"), EXP2_ARCHIVE
    )
    assert {row.participant_id for row in merged.collect()} == {"fine", "a", "b"}


def test_the_audit_names_each_kind_of_fault_and_a_rerun_replaces_its_findings(
    spark, exports, tmp_path
):
    story = [row.asDict() for row in clean_exp1(spark, exports).fact_table().collect()]
    faults = {
        "sound": [],
        "doubled": story[:1],
        "conflicting": [{**story[0], "sincere_score": 7.0, "measured_dimension": "R"}],
        "incomplete": [{**story[0], "scenario": "C"}],
        "sat twice": [{**story[0], "site_id": None}],
        "wrong": [
            {**story[0], "measured_dimension": "T"},
            {**story[0], "delta": -3.0},
            {**story[0], "delta": 3.1},
        ],
    }
    rows = [
        {**row, "participant_id": name}
        for name, extra in {**faults, None: []}.items()
        for row in story + extra
    ]
    assert cli.main(["audit", "--input", exports, "--output", f"{tmp_path}/out"]) == 0
    findings = jobs.audit_analysis_tables(
        spark, write_data_folder(tmp_path / "b", exp1_archive=rows), f"{tmp_path}/out"
    )
    expected = [
        ("sound", 4, 0, 1, 0, 0, 1, 0, True),
        ("doubled", 5, 1, 1, 0, 0, 1, 0, False),
        ("conflicting", 5, 0, 1, 0, 1, 1, 0, False),
        ("incomplete", 5, 0, 2, 1, 0, 1, 0, False),
        ("sat twice", 5, 0, 1, 0, 0, 2, 0, False),
        ("wrong", 7, 0, 1, 0, 0, 1, 3, False),
        (None, 4, 0, 1, 0, 0, 1, 0, False),
    ]
    assert_same_rows(findings.drop("source"), expected)
    assert_same_rows(
        spark.read.parquet(
            f"{require_latest_version(spark, f'{tmp_path}/out')}/findings.parquet"
        ),
        findings,
    )


def test_the_command_line_reports_on_what_it_cleaned(spark, exports, tmp_path):
    assert (
        cli.main(["clean", "--input", exports, "--output", f"{tmp_path}/cleaned"]) == 0
    )
    for command, sections in [
        (
            [
                "report-exp1",
                "--robots",
                exports,
                "--single-line-cells",
                "--line-end",
                "lf",
            ],
            reports.EXP1_SECTIONS,
        ),
        (["report-exp2", "--corrected-baseline"], reports.EXP2_SECTIONS),
    ]:
        assert (
            cli.main(
                [
                    *command,
                    "--input",
                    f"{tmp_path}/cleaned",
                    "--output",
                    f"{tmp_path}/report",
                ]
            )
            == 0
        )
        version = Path(require_latest_version(spark, f"{tmp_path}/report"))
        assert {table.name for table in version.iterdir() if table.is_dir()} == set(
            sections
        )
    assert spark.read.parquet(f"{version}/exp2_valence_counts").collect() == [
        ("UP", "negative", 2)
    ]


def test_the_command_line_writes_a_single_query(spark, exports, tmp_path, capsys):
    assert (
        cli.main(
            [
                "query",
                "export_change_by_direction",
                "--input",
                exports,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    parts = Path(capsys.readouterr().out.strip()).glob(
        "export_change_by_direction.csv/*.csv"
    )
    assert "UP,R,1,3.0,NA" in [
        line for part in parts for line in part.read_text().split()
    ]


def test_a_failing_section_publishes_no_report_and_its_input_is_tried_once(
    spark, small_dir, tmp_path
):
    attempts = []

    class Failing(Exp2Analysis):
        def summed_scores(self):
            attempts.append(self)
            raise InterruptedError

    names = ("exp2_change_chart", "exp2_agent_anova", "exp2_order_anova")
    sections = {name: reports.EXP2_SECTIONS[name] for name in names}
    with pytest.raises(InterruptedError):
        reports.write_report(
            Failing(read_table(spark, small_dir, EXP2_ARCHIVE)), sections, str(tmp_path)
        )
    assert len(attempts) == 1
    assert find_latest_version(spark, str(tmp_path)) is None
