"""Tests for readers and writers. The edge-case and malformed inputs are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ratingshift.queries import exp1_responses, sql
from ratingshift.session import default_settings
from ratingshift.sources import files, schemas
from ratingshift.sources.csv_files import (
    CsvLayout,
    read_codebook_csv,
    read_text_csv,
    read_typed_csv,
    write_csv,
)
from ratingshift.sources.scratch import (
    measure,
    new_scratch_path,
    get_scratch_dir,
    staged,
)
from ratingshift.sources.tables import read_table
from ratingshift.sources.versions import (
    require_latest_version,
    find_latest_version,
    new_version,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_sql, sql_frame

EDGE_CASE_STRINGS = [
    'a,"b"',
    "ends\\",
    '\\"',
    '"',
    '""',
    "two\nlines",
    "cr\rlf\r\n",
    "\n",
    "#hash",
    " \tNA",
    "ü🙂" * 20_000,
]


@settings(max_examples=8, deadline=None)
@example([*EDGE_CASE_STRINGS, "", None, "-1", "\ufeffmark", "nul\0byte", "\0"])
@given(st.lists(st.none() | st.text('ab ,"\\\n\r\t#é', max_size=8), min_size=30))
def test_csv_round_trip_preserves_text_except_padding(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("csv") / "cells")
    rows = [(text, str(i), text) for i, text in enumerate(texts)]
    write_csv(spark.createDataFrame(rows, "a STRING, b STRING, c STRING"), path)
    normalized = [
        None if (text or "").strip(" \t") in ("", "NA") else text.strip(" \t")
        for text in texts
    ]
    expected = [
        (text, str(i), text, 1 if text is None else 3)
        for i, text in enumerate(normalized)
    ]
    assert_same_rows(read_text_csv(spark, path, "abc"), expected)


def test_csv_round_trip_preserves_numbers_exactly(spark, tmp_path):
    values = [
        (1 / 3, 2**63 - 1),
        (5e-324, -1),
        (1.7976931348623157e308, 0),
        (None, None),
        (0.1 + 0.2, 7),
    ]
    df = spark.createDataFrame(values, "x DOUBLE, n BIGINT")
    write_csv(df, f"{tmp_path}/numbers")
    assert set(
        map(tuple, read_typed_csv(spark, f"{tmp_path}/numbers", df.schema).collect())
    ) == set(values)


@pytest.mark.parametrize(
    "content", ["b,a\n1,2\n", "a,b\n1,2,3\n"], ids=["other header", "surplus cell"]
)
def test_read_fails_on_any_malformed_file(spark, tmp_path, content):
    (tmp_path / "good.csv").write_text("a,b\n1,2\n")
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="bad.csv"):
        read_text_csv(spark, str(tmp_path), "ab").select("a").collect()


def test_reads_codebook_exported_from_spreadsheet(spark, tmp_path):
    path = tmp_path / "codebook.csv"
    path.write_bytes(
        "flow_id,key\r\nFL_1 ,01\r\n,spare\r\nFL_2\r\nFL_3,B".encode("utf-8-sig")
    )
    codebook_df = read_codebook_csv(spark, str(path)).orderBy("line_no").drop("line_no")
    assert codebook_df.collect() == [
        ("FL_1", "01"),
        (None, "spare"),
        ("FL_2", None),
        ("FL_3", "B"),
    ]


def test_explicit_line_separator_preserves_embedded_newlines(spark, tmp_path):
    path = tmp_path / "codebook.csv"
    path.write_bytes('flow_id,key\r\nFL_1,"a\r\nb"\r\nFL_2,"a\nb"'.encode("utf-8-sig"))
    codebook_df = read_codebook_csv(spark, str(path), line_end="\r\n").orderBy(
        "line_no"
    )
    assert [row.flow_key for row in codebook_df.collect()] == ["a\r\nb", "a\nb"]


def test_read_table_preserves_embedded_newlines_matching_line_separator(
    spark, tmp_path
):
    header = ",".join(schemas.ROBOT_STUDY.columns)
    (tmp_path / "robot_study.csv").write_bytes(
        f'{header}\r\n"a\r\nb",1,2,3,4\r\n"a\nb",1,2,3,4\r\n'.encode()
    )
    df = read_table(
        spark, str(tmp_path), schemas.ROBOT_STUDY, CsvLayout(line_end="\r\n")
    )
    assert_same_rows(df, [("a\r\nb", 1, 2, 3, 4), ("a\nb", 1, 2, 3, 4)])


def test_csv_is_splittable_only_when_multiline_is_disabled(spark, tmp_path):
    lines = [
        ",".join(schemas.ROBOT_STUDY.columns),
        *(f'"{i},",1,2,3,NA' for i in range(2000)),
    ]
    (tmp_path / "robot_study.csv").write_text("\n".join(lines))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        for layout, expected_partitions in [
            (None, 1),
            (CsvLayout(multi_line=False), 5),
        ]:
            df = read_table(spark, str(tmp_path), schemas.ROBOT_STUDY, layout)
            assert (
                df.selectExpr("spark_partition_id()").distinct().count()
                == expected_partitions
            )
            assert_same_rows(df, [(f"{i},", 1, 2, 3, None) for i in range(2000)])


def test_raw_csv_exports_produce_same_fact_table(spark, small_dir, tmp_path):
    export = (
        sql_frame(small_dir, "exp1_export")
        .astype({"site_id": "Int64"})
        .rename(columns=str.upper)
    )
    raw_export = export.rename(
        columns={"PARTICIPANT_ID": "ParticipantID", "START_DATE": "StartDate"}
    )
    raw_export[["Duration (in sec.)", "FL_9_DO"]] = [" 60", "FL_9"]
    raw_export.to_csv(tmp_path / "exp1_export.csv", index=False)
    codebook_csv = (
        sql_frame(small_dir, "exp1_codebook")
        .set_index("line_no")
        .sort_index()
        .to_csv(index=False)
    )
    (tmp_path / "exp1_codebook.csv").write_text(
        f"{codebook_csv}FL_9_DO,scenario\nFL_9,extra"
    )

    facts_df = exp1_responses.exp1_fact_table(spark, str(tmp_path))
    assert_matches_sql(facts_df, small_dir, sql.load_statement("exp1_fact_table"))
    extra_cols_df = exp1_responses.exp1_masked_wide_table(spark, str(tmp_path)).select(
        "`Duration (in sec.)`", "scenario"
    )
    assert extra_cols_df.distinct().collect() == [("60", "extra")]


def test_schema_error_reports_missing_and_mistyped_columns(spark, small_dir, tmp_path):
    export_df = read_table(spark, small_dir, schemas.EXP1_EXPORT)
    export_df.drop("finished", "s2r_rate_3").write.parquet(
        f"{tmp_path}/absent/exp1_export.parquet"
    )
    export_df.withColumn("finished", export_df.site_id).write.parquet(
        f"{tmp_path}/mistyped/exp1_export.parquet"
    )
    export_df.drop("feedback").write.parquet(f"{tmp_path}/fine/exp1_export.parquet")
    with pytest.raises(
        schemas.SchemaError,
        match="exp1_export lacks needed columns: s2r_rate_3, finished",
    ):
        read_table(spark, f"{tmp_path}/absent", schemas.EXP1_EXPORT)
    with pytest.raises(schemas.SchemaError, match="finished is bigint, not string"):
        read_table(spark, f"{tmp_path}/mistyped", schemas.EXP1_EXPORT)
    assert (
        read_table(spark, f"{tmp_path}/fine", schemas.EXP1_EXPORT).first().feedback
        is None
    )


@pytest.mark.parametrize(
    ("table", "column"),
    [
        (schemas.EXP1_EXPORT, "finished"),
        *((schemas.EXP2_ARCHIVE, name) for name in ("agent", "delta", "scenario_num")),
    ],
)
def test_every_parquet_file_must_have_required_columns(
    spark, small_dir, tmp_path, table, column
):
    arrow_table = run_sql(small_dir, f"FROM {table.name}")
    table_dir = tmp_path / f"{table.name}.parquet"
    table_dir.mkdir()
    pq.write_table(arrow_table, table_dir / "a.parquet")
    pq.write_table(arrow_table.drop_columns("site_id"), table_dir / "b.parquet")
    assert read_table(spark, str(tmp_path), table).count() == 2 * len(arrow_table)
    pq.write_table(arrow_table.drop_columns(column), table_dir / "last.parquet")
    with pytest.raises(
        schemas.SchemaError, match=f"lacks needed columns: {column}, in .*/last.parquet"
    ):
        read_table(spark, str(tmp_path), table)


def test_required_column_can_be_partition_column(spark, small_dir, tmp_path):
    facts_df = read_table(spark, small_dir, schemas.EXP2_ARCHIVE)
    facts_df.write.partitionBy("agent").parquet(f"{tmp_path}/exp2_archive.parquet")
    assert_same_rows(
        read_table(spark, str(tmp_path), schemas.EXP2_ARCHIVE).select(facts_df.columns),
        facts_df,
    )


def test_latest_version_ignores_incomplete_writes(spark, tmp_path):
    location = f"{tmp_path}/table"
    assert find_latest_version(spark, location) is None
    with new_version(spark, location) as first_version:
        spark.range(1).write.parquet(f"{first_version}/rows")
    with pytest.raises(KeyboardInterrupt), new_version(
        spark, location
    ) as interrupted_version:
        spark.range(2).write.parquet(f"{interrupted_version}/rows")
        raise KeyboardInterrupt
    assert require_latest_version(spark, location) == first_version
    with new_version(spark, location) as third_version:
        spark.range(3).write.parquet(f"{third_version}/rows")
    assert require_latest_version(spark, location) == third_version
    assert Path(first_version, "rows").is_dir()


def test_scratch_paths_are_unique_and_under_session_scratch_dir(spark):
    assert new_scratch_path(spark, "work").startswith(get_scratch_dir(spark))
    assert new_scratch_path(spark, "work") != new_scratch_path(spark, "work")


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_measured_size_includes_strings_and_arrays(spark):
    measured = measure(
        spark.range(10).selectExpr("repeat('x', 1000)", "sequence(1, 100)")
    )
    assert measured.rows == 10
    assert measured.bytes >= 10 * (1000 + 4 * 100)
    assert measure(spark.range(10).filter("false"))[1:] == (0, 0)


def test_staged_table_is_deleted_on_context_exit(spark):
    with staged(spark.range(5)) as staged_df:
        assert staged_df.count() == 5
        part_files = staged_df.inputFiles()
    assert part_files and not any(files.exists(spark, path) for path in part_files)
    assert files.exists(spark, get_scratch_dir(spark))
