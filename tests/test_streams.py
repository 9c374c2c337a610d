"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratingshift import cli
from ratingshift.queries import sql
from ratingshift.sources.versions import require_latest_version
from ratingshift.streaming import arrivals, fieldwork
from ratingshift.streaming.arrivals import deduplicate_stream
from ratingshift.streaming.sinks import BATCHES_PER_SNAPSHOT, STATE_STORE_SETTINGS
from tests.compare import assert_matches_sql, assert_same_rows, run_sql

STREAMS = {
    "stream_fact_rows": (fieldwork.replacement_changes, ["exp2_replacement"]),
    "stream_change_means": (fieldwork.change_means, ["exp2_archive"]),
    "stream_daily_attention": (fieldwork.daily_attention, ["exp1_export"]),
    "stream_design_cell_counts": (
        fieldwork.design_cell_counts,
        ["exp2_export", "exp2_replacement"],
    ),
}


def write_input_batch(
    source_dir: str, input_dir: Path, table: str, delivery: int
) -> None:
    """Write half of a table's rows in random order. An export's second file also duplicates rows from the first."""
    rows = run_sql(source_dir, f"FROM {table}")
    shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
    duplicate_indices = (
        shuffled_indices[:40:2]
        if delivery and "response_id" in rows.column_names
        else []
    )
    path = input_dir / f"{table}.parquet" / f"delivery-{delivery}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(rows.take(shuffled_indices[delivery::2] + duplicate_indices), path)
    if delivery:
        backdated_mtime = path.stat().st_mtime - 365 * 86_400
        os.utime(path, (backdated_mtime, backdated_mtime))


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a failure between writing a batch and committing it."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(
        int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
    )
    for commit_file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        commit_file.unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_empty_start_late_files_duplicates_and_replay(
    spark, small_dir, tmp_path, name
):
    build_stream, tables = STREAMS[name]
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "stored"
    input_dir.mkdir()
    pq.write_table(
        run_sql(small_dir, "FROM exp2_codebook"), input_dir / "exp2_codebook.parquet"
    )
    (input_dir / f"{tables[0]}.parquet").mkdir()
    assert build_stream(spark, str(input_dir)).catch_up(str(output_dir)).isEmpty()

    for table in tables:
        write_input_batch(small_dir, input_dir, table, delivery=0)
    build_stream(spark, str(input_dir)).catch_up(str(output_dir))
    delete_last_commit(output_dir)
    for table in tables:
        write_input_batch(small_dir, input_dir, table, delivery=1)

    assert_matches_sql(
        build_stream(spark, str(input_dir)).catch_up(str(output_dir)),
        small_dir,
        sql.load_statement(name),
    )


def test_running_stream_fails_on_late_file_missing_required_column(
    spark, small_dir, tmp_path
):
    write_input_batch(small_dir, tmp_path, "exp1_export", delivery=0)
    query = fieldwork.daily_attention(spark, str(tmp_path)).start(
        f"{tmp_path}/stored", every="1 second"
    )
    try:
        query.processAllAvailable()
        pq.write_table(
            run_sql(small_dir, "SELECT * EXCLUDE finished FROM exp1_export"),
            tmp_path / "late",
        )
        (tmp_path / "late").rename(tmp_path / "exp1_export.parquet" / "late.parquet")
        with pytest.raises(
            StreamingQueryException,
            match="lacks needed columns: finished, in late.parquet",
        ):
            query.awaitTermination(120)
    finally:
        query.stop()


def test_read_scans_only_latest_snapshot_and_recent_batches(
    spark, small_dir, tmp_path, monkeypatch
):
    rows = run_sql(small_dir, "FROM exp2_archive")
    input_dir = tmp_path / "exp2_archive.parquet"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    monkeypatch.setattr(arrivals, "BYTES_PER_BATCH", 1)
    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.shuffle.partitions", "1")
    stream = fieldwork.change_means(single_partition_session, str(tmp_path))
    for batch_ids in (
        range(3 * BATCHES_PER_SNAPSHOT),
        range(3 * BATCHES_PER_SNAPSHOT, 50),
    ):
        for batch_id in batch_ids:
            pq.write_table(
                rows.take(list(range(batch_id, len(rows), 50))),
                input_dir / f"{batch_id}.parquet",
            )
        means_df = stream.catch_up(str(output_dir))
        delete_last_commit(output_dir)

    assert_matches_sql(means_df, small_dir, sql.load_statement("stream_change_means"))
    snapshot = require_latest_version(spark, f"{output_dir}/snapshots")
    assert [snapshot in file for file in means_df.inputFiles()] == [True] * 3


def test_deduplication_keeps_one_row_per_heavily_duplicated_key(spark):
    duplicates_df = spark.range(30_000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, NULL, 'resent') AS response_id"
    )
    assert_same_rows(
        deduplicate_stream(duplicates_df, ["response_id"]), [(None,), ("resent",)]
    )


def test_stream_uses_rocksdb_state_store_without_changing_session_config(
    spark, small_dir, tmp_path
):
    assert (
        cli.main(
            ["stream", "change-means", "--input", small_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "progress" / "offsets" / "0").read_text()
    )
    assert not [key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None)]
