"""Test retries after mid-task failures for operators that write their own files or number rows. The pages are synthetic."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ratingshift.llm.sharding import assign_shards, even_layout
from ratingshift.llm.warc import read_warc, write_warc, writer
from ratingshift.session import build_session

NUM_PAGES = 400
# Large enough to exceed the buffers between two workers, so the writer has started its file when the task fails.
PAGE_BYTES = 100_000


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Make the first attempt of every task that reads the DataFrame fail after yielding its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This attempt is lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def run_with_retries(folder: str) -> dict[str, list]:
    spark = build_session(
        {
            "spark.master": "local[2,2]",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    ids_df = spark.range(0, NUM_PAGES, 1, 2).toDF("page_id")
    pages_df = ids_df.selectExpr(
        "page_id", "NULL AS url", f"rpad(string(page_id), {PAGE_BYTES}, '.') AS html"
    )
    with spark:
        write_warc(fail_first_attempt(pages_df), folder)
        result_dfs = {
            "records": read_warc(spark, folder).selectExpr(
                "int(rtrim('.', string(payload)))", "length(payload)"
            ),
            "retried": assign_shards(
                fail_first_attempt(ids_df), even_layout(3), "page_id"
            ),
            "undisturbed": assign_shards(ids_df, even_layout(3), "page_id"),
        }
        return {
            name: sorted(map(tuple, df.collect())) for name, df in result_dfs.items()
        }


@pytest.fixture(scope="module")
def archives(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("retries") / "archives"


@pytest.fixture(scope="module")
def results(archives) -> dict[str, list]:
    """Run the jobs in a separate process, because the shared Spark session never retries tasks."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(run_with_retries, str(archives)).result()


def test_failed_attempt_files_stay_hidden_and_records_appear_exactly_once(
    results, archives
):
    assert list(archives.glob("_part-*"))
    assert results["records"] == [(page_id, PAGE_BYTES) for page_id in range(NUM_PAGES)]


def test_commit_is_idempotent_and_raises_on_missing_file(tmp_path):
    def commit_file(name: str) -> None:
        list(
            writer._commit_files(
                tmp_path.as_uri(),
                [pa.record_batch({"hidden": [f"_{name}"], "name": [name]})],
            )
        )

    (tmp_path / "_written").write_bytes(b"whole")
    commit_file("written")
    commit_file("written")
    assert (tmp_path / "written").read_bytes() == b"whole"
    with pytest.raises(FileNotFoundError):
        commit_file("absent")


def test_retries_preserve_shard_and_slot_assignments(results):
    assert len(results["retried"]) == NUM_PAGES
    assert results["retried"] == results["undisturbed"]
