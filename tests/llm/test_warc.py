"""Tests for WARC writing and byte-range reads, using synthetic pages and simulated file corruption."""

import gzip
import random
from datetime import datetime, timezone

import pyarrow as pa
import pytest

from ratingshift.llm import statements
from ratingshift.llm.queries import archived_pages
from ratingshift.llm.warc import read_warc, write_warc
from ratingshift.llm.warc.members import GZIP_MAGIC, Archive
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.tables import with_clashing_columns


def make_pages(spark, rows):
    return spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n\tline\r\nContent-Length: %d\r\n\r\n"
        % len(block)
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def read_blocks(content: bytes, range_bytes: int) -> list[bytes]:
    archive = Archive(pa.BufferReader(content), "made-up")
    starts = range(0, len(content), range_bytes)
    return [
        member.block
        for start in starts
        for member in archive.members_starting_in(start, start + range_bytes)
    ]


@pytest.mark.parametrize("range_bytes", [1, 2, 97, 16_384, 70_000, 10**9])
def test_records_are_read_exactly_once_when_payloads_resemble_archives(range_bytes):
    random_bytes = random.Random(10).randbytes
    nested = make_gzip_member(b"inner", level=0)
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        nested,
        gzip.compress(b"no record"),
        nested * 3,
        random_bytes(70_000) + nested,
        b"last",
    ]
    assert (
        read_blocks(
            b"".join(make_gzip_member(block, level=0) for block in blocks), range_bytes
        )
        == blocks
    )


def test_large_nested_archive_is_read_as_single_record():
    random_bytes = random.Random(11).randbytes
    blocks = [
        b"first",
        b"".join(make_gzip_member(random_bytes(9000)) for _ in range(30)),
        b"last",
    ]
    assert (
        read_blocks(
            b"".join(make_gzip_member(block, level=0) for block in blocks), 20_000
        )
        == blocks
    )


@pytest.mark.parametrize("range_bytes", [5000, 50_000, 10**9])
def test_corrupt_archive_raises(range_bytes):
    random_bytes = random.Random(12).randbytes
    intact = b"".join(make_gzip_member(random_bytes(7000)) for _ in range(40))
    bit_flipped = (
        intact[:offset] + bytes([intact[offset] ^ 1]) + intact[offset + 1 :]
        for offset in range(0, len(intact), 19_997)
    )
    for content in [
        *bit_flipped,
        intact[:-3],
        intact + b"tail",
        gzip.compress(gzip.decompress(intact)),
    ]:
        with pytest.raises(ValueError, match="made-up has no whole record"):
            read_blocks(content, range_bytes)


def test_external_warc_file_is_split_across_tasks(spark, tmp_path):
    archive_dir = tmp_path / "two words 100%"
    archive_dir.mkdir()
    members = [make_gzip_member(b"%d" % (i // 2)) for i in range(300)]
    (archive_dir / "crawl.warc.gz").write_bytes(b"".join(members))
    (archive_dir / "empty.warc.gz").touch()
    rows = (
        read_warc(spark, str(archive_dir), 1000)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    rows.sort(key=lambda row: row.offset)
    assert [(row.length, int(row.payload)) for row in rows] == [
        (len(member), i // 2) for i, member in enumerate(members)
    ]
    assert (rows[0].record_type, rows[0].fields["note"], rows[0].http_fields) == (
        "resource",
        "folded line",
        None,
    )
    assert len({row.task for row in rows}) > 1


@pytest.mark.parametrize("size", ["small", "huge"])
def test_duplicate_payloads_become_revisit_records(spark, request, tmp_path, size):
    if size == "huge":
        request.getfixturevalue("as_if_huge")
    rows = [
        *(
            (page_id, f"http://example.com/{page_id}", "é" * 50)
            for page_id in range(5, 300)
        ),
        *[(5, "http://example.com/5", "é" * 50), (None, None, "é" * 50)],
        *((page_id, "", "x" * 99) for page_id in (300, 301)),
        *[
            (302, "http://example.com/a b\r\nWARC-Type: x", None),
            (303, None, "\r\n\r\nWARC/1.1" * 200_000),
        ],
    ]
    with_clashing_columns(make_pages(spark, rows)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    archived_df = archived_pages(spark, str(tmp_path))
    assert_matches_sql(archived_df, str(tmp_path), statements.ARCHIVED_PAGES)
    assert_same_rows(
        archived_df.groupBy("record_type", "refers_to").count(),
        [("response", None, 6), ("revisit", 5, 295)],
    )


def test_writes_standard_warc_files(spark, tmp_path):
    html = "<p>" * 40
    archive_dir = tmp_path / "archives"
    duplicates_df = make_pages(
        spark, [(1, "http://example.com/ü\n", html), (2, None, html)]
    ).coalesce(1)
    write_warc(
        duplicates_df, str(archive_dir), date=datetime(2024, 5, 6, tzinfo=timezone.utc)
    )
    (warc_path,) = archive_dir.glob("*.warc.gz")
    assert (
        gzip.decompress(warc_path.read_bytes()).count(b"WARC/1.1\r\nWARC-Type: re") == 2
    )
    response, revisit = (
        read_warc(spark, str(archive_dir)).orderBy("record_type").collect()
    )
    assert (response.url, response.payload) == (
        "http://example.com/%C3%BC%0A",
        html.encode(),
    )
    assert (revisit.url, revisit.payload, revisit.fields["warc-date"]) == (
        "about:blank",
        b"",
        "2024-05-06T00:00:00Z",
    )
    assert (
        revisit.fields["warc-refers-to"]
        == response.fields["warc-record-id"]
        != revisit.fields["warc-record-id"]
    )
    with pytest.raises(FileExistsError):
        write_warc(duplicates_df, str(archive_dir))


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(make_pages(spark, []), f"{tmp_path}/archives")
    assert read_warc(spark, f"{tmp_path}/archives").isEmpty()


def test_archived_pages_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        archived_pages(spark, data_dir), data_dir, statements.ARCHIVED_PAGES
    )
