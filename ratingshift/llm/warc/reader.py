"""Read WARC files by byte range, so that a large file can be split across tasks without an index."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ratingshift.llm.warc.members import Archive, Member
from ratingshift.llm.warc.records import (
    END_OF_HEADER,
    resolve_filesystem,
    parse_header_fields,
)

RANGE_BYTES = 32 * 1024 * 1024

_BATCH_BYTES = 4 * 1024 * 1024
_BYTES_PER_FIELD = 200
_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "fields": _FIELDS_TYPE,
        "http_fields": _FIELDS_TYPE,
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read every record of the ``*.warc.gz`` files at or below ``path`` exactly once.

    Each task scans its byte range for the gzip magic bytes, accepts a candidate only if it decodes to a WARC record,
    and reads all records that start in the range, even if they end beyond it. The result does not depend on
    ``range_bytes``. Empty files and folders yield no records, and duplicate records are preserved. A file that is
    corrupt, truncated or compressed as a single gzip stream fails the job with the file name and offset; nothing is
    skipped silently.

    Returns:
        A DataFrame with ``file``; ``offset`` and ``length`` of the compressed record; ``record_type``; ``url``;
        ``fields`` and ``http_fields``, keyed by lowercase name; and ``payload``, the raw HTTP body. For non-HTTP
        records, ``http_fields`` is null and ``payload`` is the entire content block.
    """
    if range_bytes < 1:
        raise ValueError("A range needs at least one byte")
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    starts_expr = f"explode(sequence(0L, length - 1, {range_bytes}L)) AS start"
    ranges_df = (
        files_df.where("length > 0")
        .selectExpr("path", starts_expr)
        .selectExpr("*", f"start + {range_bytes}L AS end")
    )
    # Size partitions by total bytes, so that small files and ranges far below the default size share tasks.
    total_bytes = files_df.selectExpr("coalesce(sum(length), 0)").first()[0]
    num_partitions = max(
        total_bytes // max(range_bytes, RANGE_BYTES) + 1,
        spark.sparkContext.defaultParallelism,
    )
    return ranges_df.repartition(num_partitions).mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        file_system, path = resolve_filesystem(split["path"])
        with file_system.open_input_file(path) as file:
            for member in Archive(file, split["path"]).members_starting_in(
                split["start"], split["end"]
            ):
                rows.append(_member_to_row(split["path"], member))
                buffered_bytes += len(member.block) + _BYTES_PER_FIELD * len(
                    member.fields
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _member_to_row(file_path: str, member: Member) -> dict:
    http_fields, payload = None, member.block
    if member.fields.get("content-type", "").startswith("application/http"):
        header, _, payload = member.block.partition(END_OF_HEADER)
        http_fields = parse_header_fields(header)
    return {
        "file": file_path,
        "offset": member.start,
        "length": member.end - member.start,
        "record_type": member.fields["warc-type"],
        "url": member.fields.get("warc-target-uri"),
        "fields": member.fields,
        "http_fields": http_fields,
        "payload": payload,
    }
