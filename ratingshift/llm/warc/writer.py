"""Write pages to WARC files, deduplicating identical payloads."""

import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingshift.functions.sql import with_columns, aliased_columns
from ratingshift.llm.warc.records import (
    END_OF_RECORD,
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    RESPONSE,
    REVISIT,
    resolve_filesystem,
    format_header,
)
from ratingshift.operators.joins import join_lookup
from ratingshift.sources import files
from ratingshift.sources.scratch import checkpoint_table

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_WRITE_BUFFER_BYTES = 1024 * 1024


def write_warc(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder, one file per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    a ``response``, and the others as ``revisit`` records that refer to it and contain only the HTTP header. Rows tied
    for the smallest id, such as duplicate rows, are all responses. A null id sorts last and is omitted from the
    record. Null html is written as an empty payload, and payloads are never truncated. A null or empty url becomes
    ``about:blank``, and characters not allowed in a URI are percent-encoded. Other columns are ignored. Empty input
    produces a folder with no archives.

    Tasks write to hidden staging files, and only the files of task attempts that Spark accepted are then renamed.
    Failed, retried or speculative tasks therefore leave no partial or duplicate records. The ``_SUCCESS`` marker is
    written last.

    Raises:
        FileExistsError: If the folder already exists.
    """
    spark = pages_df.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    payloads_df = pages_df.select(
        "page_id",
        *aliased_columns(url="string(url)", payload="binary(coalesce(html, ''))"),
    )
    payloads_df = with_columns(payloads_df, digest="sha2(payload, 256)")
    digest_groups = payloads_df.filter(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    originals_df = (
        digest_groups.agg(*aliased_columns(original="min(page_id)", n="count(*)"))
        .filter("n > 1")
        .drop("n")
    )
    records_df = with_columns(
        join_lookup(payloads_df, originals_df, ["digest"], "left"),
        original="nullif(original, page_id)",
    )

    files.create_folder(spark, folder)
    timestamp = (
        (date or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    output_path = files.qualify_path(spark, folder)
    # A worker cannot distinguish a killed task from the end of its input, so it cannot know if its file is complete.
    staged_files_df = checkpoint_table(
        records_df.mapInArrow(
            partial(_write_file, output_path, timestamp), "hidden STRING, name STRING"
        )
    )
    staged_files_df.mapInArrow(
        partial(_commit_files, output_path), staged_files_df.schema
    ).write.format("noop").mode("append").save()
    files.create_marker(spark, f"{folder}/_SUCCESS")


def _write_file(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_system, path = resolve_filesystem(folder)
    final_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    staging_name = f"_{final_name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        f"{path}/{staging_name}", compression=None, buffer_size=_WRITE_BUFFER_BYTES
    ) as file:
        for batch in chain([first_batch], batches):
            for page in batch.to_struct_array():
                compressor = zlib.compressobj(wbits=_GZIP_WBITS)
                file.write(
                    compressor.compress(_build_record(date, **page.as_py()))
                    + compressor.flush()
                )
    yield pa.record_batch({"hidden": [staging_name], "name": [final_name]})


def _commit_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rename staging files to their final names. Idempotent, as another task attempt may already have done so."""
    file_system, path = resolve_filesystem(folder)
    for batch in batches:
        for staged_file in batch.to_pylist():
            final_path = f"{path}/{staged_file['name']}"
            try:
                file_system.move(f"{path}/{staged_file['hidden']}", final_path)
            except OSError:
                if not file_system.get_file_info(final_path).is_file:
                    raise
        yield batch


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    is_revisit = original is not None
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if is_revisit else http_header + payload
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(url or _PLACEHOLDER_URL),
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID: None if page_id is None else _escape_header_value(page_id),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            REFERS_TO_PAGE_ID: _escape_header_value(original),
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return format_header("WARC/1.1", fields) + block + END_OF_RECORD


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record id, so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _escape_header_value(value: object) -> str:
    return quote(str(value), safe=punctuation)
