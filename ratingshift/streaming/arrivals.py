"""Streaming file ingestion and deduplication."""

from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratingshift.sources.parquet_files import (
    validate_parquet_files,
    fail_on_missing_columns,
    schema_with_sentinels,
)
from ratingshift.sources.schemas import Table
from ratingshift.sources.tables import parquet_path

# Limits the micro-batch size when a stream starts on a large backlog.
BYTES_PER_BATCH = 256 * 1024**3


def read_table_stream(
    spark: SparkSession, data_dir: str, table: Table, unused: Collection[str] = ()
) -> DataFrame:
    """Read a Parquet table as a stream with its declared schema. Files added to its folder are picked up.

    The folder may be empty or not exist yet. A new file that is missing a required column fails the stream, unless
    the column is listed in ``unused``, which avoids reading it.

    Raises:
        SchemaError: If a required column is missing from the existing files or has the wrong type.
    """
    validate_parquet_files(spark, parquet_path(data_dir, table), table)
    # The file source requires a folder or a glob pattern, and a glob also matches a single-file table.
    path_glob = f"{data_dir}/{{{table.name}.parquet}}"
    # The default maxFileAge would skip files more than a week older than the latest file seen.
    reader = spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_BATCH, maxFileAge="36500d"
    )
    stream_df = reader.schema(schema_with_sentinels(table)).parquet(path_glob)
    return fail_on_missing_columns(
        stream_df, table, set(table.columns).difference(unused)
    )


def deduplicate_stream(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each key.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state store retains every key (but no
    other columns). Streaming deduplication has no map-side step, so each Arrow batch is deduplicated first to
    avoid shuffling every row of a hot key to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(
                    ~batch.select(key).to_pandas(integer_object_nulls=True).duplicated()
                )
            )

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates(list(key))
