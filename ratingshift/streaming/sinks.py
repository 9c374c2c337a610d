"""Streaming table sinks that can be restarted without losing or duplicating rows."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ratingshift.session import default_settings
from ratingshift.sources import files
from ratingshift.sources.versions import find_latest_version, new_version

# State grows with the number of responses, so it is stored off-heap and checkpointed incrementally.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BATCHES_PER_SNAPSHOT = 16


@dataclass(frozen=True)
class StreamingTable(ABC):
    """A streaming DataFrame and its sink. Its location holds the data in ``rows`` and the checkpoint in ``progress``."""

    rows: DataFrame

    def start(self, location: str, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists.

        Args:
            location: The base path for the table and its checkpoint.
            every: The trigger interval, such as ``5 minutes``. By default the query processes all available data
                and then stops.
        """
        files.create_folder(self.rows.sparkSession, f"{location}/rows")
        writer = self._writer(location).option(
            "checkpointLocation", f"{location}/progress"
        )
        with default_settings(self.rows.sparkSession, STATE_STORE_SETTINGS):
            return writer.trigger(
                **({"processingTime": every} if every else {"availableNow": True})
            ).start()

    def catch_up(self, location: str) -> DataFrame:
        """Process all available data and return the stored table."""
        self.start(location).awaitTermination()
        return self.read(location)

    @abstractmethod
    def read(self, location: str) -> DataFrame:
        """Return the current contents of the stored table."""

    @abstractmethod
    def _writer(self, location: str) -> DataStreamWriter:
        """Return the stream writer for the given location."""


@dataclass(frozen=True)
class AppendOnlyTable(StreamingTable):
    """An append-only Parquet table. Spark's file sink commits each batch exactly once."""

    def read(self, location: str) -> DataFrame:
        """Return the rows of all committed batches."""
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(
            f"{location}/rows"
        )

    def _writer(self, location: str) -> DataStreamWriter:
        return self.rows.writeStream.format("parquet").option(
            "path", f"{location}/rows"
        )


@dataclass(frozen=True)
class UpsertTable(StreamingTable):
    """An aggregate table upserted by ``key``.

    Each batch appends only its changed rows, and reads take the latest row per key. Periodically a batch instead
    writes the full table as a new version under ``snapshots``, and later batches append there. A read therefore scans
    one snapshot and fewer than ``BATCHES_PER_SNAPSHOT`` batches. Writes are idempotent: a batch replayed after a
    restart writes the same rows again, leaving the result unchanged.
    """

    key: tuple[str, ...]

    def read(self, location: str) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._changes(self.rows.sparkSession, location)).drop(
            "batch_id"
        )

    def _writer(self, location: str) -> DataStreamWriter:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            updates_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            if (batch_id + 1) % BATCHES_PER_SNAPSHOT:
                updates_df.write.mode("append").parquet(
                    _get_current_folder(spark, location)
                )
                return
            snapshot_df = self._newest(
                self._changes(spark, location).unionByName(updates_df)
            )
            with new_version(spark, f"{location}/snapshots") as version_path:
                snapshot_df.write.parquet(version_path)

        return self.rows.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def _changes(self, spark: SparkSession, location: str) -> DataFrame:
        schema = StructType([*self.rows.schema, StructField("batch_id", LongType())])
        return spark.read.schema(schema).parquet(_get_current_folder(spark, location))

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        latest_values = (
            F.max_by(column, "batch_id").alias(column)
            for column in changes_df.columns
            if column not in self.key
        )
        return (
            changes_df.groupBy(*self.key)
            .agg(*latest_values)
            .select(*changes_df.columns)
        )


def _get_current_folder(spark: SparkSession, location: str) -> str:
    return find_latest_version(spark, f"{location}/snapshots") or f"{location}/rows"
