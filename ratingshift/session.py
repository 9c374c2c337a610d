"""Spark session setup for the CLI, and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

# These settings only affect performance and cleanup, not results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Ratings are highly compressible, so this much input expands to several hundred megabytes of rows.
INPUT_BYTES_PER_PARTITION = 32 * 1024 * 1024
MAX_PARTITIONS = 200_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("ratingshift")
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Derive a batch job's shuffle partition count from its input size. AQE coalesces partitions but does not add any."""
    num_partitions = min(input_bytes // INPUT_BYTES_PER_PARTITION, MAX_PARTITIONS)
    return {
        "spark.sql.shuffle.partitions": str(
            max(num_partitions, spark.sparkContext.defaultParallelism)
        )
    }


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that are not already set on the session, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, steps: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent steps concurrently, so that one step's small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        # Wrap each step separately because every thread needs its own copy of Spark's local properties.
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
