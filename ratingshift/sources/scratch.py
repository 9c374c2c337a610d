"""Intermediate data, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from ratingshift.functions.aggregates import row_sum
from ratingshift.functions.sql import quoted
from ratingshift.sources import files

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_WORD_BYTES = 8


class SizedCheckpoint(NamedTuple):
    """A checkpointed DataFrame with its row count and size in bytes."""

    table: DataFrame
    rows: int
    bytes: int


def get_scratch_dir(spark: SparkSession) -> str:
    """Return a scratch directory that is shared by all executors and survives executor loss.

    Raises:
        RuntimeError: If none is configured on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="ratingshift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_table(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the scratch directory."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the scratch directory as Parquet and read it back. The files are not cleaned up."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame as Parquet so that readers get size statistics and pruning. The files are deleted on exit."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "staged")
    rows.write.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        fs, hadoop_path = files.get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist a DataFrame to executor disks and unpersist it on exit.

    Unlike a checkpoint, the cache is columnar and preserves partitioning. Lost partitions are recomputed.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def measure(rows: DataFrame) -> SizedCheckpoint:
    """Checkpoint a DataFrame and measure it, so that a plan can be chosen from its actual size instead of an estimate."""
    checkpointed_df = checkpoint_table(rows)
    row_size_expr = row_sum(map(_field_size_expr, rows.schema.fields))
    return SizedCheckpoint(
        checkpointed_df,
        *checkpointed_df.selectExpr(
            "count(*)", f"coalesce(sum({row_size_expr}), 0)"
        ).first(),
    )


def _field_size_expr(field: StructField) -> str:
    column = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType | BinaryType):
        payload_size = f"octet_length({column})"
    elif isinstance(data_type, AtomicType):
        return str(_WORD_BYTES)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_size = f"{_WORD_BYTES} * array_size({column})"
    else:
        payload_size = f"octet_length(string({column}))"
    return f"{_WORD_BYTES}L + coalesce({payload_size}, 0)"
