"""Null-safe equi-joins with handling for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingshift.functions.sql import (
    with_columns,
    aliased_columns,
    quoted,
    unique_column_name,
)
from ratingshift.sources.scratch import measure

BROADCAST_BYTES = 32 * 1024 * 1024
HOT_KEY_ROWS = 500_000
HOT_KEYS = 1000
SALT_BUCKETS = 1024
ROWS_PER_TASK = 1_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping only the left side's key columns."""
    key_aliases = {key: unique_column_name(left, f"_right_{key}") for key in join_keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    rows_per_key: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, handling key skew in ``rows``.

    The lookup is materialised eagerly to measure its size, and is broadcast if it fits in ``BROADCAST_BYTES``.
    Otherwise both sides are shuffled and the hot keys of ``rows`` are salted. Both strategies return the same rows.

    Args:
        rows: The large side of the join.
        lookup_df: The side with one row per key. Its key types must match those of ``rows``.
        join_keys: The columns to join on, using null-safe equality.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        rows_per_key: A lookup column with precomputed row counts per key, which avoids counting ``rows``. It is
            dropped from the result. Keys missing from the lookup are then assumed not to be hot.
    """
    checkpoint = measure(lookup_df)
    right_df = checkpoint.table.drop(rows_per_key) if rows_per_key else checkpoint.table
    if checkpoint.bytes <= BROADCAST_BYTES:
        return join_null_safe(rows, F.broadcast(right_df), join_keys, how)
    # The hint stops Spark from broadcasting the lookup because it underestimates the size measured above.
    # If each lookup partition is small enough to hash, a shuffle hash join avoids sorting the large side.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hinted_df = right_df.hint(
        "shuffle_hash"
        if checkpoint.bytes <= BROADCAST_BYTES * n_partitions
        else "merge"
    )
    key_hash = key_fingerprint(join_keys)
    if rows_per_key:
        hot_key_hashes = _find_hot_keys(
            checkpoint.table.select(
                *aliased_columns(fingerprint=key_hash, count=quoted(rows_per_key))
            )
        )
    else:
        hot_key_hashes = _find_hot_keys(
            rows.groupBy(*aliased_columns(fingerprint=key_hash)).count()
        )
    if not hot_key_hashes:
        return join_null_safe(rows, hinted_df, join_keys, how)
    bucket_count_expr = f"IF({key_hash} IN ({', '.join(f'{value}L' for value in hot_key_hashes)}), {SALT_BUCKETS}, 1)"
    salt_col = unique_column_name(rows, "_lane")
    # Salt by partition id so that a retried task gets the same salt, which a random salt would not guarantee.
    salted_df = with_columns(
        rows, **{salt_col: f"pmod(spark_partition_id(), {bucket_count_expr})"}
    )
    replicated_df = hinted_df.selectExpr(
        "*", f"explode(sequence(0, {bucket_count_expr} - 1)) AS {salt_col}"
    )
    return join_null_safe(salted_df, replicated_df, [*join_keys, salt_col], how).drop(
        salt_col
    )


def with_group_value(
    rows: DataFrame,
    groups_df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    rows_per_key: str | None = None,
) -> DataFrame:
    """Left join ``column`` from ``groups_df``, which must have at most one row if ``group_cols`` is empty."""
    if not group_cols:
        return rows.withColumn(column, groups_df.select(column).scalar())
    lookup_df = groups_df.select(
        *group_cols, column, *([rows_per_key] if rows_per_key else [])
    )
    return join_lookup(rows, lookup_df, group_cols, "left", rows_per_key)


def key_fingerprint(keys: Sequence[str]) -> str:
    """Return an expression for a 64-bit hash of the key columns. Collisions are rare but possible."""
    return f"xxhash64({', '.join(map(quoted, keys))})"


def choose_partition_count(rows: DataFrame, keys: Sequence[str]) -> int | None:
    """Return the partition count for repartitioning by ``keys``, or ``None`` if a key is too skewed for one task."""
    counts_df = rows.groupBy(
        *aliased_columns(fingerprint=key_fingerprint(keys))
    ).count()
    total_rows, max_key_rows = counts_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        parallelism * (total_rows // (parallelism * ROWS_PER_TASK) + 1)
        if max_key_rows <= HOT_KEY_ROWS
        else None
    )


def _find_hot_keys(counts: DataFrame) -> list[int]:
    """Return the hashes of the most frequent keys.

    Any other key has at most ``HOT_KEY_ROWS`` rows or accounts for less than ``1 / HOT_KEYS`` of all rows.
    """
    top_keys = (
        counts.filter(F.col("count") > HOT_KEY_ROWS)
        .orderBy(F.desc("count"))
        .take(HOT_KEYS)
    )
    return [row.fingerprint for row in top_keys]
