"""Union data collection waves and upsert a later wave into a stored table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ratingshift.functions.sql import with_columns, aliased_columns, quoted
from ratingshift.operators.joins import join_lookup
from ratingshift.operators.reshape import union_with_label
from ratingshift.sources.schemas import SchemaError


def union_waves(waves: Mapping[str, DataFrame]) -> DataFrame:
    """Union exports by column name, labelling each row with its ``wave``. Missing columns are filled with nulls.

    Raises:
        SchemaError: If a column has different types in two waves, which Spark would otherwise cast silently.
    """
    column_types: dict[str, str] = {}
    for wave, df in waves.items():
        for column, dtype in df.dtypes:
            if column_types.setdefault(column.lower(), dtype) != dtype:
                raise SchemaError(
                    f"{column} is {dtype} in wave {wave}, but {column_types[column.lower()]} in an earlier one"
                )
    return union_with_label("wave", waves)


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    key: str,
    delete_condition: str,
    protected_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Return the target table with the updates merged in. The operation is idempotent.

    All target rows for a key are deleted if the key has updates, or if any of its rows matches ``delete_condition``
    and the key is not in ``protected_keys_df``. The updates are then appended. Rows with a null key are never deleted.

    Raises:
        SchemaError: If the column names or types of the updates do not match the target schema.
    """
    mismatched_cols = sorted(
        {column for column, _ in set(target_df.dtypes) ^ set(updates_df.dtypes)}
    )
    if mismatched_cols:
        raise SchemaError(
            f"The new rows differ from the stored table in: {', '.join(mismatched_cols)}"
        )
    retracted_keys_df = target_df.filter(delete_condition).select(key)
    if protected_keys_df is not None:
        retracted_keys_df = retracted_keys_df.distinct().join(
            protected_keys_df.select(key), key, "left_anti"
        )
    delete_keys_df = retracted_keys_df.union(updates_df.select(key)).dropna().distinct()
    return join_lookup(target_df, delete_keys_df, [key], "left_anti").unionByName(
        updates_df
    )


def upsert_outcomes(
    before_df: DataFrame,
    updates_df: DataFrame,
    after_df: DataFrame,
    key: str,
    amount_col: str,
) -> DataFrame:
    """Return each key's upsert ``outcome``, with its row count and ``total`` of ``amount_col`` after the upsert."""
    sides = {
        "before": (before_df, "0D"),
        "new": (updates_df, "0D"),
        "after": (after_df, quoted(amount_col)),
    }
    combined_df = union_with_label(
        "side",
        {
            side: df.select(key, *aliased_columns(amount=amount_expr))
            for side, (df, amount_expr) in sides.items()
        },
    )
    key_stats_df = combined_df.groupBy(key).agg(
        *aliased_columns(
            was_stored="any(side = 'before')",
            is_new="any(side = 'new')",
            n_rows="count_if(side = 'after')",
            total="sum(amount)",
        )
    )
    outcome = "IF(is_new, IF(was_stored, 'replaced', 'inserted'), IF(n_rows = 0, 'removed', 'kept'))"
    return with_columns(key_stats_df, outcome=outcome).select(
        key, "outcome", "n_rows", "total"
    )
