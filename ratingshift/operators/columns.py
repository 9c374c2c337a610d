"""Select and transform columns in bulk."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from ratingshift.functions.sql import quoted


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix``, ignoring case."""
    return [
        column for column in df.columns if column.lower().startswith(prefix.lower())
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def map_text_columns(
    df: DataFrame, transform: Callable[[str], str], leave: Collection[str] = ()
) -> DataFrame:
    """Apply ``transform`` to every string column except those in ``leave``, in a single projection."""
    target_cols = set(text_columns(df)).difference(leave)
    return df.selectExpr(
        *(
            (
                f"{transform(quoted(name))} AS {quoted(name)}"
                if name in target_cols
                else quoted(name)
            )
            for name in df.columns
        )
    )
