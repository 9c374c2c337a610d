"""Validate every file of a Parquet table against its declared schema.

Spark infers a table's schema from one file and reads a column missing from another file as null, so that file's rows
would be silently filtered out. To detect this, each required column gets a sentinel default (as with
``ADD COLUMN ... DEFAULT``) that never occurs in real data and so appears only where a file is missing the column.
"""

from collections.abc import Collection, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ratingshift.functions.sql import array, literal, quoted
from ratingshift.sources import files
from ratingshift.sources.schemas import SchemaError, Table

# One sentinel per data type, outside the range of any real column.
_MISSING_COLUMN_SENTINELS = {
    "string": literal("\U0010ffff absent"),
    "double": "-1.7976931348623155E308D",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-30 01:02:03'",
}


def validate_parquet_files(spark: SparkSession, path: str, table: Table) -> StructType:
    """Validate the table at a path and return its read schema, or the declared schema if it has no files.

    A distributed scan searches all files for the sentinels. Files that contain the required columns are skipped
    using their footer statistics, so only their footers are read.

    Raises:
        SchemaError: If any file is missing a required column, or the first file has a type mismatch. A type
            mismatch in a later file fails the job that reads it.
    """
    first_files = list(islice(files.iter_data_files(spark, path), 2))
    if not first_files:
        return table.schema
    schema = table.checked_schema(spark.read.parquet(path).schema)
    if len(first_files) > 1:
        conditions = _missing_column_conditions(table)
        missing_names_sql = ", ".join(
            f"IF({condition}, {literal(column)}, NULL)"
            for column, condition in conditions.items()
        )
        invalid_df = (
            spark.read.schema(schema_with_sentinels(table))
            .parquet(path)
            .filter(_balanced_or(list(conditions.values())))
        )
        invalid_file = invalid_df.selectExpr("min(_metadata.file_path)").first()[0]
        if invalid_file:
            missing_df = invalid_df.filter(
                f"_metadata.file_path = {literal(invalid_file)}"
            ).selectExpr(f"concat_ws(', ', {missing_names_sql})")
            raise SchemaError(
                f"{table.name} lacks needed columns: {missing_df.first()[0]}, in {invalid_file}"
            )
    return schema


def schema_with_sentinels(table: Table) -> StructType:
    """Return the declared schema with a sentinel default on each required column."""
    fields = []
    for field in table.schema:
        metadata = (
            {}
            if field.name in table.optional
            else {
                "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[
                    field.dataType.simpleString()
                ]
            }
        )
        fields.append(StructField(field.name, field.dataType, metadata=metadata))
    return StructType(fields)


def fail_on_missing_columns(
    df: DataFrame, table: Table, columns: Collection[str]
) -> DataFrame:
    """Add an assertion that fails if a row's source file is missing a required column listed in ``columns``.

    ``df`` must have been read with ``schema_with_sentinels``.
    """
    conditions = {
        column: condition
        for column, condition in _missing_column_conditions(table).items()
        if column in columns
    }
    missing_position = f"int(array_position({array(conditions.values())}, true))"
    missing_column = (
        f"element_at({array(map(literal, conditions))}, {missing_position})"
    )
    message = f"{literal(f'{table.name} lacks needed columns: ')} || {missing_column} || ', in ' || _metadata.file_name"
    return df.filter(f"assert_true({missing_position} = 0, {message}) IS NULL")


def _missing_column_conditions(table: Table) -> dict[str, str]:
    required_fields = (
        field for field in table.schema if field.name not in table.optional
    )
    return {
        field.name: f"{quoted(field.name)} = {_MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]}"
        for field in required_fields
    }


def _balanced_or(conditions: Sequence[str]) -> str:
    """Combine conditions into a balanced OR tree, so the Parquet filter can handle hundreds without deep recursion."""
    mid = len(conditions) // 2
    return (
        f"({_balanced_or(conditions[:mid])} OR {_balanced_or(conditions[mid:])})"
        if mid
        else conditions[0]
    )
