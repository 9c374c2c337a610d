"""Read declared tables from a data directory, where each is stored as ``<name>.parquet`` or ``<name>.csv``."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from ratingshift.functions.sql import with_columns, quoted
from ratingshift.sources import files
from ratingshift.sources.csv_files import (
    CsvLayout,
    read_codebook_csv,
    read_header,
    read_text_csv,
)
from ratingshift.sources.parquet_files import validate_parquet_files
from ratingshift.sources.schemas import Table
from ratingshift.sources.scratch import staged

# Source CSV headers that differ from the declared column names by more than case.
HEADER_ALIASES = {
    "responseid": "response_id",
    "participantid": "participant_id",
    "startdate": "start_date",
    "exclude": "exclude_flag",
    "name": "delta_name",
    "value": "delta",
}


def parquet_path(data_dir: str, table: Table) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{table.name}.parquet"


def csv_path(data_dir: str, table: Table) -> str:
    """Return the path to a table's CSV file or directory."""
    return f"{data_dir}/{table.name}.csv"


def read_table(
    spark: SparkSession, data_dir: str, table: Table, layout: CsvLayout | None = None
) -> DataFrame:
    """Read a table with its declared schema. The CSV ``layout`` defaults to the session's layout.

    Raises:
        FileNotFoundError: If the table does not exist in ``data_dir``.
        SchemaError: If a required column is missing from any Parquet file or has the wrong type.
    """
    path = parquet_path(data_dir, table)
    if files.exists(spark, path):
        return spark.read.schema(validate_parquet_files(spark, path, table)).parquet(
            path
        )
    source_df = read_table_with_source_schema(spark, data_dir, table, layout)
    return source_df.to(table.checked_schema(source_df.schema))


def read_table_materialized(
    spark: SparkSession, data_dir: str, table: Table
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that yields the table. CSV is parsed once and staged as Parquet until exit."""
    df = read_table(spark, data_dir, table)
    return (
        nullcontext(df)
        if files.exists(spark, parquet_path(data_dir, table))
        else staged(df)
    )


def read_table_with_source_schema(
    spark: SparkSession, data_dir: str, table: Table, layout: CsvLayout | None = None
) -> DataFrame:
    """Read a table with all of its source columns, without schema validation."""
    if files.exists(spark, parquet_path(data_dir, table)):
        return spark.read.parquet(parquet_path(data_dir, table))
    if files.exists(spark, csv_path(data_dir, table)):
        return _read_csv_table(
            spark,
            csv_path(data_dir, table),
            table,
            layout or CsvLayout.of_session(spark),
        )
    raise FileNotFoundError(
        f"{data_dir} has neither {table.name}.parquet nor {table.name}.csv"
    )


def _read_csv_table(
    spark: SparkSession, path: str, table: Table, layout: CsvLayout
) -> DataFrame:
    """Read a CSV table, renaming and casting declared columns to match the schema. Other columns remain strings."""
    if "line_no" in table.columns:
        return read_codebook_csv(spark, path, layout.line_end)
    header = read_header(spark, path, layout)
    column_types = {field.name: field.dataType.simpleString() for field in table.schema}
    column_mapping = {
        name: normalized
        for name in header
        if (normalized := HEADER_ALIASES.get(name.lower(), name.lower()))
        in column_types
    }
    raw_df = read_text_csv(spark, path, header, layout).drop("filled_cells")
    renamed_df = raw_df.toDF(*(column_mapping.get(name, name) for name in header))
    # Use try_cast for optional columns, where an export's extra header rows leave text. Other invalid values raise.
    casts = {
        name: f"{'try_cast' if name in table.optional else 'cast'}({quoted(name)} AS {column_types[name]})"
        for name in column_mapping.values()
        if column_types[name] != "string"
    }
    return with_columns(renamed_df, **casts)
