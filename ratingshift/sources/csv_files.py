"""Read and write UTF-8 CSV with a header and ``NA`` for null, as used by survey platforms and statistics packages.

Free text can contain line breaks, so by default each file is read by one task and parallelism depends on the number
of files. The writer keeps its files small for that reason. Use ``CsvLayout`` to declare the format of source files.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ratingshift.functions.cells import MISSING, text
from ratingshift.functions.sql import array, with_columns, quoted
from ratingshift.operators.columns import map_text_columns

CELLS_PER_FILE = 25_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Session config keys that declare the source file layout for jobs that read a whole data directory.
MULTI_LINE_SETTING = "spark.ratingshift.csv.multiLine"
LINE_END_SETTING = "spark.ratingshift.csv.lineEnd"
LINE_ENDS = {"lf": "\n", "crlf": "\r\n", "cr": "\r"}


@dataclass(frozen=True)
class CsvLayout:
    """Line-handling options for reading CSV files.

    Attributes:
        multi_line: Whether a cell may contain a line break. If not, a large file is split across tasks.
        line_end: The line separator. If it is auto-detected as CRLF, a CRLF inside a cell is read as LF.
    """

    multi_line: bool = True
    line_end: str | None = None

    @classmethod
    def of_session(cls, spark: SparkSession) -> "CsvLayout":
        """Return the layout from the session config, defaulting to the safe multi-line layout."""
        line_end = spark.conf.get(LINE_END_SETTING, None)
        return cls(
            spark.conf.get(MULTI_LINE_SETTING, "true").lower() != "false",
            line_end and LINE_ENDS[line_end],
        )


def write_csv(df: DataFrame, path: str, cells_per_file: int = CELLS_PER_FILE) -> None:
    """Write a DataFrame as CSV to a new directory, preserving cell values and full numeric precision."""
    rows_per_file = cells_per_file // len(df.columns)
    df.write.options(
        **_CSV_OPTIONS, nullValue=MISSING, maxRecordsPerFile=rows_per_file
    ).csv(path)


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read CSV files with an explicit schema, trimming strings and converting blank cells to null.

    The read fails if a file's header or any row does not match the schema.
    """
    return map_text_columns(_read_csv_strict(spark, path, schema, layout), text)


def read_text_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    layout: CsvLayout = CsvLayout(),
) -> DataFrame:
    """Read raw exports like ``read_typed_csv``, but with every column as a string, leaving parsing to the cleaning step.

    Adds ``filled_cells``, the number of non-blank cells in each row, which indicates how complete a response is.
    """
    raw_df = _read_csv_strict(
        spark,
        path,
        StructType([StructField(column, StringType()) for column in columns]),
        layout,
    )
    non_blank_expr = f"filter({array(map(quoted, columns))}, cell -> cell IS NOT NULL AND {text('cell')} IS NOT NULL)"
    return map_text_columns(
        with_columns(raw_df, filled_cells=f"array_size({non_blank_expr})"), text
    )


def read_header(
    spark: SparkSession, path: str, layout: CsvLayout = CsvLayout()
) -> list[str]:
    """Return the column names of the first file."""
    return _build_reader(spark, layout).csv(path).columns


def read_codebook_csv(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read a single, manually maintained codebook file as ``line_no``, ``flow_id`` and ``flow_key``.

    Tolerates spreadsheet export artefacts: any header, a byte order mark, CRLF and incomplete rows. Passing
    ``line_end`` instead of relying on auto-detection preserves line breaks inside cells exactly.
    """
    reader = _build_reader(spark, CsvLayout(line_end=line_end))
    codebook_df = map_text_columns(
        reader.schema("flow_id STRING, flow_key STRING").csv(path), text
    )
    # The file is read as a single partition, so the generated ids follow line order.
    return codebook_df.select(
        (F.monotonically_increasing_id() + 1).alias("line_no"), "flow_id", "flow_key"
    )


def _read_csv_strict(
    spark: SparkSession, path: str, schema: StructType, layout: CsvLayout
) -> DataFrame:
    reader = _build_reader(spark, layout).options(
        nullValue=MISSING, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)


def _build_reader(spark: SparkSession, layout: CsvLayout) -> DataFrameReader:
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=layout.multi_line)
    return reader.option("lineSep", layout.line_end) if layout.line_end else reader
