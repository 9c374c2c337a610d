"""DataFrame builders and assertions for the corpus tests. All text is synthetic."""

import io
import random
import re
from collections.abc import Iterable
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use internally for temporary columns and variables.
CLASHING_COLUMNS = (
    *(
        "results",
        "found",
        "cut",
        "left_over",
        "digest",
        "others",
        "prediction",
        "id",
        "text_hash",
        "content",
        "task",
    ),
    *(
        "shift",
        "node",
        "parent",
        "i",
        "span",
        "given",
        "turns",
        "length",
        "_lane",
        "_right__id",
        "odd.name",
        "Target",
    ),
)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id BIGINT, text STRING"
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    assert set(df.select(*(f"`{name}`" for name in CLASHING_COLUMNS)).collect()) == {
        CLASHING_COLUMNS
    }


def collect_column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", name).collect(), key=lambda row: row[0])
    ]


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def get_plan_operators(df: DataFrame) -> list[str]:
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("formatted")
    return re.findall(r"^\(\d+\) (\w+)", explain_output.getvalue(), re.MULTILINE)


def assert_no_python_operators(df: DataFrame) -> None:
    assert not [
        operator
        for operator in get_plan_operators(df)
        if re.search("Python|Arrow|Pandas", operator)
    ]
