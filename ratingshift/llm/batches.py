"""Helpers for applying Python functions to a text column in size-bounded Arrow slices, and for word tokenisation."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratingshift.functions.sql import quoted, unique_column_name

SLICE_BYTES = 1024 * 1024

TextFunction = Callable[[pa.Array], Iterable[Sequence]]


def sanitize_text(column: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    # Referencing the column twice stops Spark from inlining it into a Python UDF, where nested lambdas can't be planned.
    return F.expr(
        f"IF({quoted(column)} IS NULL, '', make_valid_utf8(string({quoted(column)})))"
    )


def with_text_columns(
    df: DataFrame,
    text_column: str,
    output_ddl: str,
    make_fn: Callable[[], TextFunction],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns computed from each row's text by an Arrow UDF. Only the text leaves the JVM, and there is no shuffle.

    Args:
        df: Input DataFrame. Existing columns with the same name as an output column are replaced.
        text_column: Name of the text column.
        output_ddl: Schema of the output columns, as a DDL string.
        make_fn: Factory called once per non-empty task. Returns the function that maps texts to the output columns.
        slice_bytes: Target input size per call of that function. Texts are never split, so a slice can exceed this
            by at most one text.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_fn = None
        for batch in batches:
            text_fn = text_fn or make_fn()
            for results in map(text_fn, iter_slices(batch, slice_bytes)):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Python workers are reused across tasks and would otherwise hold their peak memory while idle.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its output and evaluate it twice.
    text_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    struct_col = unique_column_name(df, "results")
    result_df = df.withColumn(struct_col, text_udf(sanitize_text(text_column)))
    return result_df.withColumns(
        {name: F.col(struct_col)[name] for name in schema.fieldNames()}
    ).drop(struct_col)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split an array of texts into contiguous slices of about ``slice_bytes`` each."""
    slice_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // slice_bytes
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)]
    ):
        yield texts.slice(start, end - start)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment delimited by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays to an Arrow ``ListArray``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, dictionary-encoded so that each distinct word is processed only once.

    Attributes:
        vocabulary: The distinct words.
        codes: Vocabulary index of each word, flattened across all texts in order.
        offsets: Start offset of each text in ``codes``, followed by the end offset of the last text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def by_text(self) -> Iterator[np.ndarray]:
        """Yield the codes of each text."""
        return (self.codes[start:end] for start, end in pairwise(self.offsets))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace (space and U+0009 to U+000D)."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )
