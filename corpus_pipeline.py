"""Pipeline from raw documents to token IDs: language ID, near-dedup, decontamination, secret redaction and encoding.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last preserve the
input schema. Stages that modify the text recompute ``n_chars``; all other columns pass through unchanged, regardless
of their names or contents. No stage truncates long texts, and empty input produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from ratingshift.functions.sql import with_columns, aliased_columns
from ratingshift.llm.decontamination import decontaminate
from ratingshift.llm.dedup import drop_near_duplicates
from ratingshift.llm.language_id import fit_language_model, filter_by_language
from ratingshift.llm.pieces import read_model, round_trip_pieces
from ratingshift.llm.queries import read_corpus_table
from ratingshift.llm.secret_scan import redact_secrets
from ratingshift.sources.scratch import staged, materialize_parquet

# Each Arrow batch is buffered both off-heap and in the Python worker, and Spark's default allows up to 64 MB.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "4m"


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the corpus labels and drop documents with too little text in any known language.

    Texts that are null or contain no letters are dropped. A null ``lang`` is allowed, but if no row is labelled,
    every document is dropped.
    """
    _set_default_arrow_batch_size(spark)
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (at least 80% five-word shingle similarity), keeping the lowest ID."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap the ``benchmark`` table, and drop documents that are mostly contaminated."""
    _set_default_arrow_batch_size(spark)
    return _recompute_char_counts(
        decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder. No rows are dropped, and null texts remain null."""
    return _recompute_char_counts(redact_secrets(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents into ``doc_id``, ``ids``, ``offsets``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Null texts are treated as empty.
    """
    _set_default_arrow_batch_size(spark)
    encoded_df = round_trip_pieces(docs.select("doc_id", "text"), read_model(spark))
    metrics = aliased_columns(
        n_tokens="bigint(size(ids))", lossless="decoded = coalesce(text, '')"
    )
    return encoded_df.select("doc_id", "ids", "offsets", *metrics)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("secret_scan", remove_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialised as Parquet in shared storage and read back, so losing an executor recomputes
    at most one stage. Each intermediate result is deleted once the next one is written.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        docs = read_corpus_table(spark, sf_dir, "documents")
        for _, stage in cleaning_stages:
            with stack.pop_all():
                docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return materialize_parquet(final_stage(spark, docs, sf_dir), "corpus")


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Apply ``ARROW_BATCH_BYTES`` unless already configured. The setting is left in place because stages are lazy."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return (
        with_columns(docs, n_chars="bigint(length(text))")
        if "n_chars" in docs.columns
        else docs
    )
