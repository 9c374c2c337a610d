"""Language identification with support for multilingual documents.

Each language is a distribution over hashed character n-grams, estimated from all labelled documents. A document is a
bag of words, each written in one language. Expectation-maximisation estimates the mixture weights, and a language is
included only if it improves the log likelihood by more than a penalty (based on Lui, Lau and Baldwin, 2014).
An additional uniform background component accounts for words that fit no known language.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingshift.functions.sql import quoted, unique_column_name
from ratingshift.llm.batches import (
    code_points,
    iter_slices,
    split_words,
    sanitize_text,
    with_text_columns,
)
from ratingshift.sources.scratch import checkpoint_table

UNDETERMINED = "und"
BUCKET_BITS = 16
MAX_NGRAM_LENGTH = 3
# Together with the bucket count, this caps the model at 64 MB. The model is sent to every task.
MOST_LANGUAGES = 256

_NUM_BUCKETS = 2**BUCKET_BITS
_SMOOTHING_WEIGHT = 0.01
# Cap a single word's likelihood ratio between languages at 10,000, since it may be a name or a loanword.
_MIN_LIKELIHOOD = 1e-4
_TOLERANCE = 1e-3
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREDICTION_SCHEMA = (
    "lang_pred STRING, score DOUBLE, mixture ARRAY<STRUCT<lang STRING, share DOUBLE>>"
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Sorted language labels and their n-gram bucket log probabilities, with one row per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Fit a model from the n-gram counts of all labelled documents. Rows with a null label or no letters are ignored.

    Raises:
        ValueError: If there are more than ``MOST_LANGUAGES`` labels.
    """
    labelled = docs.select(
        F.expr(f"string({quoted(lang)})").alias("lang"),
        sanitize_text(text).alias("text"),
    )
    partial_counts = labelled.filter("lang IS NOT NULL").mapInArrow(
        _count_ngrams, "lang STRING, bucket BIGINT, n DOUBLE"
    )
    totals = checkpoint_table(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    languages = sorted(
        row.lang for row in totals.select("lang").distinct().take(MOST_LANGUAGES + 1)
    )
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"A language model holds at most {MOST_LANGUAGES} languages")

    lang_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    row_indices, buckets, bucket_counts = (
        column.to_numpy()
        for column in totals.select(lang_index, "bucket", "n").toArrow().columns
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    counts[row_indices, buckets] = bucket_counts
    smoothed = (1 - _SMOOTHING_WEIGHT) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING_WEIGHT / _NUM_BUCKETS
    return LanguageModel(tuple(languages), np.log(smoothed).astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 10.0
) -> DataFrame:
    """Add ``mixture``, ``lang_pred`` and ``score`` columns, based only on each row's full text.

    ``mixture`` lists the selected languages with their shares of the words, largest first, using ``und`` for words in
    no known language. ``lang_pred`` is the known language with the largest share, with ties broken by sort order.
    ``score`` is that share times the probability that those words do not belong to an unselected language instead.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Duplicate rows are preserved, and empty input produces an empty result. Existing columns with these three names
    are replaced; all others are preserved.

    Args:
        docs: The input DataFrame.
        model: A model returned by ``fit_language_model``.
        text: The name of the text column.
        penalty: The log likelihood gain required to add a language, on top of half the log of the word count.
    """
    predict = partial(_predict_batch, model, penalty)
    return with_text_columns(
        docs,
        text,
        _PREDICTION_SCHEMA,
        lambda: lambda texts: zip(*predict(texts), strict=True),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.25,
    text: str = "text",
    penalty: float = 10.0,
) -> DataFrame:
    """Keep the rows that ``identify_languages`` assigns to one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. All model languages are allowed by default. Texts without letters are always dropped.
    """
    prediction_col = unique_column_name(docs, "prediction")
    predict = partial(_predict_batch, model, penalty)
    scored = with_text_columns(
        docs,
        text,
        f"{prediction_col} STRUCT<{_PREDICTION_SCHEMA}>",
        lambda: lambda texts: [predict(texts)],
    )
    prediction = F.col(prediction_col)
    is_allowed = prediction.lang_pred.isin(
        list(model.languages if languages is None else languages)
    )
    return scored.filter(
        is_allowed & (F.size(prediction.mixture) > 0) & (prediction.score >= min_score)
    ).drop(prediction_col)


def select_mixture(likelihoods: np.ndarray, penalty: float) -> np.ndarray:
    """Return the mixture weights, given one row of word likelihoods per component. Unselected components get 0."""
    num_components, num_words = likelihoods.shape
    full_weights, upper_bound = _fit_mixture_weights(likelihoods)
    top_component, *candidates = np.argsort(-full_weights, kind="stable")
    selected = [top_component]
    weights = np.ones(1)
    best_log_likelihood = np.log(likelihoods[top_component]).sum()
    min_gain = penalty + math.log(num_words) / 2
    for component in candidates:
        if upper_bound - best_log_likelihood <= min_gain:
            break
        candidate_weights, log_likelihood = _fit_mixture_weights(
            likelihoods[[*selected, component]]
        )
        if log_likelihood - best_log_likelihood > min_gain:
            selected = [*selected, component]
            weights = candidate_weights
            best_log_likelihood = log_likelihood
    return np.bincount(selected, weights, num_components)


def _fit_mixture_weights(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the weights by expectation-maximisation. The log likelihood is concave, so initialisation does not matter."""
    num_components, num_words = likelihoods.shape
    weights = np.full(num_components, 1 / num_components)
    max_change = 1.0
    while max_change > _TOLERANCE:
        updated = weights * (likelihoods @ (1 / (weights @ likelihoods))) / num_words
        weights, max_change = updated, np.abs(updated - weights).max()
    return weights, np.log(weights @ likelihoods).sum()


def _predict_batch(
    model: LanguageModel, penalty: float, texts: pa.Array
) -> list[tuple]:
    words = split_words(texts)
    word_indices, buckets = _hash_ngrams(words.vocabulary)
    vocabulary_size = len(words.vocabulary)
    ngram_counts = np.bincount(word_indices, minlength=vocabulary_size)
    language_scores = [
        np.bincount(word_indices, row[buckets], vocabulary_size)
        for row in model.log_probabilities
    ]
    # Each letter appears in n-grams of every length, so the unscaled sum would overcount the evidence.
    scores = (
        np.array([*language_scores, -math.log(_NUM_BUCKETS) * ngram_counts])
        / MAX_NGRAM_LENGTH
    )
    likelihoods = np.exp(scores - scores.max(axis=0)) + _MIN_LIKELIHOOD
    codes_with_letters = (codes[ngram_counts[codes] > 0] for codes in words.by_text())
    return [
        _predict_document(model.languages, likelihoods.take(codes, axis=1), penalty)
        for codes in codes_with_letters
    ]


def _predict_document(
    languages: Sequence[str], likelihoods: np.ndarray, penalty: float
) -> tuple:
    if not languages or not likelihoods.size:
        return UNDETERMINED, 0.0, []
    weights = select_mixture(likelihoods, penalty)
    labels = [*languages, UNDETERMINED]
    mixture = [
        (labels[index], weights[index])
        for index in np.argsort(-weights, kind="stable")
        if weights[index]
    ]
    log_likelihoods = np.log(likelihoods)
    if not weights[:-1].any():
        return languages[log_likelihoods[:-1].sum(axis=1).argmax()], 0.0, mixture
    top_index = weights[:-1].argmax()
    log_scores = log_likelihoods @ (
        weights[top_index] * likelihoods[top_index] / (weights @ likelihoods)
    )
    confidence = math.exp(
        log_scores[top_index]
        - np.logaddexp.reduce([log_scores[top_index], *log_scores[weights == 0]])
    )
    return languages[top_index], min(1.0, weights[top_index] * confidence), mixture


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                words = split_words(texts)
                word_indices, buckets = _hash_ngrams(words.vocabulary)
                occurrences = np.bincount(words.codes)[word_indices]
                counts[lang] = counts.get(lang, 0.0) + np.bincount(
                    buckets, occurrences, _NUM_BUCKETS
                )
    for lang, totals in counts.items():
        nonzero_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "n": totals[nonzero_buckets],
            }
        )


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of each n-gram containing a letter. Non-letters act as word boundaries."""
    lowercased = pc.utf8_lower(vocabulary)
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    char_codes = code_points(padding.join(["", *lowercased.to_pylist(), ""]))
    symbols = np.where(
        np.strings.isalpha(char_codes.view("<U1")), char_codes, 0
    ).astype(np.uint64)
    # An n-gram belongs to a word if it ends within that word or its trailing padding.
    position_to_word = np.repeat(
        np.arange(len(lowercased)), pc.utf8_length(lowercased).to_numpy() + len(padding)
    )
    hashes = np.zeros(len(position_to_word), np.uint64)
    has_letter = np.zeros(len(position_to_word), bool)
    word_indices, buckets = [], []
    for lag in range(MAX_NGRAM_LENGTH):
        lagged_symbols = symbols[len(padding) - lag : len(symbols) - lag]
        hashes = (hashes + lagged_symbols + 1) * _GOLDEN_RATIO_MULTIPLIER
        has_letter |= lagged_symbols > 0
        word_indices.append(position_to_word[has_letter])
        buckets.append(hashes[has_letter] >> (64 - BUCKET_BITS))
    return np.concatenate(word_indices), np.concatenate(buckets).view(np.int64)
