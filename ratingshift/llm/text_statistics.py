"""Per-document text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ratingshift.llm.batches import (
    TokenizedTexts,
    code_points,
    lengths_to_offsets,
    segment_sums,
    split_words,
    with_text_columns,
)

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letters",
    "n_capitals",
    "n_plain_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_ended_lines",
)
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = tuple(".!?\"'”»。！？")
_PLAIN_WORD_PATTERN = (
    r"""^["'(¿¡«“„]?[\pL\pM]+(['’-][\pL\pM]+)*["')»”]?[.,;:!?]?["')»”]?$"""
)


def with_text_statistics(docs_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``STATISTIC_COLUMNS``, computed over each full text. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace. ``word_chars``, ``n_symbols``, ``n_letters`` and ``n_capitals`` count code
    points within words. ``n_plain_words`` counts words made of letters and ordinary punctuation. ``n_repeat_words``
    counts words covered by trigrams that occur more than once in the text. Line counts exclude blank lines:
    ``n_dup_lines`` counts duplicates of an earlier line, and ``n_ended_lines`` counts lines that end with a sentence
    terminator.
    """
    return with_text_columns(
        docs_df,
        text_col,
        ", ".join(f"{name} BIGINT" for name in STATISTIC_COLUMNS),
        lambda: _compute_statistics,
    )


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    vocab_code_points = code_points("".join(words.vocabulary.to_pylist()))
    characters = vocab_code_points.view("<U1")
    char_masks = (
        np.isin(vocab_code_points, code_points(SYMBOLS)),
        np.strings.isalpha(characters),
        np.strings.isupper(characters),
    )
    word_stats = [
        word_lengths,
        *(segment_sums(mask, lengths_to_offsets(word_lengths)) for mask in char_masks),
        pc.match_substring_regex(words.vocabulary, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        ),
    ]
    return [
        np.diff(words.offsets),
        *(segment_sums(values[words.codes], words.offsets) for values in word_stats),
        segment_sums(_repeated_window_mask(words), words.offsets),
        *np.array([_line_counts(text) for text in texts.to_pylist()]).T,
    ]


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words in repeated windows. Window ids are encoded word by word, so they never collide."""
    text_indices = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + REPEAT_WINDOW <= words.offsets[text_indices + 1]
    )
    window_ids = text_indices[starts]
    for offset in range(REPEAT_WINDOW):
        composite_keys = (
            window_ids.astype(np.int64) * len(words.vocabulary)
            + words.codes[starts + offset]
        )
        window_ids = pa.array(composite_keys).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    mask = np.zeros(len(text_indices), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def _line_counts(text: str) -> tuple[int, int, int]:
    lines = [line for line in text.split("\n") if line.strip(_WHITE_SPACE)]
    num_terminated = sum(
        line.rstrip(_WHITE_SPACE).endswith(_SENTENCE_TERMINATORS) for line in lines
    )
    return len(lines), len(lines) - len(set(lines)), num_terminated
