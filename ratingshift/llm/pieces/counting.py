"""Count unigram tokens without materialising them.

An Aho-Corasick automaton finds the vocabulary matches in the normalised text. A Viterbi pass then tracks only the
best score and its token count per active position, so it needs no lattice or backtracking. The arithmetic matches
sentencepiece's unigram encoder, because rounding and ties decide between segmentations of different lengths: sums
use float32, and ties go to the path whose last piece starts first.
"""

from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ratingshift.llm.batches import (
    code_points,
    lengths_to_offsets,
    iter_slices,
    with_text_columns,
)
from ratingshift.llm.pieces.normalising import Normaliser
from ratingshift.llm.pieces.vocabulary import (
    split_normalised_words,
    parse_model,
    respects_word_boundaries,
)

# Constants from the tokenizer: the penalty for an unknown character relative to the lowest piece score, the score of a
# user-defined symbol per byte after the first, and the magnitude above which running scores are recentred on zero.
UNKNOWN_PENALTY = np.float32(10)
SYMBOL_BONUS = 0.1
RECENTRE_THRESHOLD = np.float32(100_000)

# Each character step is vectorised across all texts in a slice, so larger slices vectorise better.
_SLICE_BYTES = 32 * 1024 * 1024
_WORDS_PER_CHUNK = 200_000
_STRIDE = 64
# The first code points that take one, two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)


def count_tokens(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, the token count of each full text under a unigram tokenizer with the model's pieces and scores.

    BOS and EOS ids are not counted. With byte fallback, an out-of-vocabulary character counts as one token per byte;
    otherwise a run of such characters is one token. A BPE vocabulary is also treated as a unigram one, so the count
    can differ from the merge-based result of ``encode_pieces``. User-defined symbols, such as chat markers, bypass
    normalisation and use the tokenizer's bonus instead of their stored score.

    Null or empty text has 0 tokens. Rows are counted independently, so duplicates are preserved and empty input gives
    empty output. An existing ``n_tokens`` column is replaced; all other columns are kept.
    """
    return with_text_columns(
        docs, text_col, "n_tokens BIGINT", partial(TokenCounter, model), _SLICE_BYTES
    )


class TokenCounter:
    """Count-only Viterbi pass for one vocabulary.

    All matches starting at a position are prefixes of the longest one, so a single lookup table index, the *entry*,
    identifies them all. Entries 0 to 3 represent unmatched positions, by the character's UTF-8 length. The remaining
    entries are the vocabulary pieces, shortest first.
    """

    def __init__(self, model: bytes):
        model_proto = parse_model(model)
        scores = {
            piece.piece: piece.score
            for piece in model_proto.pieces
            if piece.type == piece.NORMAL
        }
        unknown_score = np.float32(min(scores.values())) - UNKNOWN_PENALTY
        symbols = (
            piece.piece
            for piece in model_proto.pieces
            if piece.type == piece.USER_DEFINED
        )
        scores |= {
            symbol: SYMBOL_BONUS * (len(symbol.encode()) - 1) for symbol in symbols
        }
        self._normaliser = Normaliser(model_proto)
        self._byte_fallback = model_proto.trainer_spec.byte_fallback
        self._by_word = respects_word_boundaries(model_proto)

        pieces = [*map(chr, _UTF8_LENGTH_BOUNDARIES), *sorted(scores, key=len)]
        self._lengths = np.array(list(map(len, pieces)), np.int16)
        self._extra_bytes = np.array(
            [len(piece[0].encode()) - 1 for piece in pieces], np.int32
        )
        # Single-character pieces match almost everywhere, so use a lookup table for them instead of the automaton.
        self._of_character = np.repeat(
            np.arange(len(_UTF8_LENGTH_BOUNDARIES), dtype=np.int32),
            np.diff([*_UTF8_LENGTH_BOUNDARIES, 0x110000]),
        )
        self._automaton = ahocorasick.Automaton()
        self._scores = np.full((self._lengths[-1], len(pieces)), -np.inf, np.float32)
        for entry, piece in enumerate(
            pieces[len(_UTF8_LENGTH_BOUNDARIES) :], len(_UTF8_LENGTH_BOUNDARIES)
        ):
            if len(piece) == 1:
                self._of_character[ord(piece)] = entry
            else:
                self._automaton.add_word(piece, entry)
            self._scores[: len(piece), entry] = [
                scores.get(piece[: i + 1], -np.inf) for i in range(len(piece))
            ]
        self._automaton.make_automaton()
        self._unknown = np.isinf(self._scores[0])
        self._scores[0, self._unknown] = unknown_score

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token counts as a single output column."""
        entries, lengths = self._matched(texts)
        return [self._viterbi(entries, lengths_to_offsets(lengths), lengths)]

    def _matched(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised texts' concatenated entries and their lengths, matching each distinct word once."""
        normalise = self._normaliser.normalise
        normalised = pa.concat_arrays(
            [pa.array([normalise(text.as_py())[0]]) for text in texts]
        )
        lengths = pc.utf8_length(normalised).to_numpy()
        if not lengths.any():
            return lengths[:0], lengths
        words = (
            split_normalised_words(normalised) if self._by_word else normalised
        ).dictionary_encode()
        word_entries = pa.concat_arrays(
            list(map(self._entries, iter_slices(words.dictionary)))
        )
        chunks = (
            words.indices.slice(start, _WORDS_PER_CHUNK)
            for start in range(0, len(words), _WORDS_PER_CHUNK)
        )
        return (
            np.concatenate([word_entries.take(chunk).flatten() for chunk in chunks]),
            lengths,
        )

    def _entries(self, words: pa.Array) -> pa.ListArray:
        """Return the longest-match entry at each position of each word."""
        joined = "".join(words.to_pylist())
        lengths = pc.utf8_length(words).to_numpy()
        matches = self._automaton.iter(joined) if len(self._automaton) else ()
        ends, match_entries = (
            np.fromiter(chain.from_iterable(matches), np.int32).reshape(-1, 2).T
        )
        starts = ends + 1 - self._lengths[match_entries]
        offsets = lengths_to_offsets(lengths)
        within_word = starts >= np.repeat(offsets[:-1], lengths)[ends]
        entries = self._of_character[code_points(joined)]
        np.maximum.at(entries, starts[within_word], match_entries[within_word])
        return pa.ListArray.from_arrays(
            offsets, entries.astype(np.min_scalar_type(len(self._lengths)))
        )

    def _viterbi(
        self, entries: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run Viterbi on all texts at once. The state arrays have a row per position and a column per active text."""
        counts = np.zeros(len(lengths), np.int64)
        active = np.flatnonzero(lengths)
        best_scores = np.full((len(self._scores), len(active)), -np.inf, np.float32)
        best_scores[0] = 0
        path_lengths = np.zeros(best_scores.shape, np.int32)
        after_unknown = np.zeros(len(active), bool)
        for position in range(0, lengths.max(), _STRIDE):
            best_scores = np.vstack(
                [best_scores, np.full((_STRIDE, len(active)), -np.inf, np.float32)]
            )
            path_lengths = np.vstack(
                [path_lengths, np.zeros((_STRIDE, len(active)), np.int32)]
            )
            # A text that ends mid-stride reads into the next one. This is safe: it cannot affect earlier positions.
            stride = entries.take(
                starts[active] + position + np.arange(_STRIDE)[:, None], mode="clip"
            ).astype(np.intp)
            after_unknown = self._advance(
                stride, best_scores, path_lengths, after_unknown
            )
            remaining = lengths[active] - position
            finished = np.flatnonzero(remaining <= _STRIDE)
            pending = np.flatnonzero(remaining > _STRIDE)
            counts[active[finished]] = path_lengths[remaining[finished], finished]
            best_scores = best_scores[_STRIDE:].take(pending, axis=1)
            path_lengths = path_lengths[_STRIDE:].take(pending, axis=1)
            active = active[pending]
            after_unknown = after_unknown[pending]
        return counts

    def _advance(
        self,
        stride: np.ndarray,
        best_scores: np.ndarray,
        path_lengths: np.ndarray,
        after_unknown: np.ndarray,
    ) -> np.ndarray:
        """Update the Viterbi state in place for one stride and return a mask of paths ending in an unknown token."""
        is_unknown = self._unknown[stride]
        extra_bytes = self._extra_bytes[stride]
        frontier = len(self._scores)
        for step, max_length in enumerate(self._lengths[stride].max(axis=1).tolist()):
            current_scores = best_scores[step]
            lookahead = slice(step + 1, step + 1 + max_length)
            frontier = max(frontier, lookahead.stop)
            best_scores[step:frontier] -= current_scores * (
                np.abs(current_scores) > RECENTRE_THRESHOLD
            )
            candidate_scores = (
                self._scores[:max_length].take(stride[step], axis=1) + current_scores
            )
            improved = candidate_scores > best_scores[lookahead]
            np.maximum(
                best_scores[lookahead], candidate_scores, out=best_scores[lookahead]
            )
            path_lengths[lookahead] += improved * (
                path_lengths[step] + 1 - path_lengths[lookahead]
            )
            ends_unknown = improved[0] & is_unknown[step]
            if self._byte_fallback:
                path_lengths[step + 1] += ends_unknown * extra_bytes[step]
            else:
                path_lengths[step + 1] -= ends_unknown & after_unknown
            after_unknown = ends_unknown
        return after_unknown
