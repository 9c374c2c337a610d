"""Encode text as SentencePiece ids with source byte offsets, and decode ids back to text."""

from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingshift.functions.sql import quoted
from ratingshift.llm.batches import list_array, lengths_to_offsets, with_text_columns
from ratingshift.llm.pieces.normalising import Normaliser
from ratingshift.llm.pieces.vocabulary import (
    memoise_by_word,
    parse_model,
    respects_word_boundaries,
)

_ENCODED_SCHEMA = "ids ARRAY<INT>, offsets ARRAY<INT>"


def encode_pieces(
    docs: DataFrame, model: bytes, text_col: str = "text", add_bounds: bool = True
) -> DataFrame:
    """Add ``ids`` and ``offsets`` columns. The ids match the sentencepiece library's output without sampling.

    Piece i covers bytes ``offsets[i]`` up to ``offsets[i + 1]`` of the UTF-8 text before normalisation. When several
    pieces share a source character, as byte pieces do, the last one covers its bytes and the others have empty spans.
    BOS and EOS ids also have empty spans. Bytes removed by normalisation are assigned to the preceding piece.

    Null text is treated as empty, and empty text yields only the BOS and EOS ids. Long texts are not truncated. Rows
    are encoded independently, so duplicates are preserved and empty input gives empty output. Existing ``ids`` and
    ``offsets`` columns are replaced; all other columns are kept.

    Args:
        docs: The input DataFrame.
        model: The serialised model from ``read_model``.
        text_col: The name of the text column.
        add_bounds: Whether to add the BOS and EOS ids, where the model defines them.
    """
    return with_text_columns(
        docs, text_col, _ENCODED_SCHEMA, partial(Encoder, model, add_bounds)
    )


def round_trip_pieces(
    docs: DataFrame, model: bytes, text_col: str = "text", add_bounds: bool = True
) -> DataFrame:
    """Combine ``encode_pieces`` and ``decode_pieces`` in one Python worker instead of two, halving memory use.

    Also adds or replaces ``packed_ids``, the ids in token file format (little-endian unsigned 32-bit integers).
    """
    schema = f"{_ENCODED_SCHEMA}, packed_ids BINARY, decoded STRING"
    return with_text_columns(
        docs, text_col, schema, lambda: Encoder(model, add_bounds).round_trip
    )


def decode_pieces(df: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """Add or replace ``decoded``, the text of each id array. Null arrays are treated as empty; null ids are skipped."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = None
        for batch in batches:
            processor = processor or sentencepiece.SentencePieceProcessor(
                model_proto=model
            )
            yield pa.array(
                (
                    processor.decode(row.values.drop_null().to_numpy().tolist())
                    for row in batch
                ),
                pa.string(),
            )

    return df.withColumn(
        "decoded",
        F.arrow_udf(decode, "string")(F.expr(f"coalesce({quoted(ids_col)}, array())")),
    )


class Encoder:
    """SentencePiece encoder that normalises text itself to track offsets and uses the library only to segment it."""

    def __init__(self, model: bytes, add_bounds: bool):
        self._normaliser = Normaliser(parse_model(model))
        self._decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        model_proto = parse_model(model)
        model_proto.normalizer_spec.ClearField("precompiled_charsmap")
        model_proto.normalizer_spec.add_dummy_prefix = (
            model_proto.normalizer_spec.remove_extra_whitespaces
        ) = False
        self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto.SerializeToString()
        )
        # BPE merges are local to a word and can be cached, whereas unigram rounding depends on all preceding text.
        is_bpe = model_proto.trainer_spec.model_type == model_proto.trainer_spec.BPE
        segment = partial(_encode_to_id_bytes, self._processor)
        self._segment = (
            memoise_by_word(segment)
            if is_bpe and respects_word_boundaries(model_proto)
            else segment
        )

        self._widths = np.array(
            [_piece_char_count(piece) for piece in model_proto.pieces]
        )
        bos_eos_ids = self._processor.bos_id(), self._processor.eos_id()
        self._begin, self._end = (
            np.array([id_] if add_bounds and id_ >= 0 else [], np.int32)
            for id_ in bos_eos_ids
        )

    def __call__(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Return the ids and offsets for a batch of texts."""
        return map(list_array, zip(*map(self.encode, texts.to_pylist()), strict=True))

    def round_trip(self, texts: pa.Array) -> tuple:
        """Return the ids, offsets, packed ids and decoded text for a batch of texts."""
        ids, offsets = self(texts)
        rows = [row.values.to_numpy() for row in ids]
        packed_ids = [row.astype("<u4").tobytes() for row in rows]
        return (
            ids,
            offsets,
            packed_ids,
            [self._decoder.decode(row.tolist()) for row in rows],
        )

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and offsets for a single text."""
        normalised, alignment = self._normaliser.normalise(text)
        ids = np.frombuffer(self._segment(normalised), np.int32)
        widths = self._widths[ids]
        unknown_indices = np.flatnonzero(ids == self._processor.unk_id())
        if len(unknown_indices):
            surface_forms = self._processor.encode(normalised, out_type=str)
            widths[unknown_indices] = [len(surface_forms[i]) for i in unknown_indices]
        # A zero-width piece is a continuation byte of the previous character, so it shares that character's start.
        starts = lengths_to_offsets(widths)[:-1] - (widths == 0)
        positions = np.concatenate(
            [
                np.zeros_like(self._begin),
                starts,
                [len(normalised)] * (len(self._end) + 1),
            ]
        )
        return np.concatenate([self._begin, ids, self._end]), alignment[
            positions
        ].astype(np.int32)


def _encode_to_id_bytes(
    processor: sentencepiece.SentencePieceProcessor, normalised: str
) -> bytes:
    return array("i", processor.encode(normalised)).tobytes()


def _piece_char_count(piece) -> int:
    """Return the number of characters that start within a piece. Byte pieces have the form ``<0xE2>``."""
    if piece.type == piece.BYTE:
        return int(int(piece.piece[1:-1], 16) & 0xC0 != 0x80)
    return len(piece.piece)
