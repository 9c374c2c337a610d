"""Load SentencePiece models and cache per-word results when pieces do not cross word boundaries."""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import sentencepiece_model_pb2 as proto

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# These limits cap each task's word cache at tens of megabytes. Uncached words are recomputed.
REMEMBERED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 48

_WORD_PATTERN = re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}]*|[^{SPACE_MARK}]+")


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """Read a model file as bytes, to be serialised with the tasks.

    Args:
        spark: The Spark session.
        path: Any path that Spark can read. Defaults to ``DEFAULT_MODEL`` in the local ``TOKENIZER_DIR`` directory.
    """
    if path is not None:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb") as file:
        return file.read()


def parse_model(model: bytes) -> proto.ModelProto:
    """Parse a serialised model into its pieces and settings."""
    return proto.ModelProto.FromString(model)


def respects_word_boundaries(model: proto.ModelProto) -> bool:
    """Return True if no piece crosses a word boundary. A word includes its leading space marks."""
    return all(_WORD_PATTERN.fullmatch(piece.piece) for piece in model.pieces)


def split_normalised_words(texts: pa.StringArray) -> pa.StringArray:
    """Split normalised texts into a flat array of words, as a zero-copy view of the same bytes."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1]
    byte_values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    mark = SPACE_MARK.encode()
    mark_offsets = np.flatnonzero(byte_values == mark[0])
    mark_offsets = mark_offsets[
        (byte_values[mark_offsets + 1] == mark[1])
        & (byte_values[mark_offsets + 2] == mark[2])
    ]
    starts = bounds[0] + mark_offsets[np.diff(mark_offsets, prepend=0) != len(mark)]
    word_offsets = np.sort(np.concatenate([bounds, starts]).astype(np.int32))
    return pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data
    )


def memoise_by_word(compute: Callable[[str], bytes]) -> Callable[[str], bytes]:
    """Memoise a function of normalised text per word. Its result must equal the concatenated per-word results."""
    lookup = _WordCache(compute).__getitem__
    return lambda text: b"".join(map(lookup, _WORD_PATTERN.findall(text)))


class _WordCache(dict):
    def __init__(self, compute: Callable[[str], bytes]):
        self._compute = compute

    def __missing__(self, word: str) -> bytes:
        result = self._compute(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = result
        return result
