"""SentencePiece tokenisation on Spark: encoding with source offsets, decoding, and counting unigram tokens."""

from ratingshift.llm.pieces.counting import count_tokens
from ratingshift.llm.pieces.encoding import (
    decode_pieces,
    encode_pieces,
    round_trip_pieces,
)
from ratingshift.llm.pieces.vocabulary import read_model

__all__ = [
    "count_tokens",
    "decode_pieces",
    "encode_pieces",
    "read_model",
    "round_trip_pieces",
]
