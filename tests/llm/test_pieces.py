"""Test normalisation, encoding, decoding and token counts against SentencePiece. The edge-case texts are synthetic."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import sentencepiece

from ratingshift.llm.pieces import (
    count_tokens,
    decode_pieces,
    encode_pieces,
    read_model,
    round_trip_pieces,
    vocabulary,
)
from ratingshift.llm.pieces.counting import TokenCounter
from ratingshift.llm.pieces.encoding import Encoder
from ratingshift.llm.pieces.vocabulary import parse_model
from ratingshift.llm.queries import piece_round_trips, unigram_token_counts
from tests.compare import assert_same_rows, run_sql, to_tuples
from tests.llm.tables import (
    assert_clashing_columns_preserved,
    collect_column,
    make_documents,
    get_plan_operators,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *(
        "the",
        "a",
        "b",
        "ab",
        "Straße",
        "1",
        "<s>",
        "<0x41>",
        " ",
        " ",
        "    ",
        "\n",
        "\t",
        "\0",
        "▁",
    ),
    *("\ufffd", "\ufeff"),
    *(
        "e\u0301",
        "ﬁ",
        "Ａ",
        "㍿",
        "ｶﾞ",
        "\u00a0",
        "\u3000",
        "´",
        "ﷺ",
        "\x01",
        "🙂",
        "𠜎",
        "日本",
        "한",
    ),
]


def make_edge_case_texts(count: int = 600) -> list[str]:
    rng = random.Random(9)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 1, 2, 3, 10, 150])))
        for _ in range(count)
    ]


def make_model_variant(
    model,
    unigram=False,
    rules=None,
    byte_fallback=True,
    as_suffix=False,
    added=(),
    **settings,
) -> bytes:
    """Return a serialised copy of the model with the given settings overridden."""
    proto = parse_model(model)
    if unigram:
        proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    if rules:
        normalizer_proto = parse_model(
            sentencepiece.SentencePieceNormalizer(
                rule_name=rules
            ).serialized_model_proto()
        )
        proto.normalizer_spec.precompiled_charsmap = (
            normalizer_proto.normalizer_spec.precompiled_charsmap
        )
    if not byte_fallback:
        del proto.pieces[3:259]
    for piece in added:
        proto.pieces.add(**piece)
    for name, value in settings.items():
        setattr(proto.normalizer_spec, name, value)
    proto.trainer_spec.byte_fallback, proto.trainer_spec.treat_whitespace_as_suffix = (
        byte_fallback,
        as_suffix,
    )
    return proto.SerializeToString()


def load_reference_tokenizer(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def model(spark):
    return read_model(spark)


USER_SYMBOL = {"piece": "Ａﬁ", "type": "USER_DEFINED"}
CROSS_WORD_PIECE = {"piece": "a▁", "score": -0.5}
MODEL_VARIANTS = {
    "as shipped": {},
    "nfkc": {"rules": "nmt_nfkc", "remove_extra_whitespaces": True},
    "case folding": {"rules": "nfkc_cf", "add_dummy_prefix": False},
    "unknown pieces": {"byte_fallback": False},
    "marks at word ends": {"as_suffix": True},
    "a piece across words": {"added": [CROSS_WORD_PIECE]},
}


@pytest.mark.parametrize(
    "settings",
    [
        *MODEL_VARIANTS.values(),
        {"unigram": True},
        {"rules": "nfkc", "added": [USER_SYMBOL]},
    ],
    ids=[*MODEL_VARIANTS, "unigram", "user symbol"],
)
def test_token_ids_and_byte_offsets_match_sentencepiece(model, settings, monkeypatch):
    monkeypatch.setattr(vocabulary, "REMEMBERED_WORDS", 50)
    variant = make_model_variant(model, **settings)
    encoder = Encoder(variant, add_bounds=False)
    processor = load_reference_tokenizer(variant)
    for text in make_edge_case_texts():
        ids, offsets = encoder.encode(text)
        expected = processor.encode_as_offset_mapping(text.encode())
        assert ids.tolist() == expected["ids"], text
        assert (
            list(zip(offsets, offsets[1:], strict=False)) == expected["offsets"]
        ), text


def test_byte_offsets_match_hand_computed_values(spark, model):
    encoded = encode_pieces(
        make_documents(spark, ["ﬁne Ａ𠜎"]), make_model_variant(model, rules="nfkc")
    ).first()
    expected_pieces = [
        "<s>",
        "▁fine",
        "▁A",
        "<0xF0>",
        "<0xA0>",
        "<0x9C>",
        "<0x8E>",
        "</s>",
    ]
    assert load_reference_tokenizer(model).id_to_piece(encoded.ids) == expected_pieces
    assert encoded.offsets == [0, 0, 5, 9, 9, 9, 9, 13, 13]


@pytest.mark.parametrize("settings", MODEL_VARIANTS.values(), ids=MODEL_VARIANTS)
def test_token_counts_match_sentencepiece_unigram(model, settings):
    variant = make_model_variant(model, unigram=True, **settings)
    texts = make_edge_case_texts()
    (counts,) = TokenCounter(variant)(pa.array(texts))
    assert counts.tolist() == list(
        map(len, load_reference_tokenizer(variant).encode(texts))
    )


@pytest.mark.parametrize("settings", MODEL_VARIANTS.values(), ids=MODEL_VARIANTS)
def test_token_counts_match_sentencepiece_with_overlapping_user_symbols(
    model, settings
):
    pieces = "Ａﬁ", "𠜎", "𠜎🙂", "🙂𠜎", "🙂日本", "Straße1", "abthe", "theab", "<s>a"
    symbols = [
        {"piece": piece, "type": "USER_DEFINED", "score": -7.0} for piece in pieces
    ]
    variant = make_model_variant(
        model,
        unigram=True,
        **{**settings, "added": [*settings.get("added", ()), *symbols]},
    )
    texts = make_edge_case_texts()
    (counts,) = TokenCounter(variant)(pa.array(texts))
    assert counts.tolist() == list(
        map(len, load_reference_tokenizer(variant).encode(texts))
    )


@pytest.mark.parametrize(
    "score_per_character",
    [-1.0, -0.1, -3333.3],
    ids=["exact ties", "rounding", "recentring"],
)
def test_token_counts_match_sentencepiece_with_tied_segmentation_scores(
    model, score_per_character
):
    proto = parse_model(make_model_variant(model, unigram=True))
    for piece in proto.pieces:
        piece.score = score_per_character * len(piece.piece)
    tied_model = proto.SerializeToString()
    texts = [*make_edge_case_texts(100), "there another " * 2000]
    (counts,) = TokenCounter(tied_model)(pa.array(texts))
    assert counts.tolist() == list(
        map(len, load_reference_tokenizer(tied_model).encode(texts))
    )


def test_handles_nulls_duplicates_long_texts_and_clashing_columns(spark, model):
    texts = [None, "", "same", "same", "wörd 𠜎 " * 20_000]
    expected_texts = [text or "" for text in texts]
    docs = with_clashing_columns(make_documents(spark, texts)).selectExpr(
        "*", "0 AS ids", "0 AS decoded", "'x' AS n_tokens"
    )
    result_df = count_tokens(
        decode_pieces(encode_pieces(docs, model), model), model
    ).cache()
    assert collect_column(result_df, "ids") == load_reference_tokenizer(model).encode(
        expected_texts, add_bos=True, add_eos=True
    )
    assert (
        collect_column(result_df, "decoded")
        == collect_column(round_trip_pieces(docs, model), "decoded")
        == expected_texts
    )
    assert collect_column(result_df, "n_tokens") == list(
        map(
            len,
            load_reference_tokenizer(make_model_variant(model, unigram=True)).encode(
                expected_texts
            ),
        )
    )
    assert_clashing_columns_preserved(result_df)
    result_df.unpersist()


def test_handles_empty_tables_null_ids_and_custom_model_files(spark, model, tmp_path):
    empty_df = make_documents(spark, [])
    assert (
        count_tokens(
            decode_pieces(encode_pieces(empty_df, model), model), model
        ).collect()
        == []
    )
    null_ids_df = spark.createDataFrame(
        [(0, None), (1, []), (2, [None, *load_reference_tokenizer(model).encode("a")])],
        ["doc_id", "ids"],
    )
    assert collect_column(decode_pieces(null_ids_df, model), "decoded") == ["", "", "a"]
    (tmp_path / "other.model").write_bytes(
        make_model_variant(model, added=[USER_SYMBOL], add_dummy_prefix=False)
    )
    symbols_df = make_documents(spark, [3 * USER_SYMBOL["piece"]])
    assert (
        count_tokens(symbols_df, read_model(spark, f"{tmp_path}/other.model"))
        .first()
        .n_tokens
        == 3
    )


def test_queries_match_sentencepiece(spark, model, data_dir):
    doc_ids, texts = zip(
        *to_tuples(
            run_sql(data_dir, "SELECT doc_id, coalesce(text, '') FROM documents")
        ),
        strict=True,
    )
    processor = load_reference_tokenizer(model)
    expected = [
        (
            *(
                doc_id,
                len(ids),
                hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            ),
            *(
                hashlib.sha256(processor.decode(ids).encode()).hexdigest(),
                len(text.encode()),
            ),
        )
        for doc_id, text in zip(doc_ids, texts, strict=True)
        for ids in [processor.encode(text, add_bos=True, add_eos=True)]
    ]
    round_trips_df = piece_round_trips(spark, data_dir)
    assert_same_rows(round_trips_df, expected)
    assert "Exchange" not in get_plan_operators(round_trips_df)
    counts = map(
        len,
        load_reference_tokenizer(make_model_variant(model, unigram=True)).encode(
            list(texts)
        ),
    )
    assert_same_rows(
        unigram_token_counts(spark, data_dir), zip(doc_ids, counts, strict=True)
    )
