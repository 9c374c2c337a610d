"""Test language mixture estimation on synthetic languages and held-out accuracy on the sample corpus."""

import random
import zlib

import numpy as np
import pytest

from ratingshift.llm import language_id
from ratingshift.llm.language_id import (
    select_mixture,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from ratingshift.llm.queries import language_predictions, read_corpus_table
from tests.compare import assert_same_rows, sql_frame
from tests.llm.tables import (
    assert_clashing_columns_preserved,
    collect_column,
    make_documents,
    random_words,
    with_clashing_columns,
)

ALPHABETS = {"xa": "aeiklmnp", "xb": "aeoürstv", "xc": "eiubdgzñ"}


def random_text(seed: int, **words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        word
        for lang, count in words.items()
        for word in random_words(rng, count, ALPHABETS[lang])
    )


def make_labelled_texts(spark, rows):
    return spark.createDataFrame(rows, "lang STRING, text STRING")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text(seed, **{lang: 400}))
        for lang in ALPHABETS
        for seed in range(5)
    ]
    return fit_language_model(
        make_labelled_texts(
            spark, [*rows, (None, "unlabelled"), ("xd", None), ("xd", "1234")]
        )
    )


def test_recovers_languages_and_mixture_weights(spark, model):
    cases = [
        {"xa": 200},
        {"xb": 140, "xa": 60},
        {"xc": 100, "xa": 60, "xb": 40},
        {"xa": 50_000, "xc": 150_000},
    ]
    texts = [random_text(10, **word_counts) for word_counts in cases] + [
        random_text(11, xb=199, xc=1).upper()
    ]
    *mixtures, loanword_mixture = collect_column(
        identify_languages(make_documents(spark, texts), model), "mixture"
    )
    assert model.languages == tuple(ALPHABETS)
    assert loanword_mixture == [("xb", 1)]
    for mixture, word_counts in zip(mixtures, cases, strict=True):
        expected_weights = {
            lang: count / sum(word_counts.values())
            for lang, count in word_counts.items()
        }
        assert dict(mixture) == pytest.approx(expected_weights, abs=0.02)
        assert mixture[0].lang == max(word_counts, key=word_counts.get)


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(6).random((2, 300)) ** [[3], [4]]
    grid = np.linspace(0, 1, 1001)
    best_weight = grid[
        np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(axis=1).argmax()
    ]
    assert select_mixture(likelihoods, penalty=1) == pytest.approx(
        [best_weight, 1 - best_weight], abs=0.005
    )
    assert select_mixture(likelihoods, penalty=1e6).tolist() == [1, 0]


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    texts = [
        None,
        "",
        " 12 ?! 🙂",
        "совсем другой язык без знакомых букв",
        *[random_text(1, xa=30)] * 2,
        random_text(2, xb=30),
    ]
    docs = with_clashing_columns(make_documents(spark, texts))
    scored_df = identify_languages(docs.selectExpr("*", "'old' AS score"), model)
    predictions = collect_column(scored_df, "lang_pred")
    assert predictions.pop(3) in ALPHABETS and predictions == ["und"] * 3 + [
        "xa",
        "xa",
        "xb",
    ]
    assert collect_column(scored_df, "score") == pytest.approx([0, 0, 0, 0, 1, 1, 1])
    assert collect_column(filter_by_language(docs, model), "doc_id") == [4, 5, 6]
    assert collect_column(
        filter_by_language(docs, model, ["xb", "und"], min_score=0.1), "doc_id"
    ) == [6]
    assert_clashing_columns_preserved(filter_by_language(docs, model))


def test_tie_resolves_to_first_language_with_half_score(spark):
    tied_model = fit_language_model(
        make_labelled_texts(
            spark, [(lang, random_text(1, xa=500)) for lang in ("second", "first")]
        )
    )
    scored_df = identify_languages(
        make_documents(spark, [random_text(2, xa=50)]), tied_model
    )
    assert_same_rows(scored_df.select("lang_pred", "score"), [("first", 0.5)])


def test_handles_empty_tables_and_rejects_too_many_languages(spark, model, monkeypatch):
    empty_model = fit_language_model(make_labelled_texts(spark, []))
    assert collect_column(
        identify_languages(make_documents(spark, ["words", None]), empty_model),
        "lang_pred",
    ) == ["und", "und"]
    assert identify_languages(make_documents(spark, []), model).isEmpty()
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 1)
    with pytest.raises(ValueError, match="at most 1 languages"):
        fit_language_model(make_labelled_texts(spark, [("a", "one"), ("b", "two")]))


def test_held_out_accuracy(spark, data_dir):
    predictions = (
        language_predictions(spark, data_dir)
        .toPandas()
        .merge(sql_frame(data_dir, "documents"))
    )
    assert predictions["held_out"].tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in predictions["doc_id"]
    ]
    assert predictions["score"].between(0, 1).all()
    held_out = predictions[predictions["held_out"]].dropna(subset=["lang", "text"])
    assert (held_out["lang"] == held_out["lang_pred"]).mean() >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    docs = read_corpus_table(spark, small_dir, "documents")
    relabelled_df = docs.selectExpr(
        "doc_id", "text", "IF(crc32(string(doc_id)) % 4 = 2, 'wrong', lang) AS lang"
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        language_predictions(spark, str(tmp_path)),
        language_predictions(spark, small_dir),
    )
