"""Test text statistics, the label model on simulated votes, and quality predictions against held-out labels."""

import random

import numpy as np
import pytest

from ratingshift.llm import statements
from ratingshift.llm.quality import MAX_RULES, Rule, fit_label_model, score_quality
from ratingshift.llm.queries import quality_verdicts
from ratingshift.llm.text_statistics import STATISTIC_COLUMNS, with_text_statistics
from tests.compare import assert_matches_sql, assert_same_rows, sql_frame
from tests.llm.tables import (
    CLASHING_COLUMNS,
    assert_clashing_columns_preserved,
    collect_column,
    make_documents,
    random_words,
    with_clashing_columns,
)


def test_text_statistics_match_hand_computed_values(spark):
    cases = {
        "A b é.\n \nA b é.\n#1\u00a0<x>": (7, 14, 3, 7, 2, 6, 6, 3, 1, 2),
        "a a a a": (4, 4, 0, 4, 0, 4, 4, 1, 0, 0),
        "a a a": (3, 3, 0, 3, 0, 3, 0, 1, 0, 0),
        "ab " * 400_000: (400_000, 800_000, 0, 800_000, 0, 400_000, 400_000, 1, 0, 0),
        **dict.fromkeys([" \t\n\v\f\r", "", None], (0,) * len(STATISTIC_COLUMNS)),
    }
    stats_df = with_text_statistics(make_documents(spark, list(cases) * 2))
    assert_same_rows(stats_df.select(*STATISTIC_COLUMNS), list(cases.values()) * 2)


def test_label_model_learns_accuracies_unsupervised_and_beats_all_rules_pass_baseline(
    spark,
):
    rng = np.random.default_rng(7)
    accuracies = np.array([0.95, 0.9, 0.85, 0.7, 0.55])
    vote_rates = [0.9, 0.5, 0.7, 1, 0.8]
    labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    shape = len(labels), len(accuracies)
    votes = (
        labels[:, None]
        * np.where(rng.random(shape) < accuracies, 1, -1)
        * (rng.random(shape) < vote_rates)
    )
    votes_df = spark.createDataFrame(
        list(enumerate(votes.tolist())), "doc_id INT, votes ARRAY<INT>"
    )

    model = fit_label_model(
        votes_df, [Rule(f"rule_{i}", "false", "false") for i in range(len(accuracies))]
    )
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)
    posterior = np.array(
        collect_column(
            votes_df.selectExpr("doc_id", f"{model.posterior('votes')} AS p"), "p"
        )
    )
    joint_good, joint_bad = (
        prior
        * np.select(
            [votes == label, votes == -label], [accuracy, 1 - accuracy], 1
        ).prod(axis=1)
        for label, prior, accuracy in [
            (1, model.good_share, model.accuracy_on_good),
            (-1, 1 - model.good_share, model.accuracy_on_bad),
        ]
    )
    assert posterior == pytest.approx(joint_good / (joint_good + joint_bad))
    assert (
        np.mean((posterior >= 0.5) == (labels > 0))
        > 0.9
        > np.mean((votes >= 0).all(axis=1) == (labels > 0))
    )


def test_correlated_abstentions_in_clean_corpus_are_not_classified_as_bad(spark):
    votes_df = spark.range(1_000_000).selectExpr(
        "IF(id % 200 = 0, array(0, 0, 1, 1), array(1, 1, 1, 1)) AS votes"
    )
    model = fit_label_model(votes_df, [Rule(name, "false", "false") for name in "abcd"])
    assert (
        votes_df.distinct().selectExpr(f"min({model.posterior('votes')})").first()[0]
        > 0.5
    )


def test_tolerates_single_negative_vote_but_enforces_base_thresholds(spark):
    rng = random.Random(8)
    sentences = [" ".join(random_words(rng, 60)) + "." for _ in range(40)]
    cases = {
        **dict.fromkeys(sentences, True),
        **{sentence.replace(" ", "### "): False for sentence in sentences[:8]},
        sentences[0].rstrip("."): True,
        f"{sentences[0]} {sentences[0]}": False,
        **dict.fromkeys(["Too short.", "", None], False),
    }
    docs = with_clashing_columns(make_documents(spark, cases)).selectExpr(
        "*", "'old' AS votes", "'old' AS kept"
    )
    scored_df = score_quality(
        docs, carry=["doc_id", "votes", "kept", *CLASHING_COLUMNS]
    )
    assert collect_column(scored_df, "kept") == list(cases.values())
    assert_clashing_columns_preserved(scored_df)


def test_handles_empty_table_and_rejects_too_many_rules(spark):
    assert score_quality(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="rules"):
        score_quality(
            make_documents(spark, []),
            rules=[Rule("same", "false", "false")] * (MAX_RULES + 1),
        )


def test_quality_verdicts_matches_reference_sql_and_labels(spark, data_dir):
    verdicts_df = quality_verdicts(spark, data_dir)
    assert_matches_sql(
        verdicts_df.drop("kept", "p_good"), data_dir, statements.QUALITY_COUNTS
    )
    labelled = verdicts_df.toPandas().merge(sql_frame(data_dir, "labels"))
    assert not labelled[labelled["base_failed"]]["kept"].any()
    retention_rates = (
        labelled[~labelled["base_failed"]].groupby("quality")["kept"].mean()
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.05
