"""Test decontamination against a brute-force reference. The documents and benchmark items are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingshift.llm import decontamination, statements, window_filter
from ratingshift.llm.decontamination import (
    OverlapThreshold,
    decontaminate,
    find_contamination,
)
from ratingshift.llm.queries import benchmark_overlaps
from ratingshift.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_matches_sql
from tests.llm.tables import (
    assert_clashing_columns_preserved,
    collect_column,
    make_documents,
    get_plan_operators,
    with_clashing_columns,
)

BENCHMARK_TEXT = "one two three four five six seven eight nine ten eleven twelve"
FILLER = "and so on " * 10


def make_benchmark(spark, *items):
    return spark.createDataFrame(list(items), "item_id BIGINT, text STRING")


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text("ab", max_size=12), max_size=5),
    st.text("aabbc", max_size=40),
    st.builds(OverlapThreshold, st.integers(1, 6), st.sampled_from([0.5, 1.0])),
)
def test_suffix_automaton_matches_brute_force(items, text, threshold):
    expected_hits = {
        (str(item_id), position)
        for item_id, item in enumerate(items)
        for width in [threshold.window(len(item))]
        for start in range(len(text) - width + 1)
        if text[start : start + width] in item
        for position in range(start, start + width)
    }
    automaton = SuffixAutomaton(
        [(str(item_id), item) for item_id, item in enumerate(items)], threshold.window
    )
    spans, matched_ids = automaton.search(text)
    assert [position for span in spans for position in range(*span)] == sorted(
        {position for _, position in expected_hits}
    )
    assert matched_ids == {item_id for item_id, _ in expected_hits}


def test_handles_case_punctuation_short_items_nulls_and_duplicates(spark):
    benchmark_df = make_benchmark(
        spark,
        (10, BENCHMARK_TEXT),
        (10, BENCHMARK_TEXT),
        (9, "Été 42"),
        (None, "nameless"),
        (1, None),
        (2, " ?! "),
    )
    reformatted_text = (
        "🙂 TWO,three-four_five six\nseven eight nine ten eleven! Été 42 été 42"
    )
    cases = {
        reformatted_text: (15, 12, ["10", "9"], [(2, 61, 1, 13)]),
        "one two three four five six seven eight nine": (9, 0, [], []),
        "nameless": (1, 1, [""], [(0, 8, 0, 1)]),
        "x " * 500_000
        + BENCHMARK_TEXT: (
            500_012,
            12,
            ["10"],
            [(1_000_000, 1_000_000 + len(BENCHMARK_TEXT), 500_000, 500_012)],
        ),
        "": (0, 0, [], []),
        None: (0, 0, [], []),
    }
    docs = with_clashing_columns(make_documents(spark, list(cases) * 2)).selectExpr(
        "*", "'old' AS n_hit"
    )
    result_df = find_contamination(docs, benchmark_df)
    findings_df = result_df.selectExpr(
        "doc_id", "struct(n_words, n_hit, item_ids, spans) AS findings"
    )
    assert collect_column(findings_df, "findings") == list(cases.values()) * 2
    assert_clashing_columns_preserved(result_df)
    assert "Exchange" not in get_plan_operators(result_df)


def test_decontaminate_removes_all_contaminated_spans(spark):
    halves = "one two three four five six", "seven eight nine ten eleven twelve"
    cases = {
        f"{FILLER}é {BENCHMARK_TEXT}. {FILLER}": f"{FILLER}é …. {FILLER}",
        FILLER: FILLER,
        None: None,
        f"mostly {BENCHMARK_TEXT}": "dropped",
        f"{FILLER}{halves[0]} short item {halves[1]}": f"{FILLER}{halves[0]} … {halves[1]}",
    }
    docs = with_clashing_columns(make_documents(spark, cases))
    benchmark_df = make_benchmark(spark, (1, BENCHMARK_TEXT), (2, "short item"))
    cleaned_df = decontaminate(docs, benchmark_df)
    assert not any(
        collect_column(find_contamination(cleaned_df, benchmark_df), "n_hit")
    )
    assert collect_column(cleaned_df, "text") == [
        text for text in cases.values() if text != "dropped"
    ]
    assert cleaned_df.columns == docs.columns


def test_empty_tables(spark):
    assert collect_column(
        find_contamination(
            make_documents(spark, [BENCHMARK_TEXT]), make_benchmark(spark)
        ),
        "n_hit",
    ) == [0]
    assert decontaminate(
        make_documents(spark, []), make_benchmark(spark, (1, BENCHMARK_TEXT))
    ).isEmpty()


@pytest.mark.usefixtures("as_if_huge")
def test_multi_block_benchmark_matches_single_block(spark, monkeypatch):
    rng = random.Random(5)
    benchmark_df = make_benchmark(
        spark, *((i % 9, " ".join(rng.choices("abc", k=6))) for i in range(12))
    )
    texts = [", ".join(rng.choices("abcé", k=50)) for _ in range(40)]
    docs = with_clashing_columns(make_documents(spark, [None, *texts, *texts]))
    single_block_rows = sorted(
        find_contamination(docs, benchmark_df, OverlapThreshold(words=4)).collect()
    )
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60)
    assert (
        sorted(
            find_contamination(docs, benchmark_df, OverlapThreshold(words=4)).collect()
        )
        == single_block_rows
    )


@pytest.mark.parametrize(
    ("most_bits", "most_passed"), [(window_filter.MOST_BITS, 2), (64, 300)]
)
def test_window_filter_has_no_false_negatives(
    spark, monkeypatch, most_bits, most_passed
):
    monkeypatch.setattr(window_filter, "MOST_BITS", most_bits)
    rng = random.Random(6)
    texts = [
        [b"%d" % rng.getrandbits(40) for _ in range(rng.randint(1, 40))]
        for _ in range(600)
    ]
    items, unrelated_texts = texts[:300], texts[300:]
    benchmark_df = make_documents(
        spark, [None, *(b" ".join(item).decode() for item in items)]
    )
    prefilter = window_filter.build_window_filter(
        benchmark_df, bytes.split, OverlapThreshold().window
    )
    assert all(
        prefilter.may_share([b"before", *item[-10:], b"after"]) for item in items
    )
    assert sum(map(prefilter.may_share, [[], *unrelated_texts])) <= most_passed


def test_benchmark_overlaps_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        benchmark_overlaps(spark, data_dir), data_dir, statements.BENCHMARK_OVERLAPS
    )
