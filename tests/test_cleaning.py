"""Tests for response cleaning, using synthetic responses and hand-computed expected results."""

from dataclasses import replace

import pytest

from ratingshift.operators import flow
from ratingshift.operators.waves import union_waves
from ratingshift.plans.exp1_analysis import Exp1Analysis
from ratingshift.plans.exp2_analysis import CorrectedExp2Analysis, Exp2Analysis
from ratingshift.plans.inputs import clean_exp1, clean_exp2
from ratingshift.queries import exp1_responses, exp2_responses, exports
from ratingshift.sources.schemas import SchemaError
from ratingshift.studies import EXP1, EXP2
from tests.compare import assert_same_rows, sql_frame
from tests.exports import (
    CODEBOOK,
    exp1_response,
    exp1_story,
    exp2_response,
    exp2_story,
    write_data_folder,
)


def test_keeps_valid_story_and_drops_invalid_stories(spark, tmp_path):
    cells = {
        **exp1_story(1, "b", baseline=4, push=6),
        **{"s1b_rate_1": "-1", "s1b_rate_5": "7"},
        **{f"push_b_rate_{item}": "3" for item in (2, 6, 10, 14)},
        **{**exp1_story(2, "r", 4, 6), "base_attention_2": "0"},
        **{**exp1_story(3, "e", 4, 6), "push_attention_3": None},
        **{
            **exp1_story(4, "c", 4, 6),
            **{f"push_c_rate_{item}": "-1" for item in (4, 8, 12, 16)},
        },
        **{f"pas_rate_{item}": "5 - Agree" for item in range(1, 18)},
        "fl_419_do": "FL_R|FL_B|FL_C|FL_E",
    }
    facts_df = clean_exp1(
        spark,
        write_data_folder(tmp_path, exp1_export=[exp1_response("ann", **cells)] * 3),
    ).fact_table()

    assert_same_rows(
        facts_df.select("measured_dimension", "delta"),
        [("R", 1), ("C", 2), ("E", 2), ("S", -1)],
    )
    story_df = facts_df.select(
        "scenario", "scenario_num", "scenario_order", "pas_sum", "original_sample"
    ).distinct()
    assert story_df.collect() == [("S", 1, "second", 73, "YES")]
    totals_df = Exp1Analysis(facts_df).summed_scores.select(
        "baseline_score", "final_score", "change_score"
    )
    assert totals_df.collect() == [(17, 21, 4)]


def test_identical_ratings_have_nonzero_change_unless_baseline_is_corrected(
    spark, tmp_path
):
    input_dir = write_data_folder(
        tmp_path,
        exp2_export=[exp2_response("bo", **exp2_story(5, "t", baseline=4, push=4))],
    )
    facts_df = clean_exp2(spark, input_dir).fact_table()
    columns = ("social_scenario", "baseline_score", "final_score", "change_score")

    assert [row.delta for row in facts_df.collect()] == [0] * 5
    assert Exp2Analysis(facts_df).totals.select(*columns).collect() == [(1, 16, 20, 4)]
    assert CorrectedExp2Analysis(facts_df).totals.select(*columns).collect() == [
        (1, 20, 20, 0)
    ]
    assert Exp2Analysis(facts_df).valence_counts().collect() == [("UP", "negative", 1)]


def test_each_exclusion_rule_drops_matching_responses(spark, tmp_path):
    story = exp2_story(2, "b", 3, 5)

    def make_response(name, **overrides):
        return exp2_response(name, **{**story, **overrides})

    first_wave = {
        "used": [
            make_response("a"),
            make_response("b", t_scenario="-1"),
            make_response("c", exclude_flag=" N\t"),
        ],
        "excluded": [
            make_response("d", exclude_flag="n"),
            make_response("e", exclude_flag=None, participant_id="a"),
        ],
        "faulty_story": [
            make_response("f", t_scenario="1.0"),
            make_response("g", t_scenario="NA"),
        ],
        "inattentive": [make_response("h", push_attention_2="-1")],
        "no_id": [make_response("i", participant_id="-1")],
        "shared_id": [
            make_response("j"),
            make_response("k", participant_id="twin"),
            make_response("l", participant_id=" twin"),
        ],
        "no_complete_story": [
            make_response("m", base_attention_2="0", base_attention_3="1")
        ],
    }
    replacement_wave = {
        "used": [make_response("n", t_scenario="1")],
        "shared_id": [make_response("j")],
    }
    waves = {"exp2_export": first_wave, "exp2_replacement": replacement_wave}
    input_dir = write_data_folder(
        tmp_path, **{name: sum(wave.values(), []) * 2 for name, wave in waves.items()}
    )

    expected = [
        (name, row["response_id"], 2, disposition, int(disposition == "used"))
        for name, wave in waves.items()
        for disposition, rows in wave.items()
        for row in rows
    ]
    assert_same_rows(exports.response_dispositions(spark, input_dir), expected)
    cleaned = clean_exp2(spark, input_dir)
    assert sorted(
        row.participant_id for row in cleaned.fact_table().collect()
    ) == sorted("abcn" * 5)
    assert sorted(row.response_id[-1] for row in cleaned.set_aside().collect()) == list(
        "ijjkl"
    )


def test_pairing_keeps_repeated_scenarios_and_unmatched_push_scores(spark, tmp_path):
    inattentive_story = {**exp2_story(3, "r", 1, 1), "push_attention_3": "0"}
    cells = {
        **exp2_story(1, "b", 2, 6),
        **exp2_story(2, "b", 5, 6),
        **inattentive_story,
    }
    pairs_df = exp2_responses.paired_phase_scores(
        spark, write_data_folder(tmp_path, exp2_export=[exp2_response("a", **cells)])
    )
    assert_same_rows(
        pairs_df.where("measured_dimension = 'E'").select(
            "scenario", "scenario_num", "push", "delta"
        ),
        [("B", 1, 6, 4), ("B", 2, 6, 1), ("R", None, 1, None)],
    )


@pytest.mark.parametrize(
    ("up", "down", "keeping_unknown_ids", "dropping_unknown_ids"),
    [
        ("FL_R|FL_B", None, "RB", "RB"),
        ("FL_R|FL_B|FL_C", "FL_E|FL_404", "EC", "EBC"),
        ("FL_R|FL_B", "|-1", "B", "RB"),
        ("B|FL_R|FL_R| FL_C", "NA", "BR", "R"),
        ("x|x|x|x|x|FL_B", None, "", ""),
        (None, None, "", ""),
    ],
)
def test_parses_display_order_strings(
    spark, up, down, keeping_unknown_ids, dropping_unknown_ids
):
    codebook = {f"FL_{letter}": letter for letter in "BRECT"}
    df = spark.createDataFrame(
        [(up, down, down)], "fl_419_do STRING, fl_426_do STRING, fl_745_do STRING"
    )
    letter_exprs = (
        flow.shown_letters(design, flow.shown_sequence(design, codebook))
        for design in (EXP1, EXP2)
    )
    assert df.selectExpr(*letter_exprs).first() == (
        keeping_unknown_ids,
        dropping_unknown_ids,
    )


def test_wide_tables_decode_display_order_and_column_names(spark, tmp_path):
    up = "FL_R|FL_B|FL_C|FL_E|FL_T"
    down = "FL_E|FL_404"
    codebook = [
        *CODEBOOK,
        {"line_no": 9, "flow_id": "fl_2000_do", "flow_key": "branch"},
    ]
    exp1_row = exp1_response("a", fl_419_do=up, fl_426_do=down, fl_2000_do=" FL_B")
    exp2_row = exp2_response(
        "b",
        **exp2_story(2, "b", 3, 5),
        fl_419_do=up,
        fl_745_do=down,
        r="shown",
        t="shown",
    )
    input_dir = write_data_folder(
        tmp_path,
        exp1_export=[exp1_row] * 2,
        exp2_export=[exp2_row],
        exp1_codebook=codebook,
    )

    wide_df = exp1_responses.exp1_masked_wide_table(spark, input_dir)
    columns = "branch up_1 up_2 up_3 up_4 down_1 down_2 down_3 e b c r".split()
    assert wide_df.select(columns).collect() == [
        ("B", *"RBCE", "E", "FL_404", None, "first", None, "third", None)
    ]
    assert not {
        "fl_419_do",
        "fl_426_do",
        "fl_2000_do",
        "up_5",
        "shown",
        "branches",
    } & set(wide_df.columns)
    wide_df = exp2_responses.exp2_masked_wide_table(spark, input_dir)
    columns = "up_5 down_1 down_2 e b c r t".split()
    assert wide_df.select(columns).collect() == [
        ("T", "E", None, "first", "second", "third", None, "fifth")
    ]


def test_position_word_returns_ordinals_beyond_tenth(spark):
    design = replace(EXP2, letters=tuple("ABCDEFGHIJKLMNOPQRSTUVW"))
    ordinals = (
        spark.range(1, 24)
        .selectExpr(flow.position_word(design, "int(id)"))
        .toPandas()
        .iloc[:, 0]
        .tolist()
    )
    assert ordinals[9:13] + ordinals[-4:] == [
        "tenth",
        "11th",
        "12th",
        "13th",
        "20th",
        "21st",
        "22nd",
        "23rd",
    ]


def test_codebook_keeps_first_entry_per_flow_id_even_if_null(spark, monkeypatch):
    codebook_df = spark.createDataFrame(
        [(3, "a", "late"), (1, " a ", "NA"), (2, None, "spare"), (4, "b", " x")],
        "line_no BIGINT, flow_id STRING, flow_key STRING",
    )
    assert flow.load_codebook(codebook_df) == {"a": None, "b": "x"}
    assert_same_rows(
        flow.codebook_entries(codebook_df), [("a", None, 2, True), ("b", "x", 1, False)]
    )
    monkeypatch.setattr(flow, "LONGEST_CODEBOOK", 1)
    with pytest.raises(ValueError, match="at most 1 ids"):
        flow.load_codebook(codebook_df)


def test_decoded_column_names_do_not_collide(spark):
    df = spark.createDataFrame([], "id INT, f1 INT, f2 INT, f3 INT, f4 INT")
    renamed_df = flow.decode_column_names(
        df, df.columns, {"f1": "branch", "f2": "Branch", "f3": "ID", "f4": None}
    )
    assert renamed_df.columns == ["id", "branch", "f2", "f3", "f4"]


def test_union_waves_rejects_mismatched_column_types(spark):
    with pytest.raises(SchemaError, match="site is string in wave late"):
        union_waves(
            {
                "early": spark.sql("SELECT 1 AS site"),
                "late": spark.sql("SELECT '1' AS site"),
            }
        )


@pytest.mark.parametrize(
    ("query", "design", "items", "overview"),
    [
        (
            exp1_responses.exp1_masked_wide_table,
            EXP1,
            "exp1_long_items",
            "exp1_clean_export",
        ),
        (
            exp2_responses.exp2_masked_wide_table,
            EXP2,
            "exp2_long_items",
            "exp2_clean_waves",
        ),
    ],
    ids=["exp1", "exp2"],
)
def test_wide_table_matches_unmasked_ratings(
    spark, small_dir, query, design, items, overview
):
    wide_pdf = query(spark, small_dir).toPandas()
    long_pdf = sql_frame(small_dir, items)
    unmasked_pdf = long_pdf[~long_pdf["masked"]] if "masked" in long_pdf else long_pdf
    assert_same_rows(
        wide_pdf.melt("response_id", design.rating_columns)
        .dropna()
        .itertuples(index=False),
        unmasked_pdf[["response_id", "column_name", "rating"]].itertuples(index=False),
    )
    passthrough_columns = ["response_id", "participant_id", "push_direction"]
    assert_same_rows(
        wide_pdf[passthrough_columns].to_numpy(),
        sql_frame(small_dir, overview)[passthrough_columns].to_numpy(),
    )
