"""Streaming queries for an ongoing study. They reuse the cleaning and scoring expressions of the batch jobs."""

from pyspark.sql import SparkSession

from ratingshift.functions.cells import leading_date
from ratingshift.functions.sql import with_columns, literal, aliased_columns
from ratingshift.operators.attention import story_passed
from ratingshift.operators.changes import build_fact_rows
from ratingshift.operators.reshape import explode_records
from ratingshift.operators.summaries import mean_and_se, round_columns
from ratingshift.plans import exp1_cleaning, exp2_cleaning
from ratingshift.plans.inputs import read_codebook
from ratingshift.sources.schemas import (
    EXP1_EXPORT,
    EXP2_ARCHIVE,
    EXP2_CODEBOOK,
    EXP2_REPLACEMENT,
)
from ratingshift.streaming.arrivals import deduplicate_stream, read_table_stream
from ratingshift.streaming.sinks import AppendOnlyTable, UpsertTable
from ratingshift.studies import EXP1, EXP2


def replacement_changes(spark: SparkSession, data_dir: str) -> AppendOnlyTable:
    """Score and deduplicate replacement-wave responses, producing one row per response, story and measured dimension.

    Shared ids can only be identified once all data has arrived, so each response is processed independently.
    """
    wave_streams = {
        exp2_cleaning.REPLACEMENT_WAVE: read_table_stream(
            spark, data_dir, EXP2_REPLACEMENT
        )
    }
    scored_df = exp2_cleaning.clean(
        wave_streams, read_codebook(spark, data_dir, EXP2_CODEBOOK)
    ).scored()
    facts_df = build_fact_rows(deduplicate_stream(scored_df, ["response_id"]), EXP2)
    return AppendOnlyTable(
        facts_df.select(
            *(
                "response_id",
                "participant_id",
                "site_id",
                "scenario",
                "scenario_num",
                "measured_dimension",
            ),
            *("agent", "push_direction", "scenario_order", "delta", "change_magnitude"),
        )
    )


def change_means(spark: SparkSession, data_dir: str) -> UpsertTable:
    """Track the mean change and its standard error per site, direction and measured dimension."""
    key_cols = ("site_id", "push_direction", "measured_dimension")
    facts_df = read_table_stream(
        spark,
        data_dir,
        EXP2_ARCHIVE,
        unused=set(EXP2_ARCHIVE.columns) - {*key_cols, "delta"},
    )
    means_df = mean_and_se(facts_df, "delta", key_cols, "mean_delta")
    return UpsertTable(round_columns(means_df, "mean_delta", "se"), key_cols)


def daily_attention(spark: SparkSession, data_dir: str) -> UpsertTable:
    """Track the attention check pass rate of finished responses per start date and story."""
    finished_df = exp1_cleaning.filter_finished_responses(
        read_table_stream(spark, data_dir, EXP1_EXPORT, unused=EXP1.rating_columns)
    )
    check_exprs = {
        f"passed_{story}": story_passed(EXP1, story) for story in EXP1.stories
    }
    checks_df = finished_df.select(
        "response_id",
        *aliased_columns(start_day=leading_date("start_date"), **check_exprs),
    )
    responses_df = deduplicate_stream(
        checks_df.filter("start_day IS NOT NULL"), ["response_id"]
    )
    stories_df = explode_records(
        responses_df,
        ["start_day"],
        ({"story": literal(story), "ok": f"passed_{story}"} for story in EXP1.stories),
    )
    counts_df = stories_df.groupBy("start_day", "story").agg(
        *aliased_columns(responses="count(*)", passed="count_if(ok)")
    )
    return UpsertTable(
        with_columns(counts_df, pass_rate="passed / responses"), ("start_day", "story")
    )


def design_cell_counts(spark: SparkSession, data_dir: str) -> UpsertTable:
    """Track each wave's usable response count and the exact distinct participant count per agent and direction."""
    key_cols = ("agent", "push_direction")
    wave_streams = {
        wave: read_table_stream(spark, data_dir, table, unused=EXP2.rating_columns)
        for wave, table in exp2_cleaning.WAVE_TABLES.items()
    }
    # Explode each response into a response id row and a participant id row. Deduplicating and counting these gives
    # both distinct counts from one state store, without collecting a set per design cell.
    ids_df = explode_records(
        exp2_cleaning.clean(wave_streams, codebook={}).responses,
        key_cols,
        [
            {"kind": "wave", "id": "response_id"},
            {"kind": "'participant'", "id": "participant_id"},
        ],
    )
    distinct_ids_df = deduplicate_stream(
        ids_df.filter("id IS NOT NULL"), [*key_cols, "kind", "id"]
    )
    response_count_exprs = {
        f"{wave}_responses": f"count_if(kind = {literal(wave)})"
        for wave in wave_streams
    }
    counts_df = distinct_ids_df.groupBy(*key_cols).agg(
        *aliased_columns(
            **response_count_exprs, participants="count_if(kind = 'participant')"
        )
    )
    return UpsertTable(counts_df, key_cols)
