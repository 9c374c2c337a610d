"""Streaming queries for fieldwork, each run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from ratingshift.sources.scratch import new_scratch_path
from ratingshift.streaming import fieldwork


def stream_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score replacement-wave responses as they arrive and append their change scores, deduplicated by response."""
    return fieldwork.replacement_changes(spark, data_dir).catch_up(
        new_scratch_path(spark, "fact-rows")
    )


def stream_change_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each site's mean change and its standard error as analysis rows arrive."""
    return fieldwork.change_means(spark, data_dir).catch_up(
        new_scratch_path(spark, "change-means")
    )


def stream_daily_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track attention-check pass rates per day and scenario, handling late and duplicate responses."""
    return fieldwork.daily_attention(spark, data_dir).catch_up(
        new_scratch_path(spark, "daily-attention")
    )


def stream_design_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable participants per design cell across both waves to track how many remain to be recruited."""
    return fieldwork.design_cell_counts(spark, data_dir).catch_up(
        new_scratch_path(spark, "cell-counts")
    )
