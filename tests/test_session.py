"""Tests for Spark session settings and concurrent step execution."""

import threading

from ratingshift.session import (
    MAX_PARTITIONS,
    run_concurrently,
    default_settings,
    get_shuffle_settings,
)

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def test_shuffle_partitions_scale_with_input_size(spark):
    partition_counts = [
        int(get_shuffle_settings(spark, size)[SHUFFLE_PARTITIONS_SETTING])
        for size in (0, 2**40, 2**50)
    ]
    assert partition_counts == [
        spark.sparkContext.defaultParallelism,
        2**15,
        MAX_PARTITIONS,
    ]


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    original_value = spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    with default_settings(
        spark,
        {SHUFFLE_PARTITIONS_SETTING: "77", "spark.sql.files.maxRecordsPerFile": "5"},
    ):
        assert (
            spark.conf.get(SHUFFLE_PARTITIONS_SETTING),
            spark.conf.get("spark.sql.files.maxRecordsPerFile"),
        ) == (original_value, "5")
    assert (
        spark.conf.get(SHUFFLE_PARTITIONS_SETTING),
        spark.conf.get("spark.sql.files.maxRecordsPerFile"),
    ) == (original_value, "0")


def test_steps_run_concurrently_with_isolated_local_properties(spark):
    start_barrier = threading.Barrier(2, timeout=30)

    def run_step(name):
        spark.sparkContext.setLocalProperty("step", name)
        start_barrier.wait()
        return spark.sparkContext.getLocalProperty("step")

    assert run_concurrently(
        spark, {1: lambda: run_step("a"), 2: lambda: run_step("b")}
    ) == {1: "a", 2: "b"}
