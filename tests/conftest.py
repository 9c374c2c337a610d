"""Fixtures for the shared Spark session and the sample tables under ``TEST_DATA_DIR``."""

import os
from pathlib import Path

import pytest

from ratingshift.operators import joins, quantiles, ranks
from ratingshift.session import build_session, default_settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_folder(name: str) -> str:
    folder = Path(os.environ["TEST_DATA_DIR"], name)
    if name == "odd" and not folder.is_dir():
        pytest.skip("There is no copy of the tables with extra nulls and repeats")
    return str(folder)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request):
    return get_sample_folder(request.param)


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force small tables through the code paths used for very large tables."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(joins, "HOT_KEYS", 5)
    monkeypatch.setattr(ranks, "WINDOW_ROWS", 10)
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 40)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
