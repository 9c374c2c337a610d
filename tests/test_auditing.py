"""Tests for shuffles and cross-partition row comparison in the analysis table audit, using synthetic rows."""

import io
import re
from contextlib import redirect_stdout

import pytest

from ratingshift.operators import auditing
from ratingshift.plans.exp2_cleaning import ATTRIBUTES
from ratingshift.sources.schemas import EXP2_ARCHIVE
from ratingshift.studies import EXP2
from tests.compare import assert_same_rows


@pytest.fixture
def facts(spark):
    scores = {
        column: 0.0
        for subscale in EXP2.subscales
        for column in (subscale.score, subscale.push_score)
    }
    story_rows = [
        {**scores, "measured_dimension": letter, "delta": 0.0, "change_magnitude": 0.0}
        for letter in EXP2.letters
    ]
    overrides_by_id = {
        "signed zero": {"reliable_score": -0.0, "delta": -0.0},
        "renamed": {"delta_name": "other"},
        "moved": {"site_id": 2},
        "rescored": {"reliable_score": 1e-12},
        None: {"reliable_score": None, "measured_dimension": "C"},
    }
    rows = [
        {**row, "participant_id": name}
        for name, overrides in overrides_by_id.items()
        for row in [*story_rows, story_rows[0] | overrides]
    ]
    return spark.createDataFrame(rows[::2] + rows[1::2], EXP2_ARCHIVE.schema)


def test_scores_are_shuffled_only_once(facts):
    with redirect_stdout(io.StringIO()) as plan_output:
        auditing.audit_participants(facts, EXP2, ATTRIBUTES).explain("formatted")
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput \[(\d+)\]: \[(.*)\]",
        plan_output.getvalue(),
        re.MULTILINE,
    )
    assert (
        sum(
            int(num_columns) >= len(facts.columns) or "_score" in columns
            for num_columns, columns in exchanges
        )
        == 1
    )


def test_rows_are_compared_by_value_across_tasks(facts, monkeypatch):
    monkeypatch.setattr(auditing, "ROWS_PER_TASK", 1)
    expected = [
        ("signed zero", 6, 1, 1, 0, 0, 1, 0, False),
        ("renamed", 6, 0, 1, 0, 0, 1, 0, True),
        ("moved", 6, 0, 1, 0, 0, 2, 0, False),
        ("rescored", 6, 0, 1, 0, 1, 1, 0, False),
        (None, 6, 0, 1, 0, 1, 1, 0, False),
    ]
    assert_same_rows(auditing.audit_participants(facts, EXP2, ATTRIBUTES), expected)
