"""Per-site report tests on tiny synthetic sites: single-level factors, constant ratings, missing rows and null conditions."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from ratingshift.queries.exp2_results import exp2_report_by_site
from ratingshift.studies import EXP2
from tests.compare import sql_frame
from tests.exports import write_data_folder


def make_site_rows(rng: random.Random, site_id: int) -> list[dict]:
    agents = rng.choice(
        [["dog"], ["dog", "robot"], ["dog", "robot", "person", "Cat", None]]
    )
    directions = rng.choice([["UP"], ["UP", "DOWN"], ["UP", "DOWN", None]])
    num_stories = rng.choice([1, 2, 5])
    num_dimensions = rng.choice([1, 3, 5])
    noise_rate = rng.choice([0, 0.05, 1])
    rows = []
    for i in range(rng.choice([9, 10, 14])):
        default_total = rng.randrange(22)
        participant = {
            "participant_id": f"p{i}",
            "site_id": site_id,
            "agent": rng.choice(agents),
            "push_direction": rng.choice(directions),
            "experience": rng.choice([1.0, 2.5, None]),
            "knowledge": 3.0,
        }
        for scenario_num, letter, position in zip(
            range(1, num_stories + 1), EXP2.letters, EXP2.positions, strict=False
        ):
            scores = {
                column: (
                    rng.randrange(22) if rng.random() < noise_rate else default_total
                )
                / 3
                for subscale in EXP2.subscales
                for column in (subscale.score, subscale.push_score)
            }
            scenario = {
                "scenario": letter,
                "pushed_dimension": letter,
                "scenario_num": scenario_num,
                "scenario_order": position,
            }
            for subscale in rng.sample(EXP2.subscales, num_dimensions):
                delta = scores[subscale.push_score] - scores[subscale.score]
                change = {
                    "measured_dimension": subscale.letter,
                    "delta": delta,
                    "change_magnitude": abs(delta),
                }
                rows.append({**participant, **scenario, **scores, **change})
    return rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(5)
    rows = [row for site_id in range(150) for row in make_site_rows(rng, site_id)]
    return write_data_folder(tmp_path_factory.mktemp("sites"), exp2_archive=rows)


@pytest.fixture(scope="module")
def report(spark, folder):
    return exp2_report_by_site(spark, folder).collect()


def test_results_are_finite_or_null_with_unique_keys(report):
    assert all(row.result is None or math.isfinite(row.result) for row in report)
    assert all(
        0 < row.result <= 1
        for row in report
        if row.statistic in ("p", "p_adj") and row.result is not None
    )
    assert len({row[:4] for row in report}) == len(report)
    assert {"dog|experience|1", "dog|experience|2.5", "NA|negative"} <= {
        row.row_key for row in report
    }


def test_model_is_fitted_only_for_sites_with_estimable_designs(folder, report):
    expected = set()
    for site_id, site_pdf in sql_frame(folder, "exp2_archive").groupby("site_id"):
        valid_pdf = site_pdf.dropna(subset="agent")
        cell_dummies = pd.get_dummies(
            valid_pdf["agent"] + valid_pdf["measured_dimension"]
        )
        is_full_rank = (
            cell_dummies.shape[1]
            == valid_pdf["agent"].nunique() * valid_pdf["measured_dimension"].nunique()
        )
        design_matrix = np.hstack(
            [cell_dummies, pd.get_dummies(valid_pdf["participant_id"])]
        ).astype(float)
        residuals = (
            valid_pdf["change_magnitude"]
            - design_matrix
            @ np.linalg.lstsq(design_matrix, valid_pdf["change_magnitude"], 1e-10)[0]
        )
        if (
            site_pdf["participant_id"].nunique() >= 10
            and is_full_rank
            and residuals @ residuals > 1e-12
        ):
            expected.add(site_id)
    assert 20 < len(expected) < 130
    assert {
        row.site_id for row in report if row.section == "exp2_subscale_model"
    } == expected
