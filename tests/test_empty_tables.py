"""Tests that every query runs on empty input tables."""

import pytest

from ratingshift.queries.catalog import QUERIES
from tests.exports import write_data_folder

# One row per experiment, and one per text column of the three exports.
EMPTY_INPUT_ROW_COUNTS = {
    "clean_both_experiments": 2,
    "export_column_profile": 364 + 2 * 478,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("empty"), exp1_codebook=[], exp2_codebook=[]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
