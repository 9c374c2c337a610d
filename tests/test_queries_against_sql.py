"""Check that every query with a SQL equivalent returns the same rows as its reference SQL."""

import pytest

from ratingshift.operators.flow import codebook_entries
from ratingshift.operators.reshape import union_with_label
from ratingshift.queries import sql
from ratingshift.queries.catalog import QUERIES
from ratingshift.sources.schemas import EXP1_CODEBOOK, EXP2_CODEBOOK
from ratingshift.sources.tables import read_table
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in sql.list_statements()]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, sql.load_statement(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_both_experiments",
        "exp2_baseline_chart",
        "factor_level_codes",
        "replacement_wave_upsert",
        "response_dispositions",
        "site_average_ranks",
    ],
)
def test_large_table_paths_match_reference_sql(spark, small_dir, as_if_huge, name):
    assert_matches_sql(
        QUERIES[name](spark, small_dir), small_dir, sql.load_statement(name)
    )


def test_codebook_entries_match_reference_sql(spark, data_dir):
    tables = {1: EXP1_CODEBOOK, 2: EXP2_CODEBOOK}
    entries = {
        experiment: codebook_entries(read_table(spark, data_dir, table))
        for experiment, table in tables.items()
    }
    assert_matches_sql(
        union_with_label("experiment", entries),
        data_dir,
        sql.load_statement("flow_meanings"),
    )
