"""Test that every job with a SQL equivalent returns the same result as its SQL statement."""

import pytest

from homestage.jobs import all_jobs
from homestage.statements import load_statement, list_statement_names
from tests.support.frames import assert_same_rows, query_duckdb


@pytest.mark.parametrize("name", list_statement_names())
def test_job_matches_sql_statement(spark, data_dir, name):
    expected = query_duckdb(data_dir, load_statement(name))
    actual_df = all_jobs()[name](spark, data_dir)
    assert expected
    assert actual_df.columns == list(expected[0])
    assert_same_rows(actual_df, expected)
