"""Tests that every query with an exact result matches its SQL definition."""

import pytest

from invoicemill.catalog import discover_queries
from invoicemill.definitions import load_definition, has_definition
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_definition(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_matches_sql_on_sample_tables_with_different_session_config(
    spark, foreign_session, small_dataset, name
):
    assert_matches_sql(
        QUERIES[name](spark, small_dataset), load_definition(name), small_dataset
    )


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_matches_sql_on_edge_cases_with_hot_keys(
    spark, as_if_large, awkward_dataset, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dataset), load_definition(name), awkward_dataset
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dataset, name):
    result_df = QUERIES[name](spark, empty_dataset)
    if name in QUERIES_WITH_DEFINITIONS:
        assert_matches_sql(result_df, load_definition(name), empty_dataset)
    else:
        assert result_df.isEmpty()
