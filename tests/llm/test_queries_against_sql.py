"""Test that corpus queries with exact results match their reference SQL."""

import pytest

from reachledger.llm import queries, queries_sql
from tests.support import assert_same_table, run_sql

STATEMENTS = {
    queries.archived_pages: queries_sql.ARCHIVED_PAGES_SQL,
    queries.near_duplicate_documents: queries_sql.NEAR_DUPLICATE_CLASSES_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_table(
        query(spark, sample_dir).toArrow(), run_sql(sample_dir, STATEMENTS[query])
    )
