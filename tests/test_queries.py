"""Check each built-in query against its reference SQL statement, where one is defined."""

import pytest

from cellworks.queries import files, indexes, models, scans, search, words, writes
from tests.support import assert_matches_sql

CASES = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()), statement, id=name.lower()
    )
    for module in (files, indexes, models, scans, search, words, writes)
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_matches_sql_on_campus_data(spark, small_dir, query, statement):
    assert_matches_sql(query(spark, small_dir), small_dir, statement)


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_matches_sql_on_edge_cases(spark, odd_dir, query, statement):
    assert_matches_sql(query(spark, odd_dir), odd_dir, statement)
