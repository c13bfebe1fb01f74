"""Check that every query expressible in SQL returns exactly the same rows as its SQL statement."""

import pytest

from tallyworks.catalog import QUERIES
from tallyworks.plain_sql import load_statement, list_statement_names
from tests.support import assert_same_rows, run_sql, side_by_side

SETUPS = {
    "typical": ("spark", "small_tables"),
    "awkward": ("strained", "awkward"),
    "empty": ("spark", "empty"),
}


@pytest.fixture(scope="module", params=SETUPS)
def results(request):
    session, data_dir = map(request.getfixturevalue, SETUPS[request.param])
    with side_by_side(
        request, lambda name: QUERIES[name](session, data_dir).toArrow()
    ) as futures:
        yield data_dir, futures


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_sql_statement(results, name):
    data_dir, futures = results
    assert_same_rows(futures[name].result(), run_sql(data_dir, load_statement(name)))


def test_every_statement_returns_rows_for_edge_case_tables(awkward):
    assert [
        name
        for name in list_statement_names()
        if not run_sql(awkward, load_statement(name)).num_rows
    ] == []
