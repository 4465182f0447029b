"""Tests that each query with reference SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfmark.queries.registry import all_queries, get_reference_sql
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["awkward", "sample"])
def comparisons(request, spark):
    """Run the selected comparisons for one warehouse concurrently, since small queries leave most cores idle."""
    warehouse = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, warehouse),
            warehouse,
            get_reference_sql(QUERIES_WITH_SQL[name]),
        )

    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
