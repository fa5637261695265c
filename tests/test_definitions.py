"""Test that every query with a SQL definition returns the same rows as that definition."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from chronomart.definitions import get_definition, has_definition
from chronomart.gold import queries as gold
from chronomart.identity import queries as identity
from chronomart.marts import queries as marts
from chronomart.plans import recovery, warehouse
from chronomart.quality import queries as quality
from chronomart.sources import queries as sources
from chronomart.streaming import queries as streaming
from chronomart.vault import queries as vault
from tests.support import assert_same_rows, run_sql, to_sorted_tuples

QUERIES = {
    name: query
    for module in (
        sources,
        vault,
        gold,
        marts,
        quality,
        streaming,
        identity,
        warehouse,
        recovery,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and has_definition(name)
}


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir, empty_dir):
    return {"odd": odd_dir, "sample": str(data_dir / "sf0.001"), "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""

    def run_query(name, shop):
        return QUERIES[name](spark, folders[shop]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        (case["name"], case["shop"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", ["odd", "sample", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(results, folders, name, shop):
    actual = results[name, shop].result()
    expected = run_sql(folders[shop], get_definition(name))
    assert expected.num_rows > 0 or shop != "odd"
    assert actual.column_names == expected.column_names
    assert_same_rows(to_sorted_tuples(actual), to_sorted_tuples(expected))
