"""Check that every query with an SQL definition returns exactly the same rows as that definition."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from spreadloom.definitions import load_sql_definition, has_sql_definition
from spreadloom.menu import QUERIES, discover_queries
from spreadloom.plans import steps
from spreadloom.streaming import queries as streaming
from tests.support import assert_same_rows, run_sql

DEFINED_QUERIES = [name for name, query in QUERIES.items() if has_sql_definition(query)]
BATCH_JOBS = [
    name for name in DEFINED_QUERIES if name not in discover_queries(steps, streaming)
]
CASES = [(name, "awkward_dir") for name in DEFINED_QUERIES] + [
    (name, "sample_dir") for name in BATCH_JOBS
]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["market"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["market"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "market"), CASES)
def test_query_matches_sql_definition(request, results, name, market):
    expected = run_sql(
        load_sql_definition(QUERIES[name]), request.getfixturevalue(market)
    )
    assert expected.num_rows > 0
    assert_same_rows(results[name, market].result(), expected)
