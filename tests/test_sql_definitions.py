"""Tests that compare every exact query with its reference DuckDB SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from appvitals.queries.catalog import all_queries
from appvitals.queries.definitions import list_sql_queries, sql_definition
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir) -> dict[str, str]:
    return {"sample": sample_dir, "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(spark, request, folders):
    """Run the selected queries concurrently in separate sessions, since a single query leaves most cores idle."""

    def run_query(name: str, dataset: str):
        return all_queries()[name](spark.newSession(), folders[dataset]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_definition(results, folders, name, dataset):
    expected = run_sql(folders[dataset], sql_definition(name))
    assert expected.num_rows > 0
    assert_same_rows(results[name, dataset].result(), expected)
