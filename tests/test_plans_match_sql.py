"""Check that every query expressible in SQL matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from playledger.plans.catalog import all_queries
from playledger.plans.estimates import approx_heavy_tracks
from playledger.plans.history import preview_with_artist
from tests.support import assert_same_rows, connect_duckdb, collect_sorted


def _has_sql(query):
    """Return whether the query has reference SQL; the rest use brute-force or holdout tests."""
    if query is preview_with_artist:
        return False
    module_name = query.__module__.rpartition(".")[2]
    return (
        module_name not in ("graphs", "estimates", "learning")
        or query is approx_heavy_tracks
    )


def _get_reference_sql(query):
    return getattr(import_module(f"{query.__module__}_sql"), query.__name__.upper())


QUERIES = {
    query.__name__: (query, _get_reference_sql(query))
    for query in all_queries()
    if _has_sql(query)
}


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected test cases concurrently, since a single query leaves most cores idle."""

    def run_query(name, dataset):
        result_df = QUERIES[name][0](spark, folders[dataset])
        return result_df.columns, collect_sorted(result_df)

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"]) for item in items
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, tables, folders, results):
    columns, rows = results[name, tables].result()
    with connect_duckdb(folders[tables]) as connection:
        expected = connection.sql(QUERIES[name][1])
        assert columns == expected.columns
        assert_same_rows(rows, expected.fetchall())
    assert rows or tables == "empty"
