"""Compare each deterministic query with its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from skyledger.queries.catalogue import QUERIES
from tests.comparison import (
    assert_same_table,
    get_physical_plan,
    run_sql,
    load_reference_sql,
)
from tests.samples import simulate_large_tables

QUERIES_WITH_SQL = [name for name in QUERIES if load_reference_sql(name)]


def run_selected_queries(request, spark, data_dir) -> dict[str, Future]:
    """Return a future of (result, physical plan) for each query needed by the requesting fixture's tests.

    Queries run concurrently because a single small query leaves most cores idle.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_given_tables(request, spark, small_dir):
    return run_selected_queries(request, spark, small_dir)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    with simulate_large_tables():
        return run_selected_queries(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_data(on_given_tables, small_dir, name):
    actual, _ = on_given_tables[name].result()
    assert_same_table(actual, run_sql(load_reference_sql(name), small_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_cases_without_cross_joins_or_python_udfs(
    on_odd_rows, odd_dir, name
):
    actual, plan = on_odd_rows[name].result()
    assert_same_table(actual, run_sql(load_reference_sql(name), odd_dir))
    assert (
        "CartesianProduct" not in plan
        and "NestedLoopJoin" not in plan
        and "EvalPython" not in plan
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(on_empty_tables, empty_dir, name):
    actual, _ = on_empty_tables[name].result()
    if name in QUERIES_WITH_SQL:
        assert_same_table(actual, run_sql(load_reference_sql(name), empty_dir))
    else:
        assert actual.num_rows == (8 if name == "outlier_fences" else 0)
