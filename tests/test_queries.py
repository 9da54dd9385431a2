"""Tests comparing queries with their reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lapwise.queries import catalogue, sql
from tests.support import assert_tables_equal, run_reference_query, sample_folder

QUERIES = catalogue()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]
# These queries write tables, collect statistics or train models, so they must handle empty input explicitly.
EAGER_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.rpartition(".")[2] in ("jobs", "live", "learned")
]
EMPTY_CASES = [
    *EAGER_QUERIES,
    "backtest_error_rollup",
    "approx_distinct_drivers",
    "teammate_networks",
    "overtake_counts",
]


@pytest.fixture(scope="module")
def results(request, spark, cluster_spark, odd_folder, empty_folder):
    """Yield a future per selected case. Cases run concurrently because small queries spend most of their time waiting."""
    inputs = {
        "ordinary": (spark, sample_folder("sf0.001")),
        "odd": (cluster_spark, odd_folder),
        "empty": (spark, empty_folder),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                lambda name, tables: QUERIES[name](*inputs[tables]).toArrow(), **case
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, odd_folder, name, tables):
    expected = run_reference_query(
        odd_folder if tables == "odd" else sample_folder("sf0.001"), name
    )
    assert expected.num_rows > 0
    assert_tables_equal(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", EMPTY_CASES)
def test_empty_input_returns_no_rows(results, name, tables):
    assert results[name, tables].result().num_rows == 0


def test_foreign_key_audit_reports_all_keys_on_empty_input(spark, empty_folder):
    assert_tables_equal(
        QUERIES["foreign_key_audit"](spark, empty_folder),
        run_reference_query(empty_folder, "foreign_key_audit"),
    )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
