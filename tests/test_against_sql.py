"""Every ready-made query that SQL can state gives the rows of its plain-SQL counterpart."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from issuemill.operators.running import MIN_SLICE_ROWS_CONF
from issuemill.plans import streams
from issuemill.plans.catalog import QUERIES
from tests.comparison import assert_same_rows, run_sql

# Each query's statement has its name, in the SQL module beside the query's own.
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, awkward_dir, empty_dir):
    """The future result of each selected test's query.

    On such small tables a query mostly waits for Spark to plan and schedule it, so a few run at
    once. Streams run one after the other. On the awkward tables, keys of a few rows count as hot.
    """
    slicing = spark.newSession()
    slicing.conf.set(MIN_SLICE_ROWS_CONF, "4")
    inputs = {
        "sample_dir": (spark, sample_dir),
        "awkward_dir": (slicing, awkward_dir),
        "empty_dir": (spark, empty_dir),
    }

    def run(name, folder):
        return QUERIES[name](*inputs[folder]).toArrow()

    batch_pool = ThreadPoolExecutor(3)
    stream_pool = ThreadPoolExecutor(1)
    futures = {}
    for test in request.session.items:
        if test.module is request.module:
            name, folder = test.callspec.params["name"], test.callspec.params["folder"]
            pool = (
                stream_pool
                if QUERIES[name].__module__ == streams.__name__
                else batch_pool
            )
            futures[name, folder] = pool.submit(run, name, folder)
    yield futures
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_a_query_equals_its_sql(request, results, folder, name):
    expected = run_sql(request.getfixturevalue(folder), STATEMENTS[name])
    assert expected.num_rows > 0 or folder == "empty_dir"
    assert_same_rows(results[name, folder].result(), expected)
