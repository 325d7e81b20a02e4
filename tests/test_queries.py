"""Compare each end-to-end job with its reference SQL, where defined, on edge-case data."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from rollforward.jobs import QUERIES, Job
from tests.comparing import assert_matches_sql
from tests.conftest import NO_COALESCE_OR_BROADCAST_SETTINGS


def statement_of(query: Job) -> str | None:
    """Return the reference SQL named after the query from its package's `sql` module, or None if undefined."""
    package = query.__module__.rpartition(".")[0]
    return getattr(
        importlib.import_module(f"{package}.sql"), query.__name__.upper(), None
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir):
    """Yield a comparison future per selected query, run concurrently because query planning dominates the runtime."""

    def compare_with_sql(query):
        session = spark.newSession()
        for name, value in NO_COALESCE_OR_BROADCAST_SETTINGS.items():
            session.conf.set(name, value)
        assert_matches_sql(query(session, odd_dir), odd_dir, statement_of(query))

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(compare_with_sql, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", list(filter(statement_of, QUERIES)))
def test_result_matches_reference_sql(comparisons, query):
    comparisons[query].result()
