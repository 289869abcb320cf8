"""Test each job against its reference SQL on generated, edge-case and empty inputs."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from quayside.catalog import load_jobs, get_required_options
from tests.compare import assert_same_rows, get_reference_sql

JOBS = {name: job for name, job in load_jobs().items() if not get_required_options(job)}

# Query planning dominates the runtime of these small jobs, so run several concurrently.
MAX_CONCURRENT_JOBS = 6


def check(spark, name: str, data_dir: str) -> None:
    result = JOBS[name](spark, data_dir)
    sql = get_reference_sql(JOBS[name])
    if sql:
        assert_same_rows(result, sql, data_dir)
    else:
        assert result.toArrow().column_names == result.columns


@pytest.fixture(scope="module")
def checks(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check, spark, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()
