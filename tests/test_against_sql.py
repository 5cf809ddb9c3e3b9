"""Test that every job with a reference SQL query matches that query's result.

Spark scheduling overhead dominates on tables this small, so several jobs run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from tallycart.catalog import discover_jobs, get_reference_sql
from tests.support import assert_matches_sql, large_table_paths, session_settings

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(name)
}


@pytest.fixture(
    scope="module", params=["sample_dir", "messy_dir", "blank_dir", "empty_dir"]
)
def comparisons(request, spark):
    """Yield futures, keyed by job name, that compare each selected job to its SQL on one dataset.

    The messy dataset uses the large-table code paths and a session time zone far from UTC.
    """
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    selected_jobs = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def compare_with_sql(name):
        assert_matches_sql(
            JOBS_WITH_REFERENCE_SQL[name](spark, data_dir), name, data_dir
        )

    with ExitStack() as stack:
        if request.param == "messy_dir":
            time_zone_settings = {"spark.sql.session.timeZone": "Pacific/Auckland"}
            stack.enter_context(large_table_paths(spark))
            stack.enter_context(session_settings(spark, time_zone_settings))
        pool = ThreadPoolExecutor(4)
        stack.callback(pool.shutdown, cancel_futures=True)
        yield {name: pool.submit(compare_with_sql, name) for name in selected_jobs}


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
