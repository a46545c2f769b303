"""Compare every job that has a reference SQL query with that query on ordinary, edge-case and empty datasets."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from cardtally.cli import JOB_MODULES, all_jobs
from tests.support import assert_matches_sql

REFERENCE_QUERIES = {
    name: getattr(sql_module, name.upper())
    for job_module in JOB_MODULES
    if importlib.util.find_spec(f"{job_module.__name__}_sql")
    for sql_module in [importlib.import_module(f"{job_module.__name__}_sql")]
    for name in job_module.JOBS
    if hasattr(sql_module, name.upper())
}


@pytest.fixture(scope="module")
def comparisons(request, spark, cluster_like, data_dir, awkward_dir, empty_dir):
    """Yield a future per selected comparison. They run concurrently because jobs on small tables mostly wait."""
    datasets = {
        "ordinary": (spark, data_dir),
        "awkward": (cluster_like, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare(tables: str, job: str) -> None:
        session, input_dir = datasets[tables]
        assert_matches_sql(
            all_jobs()[job](session, input_dir), input_dir, REFERENCE_QUERIES[job]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["tables"], case["job"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, tables, job):
    comparisons[tables, job].result()
