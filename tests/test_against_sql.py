"""Check that every job with a reference SQL query matches that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import starloom
from starloom.jobs import JOBS
from starloom.plain_sql import load_named_query
from tests.support import assert_matches_sql

SQL_FILES = Path(starloom.__file__).parent.glob("*/sql/*.sql")
JOBS_WITH_SQL = sorted(path.stem for path in SQL_FILES if path.stem in JOBS)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since no single one saturates all cores."""

    def compare(job_name: str, data_dir: str) -> None:
        assert_matches_sql(
            JOBS[job_name](spark, data_dir), data_dir, load_named_query(job_name)
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (job_name, dataset): pool.submit(
            compare, job_name, request.getfixturevalue(dataset)
        )
        for job_name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["shop", "awkward_shop"])
def test_job_matches_reference_sql(comparisons, data, name):
    comparisons[name, data].result()
