"""Test that each exact job matches its reference SQL query on typical, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from spendlens.cli import get_available_jobs
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, run_sql


def _get_job_sql(job):
    """Return the job's reference query, if any: the constant named after it in the sibling ``_sql`` module."""
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


EXACT_JOBS = {
    name: job for name, job in get_available_jobs().items() if _get_job_sql(job)
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, odd_dir, request):
    """Run the selected jobs concurrently and yield their futures by job name.

    AQE partition coalescing is disabled for the edge-case tables so they span all partitions, as large tables would.
    """
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", data_dir != odd_dir
    )
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda job: job(session, data_dir).toArrow(), EXACT_JOBS[name]
            )
            for name in dict.fromkeys(job_names)
        }


def test_every_reference_query_has_a_job():
    assert len(EXACT_JOBS) == 49


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_query(results, data_dir, name):
    assert_same_rows(
        results[name].result(), run_sql(data_dir, _get_job_sql(EXACT_JOBS[name]))
    )
