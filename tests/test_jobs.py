"""Test the registered jobs on sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from headroom.cross_check import has_cross_check
from headroom.jobs import all_jobs
from tests.builders import write_tables
from tests.comparing import assert_same_rows, expected_rows

JOBS = all_jobs()
EXACT_JOBS = [name for name in JOBS if has_cross_check(name)]


@pytest.fixture(scope="module")
def folders(sample_data, awkward_book, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {
        "sample": sample_data / "sf0.001",
        "awkward": awkward_book,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Start the selected jobs concurrently and yield their futures, as query planning dominates on small datasets."""

    def run_job(job: str, data: str):
        return JOBS[job](spark, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["data"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_reference_sql(results, folders, job, data):
    actual = results[job, data].result()
    expected = expected_rows(folders[data], job)
    assert_same_rows(actual, expected)
    assert (
        len(actual) or data == "sample"
    ), "the awkward book should give every job something to find"


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("job", JOBS)
def test_job_returns_no_rows_for_empty_input(results, job, data):
    assert len(results[job, data].result()) == 0
