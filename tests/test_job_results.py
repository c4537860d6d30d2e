"""Compare every job that has an exact result with its SQL or brute-force reference."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.expected import JOBS_WITH_REFERENCE, JOBS, compute_expected_rows
from tests.support.settings import LARGE_SCALE_SETTINGS, configured

CASES = {
    "sample": ("sample", {}),
    "odd": ("odd", {}),
    "odd_as_if_large": ("odd", LARGE_SCALE_SETTINGS),
    "empty": ("empty", {}),
}


@pytest.fixture(scope="module", params=CASES)
def results(request, spark):
    """Return the input dataset and a future per selected job, run concurrently to save time."""
    fixture_name, settings = CASES[request.param]
    dataset = request.getfixturevalue(fixture_name)
    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    job_names = [
        params["name"] for params in test_params if params["results"] == request.param
    ]

    def run_job(name):
        return JOBS[name](spark, dataset.folder).toArrow()

    with configured(spark, settings), ThreadPoolExecutor(6) as pool:
        return dataset, {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE)
def test_result_matches_reference(results, name):
    dataset, futures = results
    assert_rows_equal(futures[name].result(), compute_expected_rows(name, dataset))
