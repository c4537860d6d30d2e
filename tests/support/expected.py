"""Compute a job's expected rows from its reference SQL, falling back to its brute-force version."""

import importlib.util

from microtome.cli import get_jobs
from tests.support import brute_force

JOBS = get_jobs()


def get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job_name.upper(), None)
    return None


def compute_expected_rows(job_name, dataset):
    return (
        dataset.sql(get_reference_sql(job_name))
        if get_reference_sql(job_name)
        else getattr(brute_force, job_name)(dataset)
    )


JOBS_WITH_REFERENCE = [
    name for name in JOBS if get_reference_sql(name) or hasattr(brute_force, name)
]
