"""Merge jobs produce the same rows as a single run, however the input is split into batches."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from microtome.sources.table import Table
from tests.support.compare import assert_rows_equal
from tests.support.expected import JOBS, compute_expected_rows
from tests.support.faults import Stopped, match_table, inject_failure
from tests.support.labs import make_edge_case_tables, write_dataset

SOURCE_TABLE_BY_JOB = {
    "annotation_upsert": "coord_lines",
    "score_upsert": "cell_scores",
    "experiment_merge": "patch_vectors",
    "feature_table_compact": "patch_vectors",
}
# Sort keys that set the arrival order. A row's first field is its ID and its last is its timestamp.
SORT_KEYS = {
    "by_time": lambda row: row[-1],
    "interleaved": lambda row: row[0] % 2,
    "reversed": lambda row: -row[0],
}
# Start of the second batch, as a fraction of the input rows. The first batch ends at the midpoint.
SECOND_BATCH_START_FRACTIONS = {
    "new_rows_only": 0.5,
    "late_repeats": 0.3,
    "cumulative": 0,
}
BATCH_SPLIT_CASES = [
    ("by_time", "new_rows_only"),
    ("interleaved", "cumulative"),
    ("reversed", "late_repeats"),
]


def deliveries(folder, job_name, sort_order, overlap_mode):
    rows = [
        row
        for row in make_edge_case_tables()[SOURCE_TABLE_BY_JOB[job_name]]
        if row[1] != "blank.txt"
    ]
    rows.sort(key=SORT_KEYS[sort_order])
    batches = (
        rows[: len(rows) // 2],
        rows[int(len(rows) * SECOND_BATCH_START_FRACTIONS[overlap_mode]) :],
    )
    return [
        write_dataset(folder / str(k), **{SOURCE_TABLE_BY_JOB[job_name]: batch})
        for k, batch in enumerate(batches)
    ]


def check(job_name, result, dataset):
    if job_name != "feature_table_compact":
        return assert_rows_equal(result, compute_expected_rows(job_name, dataset))
    expected = dataset.sql(
        """SELECT experiment, count(*) AS n_rows, min(vector_id) AS min_id,
                  max(vector_id) AS max_id, 1 AS files_after
        FROM patch_vectors GROUP BY experiment"""
    )
    assert_rows_equal(result.select(expected.column_names), expected)


@pytest.fixture(scope="module", params=BATCH_SPLIT_CASES, ids="-".join)
def results(request, spark, tmp_path_factory):
    """Return a future for each job's result after both batches, run concurrently to save time."""
    base_dir = tmp_path_factory.mktemp("deliveries")

    def run_job(name):
        for batch_dir in deliveries(base_dir / name, name, *request.param):
            result = JOBS[name](spark, batch_dir, base_dir / name / "out", n_loads=2)
        return result.toArrow()

    with ThreadPoolExecutor(len(SOURCE_TABLE_BY_JOB)) as pool:
        return {name: pool.submit(run_job, name) for name in SOURCE_TABLE_BY_JOB}


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_result_is_independent_of_batch_split(results, odd, name):
    check(name, results[name].result(), odd)


@pytest.mark.parametrize(
    "name, table",
    [*zip(SOURCE_TABLE_BY_JOB, ["labels", "scores", "members", "vectors"])],
)
def test_next_run_completes_interrupted_batch(spark, odd, tmp_path, name, table):
    first_batch, second_batch = deliveries(
        tmp_path, name, "interleaved", "new_rows_only"
    )
    with inject_failure(
        Table, "_write", 2, match_table(table), after=True
    ), pytest.raises(Stopped):
        JOBS[name](spark, first_batch, tmp_path / "out", n_loads=2)
    check(
        name,
        JOBS[name](spark, second_batch, tmp_path / "out", n_loads=1).toArrow(),
        odd,
    )
