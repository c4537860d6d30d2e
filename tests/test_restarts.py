"""Tests for batch job recovery, idempotency, incremental loads and task retries."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from microtome.operators import slide_sets
from microtome.operators.grouping import get_latest_records
from microtome.operators.upserts import upsert
from microtome.plans import annotations, features, patches, score_log, scoring, slides
from microtome.plans.inputs import load_lab_network
from microtome.sources.table import Table
from microtome.workspace import get_shared_folder
from tests.support.compare import assert_rows_equal
from tests.support.expected import JOBS, compute_expected_rows
from tests.support.faults import Stopped, match_table, inject_failure
from tests.support.labs import at, make_edge_case_tables, write_dataset


def write_filtered_dataset(folder, table_name, predicate):
    tables = make_edge_case_tables()
    return write_dataset(
        folder, **tables | {table_name: list(filter(predicate, tables[table_name]))}
    )


@pytest.fixture
def cut_points(monkeypatch):
    """Record the number of points passed to each ``map_patches`` call."""
    counts, original = [], slide_sets.map_patches

    def counting_map_patches(points, *args):
        counts.append(points.count())
        return original(points, *args)

    monkeypatch.setattr(slide_sets, "map_patches", counting_map_patches)
    return counts


@pytest.mark.parametrize(
    "name, table, call",
    [
        ("annotation_ingest", "labels", 1),
        ("annotation_upsert", "labels", 2),
        ("score_upsert", "scores", 2),
        ("experiment_merge", "members", 1),
        ("feature_table_validation", "vectors", 2),
        ("patch_feature_upsert", "labels", 2),
        ("patch_feature_upsert", "features", 2),
        ("slide_tiling", "ledger", 1),
    ],
)
def test_interrupted_job_recovers_and_is_idempotent(
    spark, odd, tmp_path, name, table, call
):
    with inject_failure(
        Table, "_write", call, match_table(table), after=True
    ), pytest.raises(Stopped):
        JOBS[name](spark, odd.folder, tmp_path)
    for _ in range(2):
        assert_rows_equal(
            JOBS[name](spark, odd.folder, tmp_path), compute_expected_rows(name, odd)
        )


@pytest.mark.parametrize(
    "name, table, last_id",
    [
        ("annotation_upsert", "coord_lines", 35),
        ("patch_feature_upsert", "coord_lines", 35),
        ("score_upsert", "cell_scores", 18),
        ("experiment_merge", "patch_vectors", 200),
        ("slide_tiling", "slide_uploads", 6),
    ],
)
def test_incremental_run_ingests_new_rows(spark, odd, tmp_path, name, table, last_id):
    initial_dir = write_filtered_dataset(
        tmp_path / "earlier", table, lambda row: row[0] <= last_id
    )
    JOBS[name](spark, initial_dir, tmp_path / "out")
    assert_rows_equal(
        JOBS[name](spark, odd.folder, tmp_path / "out"),
        compute_expected_rows(name, odd),
    )


def test_upsert_handles_full_bigint_id_range(spark, tmp_path):
    lines = [(k, "tumor_train.txt", "a,1,2", at()) for k in (-(2**63), 0, 2**63 - 1)]
    merged = annotations.annotation_upsert(
        spark, write_dataset(tmp_path, coord_lines=lines)
    )
    assert [(row.line_id, row.n_lines) for row in merged.collect()] == [(2**63 - 1, 3)]


def test_invalid_scores_are_quarantined_once(spark, odd, tmp_path):
    for _ in range(2):
        score_log.score_upsert(spark, odd.folder, tmp_path, n_loads=2)
    invalid_rows = odd.rows("SELECT score_id FROM logged WHERE NOT usable")
    assert_rows_equal(
        Table(spark, tmp_path / "quarantine").read().select("score_id"), invalid_rows
    )


def test_upsert_into_large_table_rewrites_only_affected_files(
    spark, tmp_path, as_if_large
):
    def make_versioned_df(version, *id_range):
        return spark.range(*id_range, numPartitions=4).withColumn(
            "version", F.lit(version)
        )

    table = Table(spark, tmp_path).overwrite(make_versioned_df(0, 0, 400))
    files_before = set(table.read().inputFiles())
    for version in (1, 2):
        upsert(
            table,
            make_versioned_df(version, 390, 410),
            ["id"],
            lambda df: get_latest_records(df, ["id"], ["version"]),
        )
    assert len(files_before & set(table.read().inputFiles())) == 3
    assert_rows_equal(
        table.read(), [{"id": k, "version": 2 * (k >= 390)} for k in range(410)]
    )


def test_stored_features_are_not_recomputed(spark, odd, tmp_path, cut_points):
    initial_dir = write_filtered_dataset(
        tmp_path / "earlier", "coord_lines", lambda row: row[3] < at(7)
    )
    for input_dir in (initial_dir, odd.folder):
        stored = features.patch_feature_upsert(spark, input_dir, tmp_path / "out")
        assert sum(cut_points) == stored.count()
    assert not list(Path(get_shared_folder(spark)).glob("microtome/scratch-*"))


def test_patch_extraction_resumes_after_committed_batches(
    spark, odd, tmp_path, cut_points
):
    with inject_failure(Table, "append", call=2), pytest.raises(Stopped):
        patches.patch_extract(spark, odd.folder, tmp_path)
    n_committed = Table(spark, tmp_path / "patches").read().count()
    cut_points.clear()
    result = patches.patch_extract(spark, odd.folder, tmp_path)
    assert_rows_equal(result, compute_expected_rows("patch_extract", odd))
    assert 0 < n_committed == result.count() - sum(cut_points)


def test_completed_slides_are_not_rescored(spark, odd, tmp_path, monkeypatch):
    with inject_failure(Table, "append", call=2), pytest.raises(Stopped):
        scoring.whole_slide_scoring(spark, odd.folder, tmp_path)
    completed_pids = {
        row.pid for row in Table(spark, tmp_path / "scores").read().collect()
    }
    original = scoring.map_scanned_cells

    def checked_map_scanned_cells(tiles, *args):
        assert (
            completed_pids and tiles.filter(F.col("pid").isin(completed_pids)).isEmpty()
        )
        return original(tiles, *args)

    monkeypatch.setattr(scoring, "map_scanned_cells", checked_map_scanned_cells)
    result = scoring.whole_slide_scoring(spark, odd.folder, tmp_path)
    assert_rows_equal(result, compute_expected_rows("whole_slide_scoring", odd))


@pytest.mark.parametrize(
    "name", ["patch_extract", "whole_slide_scoring", "feature_table_validation"]
)
def test_rerun_with_changed_input_replaces_stale_output(spark, odd, tmp_path, name):
    tables = make_edge_case_tables()
    zeroed_tiles = [
        (*row[:3], row[3] and bytes(len(row[3])), row[4])
        for row in tables["slide_tiles"]
    ]
    stale_tables = {
        "slide_tiles": zeroed_tiles,
        "patch_vectors": tables["patch_vectors"][::3],
    }
    for input_tables in (tables | stale_tables, tables):
        result = JOBS[name](
            spark, write_dataset(tmp_path / "lab", **input_tables), tmp_path / "out"
        )
    assert_rows_equal(result, compute_expected_rows(name, odd))


def test_task_retries_do_not_change_result(spark, odd):
    network = load_lab_network(spark, odd.folder)

    class FlakyNetwork:
        def load(self):
            task_context = TaskContext.get()
            if task_context and not task_context.attemptNumber():
                raise OSError("the executor was lost")
            return network.load()

    features_df = features.patch_feature_build(
        spark, odd.folder, network=FlakyNetwork()
    )
    assert_rows_equal(features_df, compute_expected_rows("patch_feature_build", odd))


def test_rejected_rows_are_stored_with_reason(spark, odd, tmp_path):
    def read_rows(table_name, *columns):
        return Table(spark, tmp_path / table_name).read().select(*columns).collect()

    scoring.segment_scoring(spark, odd.folder, tmp_path)
    shapes = compute_expected_rows("grid_shape", odd).to_pylist()
    expected_reasons = {
        row["segment_id"]: row["status"] for row in shapes if row["status"] != "ready"
    }
    assert dict(read_rows("set_aside", "segment_id", "reason")) == expected_reasons

    n_points = annotations.annotation_ingest(spark, odd.folder, tmp_path).count()
    lines = odd.rows(
        "SELECT 1 FROM coord_lines WHERE list_name ~ '(normal|tumor)_train.txt'"
    )
    assert n_points + len(read_rows("quarantine", "reason")) == len(lines)

    slides.slide_subset_export(spark, odd.folder, tmp_path)
    assert sorted(read_rows("without_tiles", "pid")) == [("broken",), ("nobody",)]
    assert (
        Table(spark, tmp_path / "tiles", partition_by="pid").read("prép").count() == 16
    )
