"""Tests that streaming jobs process rows exactly once despite restarts and out-of-order data."""

import shutil

import pytest

from microtome.operators.tile_index import TILES_PER_FILE_SETTING
from microtome.plans import streams
from microtome.sources.lab import SCHEMAS, get_input_path, read_input
from microtome.sources.table import Table
from microtome.streaming import sinks
from microtome.streaming.slides import sessionize_exports, track_exports
from tests.support.brute_force import InMemoryDataset
from tests.support.compare import assert_rows_equal
from tests.support.expected import JOBS, compute_expected_rows
from tests.support.faults import match_table, inject_failure
from tests.support.labs import at, add_row_ids, make_edge_case_tables, write_dataset
from tests.support.reading import files_read
from tests.support.settings import configured

SMALL_FILE_SETTINGS = {
    TILES_PER_FILE_SETTING: "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(
    "name, table, after_commit",
    [
        ("stream_annotation_ingest", "counts", True),
        ("stream_patch_readiness", "work", True),
        ("stream_patch_features", "features", True),
        ("stream_segment_scoring", "findings", False),
        ("stream_slide_tiling", "ledger", False),
        ("stream_tile_sessions", "bursts", False),
        ("stream_heatmap_progress", "cells", True),
        ("stream_scoring_throughput", "tallies", True),
    ],
)
def test_recovers_from_failure_in_second_batch(
    spark, odd, tmp_path, name, table, after_commit
):
    with inject_failure(Table, "_apply", 2, match_table(table), after_commit):
        with pytest.raises(Exception, match="Stopped"):
            JOBS[name](spark, odd.folder, tmp_path)
    assert not spark.streams.active
    assert_rows_equal(
        JOBS[name](spark, odd.folder, tmp_path), compute_expected_rows(name, odd)
    )


@pytest.mark.parametrize(
    "name", ["stream_slide_tiling", "stream_heatmap_progress", "stream_patch_readiness"]
)
def test_handles_rows_arriving_in_reverse_order(spark, odd, tmp_path, name):
    lab_dir = write_dataset(
        tmp_path,
        **{table: rows[::-1] for table, rows in make_edge_case_tables().items()},
    )
    assert_rows_equal(JOBS[name](spark, lab_dir), compute_expected_rows(name, odd))


def test_rerun_ingests_newly_arrived_files(spark, odd, tmp_path):
    lines_df = read_input(spark, odd.folder, "coord_lines")
    out_dir = tmp_path / "out"
    for predicate in ("line_id <= 20", "line_id > 20"):
        batch_df = lines_df.filter(predicate).repartition(2)
        batch_df.write.parquet(get_input_path(tmp_path, "coord_lines"), "append")
        counts_df = streams.stream_annotation_ingest(spark, tmp_path, out_dir)
    assert_rows_equal(counts_df, compute_expected_rows("stream_annotation_ingest", odd))
    labels_df, quarantine_df = (
        Table(spark, out_dir / name).read() for name in ("labels", "quarantine")
    )
    assert_rows_equal(
        labels_df.select("line_id"), odd.rows("SELECT line_id FROM training")
    )
    assert_rows_equal(
        quarantine_df.drop("delivered_at"),
        compute_expected_rows("annotation_rejects", odd),
    )


def test_late_tile_merges_two_sessions_in_running_query(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "_BATCHES_PER_COMPACTION", 2)
    input_dir = tmp_path / "inbox"
    bursts_table = Table(spark, tmp_path / "bursts")
    input_dir.mkdir()
    tiles_stream = spark.readStream.schema(SCHEMAS["slide_tiles"]).parquet(
        str(input_dir)
    )
    query = track_exports(tiles_stream, bursts_table, every="100 milliseconds")

    def ingest_and_get_session_sizes(*minutes):
        rows = [("slide", minute, 0, None, at(0, minute)) for minute in minutes]
        dataset = InMemoryDataset(
            write_dataset(tmp_path / f"{minutes[0]}", slide_tiles=rows)
        )
        read_input(spark, dataset.folder, "slide_tiles").write.parquet(
            str(input_dir), "append"
        )
        query.processAllAvailable()
        return sorted(
            row.n_tiles for row in sessionize_exports(bursts_table.read()).collect()
        )

    try:
        assert ingest_and_get_session_sizes(0, 1, 61) == [1, 2]
        assert ingest_and_get_session_sizes(31, 0) == [4]
    finally:
        query.stop()
    assert bursts_table.files().count() == 1


def measure_incremental_read(
    spark, tmp_path, job_name, source_name, table_name, tables
):
    """Stream the last row in a separate run and return the rows it read from ``table_name``."""
    full_dataset = InMemoryDataset(write_dataset(tmp_path / "whole", **tables))
    lab_dir = tmp_path / "lab"
    shutil.copytree(
        full_dataset.folder,
        lab_dir,
        ignore=shutil.ignore_patterns(f"{source_name}.parquet"),
    )
    for k, rows in enumerate([tables[source_name][:-1], tables[source_name][-1:]]):
        batch_df = read_input(
            spark, write_dataset(tmp_path / str(k), **{source_name: rows}), source_name
        )
        batch_df.write.parquet(get_input_path(lab_dir, source_name), "append")
        with configured(spark, SMALL_FILE_SETTINGS), files_read(
            table_name
        ) as scanned_dfs:
            result_df = JOBS[job_name](spark, lab_dir, tmp_path / "out")
    assert_rows_equal(result_df, compute_expected_rows(job_name, full_dataset))
    (scanned_df,) = scanned_dfs
    return scanned_df.collect()


@pytest.mark.parametrize(
    "name, stream",
    [
        ("stream_patch_features", "coord_lines"),
        ("stream_segment_scoring", "scoring_segments"),
    ],
)
def test_batch_reads_only_tiles_of_requested_slides(spark, tmp_path, name, stream):
    pids = [f"slide{k:03}" for k in range(120)]
    requested_pids = pids[0], pids[-1], pids[57]
    tables = {
        "slide_files": [(pid, f"{pid}.tif", 1, at()) for pid in pids],
        "slide_tiles": [
            (pid, 0, 0, bytes([k]) * 16384, at()) for k, pid in enumerate(pids)
        ],
        "coord_lines": add_row_ids(
            [("tumor_train.txt", f"{pid},9,9", at()) for pid in requested_pids]
        ),
        "scoring_segments": add_row_ids(
            [(pid, 0, 9, 0, 9, at()) for pid in requested_pids]
        ),
    }
    scanned_rows = measure_incremental_read(
        spark, tmp_path, name, stream, "tiles", tables
    )
    assert [row.pid for row in scanned_rows] == [pids[57]]


def test_late_score_for_oldest_segment_avoids_full_table_scan(spark, tmp_path):
    scores = [
        (k, "a", 0, 0, f"{i}_0", 0.75, at()) for k in range(1, 121) for i in range(2)
    ]
    tables = {
        "scoring_segments": add_row_ids(
            [(f"slide{k}", 0, 598, 0, 9, at()) for k in range(120)]
        ),
        "cell_scores": add_row_ids([*scores, (1, "a", 0, 0, "0_0", 0.25, at(1))]),
    }
    scanned_rows = measure_incremental_read(
        spark, tmp_path, "stream_heatmap_progress", "cell_scores", "cells", tables
    )
    cells_table = Table(spark, tmp_path / "out/cells")
    assert (
        1 in {row.segment_id for row in scanned_rows}
        and len(scanned_rows) < len(scores) / 4
    )
    assert cells_table.read().count() == len(scores)
