"""Tests for the end-to-end job that builds heatmaps from coordinate lines and slide tiles."""

import shutil
from unittest import mock

import pytest

from microtome.operators.slide_sets import TiledSlides
from microtome.plans import end_to_end, scoring
from microtome.sources.lab import get_input_path, read_input
from microtome.sources.table import Table
from tests.support.brute_force import area_under_roc
from tests.support.compare import assert_rows_equal, to_dict_rows
from tests.support.faults import Stopped, match_table, inject_failure
from tests.support.labs import make_edge_case_tables, write_dataset
from tests.support.reading import track_pixel_reads


def test_trained_heatmaps_agree_with_stored_model(spark, sample, tmp_path):
    heatmaps = end_to_end.slides_to_heatmaps(spark, sample.folder, tmp_path)
    rows = {
        (row["segment_id"], row["i"], row["j"]): row for row in to_dict_rows(heatmaps)
    }
    cells = sample.listed("*", "(SELECT * FROM grid WHERE i < n_x - 1 AND j < n_y - 1)")
    assert len(rows) == len(cells) == heatmaps.count()
    assert {row["n_patches"] for row in rows.values()} == {
        len(sample.listed("*", "training"))
    }
    scores = [rows[cell["segment_id"], cell["i"], cell["j"]]["z"] for cell in cells]
    assert area_under_roc(scores, [sample.p_at(cell) > 0.5 for cell in cells]) >= 0.8
    assert Table(spark, tmp_path / "trials").read().count() == 8
    assert Table(spark, tmp_path / "features").files().count() == 1

    rescored = scoring.segment_heatmap(
        spark, sample.folder, model_dir=f"{tmp_path}/model"
    )
    assert_rows_equal(
        *(df.select("segment_id", "i", "j", "z") for df in (rescored, heatmaps))
    )


def test_restart_skips_stages_with_unchanged_input(spark, tmp_path):
    tables = make_edge_case_tables()
    output_dir = tmp_path / "out"
    tables["slide_tiles"] = set(tables["slide_tiles"])
    initial_tables = tables | {"scoring_segments": tables["scoring_segments"][:7]}
    input_dir = write_dataset(tmp_path / "lab", **initial_tables)
    with inject_failure(
        Table, "overwrite", when=match_table("predictions")
    ), pytest.raises(Stopped):
        end_to_end.slides_to_heatmaps(spark, input_dir, output_dir)
    with mock.patch.multiple(end_to_end, store_labels=None, search=None):
        with mock.patch.object(end_to_end, "write_features", None):
            resumed = end_to_end.slides_to_heatmaps(spark, input_dir, output_dir)
        assert {row.segment_id for row in resumed.collect()} == {7}
        full_input_dir = write_dataset(tmp_path / "later", **tables)
        shutil.copy(get_input_path(full_input_dir, "scoring_segments"), input_dir)
        extended = end_to_end.slides_to_heatmaps(spark, input_dir, output_dir)

    tiles, read_counter = track_pixel_reads(read_input(spark, input_dir, "slide_tiles"))
    slides = TiledSlides(read_input(spark, input_dir, "slide_files"), tiles)
    assert_rows_equal(
        extended, end_to_end.slides_to_heatmaps(spark, input_dir, slides=slides)
    )
    assert read_counter.value == len(tables["slide_tiles"])

    reduced_input_dir = write_dataset(
        tmp_path / "fewer", coord_lines=tables["coord_lines"][2:]
    )
    shutil.copy(get_input_path(reduced_input_dir, "coord_lines"), input_dir)
    retrained = end_to_end.slides_to_heatmaps(spark, input_dir, output_dir)
    assert retrained.first().n_patches == extended.first().n_patches - 1


def test_returns_no_heatmaps_without_tumor_points(spark, tmp_path):
    tables = make_edge_case_tables()
    tables["coord_lines"] = [
        row for row in tables["coord_lines"] if row[1] != "tumor_train.txt"
    ]
    assert end_to_end.slides_to_heatmaps(
        spark, write_dataset(tmp_path, **tables)
    ).isEmpty()


def test_returns_no_heatmaps_for_empty_tables(spark, empty):
    assert end_to_end.slides_to_heatmaps(spark, empty.folder).isEmpty()
