"""Tests for the streaming jobs' tile index: its contents and per-task data volume on write."""

import itertools

import pytest
from pyspark.sql import functions as F

from microtome.functions.geometry import TILE_BYTES, Scale
from microtome.functions.pixels import decompress
from microtome.operators.steps import DIGEST_STEP
from microtome.operators.tile_index import IndexedTiles
from microtome.operators.tiles import deduplicate_tiles, compute_tile_signature
from microtome.plans.inputs import load_lab_slides, read_listed_points
from microtome.sources.lab import read_input
from microtome.sources.table import Table
from tests.support.compare import assert_rows_equal
from tests.support.expected import JOBS, compute_expected_rows
from tests.support.labs import at, make_edge_case_tables, write_dataset
from tests.support.settings import configured

GREY_PIXELS = b"x" * TILE_BYTES


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames passed to ``Table.overwrite``."""
    captured_dfs = []
    original_overwrite = Table.overwrite

    def spy_overwrite(table, df, *args):
        captured_dfs.append(df)
        return original_overwrite(table, df, *args)

    monkeypatch.setattr(Table, "overwrite", spy_overwrite)
    return captured_dfs


def indexed(spark, folder, rows):
    tiles_df = read_input(
        spark, write_dataset(folder / "lab", slide_tiles=rows), "slide_tiles"
    )
    return IndexedTiles(tiles_df, folder / "tiles")


def test_tiles_are_compressed_before_shuffle_and_sort(spark, tmp_path, written, capsys):
    indexed(spark, tmp_path, [("a", tx, 0, GREY_PIXELS, at()) for tx in range(200)])
    (index_df,) = written
    index_df.explain()
    after_shuffle, exchange, _ = capsys.readouterr().out.partition("Exchange")
    assert exchange and "pixels#" in after_shuffle and "rgba#" not in after_shuffle
    assert index_df.agg(F.max(F.octet_length("pixels"))).first()[0] < TILE_BYTES / 100


def test_single_sort_deduplicates_and_clusters_by_block(
    spark, tmp_path, written, capsys
):
    tile_keys = list(itertools.product("ab", range(-40, 200, 16), range(-40, 200, 16)))
    indexed(spark, tmp_path, [(*key, GREY_PIXELS, at()) for key in tile_keys] * 2)
    (index_df,) = written
    index_df.explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    blocks = [(row.pid, row.tx // 32, row.ty // 32) for row in index_df.collect()]
    assert len(blocks) == len(tile_keys)
    assert len(list(itertools.groupby(blocks))) == len(set(blocks))


@pytest.mark.parametrize("n_tiles", [500, 2000])
def test_partition_count_scales_with_slide_size(
    spark, tmp_path, monkeypatch, written, n_tiles
):
    monkeypatch.setattr("microtome.operators.tile_index._TILES_PER_TASK", 50)
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        indexed(
            spark,
            tmp_path,
            [("a", 64 * k, 0, GREY_PIXELS, at()) for k in range(n_tiles)],
        )
        sizes = [
            n for _, n in written[0].groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == n_tiles and max(sizes) <= 2 * 50


def test_index_contains_each_valid_tile_once(spark, tmp_path):
    # Add synthetic rows with null and negative keys alongside the duplicate and corrupt tiles.
    tile_keys = [(None, 0, 0), ("edge", None, 0), ("edge", 0, None), ("edge", -1, -129)]
    rows = (
        make_edge_case_tables()["slide_tiles"]
        + [(*key, GREY_PIXELS, at()) for key in tile_keys] * 2
    )
    index_rows = indexed(spark, tmp_path, rows).table.read().collect()
    valid_tiles = {row[:4] for row in rows if len(row[3] or b"") == TILE_BYTES}
    assert len(index_rows) == len(valid_tiles)
    assert {
        (row.pid, row.tx, row.ty, decompress(row.pixels)) for row in index_rows
    } == valid_tiles


def test_zoomed_patches_from_index_match_source_tiles(spark, odd, tmp_path):
    slides = load_lab_slides(spark, odd.folder).at(Scale(224, 2))
    points_df = read_listed_points(spark, odd.folder, slides)
    from_index_df = slides.indexed(tmp_path).map_patches(points_df, DIGEST_STEP)
    assert_rows_equal(from_index_df, slides.map_patches(points_df, DIGEST_STEP))


def test_stream_reuses_existing_uncompressed_index(spark, odd, tmp_path):
    tiles_df = read_input(spark, odd.folder, "slide_tiles")
    uncompressed_table = Table(
        spark, tmp_path / "tiles", made_from=compute_tile_signature(tiles_df)
    )
    entries_before = uncompressed_table.overwrite(deduplicate_tiles(tiles_df)).entries()
    features_df = JOBS["stream_patch_features"](spark, odd.folder, tmp_path)
    assert_rows_equal(features_df, compute_expected_rows("stream_patch_features", odd))
    assert uncompressed_table.entries() == entries_before
