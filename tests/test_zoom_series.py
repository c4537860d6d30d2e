"""Tests that a corrupt corner tile shifts a slide's views, reprocessing little beyond that slide."""

import pytest

from microtome.functions.geometry import TILE_BYTES
from microtome.operators.slide_sets import TiledSlides
from microtome.plans import inputs
from microtome.plans.views import slide_zoom_series
from microtome.sources.lab import read_input
from microtome.sources.table import Table
from tests.support.compare import assert_rows_equal
from tests.support.labs import at, write_dataset
from tests.support.reading import track_row_scans

GREY_PIXELS = b"x" * TILE_BYTES
TILES = [
    (f"slide{k:03}", tx, 3, GREY_PIXELS, at()) for k in range(200) for tx in (2, 3)
]
# Synthetic test data: a truncated tile to the left of the slide's valid tiles.
TRUNCATED_TILE = ("slide007", 0, 3, GREY_PIXELS[:100], at())


@pytest.mark.parametrize("damaged, passes", [([], 2), ([TRUNCATED_TILE], 3)])
def test_scans_tiles_once_each_for_keys_pixels_and_repairs(
    spark, tmp_path, monkeypatch, damaged, passes
):
    rows = TILES[:20] + damaged
    dataset_dir = write_dataset(tmp_path, slide_tiles=rows)
    tiles_df, rows_scanned = track_row_scans(
        read_input(spark, dataset_dir, "slide_tiles")
    )
    monkeypatch.setattr(
        inputs, "TiledSlides", lambda listing, _: TiledSlides(listing, tiles_df)
    )
    assert {
        (row.x, row.y) for row in slide_zoom_series(spark, dataset_dir).collect()
    } == {(128, 192)}
    assert rows_scanned.value == passes * len(rows)


def test_repair_rewrites_only_affected_files(spark, tmp_path):
    def run_zoom_series(name, rows):
        dataset_dir = write_dataset(tmp_path / name, slide_tiles=rows)
        output_dir = tmp_path / name / "out"
        return slide_zoom_series(spark, dataset_dir, output_dir), Table(
            spark, output_dir / "panels"
        )

    expected_df, baseline_table = run_zoom_series("intact", TILES)
    actual_df, repaired_table = run_zoom_series("damaged", [*TILES, TRUNCATED_TILE])
    assert_rows_equal(actual_df, expected_df)
    assert_rows_equal(repaired_table.read(), baseline_table.read())
    rewritten_df = repaired_table.read_files(repaired_table.entries()[-1:])
    assert 0 < rewritten_df.count() < baseline_table.read().count() / 2


@pytest.mark.parametrize("copies", [2, 20])
def test_handles_null_keys_duplicates_and_blank_slides(spark, tmp_path, copies):
    # Synthetic tiles covering null keys, corrupt pixel data and all-black pixels.
    rows = [
        (None, 1, 1, GREY_PIXELS),
        ("no_tx", None, 2, GREY_PIXELS),
        ("broken", 0, 0, None),
    ]
    rows += [
        ("moved", 0, 0, b""),
        ("moved", 5000, 7, GREY_PIXELS),
        ("moved", None, None, GREY_PIXELS),
    ]
    rows += [("dark", 4, 4, bytes(TILE_BYTES)), ("plain", -3, -2, GREY_PIXELS)]
    dataset_dir = write_dataset(
        tmp_path, slide_tiles=[(*row, at()) for row in rows] * copies
    )
    expected_slides = [
        (None, 64, 64, 0),
        ("no_tx", None, 128, 0),
        ("dark", 256, 256, 0),
    ]
    expected_slides += [("moved", 320_000, 448, 4096), ("plain", -192, -128, 4096)]
    expected = [
        {"pid": pid, "zoom_level": level, "x": x, "y": y, "n_lit": n_lit // 4**level}
        for pid, x, y, n_lit in expected_slides
        for level in range(6)
    ]
    assert_rows_equal(
        slide_zoom_series(spark, dataset_dir).select(*expected[0]), expected
    )
