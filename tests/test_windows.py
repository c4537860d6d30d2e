"""Tests that windows extracted from tiles match slices of the full image on every code path."""

import uuid
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from microtome.functions.pixels import stitch
from microtome.operators import windows
from microtome.operators.joins import KeyBloomFilter
from microtome.operators.pyramid import build_pyramid, thumbnails
from microtome.operators.steps import RGB_STEP, make_per_image_step
from microtome.operators.tiles import compress_tiles
from microtome.plans import patches, views
from microtome.sources.lab import read_input
from microtome.sources.rows import create_small_df
from microtome.sources.table import Table
from tests.support.brute_force import InMemoryDataset
from tests.support.compare import assert_rows_equal, to_dict_rows
from tests.support.expected import compute_expected_rows
from tests.support.labs import at, write_dataset

WINDOW_SCHEMA = (
    "pid string, zoom_level int, `left` bigint, top bigint, width int, height int"
)


@pytest.fixture(scope="module")
def corners(spark, tmp_path_factory):
    """Build a dataset of sparse tiles at the origin and at block corners for levels 0, 1 and 3."""
    rng = np.random.default_rng(5)
    rows = [
        ("slide", corner + int(dx), corner + int(dy), rng.bytes(16384), at())
        for corner in (0, 28, 60, 252)
        for dx, dy in np.argwhere(rng.random((8, 8)) < 0.8)
    ]
    return InMemoryDataset(
        write_dataset(tmp_path_factory.mktemp("corners"), slide_tiles=rows + rows[::9])
    )


def generate_random_windows(count):
    rng = np.random.default_rng(6)
    for _ in range(count):
        level = int(rng.integers(0, 7))
        center = int(rng.choice([0, 2048, 4096, 16384]))
        width, height = rng.integers(1, 320, 2).tolist()
        left, top = ((center >> level) + rng.integers(-320, 40, 2)).tolist()
        bbox = {"left": left, "top": top, "width": width, "height": height}
        yield {"pid": "slide", "zoom_level": level, **bbox}


@given(*[st.integers(-20, 40)] * 2, *[st.integers(1, 30)] * 2, *[st.integers(1, 9)] * 2)
def test_stitch_matches_full_image_slice(
    left, top, width, height, tile_width, tile_height
):
    image = np.random.default_rng(0).integers(
        1, 256, (3 * tile_height, 4 * tile_width, 3), np.uint8
    )
    tiles = {
        (tx, ty): tile
        for ty, band in enumerate(np.vsplit(image, 3))
        for tx, tile in enumerate(np.hsplit(band, 4))
    }
    padded = np.pad(image, ((20, 80), (20, 80), (0, 0)))[20 + top :, 20 + left :]
    window = stitch(tiles.get, left, top, width, height, (tile_width, tile_height))
    assert np.array_equal(window, padded[:height, :width])


@pytest.mark.parametrize("stored", [False, True], ids=["computed", "stored"])
@pytest.mark.parametrize("crowded", [False, True], ids=["plain", "crowded"])
def test_windows_match_reference_at_any_level_and_position(
    spark, corners, monkeypatch, stored, crowded
):
    if crowded:
        monkeypatch.setattr(windows, "_LANE_PIXELS", 60_000)
        monkeypatch.setattr(windows, "MAX_HOT_KEYS", 5)
        monkeypatch.setattr(KeyBloomFilter, "CAPACITY", 10)
    requests = list(generate_random_windows(200))
    requests += requests[:3] * 4
    tiles_df = read_input(spark, corners.folder, "slide_tiles").repartition(
        3 if crowded else 1
    )
    pyramid = build_pyramid(tiles_df, range(1, 7)) if stored else None
    actual = to_dict_rows(
        windows.map_windows(
            create_small_df(spark, requests, WINDOW_SCHEMA), tiles_df, RGB_STEP, pyramid
        )
    )
    mismatches = [
        row
        for row in actual
        if row.pop("rgb") != corners.region(*row.values()).tobytes()
    ]
    assert not mismatches
    assert_rows_equal(actual, requests)


@pytest.mark.parametrize("levels", [[0], [1, 2]], ids=["full-size", "zoomed"])
def test_windows_span_subdivisions_of_skewed_block(spark, corners, monkeypatch, levels):
    monkeypatch.setattr(windows, "_LANE_PIXELS", 1000)
    monkeypatch.setattr(windows, "_LANES_PER_TASK", 1000)
    rng, requests = np.random.default_rng(7), []
    for level in levels * 400:
        width, height = rng.integers(1, 80, 2).tolist()
        left, top = (rng.integers(1700, 2330, 2) >> level).tolist()
        bbox = {"left": left, "top": top, "width": width, "height": height}
        requests.append({"pid": "slide", "zoom_level": level, **bbox})
    tiles_df = read_input(spark, corners.folder, "slide_tiles")
    actual = to_dict_rows(
        windows.map_windows(
            create_small_df(spark, requests, WINDOW_SCHEMA), tiles_df, RGB_STEP
        )
    )
    mismatches = [
        row
        for row in actual
        if row.pop("rgb") != corners.region(*row.values()).tobytes()
    ]
    assert not mismatches
    assert_rows_equal(actual, requests)


@pytest.mark.parametrize(
    "change", [{"width": 5000}, {"zoom_level": 7}, {"zoom_level": -1}]
)
def test_rejects_invalid_windows(spark, corners, change):
    requests_df = create_small_df(
        spark, [next(generate_random_windows(1)) | change], WINDOW_SCHEMA
    )
    with pytest.raises(ValueError):
        windows.map_windows(
            requests_df, read_input(spark, corners.folder, "slide_tiles"), RGB_STEP
        )


def test_reads_regions_from_stored_pyramid(spark, odd, tmp_path):
    views.slide_pyramid(spark, odd.folder, tmp_path)
    result_df = views.region_read(
        spark, odd.folder, tmp_path, pyramid_dir=f"{tmp_path}/pyramid"
    )
    assert_rows_equal(result_df, compute_expected_rows("region_read", odd))
    bands_df = (
        Table(spark, tmp_path / "regions").read().filter("width = 4000").orderBy("row")
    )
    expected_region = odd.region("edge", 0, -1500, -1100, 4000, 4000)
    assert b"".join(bands_df.toArrow()["rgb"].to_pylist()) == expected_region.tobytes()


def test_duplicate_windows_are_computed_once(spark, corners):
    requests_df = create_small_df(
        spark, list(generate_random_windows(3)) * 4, WINDOW_SCHEMA
    )
    uuid_step = make_per_image_step(
        "stamp string", lambda image: {"stamp": uuid.uuid4().hex}
    )
    result_df = windows.map_windows(
        requests_df, read_input(spark, corners.folder, "slide_tiles"), uuid_step
    )
    assert sorted(Counter(result_df.collect()).values()) == [4, 4, 4]


@pytest.mark.parametrize("factor", [31, 64, 200])
def test_thumbnails_support_any_downsample_factor(spark, corners, factor):
    pixels = thumbnails(
        read_input(spark, corners.folder, "slide_tiles"), factor
    ).collect()
    assert pixels
    for pid, x, y, *rgb in pixels:
        block = corners.region(pid, 0, x * factor, y * factor, factor, factor)
        assert rgb == (block.sum(axis=(0, 1)) // factor**2).tolist()


def test_normalized_patch_values_are_available_downstream(spark, odd):
    normalized_df = patches.patch_normalize(spark, odd.folder, keep_values=True)
    patch_table = normalized_df.filter(
        (F.col("x_center") == 100) & (F.col("pid") == "edge")
    ).toArrow()
    values = patch_table["values"][0].values.to_numpy()
    assert np.allclose(
        values, odd.patch("edge", 100, 100).ravel() / 127.5 - 1, rtol=1e-7, atol=0
    )


@pytest.mark.parametrize(
    "level, tx, ty", [(0, (30, 31), (30, 31)), (1, (60, 63), (61, 63))]
)
def test_window_bounds_are_pushed_down_to_scan(spark, corners, capsys, level, tx, ty):
    bbox = {"left": 1920, "top": 1983, "width": 128, "height": 65}
    requests_df = create_small_df(
        spark, [{"pid": "slide", "zoom_level": level, **bbox}], WINDOW_SCHEMA
    )
    result_df = windows.map_windows(
        requests_df, read_input(spark, corners.folder, "slide_tiles"), RGB_STEP
    )
    result_df.explain("formatted")
    pushed_filters = "".join(
        line for line in capsys.readouterr().out.split("\n") if "Pushed" in line
    )
    for axis, (lower, upper) in {"tx": tx, "ty": ty}.items():
        assert (
            f"GreaterThanOrEqual({axis},{lower}), LessThanOrEqual({axis},{upper})"
            in pushed_filters
        )
    assert (
        result_df.first().rgb
        == corners.region("slide", level, *bbox.values()).tobytes()
    )


@pytest.mark.parametrize("stored", [False, True], ids=["computed", "stored"])
def test_compressed_tiles_produce_identical_windows(spark, corners, stored):
    tiles_df = read_input(spark, corners.folder, "slide_tiles")
    pyramid = build_pyramid(tiles_df, range(1, 7)) if stored else None
    requests_df = create_small_df(
        spark, list(generate_random_windows(60)), WINDOW_SCHEMA
    )
    uncompressed, compressed = (
        Counter(
            windows.map_windows(requests_df, source_df, RGB_STEP, pyramid).collect()
        )
        for source_df in (tiles_df, compress_tiles(tiles_df))
    )
    assert compressed == uncompressed and any(any(row.rgb) for row in uncompressed)
