"""Exported figures are well-formed and render every score at the correct position."""

import base64
import struct
import zlib
from xml.etree import ElementTree

import numpy as np
import pytest

from microtome.plans import heatmaps
from tests.support.compare import assert_rows_equal
from tests.support.expected import compute_expected_rows
from tests.support.labs import at, add_row_ids, write_dataset


def read_figure_contents(path):
    """Return the heatmap's per-pixel brightness and the figure's text labels."""
    figure = ElementTree.parse(path)
    heatmap, _ = figure.findall(".//{*}image")
    png = base64.b64decode(heatmap.get("href").partition(",")[2])
    width, height = struct.unpack_from(">II", png, 16)
    scanlines = np.frombuffer(zlib.decompress(png[png.index(b"IDAT") + 4 :]), np.uint8)
    brightness = (
        scanlines.reshape(height, -1)[:, 1:].reshape(height, width, 3).sum(axis=2)
    )
    return brightness, [element.text for element in figure.findall(".//{*}text")]


def test_exports_file_for_every_scored_segment(spark, lab, tmp_path):
    manifest = heatmaps.heatmap_figure_export(spark, lab.folder, tmp_path)
    columns = ["segment_id", "n_scored"]
    scored_counts = manifest.groupBy("segment_id").sum("n_scored").toDF(*columns)
    assert_rows_equal(
        scored_counts, compute_expected_rows("heatmap_range", lab).select(columns)
    )
    for row in manifest.collect():
        path = tmp_path / "figures" / row.file_name
        assert path.stat().st_size == row.n_bytes
        title = read_figure_contents(path)[1][0].partition(f", page {row.page} of ")[0]
        assert title.endswith(f"segment {row.segment_id}")


@pytest.mark.parametrize(
    "n_x, n_y, n_pages", [(12, 8, 1), (2048, 8, 4), (1100, 513, 6)]
)
def test_cell_scores_round_trip_through_exported_pages(
    spark, tmp_path, n_x, n_y, n_pages
):
    expected = np.zeros((n_y, n_x))
    expected[:8] = np.random.default_rng(0).integers(0, 5, (8, n_x)) / 4
    segments = [("<a&b>", 0, 299 * n_x, 1000, 1000 + 299 * n_y, at())]
    scores = [
        (1, "a", 0, 0, f"{i}_{j}", expected[j, i], at())
        for j, i in np.argwhere(expected)
    ]
    input_dir = write_dataset(
        tmp_path,
        scoring_segments=add_row_ids(segments),
        cell_scores=add_row_ids(scores),
    )
    pages = (
        heatmaps.heatmap_figure_export(spark, input_dir, tmp_path)
        .orderBy("page")
        .collect()
    )
    assert [page.page for page in pages] == list(range(1, n_pages + 1))

    rendered = np.full(expected.shape, -1)
    for page in pages:
        brightness, labels = read_figure_contents(tmp_path / "figures" / page.file_name)
        rendered[page.first_j :, page.first_i :][:512, :512] = brightness
        origin_labels = {str(299 * page.first_i), str(1000 + 299 * page.first_j)}
        assert "<a&b>" in labels[0] and origin_labels | {"0.00", "1.00"} <= set(labels)
    assert np.array_equal(np.unique(rendered, return_inverse=True)[1] / 4, expected)
