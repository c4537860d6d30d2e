"""Tests for reading and rejecting slide image files, and the end-to-end workflow on a folder."""

import contextlib
import sys
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from microtome import cli
from microtome.operators.slide_sets import SlideFiles
from microtome.operators.steps import RGB_STEP
from microtome.plans import features, patches, scoring, slides, views
from microtome.plans.inputs import load_lab_slides
from microtome.sources.readers import open_slide
from microtome.sources.rows import create_small_df
from microtome.sources.table import Table
from microtome.sources.tiff import TiffSlide, UnreadableSlideError
from tests.support.compare import assert_rows_equal
from tests.support.labs import at, add_row_ids, write_dataset
from tests.support.onnx_files import build_onnx_model
from tests.support.tiffs import build_tiff

IMAGE = np.random.default_rng(0).integers(0, 256, (400, 500, 3), np.uint8)


@given(st.integers(0, 10_000), st.integers(0, 255), st.booleans())
@settings(deadline=None, derandomize=True, max_examples=300)
def test_corrupt_file_is_read_or_rejected(tmp_path_factory, position, value, truncate):
    # The corruption is synthetic: overwrite one byte or truncate the file.
    content = bytearray(build_tiff(np.zeros((40, 40, 3), np.uint8), levels=2))
    position %= len(content)
    content[position] = value
    path = tmp_path_factory.getbasetemp() / "damaged.tif"
    path.write_bytes(content[:position] if truncate else content)
    with contextlib.suppress(UnreadableSlideError), contextlib.closing(
        TiffSlide(str(path))
    ) as slide:
        assert not truncate
        assert slide.read(-5, -5, 50, 50).shape == (50, 50, 3)


def test_rejected_uploads_are_quarantined_with_reason(spark, odd, tmp_path):
    slides.slide_tiling(spark, odd.folder, tmp_path)
    verdicts_df = (
        Table(spark, tmp_path / "quarantine").read().select("upload_id", "verdict")
    )
    bad_headers = dict.fromkeys([4, 5, 6, *range(10, 16)], "bad_header")
    other_errors = {9: "wrong_name", 16: "bad_tile", 17: "bad_tile"}
    assert dict(verdicts_df.collect()) == bad_headers | other_errors


def test_extracts_patches_from_file_with_special_name_at_every_zoom_level(
    spark, tmp_path
):
    (tmp_path / "Motif 100%.TIF").write_bytes(
        build_tiff(IMAGE, ">", (48, 80), levels=3)
    )
    (tmp_path / "motif 100%.tif.md5").write_text("0")
    slide_files = SlideFiles.in_folder(spark, tmp_path)
    points = [
        {"pid": "motif 100%", "x_center": x, "y_center": y, "zoom_level": level}
        for x, y in ((0, 0), (250, 200), (499, -1), (9000, 9000))
        for level in range(3)
    ]
    points_df = create_small_df(
        spark, points, "pid string, x_center int, y_center int, zoom_level int"
    )
    patch_rows = slide_files.map_patches(points_df, RGB_STEP).collect()
    assert len(patch_rows) == len(points)
    for _, x, y, level, rgb in patch_rows:
        downsampled = np.pad(
            IMAGE[:: 1 << level, :: 1 << level], ((150, 0), (150, 0), (0, 0))
        )
        crop = downsampled[(y >> level) + 1 :, (x >> level) + 1 :][:299, :299]
        expected = np.pad(
            crop, ((0, 299 - crop.shape[0]), (0, 299 - crop.shape[1]), (0, 0))
        )
        assert rgb == expected.tobytes()
    (manifest_row,) = slides.slide_manifest(
        spark, "unused", slides=slide_files
    ).collect()
    assert (manifest_row.pid, manifest_row.n_files) == ("motif 100%", 1)


def test_unreadable_files_are_quarantined_and_missing_levels_are_derived(
    spark, tmp_path
):
    flat_tiff = build_tiff(IMAGE)
    contents = {
        "Flat 1%.tif": flat_tiff,
        "cut.tif": flat_tiff[:-9],
        "empty 0%.tif": b"",
    }
    (tmp_path / "slides").mkdir()
    for name, content in contents.items():
        (tmp_path / "slides" / name).write_bytes(content)
    slide_files = SlideFiles.in_folder(spark, tmp_path / "slides")
    import_dir = tmp_path / "imported"
    expected_sizes = sorted((name, len(content)) for name, content in contents.items())
    assert (
        sorted(slide_files.listing.select("file_name", "size_bytes").collect())
        == expected_sizes
    )

    lines = [
        f"{name[:-4]},{x},{y}" for name in contents for x, y in ((250, 201), (-3, 399))
    ]
    coord_rows = add_row_ids([("tumor_train.txt", line, at()) for line in lines])
    lab_dir = write_dataset(tmp_path / "lab", coord_lines=coord_rows)
    features_df = features.patch_feature_build(
        spark, lab_dir, tmp_path, slides=slide_files
    )
    assert [row.pid for row in features_df.collect()] == ["flat 1%"] * 2
    rejected_df = (
        Table(spark, tmp_path / "unreadable_files")
        .read()
        .select("file_name", "verdict")
    )
    assert dict(rejected_df.collect()) == {
        "cut.tif": "bad_header",
        "empty 0%.tif": "bad_header",
    }

    slides.slide_folder_import(spark, import_dir, slide_files)
    sources = slide_files, load_lab_slides(spark, import_dir)
    from_files_df, from_tiles_df = (
        patches.patch_zoom_levels(spark, lab_dir, source) for source in sources
    )
    assert_rows_equal(
        from_files_df, from_tiles_df.filter("pid = 'flat 1%' AND byte_sum > 0")
    )


def test_imported_folder_thumbnails_match_source_images(spark, tmp_path):
    (tmp_path / "slides").mkdir()
    (tmp_path / "slides/Whole.tif").write_bytes(build_tiff(IMAGE))
    (tmp_path / "slides/cut.tif").write_bytes(build_tiff(IMAGE)[:-9])
    slide_files = SlideFiles.in_folder(spark, tmp_path / "slides")
    lab_dir = tmp_path / "lab"
    verdicts_df = slides.slide_folder_import(spark, lab_dir, slide_files).select(
        "pid", "verdict"
    )
    assert dict(verdicts_df.collect()) == {"whole": "readable", "cut": "bad_header"}
    assert slides.slide_manifest(spark, lab_dir).count() == 2

    thumbnail = np.zeros((9, 11, 3), int)
    for _, x, y, *rgb in views.slide_thumbnails(spark, lab_dir).collect():
        thumbnail[y, x] = rgb
    block_means = IMAGE.reshape(8, 50, 10, 50, 3).sum(axis=(1, 3)) // 2500
    assert np.array_equal(thumbnail, np.pad(block_means, ((0, 1), (0, 1), (0, 0))))
    with pytest.raises(AnalysisException, match="already exists"):
        slides.slide_folder_import(spark, lab_dir, slide_files)


def test_unsupported_formats_require_openslide(tmp_path):
    path = tmp_path / "jpeg.tif"
    path.write_bytes(build_tiff(IMAGE[:9, :9], tags={259: [7]}))
    with mock.patch.dict(sys.modules, openslide=None):
        with pytest.raises(UnreadableSlideError, match="jpeg.tif: compression"):
            open_slide(str(path))

    mock_slide = mock.Mock(level_downsamples=[1.0, 4.0001])
    mock_slide.read_region.return_value = np.full((2, 3, 4), [1, 2, 3, 4], np.uint8)
    with mock.patch.dict(
        sys.modules, openslide=SimpleNamespace(OpenSlide=lambda _: mock_slide)
    ):
        region = open_slide(str(path)).read(10, -20, 3, 2, level=1)
    mock_slide.read_region.assert_called_once_with((40, -80), 1, (3, 2))
    assert region.tolist() == [[[1, 2, 3]] * 3] * 2


def test_cli_builds_heatmap_from_slide_folder_end_to_end(spark, tmp_path, monkeypatch):
    image = np.random.default_rng(1).integers(0, 100, (900, 1800, 3), np.uint8)
    image[:, 900:, 0] += 120
    for folder in ("slides", "lists"):
        (tmp_path / folder).mkdir()
    (tmp_path / "slides/Biopsy_1.tif").write_bytes(build_tiff(image, tile=(256, 256)))
    for name, left in (("normal_train.txt", 200), ("tumor_train.txt", 1100)):
        lines = [f"Biopsy_1,{left + 17 * k},{200 + 13 * k}\n" for k in range(30)]
        (tmp_path / "lists" / name).write_text("slide,x,y\n" + "".join(lines))
    pool_node = "AveragePool", [], {"kernel_shape": [99, 99], "strides": [100, 100]}
    (tmp_path / "net.onnx").write_bytes(
        build_onnx_model(["n", 3, 299, 299], [pool_node])
    )
    lab_dir = write_dataset(
        tmp_path / "lab", scoring_segments=[(1, "biopsy_1", 150, 2000, 150, 900, at())]
    )

    def run_cli(job, options):
        args = f"{job} {lab_dir} --out-dir @/{job} {options}".replace(
            "@", str(tmp_path)
        )
        cli.main(args.split())

    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    source_options = "--slides-dir @/slides --onnx-file @/net.onnx"
    model_dir = f"{tmp_path}/classifier_tune_and_train/model"
    run_cli("annotation_ingest", "--lists-dir @/lists")
    run_cli(
        "patch_feature_build",
        f"--labels-dir @/annotation_ingest/labels {source_options}",
    )
    run_cli(
        "classifier_tune_and_train",
        "--features-dir @/patch_feature_build/features --n-trials 2",
    )
    run_cli(
        "segment_heatmap", f"--model-dir {model_dir} {source_options} --result @/result"
    )

    cells = spark.read.parquet(f"{tmp_path}/result").collect()
    flagged = {(cell.i, cell.j): cell.z > 0.5 for cell in cells}
    assert flagged == {(i, j): i >= 3 for i in range(6) for j in range(2)}
    with pytest.raises(ValueError, match="another network"):
        scoring.segment_heatmap(spark, lab_dir, model_dir=model_dir)
