"""Tests for job options: slide filters, single segments, custom scales and stored zoom levels."""

import numpy as np
import pytest

from microtome import cli
from microtome.functions.geometry import Scale
from microtome.operators.classifier import Classifier
from microtome.operators.grids import Segment
from microtome.plans import features, scoring, training, uploads, views
from microtome.sources.documents import Document
from microtome.sources.table import Table
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, to_dict_rows
from tests.support.expected import JOBS, compute_expected_rows


@pytest.mark.parametrize(
    "name", ["slide_thumbnails", "segment_view", "segment_scoring"]
)
def test_filters_by_slide_id(spark, odd, name):
    pids = ["prép", "far", "nobody"]
    expected = [row for row in compute_expected_rows(name, odd) if row["pid"] in pids]
    assert_rows_equal(JOBS[name](spark, odd.folder, pids=pids), expected)


@pytest.mark.parametrize(
    "name, segment_id, bounds",
    [
        ("segment_heatmap", 7, "edge,-200,700,-10,400"),
        ("upload_segment_heatmap", 1, "levels,-7,900,5,700"),
    ],
)
def test_cli_accepts_single_segment(
    spark, odd, tmp_path, monkeypatch, name, segment_id, bounds
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main([name, odd.folder, "--segment", bounds, "--result", f"{tmp_path}/result"])
    expected = [
        row
        for row in compute_expected_rows(name, odd)
        if row["segment_id"] == segment_id
    ]
    actual = spark.read.parquet(f"{tmp_path}/result")
    assert expected
    assert_rows_equal(actual, [row | {"segment_id": 0} for row in expected])


def test_views_read_from_stored_pyramid(spark, odd, tmp_path):
    views.slide_pyramid(spark, odd.folder, tmp_path)
    for name in ("slide_zoom_series", "segment_view"):
        actual = JOBS[name](
            spark, odd.folder, pids=["edge"], pyramid_dir=f"{tmp_path}/pyramid"
        )
        assert_rows_equal(
            actual,
            [row for row in compute_expected_rows(name, odd) if row["pid"] == "edge"],
        )


def test_model_scores_at_its_training_scale(spark, odd, tmp_path):
    def compute_features(pid, x, y):
        return odd.network(odd.region(pid, 1, (x >> 1) - 112, (y >> 1) - 112, 224, 224))

    features_df = features.patch_feature_build(
        spark, odd.folder, tmp_path, patch_size=224, zoom_level=1
    )
    for row in features_df.collect():
        assert np.allclose(
            row.features, compute_features(row.pid, row.x_center, row.y_center)
        )
    training.classifier_fit(
        spark, odd.folder, tmp_path, f"{tmp_path}/features", 10, 0.01
    )
    model_dir = f"{tmp_path}/model"
    model = Classifier.load(spark, model_dir)
    assert model.scale == Scale(224, 1) and any(model.coefficients)

    segment = Segment("edge", 0, 1000, 100, 600)
    cells = scoring.segment_heatmap(
        spark, odd.folder, None, model_dir, segment=segment
    ).collect()
    assert sorted(cell[3:7] for cell in cells) == [
        (0, 100, 448, 548),
        (448, 100, 896, 548),
    ]
    for cell in cells:
        margin = (
            model.intercept + compute_features("edge", *cell[3:5]) @ model.coefficients
        )
        assert cell.z == pytest.approx(1 / (1 + np.exp(-margin)), rel=1e-4)
    with pytest.raises(ValueError, match="the model needs"):
        scoring.whole_slide_scoring(spark, odd.folder, model_dir=model_dir)


def test_upload_views_persist_panels_and_thumbnail(spark, odd, tmp_path):
    upload_id, image = odd.scans["levels"]
    views_df = uploads.stored_level_views(
        spark, odd.folder, tmp_path, pids=["levels", "empty"]
    )
    all_expected = compute_expected_rows("stored_level_views", odd)
    assert_rows_equal(
        views_df, [row for row in all_expected if row["upload_id"] == upload_id]
    )
    assert {row.zoom_level for row in views_df.filter("from_file").collect()} == {
        0,
        1,
        3,
    }

    (thumbnail,) = Table(spark, tmp_path / "thumbnails").read().collect()
    assert thumbnail.rgb == brute_force.downsample(image, 50).astype(np.uint8).tobytes()
    panels = Table(spark, tmp_path / "panels").read()
    (panel,) = panels.filter("segment_id = 1 AND zoom_level = 2").collect()
    assert (panel.column, panel.row) == (2, 0)
    assert panel.rgb == brute_force.downsample(image, 4)[1:].astype(np.uint8).tobytes()
    unreadable_df = Table(spark, tmp_path / "unreadable_files").read()
    assert [row.file_name for row in unreadable_df.collect()] == ["empty.tif"]


def test_upload_jobs_record_rejected_rows(spark, odd, tmp_path):
    n_patches = uploads.upload_patch_features(spark, odd.folder, tmp_path).count()
    report = Document(spark, f"{tmp_path}/reports/patches_to_process").read()
    assert report == {"n_patches": n_patches}
    assert Table(spark, tmp_path / "quarantine").read().count() == 6

    uploads.upload_segment_heatmap(spark, odd.folder, tmp_path)
    rejected = to_dict_rows(
        Table(spark, tmp_path / "set_aside").read().orderBy("segment_id")
    )
    assert [row["reason"] for row in rejected] == [
        "empty",
        "no_slide",
        "no_slide",
        "incomplete",
    ]
