"""Jobs that process uploaded slides directly from their image files, without a tile table.

Uploads are written to ``files``. A slide's *current* upload is its latest readable one. Unreadable
uploads, including empty ones, are quarantined in ``unreadable_files`` and never fail a job. Points
are read from ``upload_coord_lines`` and segments from ``upload_segments``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtome.functions.names import is_in_allowlist, slide_id
from microtome.operators.annotations import store_labels
from microtome.operators.features import as_arrays, feature_table, store_features
from microtome.operators.file_views import (
    read_file_panels,
    read_file_thumbnails,
    resolve_zoom_sources,
)
from microtome.operators.grids import (
    CELL_KEY,
    Segment,
    filter_valid_segments,
    with_status,
)
from microtome.operators.heatmaps import build_scored_heatmaps
from microtome.operators.joins import join_lookup
from microtome.operators.networks import Network
from microtome.operators.pyramid import THUMBNAIL_FACTOR
from microtome.operators.scans import get_latest_scans, validate_files
from microtome.operators.slide_sets import SlideFiles
from microtome.operators.views import (
    MAX_VIEW_SIDE,
    PANEL_BYTES,
    summarize_views,
    make_view_box,
)
from microtome.plans.inputs import (
    load_lab_network,
    get_requested_segments,
    load_scorer_with_scale,
)
from microtome.sources.documents import write_report
from microtome.sources.lab import read_input
from microtome.sources.table import Table
from microtome.sources.uploads import land_uploads
from microtome.workspace import checkpoint, resolve_output_folder, run_concurrently


def upload_patch_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    network: Network | None = None,
) -> DataFrame:
    """Build the training table for labelled points whose slide has a current upload.

    Overwrites ``features`` with training-ready vectors and ``quarantine`` with malformed lines.
    Returns the feature table with the vectors converted to arrays.
    """
    folder = resolve_output_folder(spark, "upload_patch_features", out_dir)
    network = network or load_lab_network(spark, data_dir)
    scans = _load_current_uploads(spark, data_dir, folder)
    labels = Table(spark, f"{folder}/labels")
    lines = read_input(spark, data_dir, "upload_coord_lines")
    store_labels(lines, labels, Table(spark, f"{folder}/quarantine"))
    points = join_lookup(
        labels.read(), scans.select("pid", "upload_id"), ["pid"]
    ).select("line_id", "pid", "upload_id", "x_center", "y_center", "label")
    n_patches = points.count()
    features = feature_table(spark, f"{folder}/features", network)
    write_report(spark, folder, "patches_to_process", n_patches=n_patches)
    return as_arrays(
        store_features(
            points, _to_slide_files(scans), network, features, n_patches
        ).read()
    )


def upload_segment_heatmap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    network: Network | None = None,
    segment: Segment | None = None,
) -> DataFrame:
    """Build tumour probability heatmaps for the requested segments of uploaded slides.

    The output matches ``segment_heatmap`` plus ``upload_id``, and ``heatmaps`` is clustered by
    segment. Requests that are invalid or have no current upload go to ``set_aside`` with a
    rejection reason.
    """
    folder = resolve_output_folder(spark, "upload_segment_heatmap", out_dir)
    scorer, scale = load_scorer_with_scale(spark, data_dir, folder, model_dir, network)
    scans = _load_current_uploads(spark, data_dir, folder, segment and [segment.pid])
    slides = _to_slide_files(scans).at(scale)
    segments = get_requested_segments(spark, data_dir, segment, "upload_segments")
    requests = checkpoint(with_status(segments, slides.listing, scale.pitch))
    rejected_df = requests.filter("status != 'ready'").withColumnRenamed(
        "status", "reason"
    )
    Table(spark, f"{folder}/set_aside").overwrite(rejected_df)
    ready_df = join_lookup(
        requests.filter("status = 'ready'"), scans.select("pid", "upload_id"), ["pid"]
    )
    heatmaps = build_scored_heatmaps(ready_df, slides, scorer, carried=["upload_id"])
    return (
        Table(spark, f"{folder}/heatmaps", cluster_by=CELL_KEY)
        .overwrite(heatmaps)
        .read()
    )


def stored_level_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pids: Sequence[str] | None = None,
    n_levels: int = 6,
    side: int = MAX_VIEW_SIDE,
) -> DataFrame:
    """Render each requested region of the uploaded slides at multiple zoom levels.

    A level is read from the file if stored there, and otherwise downsampled from level 0. View
    pixels are written to ``panels``, and each viewed slide's thumbnail to ``thumbnails``. Returns
    each view's non-black pixel count, channel sums and first moments.
    """
    folder = resolve_output_folder(spark, "stored_level_views", out_dir)
    segments = filter_valid_segments(read_input(spark, data_dir, "upload_segments"))
    scans = _load_current_uploads(spark, data_dir, folder, pids)
    requested_scans = checkpoint(
        join_lookup(scans, segments.select("pid").distinct(), ["pid"], "semi")
    )
    views = join_lookup(
        segments, resolve_zoom_sources(requested_scans, n_levels), ["pid"]
    )
    views = views.withColumns(make_view_box("x_min", "y_min", F.lit(side), F.lit(side)))
    key_cols = ["segment_id", "zoom_level"]
    panels = Table(spark, f"{folder}/panels", row_bytes=PANEL_BYTES)
    thumbnails = Table(spark, f"{folder}/thumbnails", row_bytes=PANEL_BYTES)
    run_concurrently(
        spark,
        [
            lambda: panels.overwrite(read_file_panels(views, key_cols)),
            lambda: thumbnails.overwrite(
                read_file_thumbnails(requested_scans, THUMBNAIL_FACTOR)
            ),
        ],
    )
    return summarize_views(
        views.select(*key_cols, "upload_id", "from_file"), key_cols, panels.read()
    )


def _load_current_uploads(
    spark: SparkSession, data_dir: str, folder: str, pids: Sequence[str] | None = None
) -> DataFrame:
    uploads = read_input(spark, data_dir, "slide_uploads")
    selected_uploads = uploads.filter(is_in_allowlist(slide_id("file_name"), pids))
    validated_df = checkpoint(
        validate_files(land_uploads(selected_uploads, f"{folder}/files"))
    )
    Table(spark, f"{folder}/unreadable_files").overwrite(
        validated_df.filter("verdict != 'readable'")
    )
    return checkpoint(get_latest_scans(validated_df))


def _to_slide_files(scans: DataFrame) -> SlideFiles:
    listing = scans.selectExpr(
        "file_path", "file_name", "size_bytes", "uploaded_at AS modified_at"
    )
    return SlideFiles(listing, all_readable=True)
