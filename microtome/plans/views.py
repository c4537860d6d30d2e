"""Jobs that render slide images: thumbnails, pyramids and regions at any zoom level.

A pixel at zoom level L is the mean of 2^L x 2^L level-0 pixels, rounded down once. Unscanned
pixels are treated as black.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microtome.functions.geometry import (
    MAX_LEVEL,
    TILE,
    TILE_BYTES,
    explode_range,
    level_scale,
)
from microtome.operators.grids import Segment
from microtome.operators.joins import join_lookup
from microtome.operators.pyramid import (
    PYRAMID_KEY,
    THUMBNAIL_FACTOR,
    build_pyramid,
    thumbnails,
)
from microtome.operators.tiles import TILE_KEY, filter_valid_tiles
from microtome.operators.views import (
    MAX_VIEW_SIDE,
    PANEL_BYTES,
    assemble_views,
    read_panels,
    summarize_views,
    make_view_box,
)
from microtome.operators.windows import build_slide_filter
from microtome.plans.inputs import load_lab_slides, get_scorable_segments
from microtome.sources.lab import read_input
from microtome.sources.table import Table, get_source_file
from microtome.workspace import checkpoint, resolve_output_folder, scratch_table

# One full view per file, so replacing a slide's panels rewrites few panels of other slides.
_PANELS_PER_FILE = 256


def slide_thumbnails(
    spark: SparkSession,
    data_dir: str,
    factor: int = THUMBNAIL_FACTOR,
    pids: Sequence[str] | None = None,
) -> DataFrame:
    """Build a thumbnail of every slide, downsampled by ``factor`` on each axis.

    Returns one row per thumbnail pixel that covers any scanned pixels.
    """
    return thumbnails(load_lab_slides(spark, data_dir).only(pids).tiles, factor)


def slide_pyramid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write zoom levels 1 to 6 of every slide as tiles and return their digests.

    The ``pyramid`` table is partitioned by level and can be passed to jobs as ``pyramid_dir``.
    """
    folder = resolve_output_folder(spark, "slide_pyramid", out_dir)
    pyramid_df = build_pyramid(
        read_input(spark, data_dir, "slide_tiles"), range(1, MAX_LEVEL + 1)
    )
    table = Table(
        spark, f"{folder}/pyramid", partition_by="zoom_level", row_bytes=TILE_BYTES
    )
    stored_df = table.overwrite(pyramid_df).read()
    return stored_df.select(*PYRAMID_KEY, "n_sources", "rgb_sha256", "byte_sum")


def slide_zoom_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_levels: int = 6,
    side: int = MAX_VIEW_SIDE,
    pids: Sequence[str] | None = None,
    pyramid_dir: str | None = None,
) -> DataFrame:
    """Render every slide at several zoom levels, anchored at the top-left of its scanned area.

    Writes the pixels to ``panels``. Returns each view's non-black pixel count, channel sums and
    first moments.

    Corners are derived from the tile keys, so pixels are normally read only once. If a slide's
    views are blank in their first tile row or column, the slide is read again to filter out
    corrupt tiles and is re-rendered. Only the files that contain its panels are rewritten.
    """
    folder = resolve_output_folder(spark, "slide_zoom_series", out_dir)
    key = ["pid", "zoom_level"]
    tiles = load_lab_slides(spark, data_dir).only(pids).tiles
    pyramid_df = _read_pyramid(spark, pyramid_dir)
    panels = Table(
        spark, f"{folder}/panels", row_bytes=PANEL_BYTES, rows_per_file=_PANELS_PER_FILE
    )
    corners = _compute_slide_corners(
        tiles.groupBy(*TILE_KEY).count(), F.max("count").alias("copies")
    )
    (max_copies,) = corners.agg(F.max("copies")).first()

    def explode_zoom_levels(corners: DataFrame) -> DataFrame:
        return corners.select(
            "pid", explode_range(F.lit(n_levels)).alias("zoom_level"), "x", "y"
        )

    def build_panels(corners: DataFrame, tiles: DataFrame) -> DataFrame:
        views = explode_zoom_levels(corners).withColumns(
            make_view_box("x", "y", F.lit(side), F.lit(side))
        )
        return read_panels(views, key, tiles, pyramid_df, max_copies)

    panels.overwrite(build_panels(corners, tiles))
    suspect_slides = checkpoint(_find_slides_with_blank_border(corners, panels.read()))
    if not suspect_slides.isEmpty():
        suspect_pids = suspect_slides.select("pid")
        stale_files = [
            file
            for (file,) in suspect_slides.select(F.explode("files"))
            .distinct()
            .collect()
        ]
        unaffected_panels = join_lookup(
            panels.read_files(stale_files), suspect_pids, ["pid"], "anti"
        )
        suspect_tiles = join_lookup(
            tiles.filter(build_slide_filter(suspect_pids)),
            suspect_pids,
            ["pid"],
            "semi",
        )
        with scratch_table(spark, row_bytes=TILE_BYTES) as scratch:
            valid_tiles = scratch.overwrite(filter_valid_tiles(suspect_tiles)).read()
            new_corners = _compute_slide_corners(valid_tiles)
            panels.replace_files(
                stale_files,
                unaffected_panels.union(build_panels(new_corners, valid_tiles)),
            )
        corners = (
            corners.drop("copies").join(suspect_pids, "pid", "anti").union(new_corners)
        )
    return summarize_views(explode_zoom_levels(corners), key, panels.read())


def segment_view(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    zoom_level: int = 3,
    side: int = 2900,
    pids: Sequence[str] | None = None,
    segment: Segment | None = None,
    pyramid_dir: str | None = None,
) -> DataFrame:
    """Render the image shown next to each requested segment's heatmap.

    Writes the pixels to ``panels``. Returns each view's non-black pixel count, channel sums and
    first moments.
    """
    folder = resolve_output_folder(spark, "segment_view", out_dir)
    key = ["segment_id"]
    slides = load_lab_slides(spark, data_dir).only(pids)
    segments = get_scorable_segments(spark, data_dir, slides, segment)
    views = segments.withColumn("zoom_level", F.lit(zoom_level)).withColumns(
        make_view_box("x_min", "y_min", F.lit(side), F.lit(side))
    )
    panels = Table(spark, f"{folder}/panels", row_bytes=PANEL_BYTES)
    panels.overwrite(
        read_panels(views, key, slides.tiles, _read_pyramid(spark, pyramid_dir))
    )
    return summarize_views(segments.select("segment_id", "pid"), key, panels.read())


def region_read(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pyramid_dir: str | None = None,
) -> DataFrame:
    """Serve viewer requests for rectangular slide regions at any zoom level.

    Writes each request's pixels to ``regions`` in consecutive bands. Returns each region's digest
    and byte sum, with ``valid`` set to false for rejected requests.
    """
    is_valid = F.expr(
        "pid IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL"
        f" AND zoom_level BETWEEN 0 AND {MAX_LEVEL}"
        f" AND width BETWEEN 1 AND {MAX_VIEW_SIDE} AND height BETWEEN 1 AND {MAX_VIEW_SIDE}"
    ).eqNullSafe(True)
    requests = read_input(spark, data_dir, "view_requests")
    box = make_view_box("x", "y", F.col("width"), F.col("height"))
    views = requests.filter(is_valid).withColumns(box)
    key = ["view_id"]
    pyramid_df = _read_pyramid(spark, pyramid_dir)
    panels = read_panels(
        views, key, read_input(spark, data_dir, "slide_tiles"), pyramid_df
    )
    folder = resolve_output_folder(spark, "region_read", out_dir)
    regions = Table(spark, f"{folder}/regions", row_bytes=PANEL_BYTES)
    first_bands = (
        regions.overwrite(assemble_views(views, key, panels)).read().filter("row = 0")
    )
    valid_df = first_bands.selectExpr(
        "view_id", "true AS valid", "rgb_sha256", "byte_sum"
    )
    invalid_df = requests.filter(~is_valid).selectExpr("view_id", "false AS valid")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def _read_pyramid(spark: SparkSession, pyramid_dir: str | None) -> DataFrame | None:
    return Table(spark, pyramid_dir).read() if pyramid_dir else None


def _compute_slide_corners(tiles: DataFrame, *extra_aggs: Column) -> DataFrame:
    min_coords = [(F.min(f"t{axis}") * TILE).alias(axis) for axis in "xy"]
    return checkpoint(tiles.groupBy("pid").agg(*min_coords, *extra_aggs))


def _find_slides_with_blank_border(corners: DataFrame, panels: DataFrame) -> DataFrame:
    """Return slides whose views do not confirm a valid tile in both the corner's column and row.

    The ``files`` column lists the files that contain each slide's panels.
    """
    border_flags = [
        (F.col(f"first_lit_{axis}") * level_scale() < TILE).alias(axis)
        for axis in ("column", "row")
    ]
    defaults_df = corners.select("pid", F.lit(False), F.lit(False), F.lit(None))
    flags_df = panels.select(
        "pid", *border_flags, get_source_file().alias("file")
    ).union(defaults_df)
    is_confirmed = (F.bool_or("column") & F.bool_or("row")).alias("proven")
    slides = flags_df.groupBy("pid").agg(
        is_confirmed, F.collect_set("file").alias("files")
    )
    return slides.filter("NOT proven").select("pid", "files")
