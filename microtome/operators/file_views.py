"""Read views and thumbnails directly from slide files, using their stored zoom levels."""

import contextlib
import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microtome.functions.batches import iter_records, iter_groups
from microtome.functions.geometry import (
    Box,
    ceil_div,
    explode_range,
    explode_grid_squares,
    level_scale,
)
from microtome.operators.grouping import PIXELS_PER_TASK, estimate_num_partitions
from microtome.operators.joins import hint_shuffle_join
from microtome.operators.scans import find_corrupt_directories
from microtome.operators.steps import ImageRecord
from microtome.operators.views import PANEL_SIDE, compute_panel_stats
from microtome.sources.readers import read_reduced
from microtome.sources.tiff import TiffSlide
from microtome.workspace import checkpoint, checkpoint_with_metrics

_SQUARE_KEY = ["file_path", "directory", "factor", "sy", "sx"]


def resolve_zoom_sources(scans_df: DataFrame, n_levels: int) -> DataFrame:
    """Resolve the source image for each readable file and ``zoom_level``.

    ``from_file`` is true if a TIFF ``directory`` matches the level's size and has no corrupt tiles.
    Otherwise the source is the first directory, downsampled by ``factor``. ``image_width`` and
    ``image_height`` give the image size at that level.
    """
    candidates_df, metrics = checkpoint_with_metrics(
        scans_df.repartition(
            estimate_num_partitions(scans_df.sparkSession), "file_path"
        ).mapInArrow(
            lambda batches: _find_matching_directories(batches, n_levels),
            "file_path string, zoom_level bigint, directory bigint, n_file_tiles bigint",
        ),
        n_tiles=F.sum("n_file_tiles"),
    )
    n_partitions = estimate_num_partitions(
        scans_df.sparkSession, (metrics["n_tiles"] or 0) << 16, PIXELS_PER_TASK
    )
    corrupt_df = find_corrupt_directories(
        candidates_df.filter("directory > 0"), n_partitions
    )
    valid_df = candidates_df.join(
        hint_shuffle_join(corrupt_df), ["file_path", "directory"], "anti"
    )
    stored_levels_df = valid_df.groupBy("file_path", "zoom_level").agg(
        F.min("directory").alias("directory")
    )
    levels_df = scans_df.withColumn("zoom_level", explode_range(F.lit(n_levels)))
    return checkpoint(
        levels_df.join(
            hint_shuffle_join(stored_levels_df), ["file_path", "zoom_level"], "left"
        ).select(
            "pid",
            "upload_id",
            "file_path",
            "zoom_level",
            F.isnotnull("directory").alias("from_file"),
            F.coalesce("directory", F.lit(0)).alias("directory"),
            F.when(F.isnull("directory"), level_scale()).otherwise(1).alias("factor"),
            *(
                ceil_div(dim, level_scale()).alias(f"image_{dim}")
                for dim in ("width", "height")
            ),
        )
    )


def read_file_panels(views_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Read panels like ``read_panels``, for views with the columns from ``resolve_zoom_sources``.

    The unit of work is one square of an image. Views that share a square are sorted together
    within a partition, so the task reads or downsamples it only once.
    """
    left = F.greatest("left", F.lit(0))
    top = F.greatest("top", F.lit(0))
    right = F.least(F.col("left") + F.col("width"), "image_width")
    bottom = F.least(F.col("top") + F.col("height"), "image_height")
    clipped_box = Box(left, top, right - left, bottom - top)
    is_visible = (left < right) & (top < bottom)
    squares_df, metrics = checkpoint_with_metrics(
        explode_grid_squares(
            views_df.filter(is_visible), clipped_box, PANEL_SIDE, ("sx", "sy")
        ),
        n_pixels=F.expr(
            f"sum(least(image_width, {PANEL_SIDE}) * least(image_height, {PANEL_SIDE})"
            " * factor * factor)"
        ),
    )
    n_partitions = estimate_num_partitions(
        views_df.sparkSession, metrics["n_pixels"] or 0, PIXELS_PER_TASK
    )
    sorted_df = squares_df.repartitionByRange(
        n_partitions, *_SQUARE_KEY, *key_cols
    ).sortWithinPartitions(*_SQUARE_KEY)
    return compute_panel_stats(
        sorted_df, _crop_squares, views_df.select(*key_cols).schema
    )


def read_file_thumbnails(scans_df: DataFrame, factor: int) -> DataFrame:
    """Read the panels of each file's full image, downsampled by ``factor`` on each axis."""
    size_cols = {dim: ceil_div(dim, factor) for dim in ("width", "height")}
    literals = {"directory": 0, "factor": factor, "left": 0, "top": 0}
    full_views_df = scans_df.withColumns(
        {name: F.lit(value) for name, value in literals.items()}
        | size_cols
        | {f"image_{name}": size for name, size in size_cols.items()}
    )
    return read_file_panels(full_views_df, ["pid", "upload_id"])


def _find_matching_directories(
    batches: Iterator[pa.RecordBatch], n_levels: int
) -> Iterator[pa.RecordBatch]:
    for scan in iter_records(batches):
        with contextlib.closing(TiffSlide(scan["file_path"])) as slide:
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "file_path": scan["file_path"],
                        "zoom_level": level,
                        "directory": directory,
                    }
                    | {"n_file_tiles": len(slide.levels[directory].offsets)}
                    for level in range(n_levels)
                    for directory in slide.stored_levels(level)
                ]
            )


def _crop_squares(batches: Iterator[pa.RecordBatch]) -> Iterator[ImageRecord]:
    for path, squares in itertools.groupby(
        iter_groups(batches, _SQUARE_KEY), lambda group: group[0][0]
    ):
        with contextlib.closing(TiffSlide(path)) as slide:
            for (_, directory, factor, sy, sx), views in squares:
                x, y, first_view = sx * PANEL_SIDE, sy * PANEL_SIDE, next(views)
                width = min(PANEL_SIDE, first_view["image_width"] - x)
                height = min(PANEL_SIDE, first_view["image_height"] - y)
                square = read_reduced(slide, factor, x, y, width, height, directory)
                for view in itertools.chain([first_view], views):
                    column, row = x - view["left"], y - view["top"]
                    crop = square[: view["height"] - row, : view["width"] - column]
                    crop = crop[max(-row, 0) :, max(-column, 0) :]
                    position = {"column": max(column, 0), "row": max(row, 0)}
                    yield view | position | {
                        "width": crop.shape[1],
                        "height": len(crop),
                    }, crop
