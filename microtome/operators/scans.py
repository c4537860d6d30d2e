"""Validate slide image files, decode them into tiles, and extract patches directly from them.

Files are gigabytes in size, so the unit of work is always a part of a file. Only small rows that
identify those parts are shuffled; pixels are read by the task that uses them.
"""

import contextlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from microtome.functions.batches import Record, iter_groups, to_blobs
from microtome.functions.geometry import (
    TILE,
    Box,
    Scale,
    ceil_div,
    explode_range,
    explode_grid_squares,
    floor_div,
)
from microtome.functions.names import slide_id
from microtome.operators.grids import grid_cells, with_shape
from microtome.operators.grouping import (
    PIXELS_PER_TASK,
    get_latest_records,
    estimate_num_partitions,
)
from microtome.operators.joins import hint_shuffle_join
from microtome.operators.steps import ImageRecord, Step, run_step
from microtome.sources.readers import SlideReader, open_slide, read_zoomed
from microtome.sources.tiff import TiffSlide, UnreadableSlideError
from microtome.workspace import checkpoint_with_metrics

_HEADER_SCHEMA = "width int, height int, tile_width int, tile_height int, n_levels int, header_fault string"
_DECODE_AREA_SIDE = 2048
_FILE_TILES_PER_CHECK = 1024


def read_headers(files: DataFrame) -> DataFrame:
    """Add the first image's dimensions and the number of levels, or ``header_fault`` on failure."""
    header_type = to_arrow_type(StructType.fromDDL(_HEADER_SCHEMA))

    @F.arrow_udf(_HEADER_SCHEMA)
    def read_header(paths: pa.Array) -> pa.Array:
        return pa.array([_header(path) for path in paths.to_pylist()], header_type)

    repartitioned = files.repartition(
        estimate_num_partitions(files.sparkSession), "file_path"
    )
    read_header_once = read_header.asNondeterministic()
    return repartitioned.withColumn("_header", read_header_once("file_path")).select(
        *files.columns, "_header.*"
    )


def _header(path: str) -> Record:
    try:
        with contextlib.closing(TiffSlide(path)) as slide:
            return {**slide.levels[0]._asdict(), "n_levels": len(slide.levels)}
    except UnreadableSlideError as error:
        return {"header_fault": str(error)}


def validate_files(files: DataFrame) -> DataFrame:
    """Add ``pid``, the header, and a ``verdict``: wrong_name, bad_header, bad_tile or readable."""
    n_file_tiles = ceil_div("width", F.col("tile_width")) * ceil_div(
        "height", F.col("tile_height")
    )
    headers, n_tasks = _checkpoint_with_task_count(
        read_headers(files).withColumn("pid", slide_id("file_name"))
    )
    first_images = headers.where("pid IS NOT NULL AND header_fault IS NULL").select(
        "file_path", F.lit(0).alias("directory"), n_file_tiles.alias("n_file_tiles")
    )
    corrupt_files = find_corrupt_directories(first_images, n_tasks).withColumn(
        "damaged", F.lit(True)
    )
    verdict = (
        F.when(F.col("pid").isNull(), "wrong_name")
        .when(F.col("header_fault").isNotNull(), "bad_header")
        .when(F.col("damaged"), "bad_tile")
        .otherwise("readable")
    )
    joined = headers.join(hint_shuffle_join(corrupt_files), "file_path", "left")
    return joined.select(*headers.columns, verdict.alias("verdict"))


def _checkpoint_with_task_count(images: DataFrame) -> tuple[DataFrame, int]:
    """Return the checkpointed rows and a task count estimated from their total number of pixels."""
    images, metrics = checkpoint_with_metrics(
        images, n=F.expr("sum(double(width) * height)")
    )
    return images, estimate_num_partitions(
        images.sparkSession, int(metrics["n"] or 0), PIXELS_PER_TASK
    )


def find_corrupt_directories(images: DataFrame, n_tasks: int) -> DataFrame:
    """Return ``file_path`` and ``directory`` of images with a corrupt tile among their ``n_file_tiles``."""
    check_no = explode_range(ceil_div("n_file_tiles", _FILE_TILES_PER_CHECK)).alias(
        "check_no"
    )
    checks = images.select("file_path", "directory", check_no)
    return (
        checks.repartition(n_tasks, *checks.columns)
        .sortWithinPartitions(*checks.columns)
        .mapInArrow(_find_corrupt_tiles, "file_path string, directory bigint")
        .distinct()
    )


def _find_corrupt_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for slide, check in _iter_with_open_slide(batches, TiffSlide):
        tile_indices = range(len(slide.levels[check["directory"]].offsets))
        start = check.pop("check_no") * _FILE_TILES_PER_CHECK
        try:
            for index in tile_indices[start : start + _FILE_TILES_PER_CHECK]:
                slide.inflate(index, check["directory"])
        except UnreadableSlideError:
            yield pa.RecordBatch.from_pylist([check])


def revalidate_with_opener(
    validated_files: DataFrame, opener: Callable[[str], SlideReader]
) -> DataFrame:
    """Mark files whose header the built-in reader rejected as readable if ``opener`` can open them."""

    def can_open(path: str) -> bool:
        try:
            opener(path).close()
        except UnreadableSlideError:
            return False
        return True

    @F.arrow_udf("boolean")
    def is_readable(paths: pa.Array) -> pa.Array:
        return pa.array(
            [path is not None and can_open(path) for path in paths.to_pylist()]
        )

    bad_header_path = F.when(F.col("verdict") == "bad_header", F.col("file_path"))
    verdict = F.when(is_readable(bad_header_path), "readable").otherwise(
        F.col("verdict")
    )
    return validated_files.withColumn("verdict", verdict)


def get_latest_scans(validated_files: DataFrame) -> DataFrame:
    """Return the latest readable upload for each slide."""
    return get_latest_records(
        validated_files.where("verdict = 'readable'"),
        ["pid"],
        ["uploaded_at", "upload_id"],
    )


def decode_tiles(scans: DataFrame) -> DataFrame:
    """Decode the images into RGBA tiles, opaque inside the image and zero-padded beyond its edge.

    Each image is split into square areas, and each task decodes a contiguous range of them.
    """
    scans, n_tasks = _checkpoint_with_task_count(
        scans.select("pid", "upload_id", "file_path", "width", "height")
    )
    image_bounds = Box(F.lit(0), F.lit(0), F.col("width"), F.col("height"))
    return (
        explode_grid_squares(scans, image_bounds, _DECODE_AREA_SIDE, ("ax", "ay"))
        .repartitionByRange(n_tasks, "file_path", "ay", "ax")
        .sortWithinPartitions("file_path", "ay", "ax")
        .mapInArrow(
            _decode_areas, "pid string, tx int, ty int, upload_id bigint, rgba binary"
        )
    )


def _decode_areas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for slide, area in _iter_with_open_slide(batches, TiffSlide):
        left = area["ax"] * _DECODE_AREA_SIDE
        top = area["ay"] * _DECODE_AREA_SIDE
        width = min(_DECODE_AREA_SIDE, area["width"] - left)
        height = min(_DECODE_AREA_SIDE, area["height"] - top)
        n_cols = -(-width // TILE)
        n_rows = -(-height // TILE)
        rgba = np.zeros((n_rows * TILE, n_cols * TILE, 4), np.uint8)
        rgba[:height, :width, :3] = slide.read(left, top, width, height)
        rgba[:height, :width, 3] = 255
        tiles = (
            rgba.reshape(n_rows, TILE, n_cols, TILE * 4)
            .swapaxes(1, 2)
            .reshape(n_rows * n_cols, -1)
        )
        row, column = np.divmod(np.arange(len(tiles), dtype=np.int32), n_cols)
        yield pa.record_batch(
            {
                "pid": pa.repeat(area["pid"], len(tiles)),
                "tx": left // TILE + column,
                "ty": top // TILE + row,
                "upload_id": pa.repeat(area["upload_id"], len(tiles)),
                "rgba": to_blobs(tiles),
            }
        )


def generate_image_cells(scans: DataFrame) -> DataFrame:
    """Return the grid cells (i, j) covering each image from its top-left corner, with their centres."""
    bounds = "0 AS x_min", "width AS x_max", "0 AS y_min", "height AS y_max"
    images = scans.selectExpr("upload_id AS segment_id", "pid", "file_path", *bounds)
    cells = grid_cells(
        with_shape(images), from_corner=True, carried=["pid", "file_path"]
    )
    return cells.selectExpr(
        "pid", "i", "j", "segment_id AS upload_id", "x_center", "y_center", "file_path"
    )


def map_file_patches(
    points: DataFrame,
    step: Step,
    scale: Scale = Scale(),
    opener: Callable[[str], SlideReader] = open_slide,
) -> DataFrame:
    """Like ``map_patches``, but read each patch from the slide at the row's ``file_path``.

    A zoom level is read directly if the file stores it, and downsampled from level 0 otherwise.
    """
    points, metrics = checkpoint_with_metrics(points, n_patches=F.count("*"))
    n_pixels = metrics["n_patches"] * scale.patch_size**2
    n_tasks = estimate_num_partitions(points.sparkSession, n_pixels, PIXELS_PER_TASK)
    # Order by location so nearby patches reuse decoded tiles; the hash lets a skewed area be split.
    locality_keys = [
        F.col("file_path"),
        floor_div("y_center", _DECODE_AREA_SIDE),
        floor_div("x_center", _DECODE_AREA_SIDE),
    ]
    partitioned = points.repartitionByRange(
        n_tasks, *locality_keys, F.xxhash64(*points.columns)
    )

    def read_patches(batches: Iterator[pa.RecordBatch]) -> Iterator[ImageRecord]:
        for slide, point in _iter_with_open_slide(batches, opener):
            patch_size, level = map(point.get, Scale._fields, scale)
            left, top = (
                (point[f"{axis}_center"] >> level) - patch_size // 2 for axis in "xy"
            )
            yield point, read_zoomed(slide, level, left, top, patch_size, patch_size)

    return run_step(
        partitioned.sortWithinPartitions(*locality_keys),
        read_patches,
        points.schema,
        step,
    )


def _iter_with_open_slide[S: SlideReader](
    batches: Iterator[pa.RecordBatch], opener: Callable[[str], S]
) -> Iterator[tuple[S, Record]]:
    """Yield (slide, row) pairs from a partition sorted by file, opening each file once."""
    for path, rows in iter_groups(batches, ["file_path"]):
        with contextlib.closing(opener(path)) as slide:
            for row in rows:
                yield slide, row
