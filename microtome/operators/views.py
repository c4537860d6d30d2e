"""Read views (large slide regions at any zoom level) as small panels to keep row sizes bounded.

A view has ``pid`` and ``zoom_level``, plus ``left``, ``top``, ``width`` and ``height`` in pixels at
that level. Most of a slide is empty, so views are sparse: all-black panels are omitted.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from microtome.functions.batches import Record, iter_groups
from microtome.functions.geometry import (
    TILE,
    Box,
    explode_grid_squares,
    floor_div,
    level_scale,
)
from microtome.functions.pixels import Tiles, decompress, stitch
from microtome.operators.grouping import PIXELS_PER_TASK, estimate_num_partitions
from microtome.operators.joins import hint_shuffle_join
from microtome.operators.steps import (
    DIGEST_STEP,
    RGB_STEP,
    ImageRecord,
    digest,
    make_per_image_step,
    run_step,
    combine_steps,
)
from microtome.operators.tiles import compress_pixels
from microtome.operators.windows import BLOCK, bundle, unbundle

_PANEL_TILES = 4
_PANEL_POSITION_SCHEMA = "`column` int, row int, width int, height int"

MAX_VIEW_SIDE = 4000
PANEL_SIDE = _PANEL_TILES * TILE
PANEL_BYTES = PANEL_SIDE**2 * 3
STATISTICS = ("n_lit", "sum_r", "sum_g", "sum_b", "x_moment", "y_moment")


def make_view_box(x: str, y: str, width: Column, height: Column) -> dict[str, Column]:
    """Return the bounding box columns of a view, given its top-left corner in level-0 pixels."""
    return Box(
        floor_div(x, level_scale()), floor_div(y, level_scale()), width, height
    ).as_columns()


def read_panels(
    views: DataFrame,
    key_cols: Sequence[str],
    tiles: DataFrame,
    pyramid: DataFrame | None = None,
    most_copies: int | None = None,
) -> DataFrame:
    """Return the non-black panels of each view.

    Each panel has its view's ``key_cols``, its ``column`` and ``row`` offset within the view,
    ``width``, ``height``, ``rgb``, partial sums of the view's ``STATISTICS``, and its first
    non-black column and row. ``most_copies`` is passed to ``limit_tile_duplicates``.
    """
    windows = explode_grid_squares(
        views, Box.from_columns(), BLOCK, ("bx", "by")
    ).selectExpr(
        *dict.fromkeys([*key_cols, "pid", "zoom_level"]),
        "`left` AS view_left",
        "top AS view_top",
        f"greatest(`left`, bx * {BLOCK}) AS `left`",
        f"greatest(top, by * {BLOCK}) AS top",
        f"least(`left` + width, (bx + 1) * {BLOCK}) - greatest(`left`, bx * {BLOCK}) AS width",
        f"least(top + height, (by + 1) * {BLOCK}) - greatest(top, by * {BLOCK}) AS height",
    )
    bundled = bundle(
        windows, tiles, pyramid, mostly_empty=True, most_copies=most_copies
    )
    return compute_panel_stats(bundled, _cut_panels, views.select(*key_cols).schema)


def compute_panel_stats(
    df: DataFrame,
    extract_panels: Callable[[Iterator[pa.RecordBatch]], Iterator[ImageRecord]],
    key_schema: StructType,
) -> DataFrame:
    """Extract panels from ``df``, drop all-black ones and add statistics in view coordinates."""
    panel_schema = StructType(
        [*key_schema, *StructType.fromDDL(_PANEL_POSITION_SCHEMA)]
    )
    panels = run_step(
        df, extract_panels, panel_schema, combine_steps(RGB_STEP, _PANEL_STATS_STEP)
    )
    brightness = F.expr("sum_r + sum_g + sum_b")
    return panels.filter("n_lit > 0").withColumns(
        {
            "x_moment": F.col("x_moment") + F.col("column") * brightness,
            "y_moment": F.col("y_moment") + F.col("row") * brightness,
            "first_lit_column": F.col("first_lit_column") + F.col("column"),
            "first_lit_row": F.col("first_lit_row") + F.col("row"),
        }
    )


def _cut_panels(batches: Iterator[pa.RecordBatch]) -> Iterator[ImageRecord]:
    for tiles, windows in unbundle(batches):
        boxes = _get_scanned_boxes(tiles)
        for window in windows:
            for left, top, right, bottom in boxes:
                left = max(left, window["left"])
                top = max(top, window["top"])
                width = min(right, window["left"] + window["width"]) - left
                height = min(bottom, window["top"] + window["height"]) - top
                if width > 0 and height > 0:
                    offset = {
                        "column": left - window["view_left"],
                        "row": top - window["view_top"],
                    }
                    panel = window | offset | {"width": width, "height": height}
                    yield panel, stitch(tiles.get, left, top, width, height)


def _get_scanned_boxes(tiles: Tiles) -> list[tuple[int, ...]]:
    """Return the (left, top, right, bottom) bounds of the tiles in each panel-sized grid square."""
    origins_by_square = defaultdict(list)
    for tx, ty in tiles:
        origins_by_square[tx // _PANEL_TILES, ty // _PANEL_TILES].append(
            (tx * TILE, ty * TILE)
        )
    coords = (zip(*origins) for origins in origins_by_square.values())
    return [(min(xs), min(ys), max(xs) + TILE, max(ys) + TILE) for xs, ys in coords]


def summarize_views(
    views: DataFrame, key_cols: Sequence[str], panels: DataFrame
) -> DataFrame:
    """Add each view's non-black pixel count, channel sums and moments (zero if it is all black)."""
    totals = panels.groupBy(*key_cols).agg(
        *[F.sum(name).alias(name) for name in STATISTICS]
    )
    return views.join(hint_shuffle_join(totals), list(key_cols), "left").fillna(
        0, STATISTICS
    )


def assemble_views(
    views: DataFrame, key_cols: Sequence[str], panels: DataFrame
) -> DataFrame:
    """Stitch panels into complete views, filling gaps with black. Each view must fit in memory.

    A view is returned as consecutive full-width bands. Each band has its starting ``row``, its
    pixel data in ``rgb``, and the ``key_cols``, size and digest of the whole view.
    """
    headers = views.select(*key_cols, "width", "height")
    compressed_panels = compress_pixels(
        panels.select(*key_cols, "column", "row", "width", "height", "rgb"), "rgb"
    )

    def iter_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[ImageRecord]:
        for _, rows in iter_groups(batches, key_cols):
            header = next(rows)
            image = _stitch_panels(header, rows)
            view_metadata = header | digest(image)
            band_height = max(1, PANEL_BYTES // image[0].size)
            for row in range(0, len(image), band_height):
                yield view_metadata | {"row": row}, image[row : row + band_height]

    (n_pixels,) = headers.selectExpr("coalesce(sum(bigint(width) * height), 0)").first()
    header_first_rows = (
        headers.unionByName(compressed_panels, allowMissingColumns=True)
        .repartition(
            estimate_num_partitions(views.sparkSession, n_pixels, PIXELS_PER_TASK),
            *key_cols,
        )
        .sortWithinPartitions(*key_cols, F.col("pixels").isNotNull())
    )
    band_schema = StructType(
        [*headers.schema, *StructType.fromDDL(f"{DIGEST_STEP.schema}, row int")]
    )
    return run_step(header_first_rows, iter_bands, band_schema, RGB_STEP)


def _stitch_panels(header: Record, panels: Iterator[Record]) -> np.ndarray:
    image = np.zeros((header["height"], header["width"], 3), np.uint8)
    for panel in panels:
        region = image[panel["row"] :, panel["column"] :][
            : panel["height"], : panel["width"]
        ]
        region[:] = np.frombuffer(decompress(panel["pixels"]), np.uint8).reshape(
            region.shape
        )
    return image


def _compute_image_stats(image: np.ndarray) -> Record:
    column_sums = image.sum(axis=0, dtype=np.uint32).astype(np.int64)
    row_sums = image.sum(axis=(1, 2), dtype=np.uint32).astype(np.int64)
    return {
        "n_lit": np.count_nonzero(image[..., 0] | image[..., 1] | image[..., 2]),
        **dict(zip(("sum_r", "sum_g", "sum_b"), column_sums.sum(axis=0))),
        "x_moment": column_sums.sum(axis=1) @ np.arange(len(column_sums)),
        "y_moment": row_sums @ np.arange(len(row_sums)),
        "first_lit_column": column_sums.any(axis=1).argmax(),
        "first_lit_row": row_sums.astype(bool).argmax(),
    }


_PANEL_STATS_COLUMNS = *STATISTICS, "first_lit_column", "first_lit_row"
_PANEL_STATS_STEP = make_per_image_step(
    ", ".join(f"{name} bigint" for name in _PANEL_STATS_COLUMNS), _compute_image_stats
)
