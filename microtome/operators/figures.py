"""Render heatmaps as SVG figures and write them from the executors."""

import base64
import struct
import zlib
from html import escape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from microtome.functions.batches import Record
from microtome.functions.geometry import PATCH, Box, explode_grid_squares, floor_div
from microtome.operators.grids import CELL_KEY
from microtome.operators.joins import hint_shuffle_join
from microtome.operators.scores import filter_inside_grids
from microtome.sources.documents import Folder
from microtome.sources.files import write_file
from microtome.workspace import checkpoint

PAGE_SIDE = 512

# Colour stops for probabilities from 0 to 1: near black, purple, red, orange, pale yellow.
_COLOUR_MAP = (
    (0, 0, 5),
    (80, 20, 125),
    (185, 55, 120),
    (250, 135, 95),
    (250, 250, 190),
)
_LEFT = 90
_TOP = 50
_PLOT = 512
_WIDTH = 720
_HEIGHT = 620
_TICKS = (0, 0.25, 0.5, 0.75, 1)
_PAGE_KEY = ["segment_id", "page_i", "page_j"]
_MANIFEST_SCHEMA = (
    "segment_id bigint, page bigint, first_i int, first_j int, file_name string, n_scored bigint,"
    " n_bytes bigint"
)


def export_figures(
    grids_df: DataFrame,
    scores_df: DataFrame,
    output_dir: str,
    page_side: int = PAGE_SIDE,
) -> DataFrame:
    """Write the full heatmap of each grid with at least one score and return a file manifest.

    Grids are split into pages of at most ``page_side`` cells per side, so a task never holds more
    than one page. Pages are numbered from 1 in row-major order and start at cell (first_i, first_j).
    """
    output_uri = Folder(grids_df.sparkSession, output_dir).uri()
    arrow_schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))
    page_cols = [floor_div(index, page_side).alias(f"page_{index}") for index in "ij"]
    page_scores_df = checkpoint(
        filter_inside_grids(scores_df, grids_df).select(*CELL_KEY, "p", *page_cols)
    )
    scored_grids_df = grids_df.join(
        hint_shuffle_join(page_scores_df.select("segment_id").distinct()),
        "segment_id",
        "semi",
    )
    grid_box = Box(F.lit(0), F.lit(0), F.col("n_x"), F.col("n_y"))
    pages_df = explode_grid_squares(
        scored_grids_df, grid_box, page_side, ("page_i", "page_j")
    ).select(
        *_PAGE_KEY,
        F.struct(*_PAGE_KEY, "pid", "x_min", "y_min", "n_x", "n_y").alias("grid"),
    )

    def write_page(table: pa.Table) -> pa.Table:
        (grid,) = table["grid"].drop_null().to_pylist()
        metadata = _build_page_metadata(grid, page_side)
        cells = table.select(["i", "j", "p"]).drop_null()
        i, j, p = (column.to_numpy() for column in cells.columns)
        z = np.zeros(metadata["shape"])
        z[j - metadata["first_j"], i - metadata["first_i"]] = p
        content = _render_svg(metadata, z).encode()
        write_file(f"{output_uri}/{metadata['file_name']}", content)
        manifest_row = metadata | {"n_scored": len(cells), "n_bytes": len(content)}
        return pa.Table.from_pylist([manifest_row], arrow_schema)

    grouped_pages = pages_df.unionByName(
        page_scores_df, allowMissingColumns=True
    ).groupBy(*_PAGE_KEY)
    return checkpoint(grouped_pages.applyInArrow(write_page, _MANIFEST_SCHEMA))


def _build_page_metadata(grid: Record, page_side: int) -> Record:
    n_pages_x, n_pages_y = (-(-grid[n] // page_side) for n in ("n_x", "n_y"))
    page = grid["page_j"] * n_pages_x + grid["page_i"] + 1
    first_i = grid["page_i"] * page_side
    first_j = grid["page_j"] * page_side
    is_multipage = n_pages_x * n_pages_y > 1
    slide_name = "".join(filter(str.isprintable, grid["pid"]))
    title = f"Tumour probability: {slide_name}, segment {grid['segment_id']}"
    return {
        "segment_id": grid["segment_id"],
        "page": page,
        "first_i": first_i,
        "first_j": first_j,
        "file_name": f"segment-{grid['segment_id']}{f'-page-{page}' if is_multipage else ''}.svg",
        "title": (
            f"{title}, page {page} of {n_pages_x * n_pages_y}"
            if is_multipage
            else title
        ),
        "x_min": grid["x_min"] + first_i * PATCH,
        "y_min": grid["y_min"] + first_j * PATCH,
        "shape": (
            min(page_side, grid["n_y"] - first_j),
            min(page_side, grid["n_x"] - first_i),
        ),
    }


def _render_svg(metadata: Record, z: np.ndarray) -> str:
    """Render a heatmap with a colour bar and axes in level-0 pixels; y points down as on the slide."""
    height, width = (n * _PLOT / max(z.shape) for n in z.shape)
    y_span, x_span = (n * PATCH for n in z.shape)
    colour_bar_left = _LEFT + _PLOT + 30
    elements = [
        _svg_text(_LEFT, 25, metadata["title"], "start"),
        _svg_image(z, _LEFT, width, height),
        _svg_image(np.linspace(1, 0, 64)[:, None], colour_bar_left, 20, _PLOT),
    ]
    for tick in _TICKS:
        x, y = _LEFT + tick * width, _TOP + tick * height
        elements += [
            f'<path d="M{x:.1f} {_TOP + height:.1f}v5M{_LEFT} {y:.1f}h-5" stroke="black"/>',
            _svg_text(
                x,
                _TOP + height + 16,
                f"{metadata['x_min'] + tick * x_span:.0f}",
                "middle",
            ),
            _svg_text(_LEFT - 8, y, f"{metadata['y_min'] + tick * y_span:.0f}", "end"),
            _svg_text(
                colour_bar_left + 26, _TOP + tick * _PLOT, f"{1 - tick:.2f}", "start"
            ),
        ]
    return (
        f'<svg xmlns="http://www.w3.org/2000/svg" width="{_WIDTH}" height="{_HEIGHT}"'
        ' font-family="sans-serif" font-size="12">'
        f'<rect width="100%" height="100%" fill="white"/>{"".join(elements)}</svg>'
    )


def _svg_text(x: float, y: float, text: str, anchor: str) -> str:
    return f'<text x="{x:.1f}" y="{y + 4:.1f}" text-anchor="{anchor}">{escape(text)}</text>'


def _svg_image(z: np.ndarray, left: float, width: float, height: float) -> str:
    stops = np.linspace(0, 1, len(_COLOUR_MAP))
    image = np.stack(
        [np.interp(z, stops, channel) for channel in zip(*_COLOUR_MAP)], axis=-1
    )
    png_base64 = base64.b64encode(_encode_png(image.astype(np.uint8))).decode()
    return (
        f'<image x="{left}" y="{_TOP}" width="{width:.1f}" height="{height:.1f}"'
        ' preserveAspectRatio="none" style="image-rendering:pixelated"'
        f' href="data:image/png;base64,{png_base64}"/>'
    )


def _encode_png(image: np.ndarray) -> bytes:
    height, width, _ = image.shape
    unfiltered_rows = np.pad(image.reshape(height, -1), ((0, 0), (1, 0)))
    chunks = (
        b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0),
        b"IDAT" + zlib.compress(unfiltered_rows.tobytes()),
        b"IEND",
    )
    framed_chunks = (
        struct.pack(f">I{len(c)}sI", len(c) - 4, c, zlib.crc32(c)) for c in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)
