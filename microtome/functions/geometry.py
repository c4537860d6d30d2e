"""Tile and patch dimensions, and helpers that map pixel bounding boxes onto square grids.

Coordinates are in pixels, with x increasing rightward and y downward, and may be negative.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE = 64
TILE_BYTES = TILE * TILE * 4
PATCH = 299
HALF_PATCH = PATCH // 2
# The zoom level at which a whole tile is downsampled to a single pixel.
MAX_LEVEL = 6


class Scale(NamedTuple):
    """A patch's field of view: its side length in pixels at a given zoom level."""

    patch_size: int = PATCH
    zoom_level: int = 0

    @property
    def pitch(self) -> int:
        """The side length in level-0 pixels, which is also the stride between grid centres."""
        return self.patch_size << self.zoom_level


class Box(NamedTuple):
    """A pixel bounding box whose fields are column expressions."""

    left: Column
    top: Column
    width: Column
    height: Column

    @classmethod
    def from_columns(cls) -> "Box":
        return cls(*map(F.col, cls._fields))

    @classmethod
    def square(cls, left: Column, top: Column, side: Column | int) -> "Box":
        return cls(left, top, F.lit(side), F.lit(side))

    def as_columns(self) -> dict[str, Column]:
        return self._asdict()


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Divide and round toward negative infinity."""
    return F.floor((F.col(value) if isinstance(value, str) else value) / divisor)


def ceil_div(value: Column | str, divisor: Column | int) -> Column:
    """Divide and round toward positive infinity."""
    return F.ceil((F.col(value) if isinstance(value, str) else value) / divisor)


def explode_range(count: Column | str) -> Column:
    """Generate one row per integer in 0 .. count - 1. ``count`` must be at least 1."""
    count = F.col(count) if isinstance(count, str) else count
    return F.explode(F.sequence(F.lit(0), count.cast("int") - 1))


def level_scale() -> Column:
    """Return the downsampling factor of the row's ``zoom_level`` relative to level 0."""
    return F.expr("shiftleft(1L, zoom_level)")


def tile_box() -> Box:
    """Return the bounding box of tile (tx, ty)."""
    return Box.square(
        F.col("tx").cast("long") * TILE, F.col("ty").cast("long") * TILE, TILE
    )


def patch_box(scale: Column | int = 1, side: Column | int = PATCH) -> Box:
    """Return the patch's box around (x_center, y_center), in pixels downsampled by ``scale``."""
    half_side = floor_div(F.lit(side), 2)
    return Box.square(
        floor_div("x_center", scale) - half_side,
        floor_div("y_center", scale) - half_side,
        side,
    )


def explode_grid_squares(
    df: DataFrame, box: Box, side: int, index_cols: tuple[str, str]
) -> DataFrame:
    """Explode each row into one row per grid cell that its box overlaps.

    This lets a spatial overlap join run as an equi-join on the cell indices.
    """
    for index_col, start, length in zip(
        index_cols, (box.left, box.top), (box.width, box.height)
    ):
        cell_indices = F.sequence(
            floor_div(start, side), floor_div(start + length - 1, side)
        )
        df = df.withColumn(index_col, F.explode(cell_indices))
    return df
