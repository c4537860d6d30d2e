"""Scoring grids: the patch centres that cover a requested segment of a slide."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microtome.functions.geometry import PATCH, Box, ceil_div, explode_grid_squares
from microtome.operators.grouping import estimate_num_partitions
from microtome.operators.manifest import add_listed_flag

CELL_KEY = ("segment_id", "i", "j")

_BLOCK_CELLS = 128


class Segment(NamedTuple):
    """A slide rectangle in level-0 pixels, used as job input instead of a segments table."""

    pid: str
    x_min: int
    x_max: int
    y_min: int
    y_max: int

    @classmethod
    def from_text(cls, text: str) -> "Segment":
        """Parse a segment from ``pid,x_min,x_max,y_min,y_max``."""
        pid, *bounds = text.rsplit(",", 4)
        return cls(pid, *map(int, bounds))


def _is_complete() -> Column:
    return F.expr(
        " AND ".join(
            f"{name} IS NOT NULL"
            for name in ("pid", "x_min", "x_max", "y_min", "y_max")
        )
    )


def _is_valid() -> Column:
    return F.expr("pid IS NOT NULL AND x_min < x_max AND y_min < y_max")


def with_shape(segments_df: DataFrame, pitch: int = PATCH) -> DataFrame:
    """Add the grid's ``n_x``, ``n_y`` and ``n_cells``; all are 0 for an invalid segment."""
    n_x, n_y = (
        F.when(
            _is_valid(), ceil_div(F.expr(f"bigint({axis}_max) - {axis}_min"), pitch)
        ).otherwise(0)
        for axis in "xy"
    )
    return segments_df.withColumns(
        {"n_x": n_x.cast("int"), "n_y": n_y.cast("int"), "n_cells": n_x * n_y}
    )


def filter_valid_segments(segments_df: DataFrame, pitch: int = PATCH) -> DataFrame:
    """Keep segments with a non-null ``pid`` and a positive area, and add their grid shape."""
    return with_shape(segments_df.filter(_is_valid()), pitch)


def with_status(
    segments_df: DataFrame, listing_df: DataFrame, pitch: int = PATCH
) -> DataFrame:
    """Add the grid shape and a ``status``: incomplete, empty, no_slide or ready."""
    status = (
        F.when(~_is_complete(), "incomplete")
        .when(~_is_valid(), "empty")
        .when(~F.col("listed"), "no_slide")
        .otherwise("ready")
    )
    grids_df = with_shape(add_listed_flag(segments_df, listing_df), pitch)
    return grids_df.withColumn("status", status).drop("listed")


def trim_grids(grids_df: DataFrame) -> DataFrame:
    """Drop the last row and column of each grid.

    A heatmap cell spans from its own centre to the next one, so n centres produce n - 1 cells.
    """
    n_x, n_y = F.col("n_x") - 1, F.col("n_y") - 1
    return grids_df.filter("n_x > 1 AND n_y > 1").withColumns(
        {"n_x": n_x, "n_y": n_y, "n_cells": n_x.cast("long") * n_y}
    )


def grid_cells(
    grids_df: DataFrame,
    pitch: int = PATCH,
    from_corner: bool = False,
    carried: Sequence[str] = ("pid",),
) -> DataFrame:
    """Explode grids into one row per cell, passing through the segment's ``carried`` columns.

    ``i`` indexes x and ``j`` indexes y. The first centre is (x_min, y_min); with ``from_corner``
    the first patch starts there instead. Grids are split into blocks and repartitioned first, so
    that a very large grid is not generated by a single task.
    """
    n_x, n_y = F.col("n_x"), F.col("n_y")
    non_empty_df = grids_df.filter("n_cells > 0").select(
        "segment_id", *carried, "x_min", "y_min", n_x, n_y
    )
    blocks_df = explode_grid_squares(
        non_empty_df, Box(F.lit(0), F.lit(0), n_x, n_y), _BLOCK_CELLS, ("bi", "bj")
    )
    cells_df = blocks_df.repartition(
        estimate_num_partitions(grids_df.sparkSession), "segment_id", "bi", "bj"
    )
    for index, count in (("i", n_x), ("j", n_y)):
        first = F.col(f"b{index}").cast("int") * _BLOCK_CELLS
        last = F.least(first + _BLOCK_CELLS, count) - 1
        cells_df = cells_df.withColumn(index, F.explode(F.sequence(first, last)))
    offset = pitch // 2 if from_corner else 0
    return cells_df.selectExpr(
        *CELL_KEY,
        *carried,
        f"int(x_min + {pitch}L * i + {offset}) AS x_center",
        f"int(y_min + {pitch}L * j + {offset}) AS y_center",
    )
