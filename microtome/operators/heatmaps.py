"""Build heatmaps from scores and their grids, represented as tables with one row per cell."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from microtome.functions.geometry import (
    PATCH,
    Box,
    explode_range,
    explode_grid_squares,
    patch_box,
)
from microtome.functions.pixels import block_means
from microtome.functions.vectors import sigmoid
from microtome.operators.classifier import with_prediction
from microtome.operators.components import EIGHT_CONNECTIVITY, label_components
from microtome.operators.grids import CELL_KEY, grid_cells, trim_grids
from microtome.operators.joins import join_lookup, hint_shuffle_join
from microtome.operators.pyramid import THUMBNAIL_FACTOR
from microtome.operators.scores import filter_inside_grids, is_positive
from microtome.operators.slide_sets import Slides
from microtome.operators.steps import ImageRecord, Step, run_step
from microtome.operators.windows import bundle, cut_windows
from microtome.workspace import checkpoint


def build_dense_grid(grids_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Return every grid cell with its score ``z``, which is 0 where ``scored`` is false."""
    joined_df = grid_cells(grids_df).join(
        hint_shuffle_join(scores_df.select(*CELL_KEY, "p")), list(CELL_KEY), "left"
    )
    return joined_df.selectExpr(
        *CELL_KEY,
        "x_center",
        "y_center",
        "coalesce(p, float(0)) AS z",
        "p IS NOT NULL AS scored",
    )


def build_heatmap_matrices(grids_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Build the trimmed heatmap of each grid with at least one score, as one ``z`` array per i."""
    scored_ids_df = (
        filter_inside_grids(scores_df, grids_df).select("segment_id").distinct()
    )
    cells_df = build_dense_grid(
        trim_grids(
            grids_df.join(hint_shuffle_join(scored_ids_df), "segment_id", "semi")
        ),
        scores_df,
    )
    z_ordered_by_j = F.sort_array(F.collect_list(F.struct("j", "z")))["z"]
    return cells_df.groupBy("segment_id", "i").agg(z_ordered_by_j.alias("z"))


def compute_heatmap_extents(grids_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Compute the bounds of the scored centres and the trimmed heatmap's symmetric colour range."""
    bounds_df = (
        filter_inside_grids(scores_df, grids_df)
        .groupBy("segment_id", "n_x", "n_y")
        .agg(
            F.count("*").alias("n_scored"),
            F.min("x_center").alias("x_low"),
            F.max("x_center").alias("x_high"),
            F.min("y_center").alias("y_low"),
            F.max("y_center").alias("y_high"),
            F.expr("max(IF(i < n_x - 1 AND j < n_y - 1, abs(double(p)), 0)) AS peak"),
        )
    )
    z_max = F.when(F.expr("n_x > 1 AND n_y > 1"), F.col("peak"))
    return bounds_df.withColumns({"z_min": 0 - z_max, "z_max": z_max}).drop("peak")


def compute_axis_ticks(extents_df: DataFrame) -> DataFrame:
    """Compute evenly spaced x and y ticks, low to high, for each ``compute_heatmap_extents`` row."""
    axes_df = extents_df.selectExpr(
        "segment_id",
        "stack(2, 'x', x_low, x_high, n_x, 'y', y_low, y_high, n_y) AS (axis, low, high, n)",
    )
    return axes_df.withColumn("tick", explode_range("n")).selectExpr(
        "segment_id",
        "axis",
        "tick",
        "low + tick * (double(high) - low) / greatest(n - 1, 1) AS coordinate",
    )


def build_scored_heatmaps(
    grids_df: DataFrame, slides: Slides, scorer: Step, carried: Sequence[str] = ()
) -> DataFrame:
    """Score the trimmed grids and return cell rectangles with ``z`` and its symmetric colour range."""
    pitch = slides.scale.pitch
    centers_df = grid_cells(trim_grids(grids_df), pitch, carried=["pid", *carried])
    cells_df = checkpoint(
        slides.map_patches(centers_df, scorer).withColumn("z", sigmoid("margin"))
    )
    z_max_df = cells_df.groupBy("segment_id").agg(F.max(F.abs("z")).alias("z_max"))
    return join_lookup(cells_df, z_max_df, ["segment_id"]).selectExpr(
        *CELL_KEY,
        *carried,
        "x_center AS x_from",
        "y_center AS y_from",
        f"x_center + {pitch} AS x_to",
        f"y_center + {pitch} AS y_to",
        "z",
        "0 - z_max AS z_min",
        "z_max",
    )


def build_thumbnail_overlay(
    grids_df: DataFrame,
    tiles_df: DataFrame,
    scorer: Step,
    factor: int = THUMBNAIL_FACTOR,
) -> DataFrame:
    """Return the thumbnail pixels whose centre lies in a grid cell's patch, with that cell's ``p``.

    Each patch is padded by half a thumbnail pixel per side, so a single window provides both the
    thumbnail pixels and the patch to score.
    """
    padding = factor // 2
    box = patch_box(side=PATCH + 2 * padding)
    windows_df = grid_cells(grids_df).withColumns(
        {"zoom_level": F.lit(0), **box.as_columns()}
    )

    def extract_patches(batches: Iterator[pa.RecordBatch]) -> Iterator[ImageRecord]:
        for window, image in cut_windows(batches):
            # Thumbnail pixels that start at these window offsets have their centre in the patch.
            xs, ys = (
                range(-window[edge] % factor, PATCH, factor) for edge in ("left", "top")
            )
            blocks = image[ys[0] : ys[-1] + factor, xs[0] : xs[-1] + factor]
            x, y = (-(-window[edge] // factor) for edge in ("left", "top"))
            pixels = [
                (x + dx, y + dy, *colour)
                for dy, row in enumerate(block_means(blocks, factor).tolist())
                for dx, colour in enumerate(row)
            ]
            yield window | {"pixels": pixels}, image[
                padding : padding + PATCH, padding : padding + PATCH
            ]

    passthrough_ddl = (
        "segment_id bigint, pixels array<struct<x int, y int, r int, g int, b int>>"
    )
    scored_df = run_step(
        bundle(windows_df, tiles_df, None),
        extract_patches,
        StructType.fromDDL(passthrough_ddl),
        scorer,
    )
    return with_prediction(scored_df).select("segment_id", F.inline("pixels"), "p")


def regions(scores_df: DataFrame) -> DataFrame:
    """Find the 8-connected components of positive cells and compute their summary statistics."""
    positive_df = scores_df.filter(is_positive()).select(*CELL_KEY, "p")
    labelled_df = label_components(
        positive_df, "segment_id", ("i", "j"), EIGHT_CONNECTIVITY
    )
    stats_df = labelled_df.groupBy("segment_id", "component").agg(
        F.min("i").alias("first_i"),
        F.expr("min_by(j, shiftleft(bigint(i), 32) + j) AS first_j"),
        F.count("*").alias("n_cells"),
        F.max("i").alias("last_i"),
        F.min("j").alias("min_j"),
        F.max("j").alias("max_j"),
        F.max("p").cast("double").alias("p_max"),
        F.avg("p").alias("p_mean"),
    )
    return stats_df.drop("component")


def smooth_scores(scores_df: DataFrame, n_passes: int, block: int = 128) -> DataFrame:
    """Add the smoothed score ``z``.

    Each pass averages a cell's own ``p`` with the mean of its scored neighbours. Values propagate
    one cell per pass, so a block with a halo of ``n_passes`` cells can be computed by one task, and
    all passes need only a single shuffle.
    """

    def smooth_block(table: pa.Table) -> pa.Table:
        i, j, bi, bj = (table[name].to_numpy() for name in ("i", "j", "bi", "bj"))
        indices = i - i.min() + 1, j - j.min() + 1

        def sum_neighbours(values: np.ndarray | float) -> np.ndarray:
            padded_grid = np.zeros((indices[0].max() + 2, indices[1].max() + 2))
            padded_grid[indices] = values
            offsets = (-1, 0), (1, 0), (0, -1), (0, 1)
            return sum(
                padded_grid[indices[0] + di, indices[1] + dj] for di, dj in offsets
            )

        z = p = table["p"].to_numpy().astype(np.float64)
        n_neighbours = sum_neighbours(1.0)
        for _ in range(n_passes):
            z = np.where(
                n_neighbours > 0,
                (p + sum_neighbours(z) / n_neighbours.clip(min=1)) / 2,
                p,
            )
        is_in_block = ((i + n_passes) // block == bi) & ((j + n_passes) // block == bj)
        return (
            table.drop_columns(["bi", "bj"])
            .append_column("z", pa.array(z))
            .filter(is_in_block)
        )

    # Blocks start ``n_passes`` cells before the grid origin, so a small heatmap fits in one block.
    halo_box = Box.square(F.col("i"), F.col("j"), 2 * n_passes + 1)
    return (
        explode_grid_squares(
            scores_df.select(*CELL_KEY, "p"), halo_box, block, ("bi", "bj")
        )
        .groupBy("segment_id", "bi", "bj")
        .applyInArrow(
            smooth_block, "segment_id bigint, i int, j int, p float, z double"
        )
    )
