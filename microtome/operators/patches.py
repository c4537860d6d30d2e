"""Extraction of patches: square windows around labelled points or grid centres."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microtome.functions.batches import Record
from microtome.functions.geometry import Box, Scale, floor_div, level_scale, patch_box
from microtome.functions.pixels import normalize
from microtome.operators.running import add_running_totals
from microtome.operators.steps import Step, make_per_image_step
from microtome.operators.windows import map_windows

_MIN_WAVES = 4
_WEIGHT_PERIOD = 1000


def map_patches(
    points: DataFrame,
    tiles: DataFrame,
    step: Step,
    scale: Scale = Scale(),
    pyramid: DataFrame | None = None,
) -> DataFrame:
    """Apply ``step`` to the patch centred on each point and append its output columns.

    ``points`` needs ``pid``, ``x_center`` and ``y_center``. Optional ``patch_size`` and
    ``zoom_level`` columns override the corresponding values in ``scale``.
    """
    level = _get_scale_column(points, scale, "zoom_level")
    box = patch_box(level_scale(), _get_scale_column(points, scale, "patch_size"))
    windows = points.withColumn("zoom_level", level).withColumns(box.as_columns())
    patches = map_windows(windows, tiles, step, pyramid).drop(*Box._fields)
    return patches if "zoom_level" in points.columns else patches.drop("zoom_level")


def get_patch_bounds(points: DataFrame, scale: Scale) -> Box:
    """Return the level-0 bounding box of each patch that ``map_patches`` would extract."""
    factor = F.pow(2, _get_scale_column(points, scale, "zoom_level")).cast("long")
    return Box(
        *(
            n * factor
            for n in patch_box(factor, _get_scale_column(points, scale, "patch_size"))
        )
    )


def _get_scale_column(points: DataFrame, scale: Scale, name: str) -> Column:
    return F.col(name) if name in points.columns else F.lit(getattr(scale, name))


def plan_waves(pending: DataFrame, rows_per_wave: int) -> tuple[Column, range]:
    """Split a job into batches (waves) of whole slides, so an interruption loses at most one.

    Returns an expression that maps ``pid`` to its wave number, and the range of wave numbers. Each
    wave is a ``pid`` range with about a quarter of the rows, or ``rows_per_wave`` if that is less.
    """
    slides = add_running_totals(
        pending.groupBy("pid").count(), [], ["pid"], {"end": F.col("count")}
    )
    wave_size = F.least(F.col("end_total") / _MIN_WAVES, F.lit(rows_per_wave))
    waves = slides.groupBy(floor_div(F.col("end") - F.col("count") / 2, wave_size))
    boundaries = sorted(
        first_pid for _, first_pid in waves.agg(F.min("pid")).collect()
    )[1:]
    preceding_boundaries = F.filter(
        F.lit(boundaries).cast("array<string>"),
        lambda boundary: boundary <= F.col("pid"),
    )
    return F.size(preceding_boundaries), range(len(boundaries) + 1)


def _profile_image(image: np.ndarray) -> Record:
    values = normalize(image)
    squares = np.zeros((-(-values.size // _WEIGHT_PERIOD), _WEIGHT_PERIOD))
    np.square(values.ravel(), out=squares.ravel()[: values.size], dtype=np.float64)
    by_phase = squares.sum(axis=0) / values.size
    center = values[len(values) // 2, values.shape[1] // 2]
    return {
        "n_values": values.size,
        "u_min": values.min(),
        "u_max": values.max(),
        **dict(zip(("center_r", "center_g", "center_b"), center)),
        "mean_square": by_phase.sum(),
        "weighted_square": by_phase @ np.arange(_WEIGHT_PERIOD),
    }


# Profiles a network's input: value range, centre pixel, and an order-sensitive weighted mean.
INPUT_PROFILE_STEP = make_per_image_step(
    "n_values int, u_min float, u_max float, center_r float, center_g float, center_b float,"
    " mean_square double, weighted_square double",
    _profile_image,
)
