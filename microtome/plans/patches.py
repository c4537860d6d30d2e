"""Jobs that extract patches around the distinct training points on listed slides.

A patch is a 299 x 299 RGB image centred on its point, padded with black outside the scanned area.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtome.functions.geometry import PATCH
from microtome.operators.annotations import CENTER_KEY
from microtome.operators.patches import INPUT_PROFILE_STEP, plan_waves
from microtome.operators.slide_sets import Slides
from microtome.operators.steps import (
    DIGEST_STEP,
    NORMALIZE_STEP,
    RGB_STEP,
    combine_steps,
)
from microtome.operators.tiles import coverage
from microtome.plans.inputs import resolve_slides, load_lab_slides, read_listed_points
from microtome.sources.signatures import signature
from microtome.sources.table import Table
from microtome.workspace import checkpoint, resolve_output_folder


def patch_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slides: Slides | None = None,
    patches_per_wave: int = 5_000_000,
) -> DataFrame:
    """Store the RGB patch around every training point and return each patch's digest.

    The ``patches`` table is committed in batches (waves) of whole slides, so a restart extracts
    only the missing patches. The table is rebuilt if the points or the slides have changed.
    """
    output_dir = resolve_output_folder(spark, "patch_extract", out_dir)
    slides = resolve_slides(spark, data_dir, slides, output_dir)
    centers = checkpoint(_read_patch_centers(spark, data_dir, slides))
    input_signature = signature(centers, slides.signature())
    table = Table(
        spark,
        f"{output_dir}/patches",
        row_bytes=PATCH * PATCH * 3,
        made_from=input_signature,
    )
    pending_centers = table.absent(centers, CENTER_KEY)
    wave_col, wave_ids = plan_waves(pending_centers, patches_per_wave)
    with slides.divided(pending_centers, wave_col) as get_wave_slides:
        for wave_id in wave_ids:
            wave_centers = pending_centers.filter(wave_col == wave_id)
            table.append(
                get_wave_slides(wave_id).map_patches(
                    wave_centers, combine_steps(DIGEST_STEP, RGB_STEP)
                )
            )
    return table.read().select(*CENTER_KEY, "n_bytes", "rgb_sha256")


def patch_normalize(
    spark: SparkSession,
    data_dir: str,
    slides: Slides | None = None,
    keep_values: bool = False,
) -> DataFrame:
    """Normalize each training patch to floats in [-1, 1] for use as network input.

    Returns summary statistics for verifying each array: its length, min, max, centre pixel and two
    mean squares. With ``keep_values``, the full array is included in ``values``.
    """
    slides = resolve_slides(
        spark, data_dir, slides, resolve_output_folder(spark, "patch_normalize")
    )
    step = (
        combine_steps(INPUT_PROFILE_STEP, NORMALIZE_STEP)
        if keep_values
        else INPUT_PROFILE_STEP
    )
    return slides.map_patches(_read_patch_centers(spark, data_dir, slides), step)


def patch_zoom_levels(
    spark: SparkSession, data_dir: str, slides: Slides | None = None, top_level: int = 2
) -> DataFrame:
    """Extract each training patch at zoom levels 1 to ``top_level`` to show surrounding tissue.

    The patch stays centred on its point at every level. Returns each image's digest and byte sum.
    """
    slides = resolve_slides(
        spark, data_dir, slides, resolve_output_folder(spark, "patch_zoom_levels")
    )
    levels = F.explode(F.sequence(F.lit(1), F.lit(top_level)))
    centers = _read_patch_centers(spark, data_dir, slides).withColumn(
        "zoom_level", levels
    )
    return slides.map_patches(centers, DIGEST_STEP).drop("n_bytes")


def patch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify training patches that extend beyond the scanned area and are padded with black.

    Returns each patch's tile count, scanned pixel count and coverage status: ``full``, ``partial``
    or ``none``.
    """
    slides = load_lab_slides(spark, data_dir)
    return coverage(_read_patch_centers(spark, data_dir, slides), slides.tiles)


def _read_patch_centers(
    spark: SparkSession, data_dir: str, slides: Slides
) -> DataFrame:
    return read_listed_points(spark, data_dir, slides).select(*CENTER_KEY).distinct()
