"""Tile table operations: validation, compression, deduplication and coverage."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microtome.functions.batches import iter_chunks, to_images, to_lists
from microtome.functions.geometry import (
    PATCH,
    TILE,
    TILE_BYTES,
    Box,
    explode_grid_squares,
    floor_div,
    patch_box,
)
from microtome.functions.pixels import compress
from microtome.operators.components import FOUR_CONNECTIVITY, label_components
from microtome.operators.joins import KeyBloomFilter, hint_shuffle_join
from microtome.operators.running import add_running_totals
from microtome.sources.signatures import signature, source_files

TILE_KEY = ("pid", "tx", "ty")
BLOCK_TILES = 32

# A valid tile sets one bit flag at its own position and another at each of its four neighbors.
_NEIGHBOR_FLAGS_EXPR = (
    "stack(5, 0, 0, 16, -1, 0, 1, 1, 0, 2, 0, -1, 4, 0, 1, 8) AS (dx, dy, mark)"
)
_SELF_FLAG = 16
_ALL_NEIGHBORS_MASK = 15
_MAX_TILE_DUPLICATES = 16


def is_valid_tile() -> Column:
    """Check that ``rgba`` has the byte length of exactly one tile. Never null."""
    return F.octet_length("rgba").eqNullSafe(TILE_BYTES)


def is_compressed(tiles_df: DataFrame) -> bool:
    """Check for the ``compress_tiles`` schema, which has ``pixels`` instead of ``rgba``."""
    return "pixels" in tiles_df.columns and "rgba" not in tiles_df.columns


def filter_valid_tiles(tiles_df: DataFrame) -> DataFrame:
    """Return the valid tiles. Duplicates are kept, since removing them would shuffle the pixels."""
    return (
        tiles_df
        if is_compressed(tiles_df)
        else tiles_df.filter(is_valid_tile()).select(*TILE_KEY, "rgba")
    )


def compress_tiles(tiles_df: DataFrame) -> DataFrame:
    """Apply ``compress_pixels`` to the valid tiles, unless they are already compressed."""
    return (
        tiles_df
        if is_compressed(tiles_df)
        else compress_pixels(filter_valid_tiles(tiles_df), "rgba")
    )


def compress_pixels(df: DataFrame, column: str) -> DataFrame:
    """Replace a column of non-null raw pixels with a compressed ``pixels`` column.

    Spark sizes tasks by compressed bytes, and a sort or shuffle may buffer a task's entire input.
    Raw pixels can be fifty times larger.
    """
    renamed_df = df.withColumnRenamed(column, "pixels")
    column_index = renamed_df.columns.index("pixels")

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            values = [compress(value.as_buffer()) for value in chunk["pixels"]]
            yield chunk.set_column(
                column_index, "pixels", pa.array(values, chunk["pixels"].type)
            )

    return renamed_df.mapInArrow(compress_batches, renamed_df.schema)


def get_valid_tile_positions(tiles_df: DataFrame) -> DataFrame:
    """Return the distinct positions of the valid tiles."""
    return tiles_df.filter(is_valid_tile()).select(*TILE_KEY).distinct()


def compute_tile_signature(tiles_df: DataFrame) -> str:
    """Return a digest for change detection. For file-backed tiles, reads keys but no pixel data."""
    if tiles_df.inputFiles():
        return signature(tiles_df.drop("rgba"), source_files(tiles_df))
    return signature(tiles_df)


def limit_tile_duplicates(
    tiles_df: DataFrame, max_key_count: int | None = None
) -> DataFrame:
    """Return the valid tiles with heavily duplicated keys deduplicated, to avoid shuffle skew.

    Hot keys are found by counting the keys, which are about 0.1% of the table's size. Only those
    tiles are deduplicated; a few duplicates are cheaper to shuffle than to remove. The count is
    skipped if ``max_key_count``, the known maximum number of rows per key, is within the limit.
    """
    valid_df = filter_valid_tiles(tiles_df)
    if max_key_count is not None and max_key_count <= _MAX_TILE_DUPLICATES:
        return valid_df
    hot_keys_df = (
        tiles_df.groupBy(*TILE_KEY)
        .count()
        .filter(F.col("count") > _MAX_TILE_DUPLICATES)
    )
    if not hot_keys_df.count():
        return valid_df
    flagged_df = KeyBloomFilter(hot_keys_df, TILE_KEY).mark(
        valid_df, TILE_KEY, "_repeated"
    )
    deduplicated_df = flagged_df.filter("_repeated").distinct()
    return flagged_df.filter("NOT _repeated").union(deduplicated_df).drop("_repeated")


def get_tile_block_columns() -> dict[str, Column]:
    """Return row ``by`` and column ``bx`` of a tile's block, a square ``BLOCK_TILES`` tiles wide."""
    return {f"b{axis}": floor_div(f"t{axis}", BLOCK_TILES) for axis in "yx"}


def deduplicate_tiles(
    tiles_df: DataFrame, as_compressed: bool = False, n_tasks: int = 0
) -> DataFrame:
    """Deduplicate the valid tiles, co-locating each 128 x 128 tile area in one partition.

    Each area is ordered by block, reusing the deduplication sort. With ``as_compressed``, tiles
    are shuffled, sorted and returned in ``compress_tiles`` format. ``n_tasks`` overrides the
    session's number of shuffle partitions if it is larger.
    """
    valid_df = limit_tile_duplicates(tiles_df)
    if as_compressed:
        valid_df = compress_tiles(valid_df)
    (pixel_col,) = valid_df.drop(*TILE_KEY).columns
    areas_df = valid_df.withColumns(
        {"ax": F.shiftright("tx", 7), "ay": F.shiftright("ty", 7)}
    )
    area_key = ["pid", "ax", "ay"]
    needs_more_partitions = n_tasks > int(
        tiles_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    areas_df = (
        areas_df.repartition(n_tasks, *area_key)
        if needs_more_partitions
        else areas_df.repartition(*area_key)
    )
    sort_key = [*area_key, "by", "bx", "ty", "tx"]
    unique_df = (
        areas_df.withColumns(get_tile_block_columns())
        .groupBy(*sort_key)
        .agg(F.first(pixel_col).alias(pixel_col))
    )
    return unique_df.sortWithinPartitions(*sort_key).select(*valid_df.columns)


def filter_tiles_near(
    df: DataFrame, box: Box, tiles_df: DataFrame, bin_size: int = 8
) -> DataFrame:
    """Return a superset of the tiles overlapping the rows' boxes, without shuffling pixel data."""
    bins_df = explode_grid_squares(df, box, bin_size * TILE, ("_sx", "_sy"))
    bin_key = ["pid", floor_div("tx", bin_size), floor_div("ty", bin_size)]
    flagged_df = KeyBloomFilter(bins_df, ["pid", "_sx", "_sy"]).mark(
        tiles_df, bin_key, "_near"
    )
    return flagged_df.filter("_near").drop("_near")


def compute_channel_sums(tiles_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the valid tiles in each group and sum their red, green and blue channels."""

    @F.arrow_udf("array<int>")
    def sum_channels(rgba: pa.Array) -> pa.Array:
        column_sums = to_images(rgba, (TILE, TILE, 4)).sum(axis=1, dtype=np.int32)
        return to_lists(column_sums.sum(axis=1, dtype=np.int32))

    channel_sums = [
        F.sum(F.col("totals")[c]).alias(f"sum_{name}") for c, name in enumerate("rgb")
    ]
    totals_df = tiles_df.filter(is_valid_tile()).withColumn(
        "totals", sum_channels("rgba")
    )
    return totals_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_tiles"), *channel_sums
    )


def _get_pixel_bounds(condition: Column) -> list[Column]:
    bounds = []
    for axis in "xy":
        index = F.when(condition, F.col(f"t{axis}"))
        bounds.append((F.min(index) * TILE).alias(f"{axis}_min"))
        bounds.append(((F.max(index) + 1) * TILE).alias(f"{axis}_max"))
    return bounds


def check_tile_integrity(tiles_df: DataFrame) -> DataFrame:
    """Report each slide's valid, corrupt and duplicate tile counts, holes and pixel bounds."""
    is_self = F.col("mark") == _SELF_FLAG
    positions_df = (
        tiles_df.select(*TILE_KEY, is_valid_tile().alias("sound"))
        .selectExpr("*", _NEIGHBOR_FLAGS_EXPR)
        .filter(is_self | F.col("sound"))
        .groupBy("pid", F.expr("tx + dx AS tx"), F.expr("ty + dy AS ty"))
        .agg(
            F.count_if(is_self).alias("n_rows"),
            F.expr("bit_or(IF(sound, mark, 0)) AS marks"),
        )
    )
    is_valid = F.col("marks") >= _SELF_FLAG
    is_present = F.col("n_rows") > 0
    return positions_df.groupBy("pid").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_if(is_valid).alias("n_sound"),
        F.count_if(is_present & ~is_valid).alias("n_damaged"),
        (F.sum("n_rows") - F.count_if(is_present)).alias("n_repeats"),
        F.count_if(F.col("marks") == _ALL_NEIGHBORS_MASK).alias("n_holes"),
        *_get_pixel_bounds(is_valid),
    )


def find_connected_regions(tiles_df: DataFrame) -> DataFrame:
    """Return each slide's connected tile regions and their bounds, numbered in row-major order."""
    components_df = label_components(
        get_valid_tile_positions(tiles_df), "pid", ("ty", "tx"), FOUR_CONNECTIVITY
    )
    regions_df = components_df.groupBy("pid", "component").agg(
        F.count("*").alias("n_tiles"), *_get_pixel_bounds(F.lit(True))
    )
    numbered_df = add_running_totals(
        regions_df, ["pid"], ["component"], {"island_no": F.lit(1)}
    )
    return numbered_df.select(
        "pid",
        F.col("island_no").cast("int"),
        "n_tiles",
        "x_min",
        "x_max",
        "y_min",
        "y_max",
    )


def coverage(centers_df: DataFrame, tiles_df: DataFrame) -> DataFrame:
    """Count the valid tiles overlapping each patch and the area covered. Centers must be distinct."""
    box = patch_box()

    def get_overlap_length(patch_start: Column, index_col: str) -> Column:
        tile_start = F.col(index_col) * TILE
        return F.least(patch_start + PATCH, tile_start + TILE) - F.greatest(
            patch_start, tile_start
        )

    scanned_df = get_valid_tile_positions(tiles_df).withColumn("scanned", F.lit(True))
    required_df = explode_grid_squares(centers_df, box, TILE, ("tx", "ty"))
    area = F.when(
        F.col("scanned"),
        get_overlap_length(box.left, "tx") * get_overlap_length(box.top, "ty"),
    ).otherwise(0)
    n_covered = F.col("n_covered")
    return (
        required_df.join(hint_shuffle_join(scanned_df), list(TILE_KEY), "left")
        .groupBy(*centers_df.columns)
        .agg(
            F.count("scanned").cast("int").alias("n_tiles"),
            F.sum(area).cast("int").alias("n_covered"),
        )
        .withColumn(
            "coverage",
            F.when(n_covered == PATCH**2, "full")
            .when(n_covered == 0, "none")
            .otherwise("partial"),
        )
    )
