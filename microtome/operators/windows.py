"""Extract pixel windows from a tile table with a single shuffle of the required tiles.

Joining windows directly to tiles would shuffle each tile once per overlapping window, about thirty
tiles per patch. Instead:

1. Windows that start in the same block of a slide are grouped into a *bundle*.
2. A tile's position determines which bundles could overlap it. A bounded-size Bloom filter built
   from the windows checks which of them do, so unused tiles are dropped in the scan stage.
3. Compressed tiles and windows are shuffled by bundle, and one task extracts all of its windows.
4. To handle skew, a hot bundle is split by window origin into square subregions (``_plot``), and a
   subregion that is still hot is salted into buckets (``_lane``). Each bucket gets a subset of its
   subregion's windows and only the tiles that subregion needs, so neither large slides nor hot
   spots cause stragglers.
"""

import functools
import itertools
import operator
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from microtome.functions.batches import Record, iter_groups
from microtome.functions.geometry import (
    MAX_LEVEL,
    TILE,
    Box,
    ceil_div,
    explode_range,
    explode_grid_squares,
    floor_div,
    tile_box,
)
from microtome.functions.names import is_in_allowlist
from microtome.functions.pixels import Tiles, merge_tile_fragment, stitch, decode_tile
from microtome.operators.grouping import PIXELS_PER_TASK, estimate_num_partitions
from microtome.operators.joins import MAX_HOT_KEYS, KeyBloomFilter
from microtome.operators.pyramid import PYRAMID_KEY, build_pyramid_pieces
from microtome.operators.steps import ImageRecord, Step, run_step
from microtome.operators.tiles import (
    compress_pixels,
    compress_tiles,
    is_compressed,
    limit_tile_duplicates,
)
from microtome.workspace import checkpoint_with_metrics

BLOCK = 2048

_BUNDLE = ["pid", "zoom_level", "_bx", "_by"]
_LANE = [*_BUNDLE, "_plot", "_lane"]
_SQUARE = ("_sx", "_sy")
_LANE_PIXELS = 12 << 20
_LANES_PER_TASK = 4
# Beyond this many salt buckets, replicating the tiles costs more time than smaller buckets save.
_MAX_LANES = 4096
_MAX_NAMED_SLIDES = 1000
_CELLS_PER_BLOCK = 6


class _WindowStats(NamedTuple):
    """Aggregate statistics for a set of windows.

    ``overhang`` is the furthest any window extends past its block. ``across`` and ``down`` are the
    inclusive x and y bounds of all windows, in level-0 pixels.
    """

    n_windows: int
    n_pixels: int
    side: int
    overhang: int
    levels: list[int]
    across: list[int | None]
    down: list[int | None]

    def area(self, level: int) -> Column:
        """Return a pushdown predicate that skips a level's tiles outside the windows' bounds."""
        tile_bounds = (
            (bound or 0) // (TILE << level) for bound in self.across + self.down
        )
        left, right, top, bottom = tile_bounds
        return F.col("tx").between(left, right) & F.col("ty").between(top, bottom)

    def grain(self, min_grid_size: int) -> int:
        """Return the smallest grid square size at which the windows' keys fit in a Bloom filter."""
        grid_size = min_grid_size
        while (
            grid_size < BLOCK
            and self.n_windows * (self.side / grid_size + 1) ** 2
            > KeyBloomFilter.CAPACITY
        ):
            grid_size *= 2
        return grid_size


def map_windows(
    windows: DataFrame, tiles: DataFrame, step: Step, pyramid: DataFrame | None = None
) -> DataFrame:
    """Apply ``step`` to each window and append its columns. Areas with no valid tile are black.

    A window has ``pid`` and ``zoom_level``, plus ``left``, ``top``, ``width`` and ``height`` in
    pixels at that level. Neither side may exceed ``BLOCK``. Levels above 0 are read from
    ``pyramid`` if given; otherwise the required areas are downsampled from the level-0 ``tiles``.
    """
    return run_step(bundle(windows, tiles, pyramid), cut_windows, windows.schema, step)


def cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[ImageRecord]:
    """Yield each window and its image from a partition of ``bundle`` output. Runs on executors."""
    for tiles, windows in unbundle(batches):
        cached_stitch = functools.lru_cache(1)(functools.partial(stitch, tiles.get))
        for window in windows:
            yield window, cached_stitch(*(window[field] for field in Box._fields))


def bundle(
    windows: DataFrame,
    tiles: DataFrame,
    pyramid: DataFrame | None,
    mostly_empty: bool = False,
    most_copies: int | None = None,
) -> DataFrame:
    """Co-partition windows with their tiles, sorted in the order ``unbundle`` expects.

    The partition count is based on the windows' total pixel count. That is a poor estimate for
    large, sparse windows, so with ``mostly_empty`` Spark sizes the partitions from the tiles
    actually found. ``most_copies`` is passed to ``limit_tile_duplicates``.
    """
    windows, stats = _collect_window_stats(windows)
    keyed_windows = windows.select(
        "pid",
        F.col("zoom_level").cast("int"),
        floor_div("left", BLOCK).alias("_bx"),
        floor_div("top", BLOCK).alias("_by"),
        *Box._fields,
        F.struct("*").alias("window"),
    )
    grid_size = stats.grain(BLOCK // 4 if mostly_empty else TILE)
    squares = explode_grid_squares(
        keyed_windows, Box.from_columns(), grid_size, _SQUARE
    )
    slide_filter = build_slide_filter(windows)
    tiles = limit_tile_duplicates(
        tiles.filter(slide_filter & stats.area(0)), most_copies
    )
    if any(stats.levels) and pyramid is None:
        required_tiles = _compute_downsampled_tiles(tiles, squares, grid_size, stats)
    else:
        level_filters = (
            (F.col("zoom_level") == level) & stats.area(level) for level in stats.levels
        )
        bounds_filter = functools.reduce(operator.or_, level_filters, F.lit(False))
        filtered_tables = (
            table.filter(slide_filter & bounds_filter)
            for table in _iter_level_tables(tiles, pyramid)
        )
        replicated_tables = (
            _replicate_stored_tiles(table, squares, grid_size, stats)
            for table in filtered_tables
        )
        required_tiles = functools.reduce(DataFrame.unionByName, replicated_tables)

    n_partitions = estimate_num_partitions(
        windows.sparkSession, stats.n_pixels, PIXELS_PER_TASK
    )
    pixels_per_bucket = max(
        _LANE_PIXELS, stats.n_pixels // (n_partitions * _LANES_PER_TASK)
    )
    salted = _salt_bundles(required_tiles, keyed_windows, pixels_per_bucket)
    salted = (
        salted.repartition(*_LANE)
        if mostly_empty
        else salted.repartition(n_partitions, *_LANE)
    )
    # Tile rows have a null window, so they sort first. Identical windows end up adjacent.
    return salted.sortWithinPartitions(*_LANE, "window.top", "window.left")


def unbundle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Tiles, Iterator[Record]]]:
    """Yield each salt bucket's tiles and an iterator over its windows. Runs on executors.

    A bucket's tiles span at most four blocks.
    """
    for _, bucket_rows in iter_groups(batches, _LANE):
        tiles = {}
        for is_tile_group, rows in itertools.groupby(
            bucket_rows, lambda row: row["window"] is None
        ):
            if is_tile_group:
                for fragment in rows:
                    merge_tile_fragment(tiles, fragment)
            else:
                yield tiles, (row["window"] for row in rows)


def _collect_window_stats(windows: DataFrame) -> tuple[DataFrame, _WindowStats]:
    def build_extent_expr(start_col: str, size_col: str) -> Column:
        low, high = (
            f"shiftleft(bigint({start_col}) + {offset}, int(zoom_level))"
            for offset in (0, size_col)
        )
        return F.expr(f"array(min({low}), max({high}) - 1)")

    end_offsets_sql = f"pmod(`left`, {BLOCK}) + width, pmod(top, {BLOCK}) + height"
    windows, metrics = checkpoint_with_metrics(
        windows,
        n_windows=F.count("*"),
        n_pixels=F.expr("coalesce(sum(bigint(width) * height), 0)"),
        side=F.expr("greatest(max(width), max(height), 0)"),
        overhang=F.expr(f"greatest(max(greatest({end_offsets_sql})) - {BLOCK}, 0)"),
        levels=F.collect_set("zoom_level"),
        across=build_extent_expr("`left`", "width"),
        down=build_extent_expr("top", "height"),
    )
    stats = _WindowStats(**metrics)
    if stats.side > BLOCK:
        raise ValueError(
            f"windows are at most {BLOCK} pixels a side; read larger ones as views"
        )
    if not all(0 <= level <= MAX_LEVEL for level in stats.levels):
        raise ValueError(f"zoom levels run from 0 to {MAX_LEVEL}")
    return windows, stats


def build_slide_filter(df: DataFrame) -> Column:
    """Return a pushdown predicate that matches the slides in ``df`` so a scan can skip others."""
    slides = df.select("pid").distinct().take(_MAX_NAMED_SLIDES + 1)
    if len(slides) <= _MAX_NAMED_SLIDES:
        return is_in_allowlist("pid", [slide.pid for slide in slides])
    return F.col("pid").between(*df.agg(F.min("pid"), F.max("pid")).first())


def _iter_level_tables(
    tiles: DataFrame, pyramid: DataFrame | None
) -> Iterator[DataFrame]:
    yield tiles.withColumn("zoom_level", F.lit(0))
    if pyramid is not None:
        yield pyramid.select(*PYRAMID_KEY, "rgb")


def _replicate_stored_tiles(
    tiles: DataFrame, squares: DataFrame, grid_size: int, stats: _WindowStats
) -> DataFrame:
    """Return a compressed copy of each tile for every bundle that needs it."""
    bloom_filter = KeyBloomFilter(squares, [*_BUNDLE, *_SQUARE])
    square_key = [floor_div(index_col, grid_size // TILE) for index_col in ("tx", "ty")]
    candidates = bloom_filter.mark(
        _replicate_to_adjacent_bundles(tiles, stats), [*_BUNDLE, *square_key], "_wanted"
    )
    required_tiles = candidates.filter("_wanted").drop("_wanted")
    (pixel_col,) = tiles.drop(*PYRAMID_KEY).columns
    return (
        required_tiles
        if is_compressed(required_tiles)
        else compress_pixels(required_tiles, pixel_col)
    )


def _compute_downsampled_tiles(
    tiles: DataFrame, squares: DataFrame, grid_size: int, stats: _WindowStats
) -> DataFrame:
    """Downsample each level-0 tile in the scan stage to the levels at which a window needs it."""
    bloom_filter = KeyBloomFilter(squares, ["pid", "zoom_level", *_SQUARE])
    level_bitmask = F.lit(0)
    for level in stats.levels:
        square_key = [
            floor_div(index_col, grid_size // TILE << level)
            for index_col in ("tx", "ty")
        ]
        tiles = bloom_filter.mark(
            tiles, ["pid", F.lit(level), *square_key], f"_at_{level}"
        )
        level_bitmask += F.expr(f"IF(_at_{level}, {1 << level}, 0)")
    return _replicate_to_adjacent_bundles(
        build_pyramid_pieces(tiles, level_bitmask), stats
    )


def _replicate_to_adjacent_bundles(tiles: DataFrame, stats: _WindowStats) -> DataFrame:
    """Replicate each tile to its own block and to left and upper blocks that may overlap it."""
    tile, overhang = tile_box(), stats.overhang
    search_box = Box.square(tile.left - overhang, tile.top - overhang, overhang + 1)
    return explode_grid_squares(tiles, search_box, BLOCK, ("_bx", "_by"))


def _salt_bundles(
    tiles: DataFrame, keyed_windows: DataFrame, pixels_per_bucket: int
) -> DataFrame:
    """Assign each window a salt bucket and copy tiles to all buckets of overlapping subregions.

    The task that scans a tile holds all of its copies until the shuffle. Splitting the windows
    spatially first keeps the number of copies low; salting alone would replicate the whole block
    to every bucket.
    """
    bundle_hash = F.xxhash64(*_BUNDLE)
    required_buckets = ceil_div(F.expr("sum(width * height)"), pixels_per_bucket).alias(
        "_lanes"
    )
    assigned_windows = _assign_subregions(
        keyed_windows.withColumn("_key", bundle_hash), required_buckets
    )
    box = Box.from_columns()
    subregions = F.broadcast(
        assigned_windows.filter("_plot IS NOT NULL")
        .groupBy("_key", "_plot")
        .agg(
            required_buckets,
            floor_div(F.min(box.left), TILE).alias("_first_tx"),
            floor_div(F.max(box.left + box.width - 1), TILE).alias("_last_tx"),
            floor_div(F.min(box.top), TILE).alias("_first_ty"),
            floor_div(F.max(box.top + box.height - 1), TILE).alias("_last_ty"),
        )
    )
    n_buckets = F.expr(f"least(coalesce(_lanes, 1), {_MAX_LANES})")

    # The windows are checkpointed, so the salt is deterministic across task retries.
    salt = F.pmod(F.xxhash64("window", F.spark_partition_id()), n_buckets).cast("int")
    salted_windows = assigned_windows.join(
        subregions, ["_key", "_plot"], "left"
    ).withColumn("_lane", salt)
    overlaps_subregion = (
        "tx BETWEEN _first_tx AND _last_tx AND ty BETWEEN _first_ty AND _last_ty"
    )
    return (
        tiles.withColumn("_key", bundle_hash)
        .join(subregions, "_key", "left")
        .filter(f"_plot IS NULL OR ({overlaps_subregion})")
        .select(*tiles.columns, "_plot", explode_range(n_buckets).alias("_lane"))
        .unionByName(salted_windows.select(*_LANE, "window"), allowMissingColumns=True)
    )


def _assign_subregions(keyed_windows: DataFrame, required_buckets: Column) -> DataFrame:
    """Add ``_plot``, the subregion containing each window's origin (null unless the bundle is hot).

    A bundle gets roughly one subregion per required salt bucket. Subregions are never narrower
    than the bundle's largest window, since they would then share most of their tiles.
    """
    hot_bundles = F.broadcast(
        keyed_windows.groupBy("_key")
        .agg(required_buckets, F.expr("max(greatest(width, height)) AS _largest"))
        .filter("_lanes > 1")
        .orderBy(F.desc("_lanes"), "_key")
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "_key", f"greatest(ceil({BLOCK} / ceil(sqrt(_lanes))), _largest) AS _side"
        )
    )
    column, row = (
        F.expr(f"pmod({start_col}, {BLOCK}) DIV _side")
        for start_col in ("`left`", "top")
    )
    return keyed_windows.join(hot_bundles, "_key", "left").withColumn(
        "_plot", row * BLOCK + column
    )


def map_scanned_cells(tiles: DataFrame, side: int, step: Step) -> DataFrame:
    """Apply ``step`` to every grid cell (pid, i, j) that overlaps a valid tile.

    Every tile is used and there are no hot spots, so no Bloom filter or salting is needed.
    """
    block_key = ["pid", "bx", "by"]

    def iter_cell_indices(tile_index: int, block_index: int) -> Iterator[int]:
        cells = range(
            tile_index * TILE // side, ((tile_index + 1) * TILE - 1) // side + 1
        )
        return (cell for cell in cells if cell // _CELLS_PER_BLOCK == block_index)

    def extract_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[ImageRecord]:
        for (pid, bx, by), rows in iter_groups(batches, block_key):
            block_tiles = {
                (row["tx"], row["ty"]): decode_tile(row["pixels"]) for row in rows
            }
            cells = {
                (i, j)
                for tx, ty in block_tiles
                for i in iter_cell_indices(tx, bx)
                for j in iter_cell_indices(ty, by)
            }
            for i, j in sorted(cells):
                image = stitch(block_tiles.get, i * side, j * side, side, side)
                yield {"pid": pid, "i": i, "j": j}, image

    n_partitions = estimate_num_partitions(
        tiles.sparkSession, tiles.count() * TILE**2, PIXELS_PER_TASK // 2
    )
    compressed_tiles = compress_tiles(limit_tile_duplicates(tiles))
    replicated_tiles = explode_grid_squares(
        compressed_tiles, tile_box(), side * _CELLS_PER_BLOCK, ("bx", "by")
    )
    sorted_tiles = replicated_tiles.repartition(
        n_partitions, *block_key
    ).sortWithinPartitions(*block_key)
    return run_step(
        sorted_tiles,
        extract_cells,
        StructType.fromDDL("pid string, i int, j int"),
        step,
    )
