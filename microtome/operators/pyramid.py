"""Slide downsampling: zoom pyramids and thumbnails.

Tiles are downsampled map-side, so only the reduced pixels are shuffled. Means are always computed
from level-0 sums and rounded down once.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from microtome.functions.batches import (
    iter_chunks,
    iter_groups,
    to_blobs,
    to_images,
    to_lists,
)
from microtome.functions.geometry import (
    MAX_LEVEL,
    TILE,
    explode_grid_squares,
    floor_div,
    tile_box,
)
from microtome.functions.pixels import (
    merge_tile_fragment,
    compress,
    decompress,
    drop_alpha,
)
from microtome.operators.steps import (
    DIGEST_STEP,
    RGB_STEP,
    ImageRecord,
    run_step,
    combine_steps,
)
from microtome.operators.tiles import (
    TILE_KEY,
    is_compressed,
    filter_valid_tiles,
    limit_tile_duplicates,
)

PYRAMID_KEY = ("pid", "zoom_level", "tx", "ty")
THUMBNAIL_FACTOR = 50

_KEY_SCHEMA = "pid string, zoom_level int, tx int, ty int"
_RGBA_SHAPE = (TILE, TILE, 4)


def build_pyramid(tiles: DataFrame, levels: Iterable[int]) -> DataFrame:
    """Build the 64 x 64 pixel tiles of the given zoom levels that cover at least one valid tile.

    Each row has the pixel bytes in ``rgb``, their digest, and the number of level-0 tiles in
    ``n_sources``. All levels are computed with one scan and one shuffle.
    """
    levels = set(levels)
    if not levels <= set(range(MAX_LEVEL + 1)):
        raise ValueError(f"zoom levels run from 0 to {MAX_LEVEL}")
    fragments = build_pyramid_pieces(
        limit_tile_duplicates(tiles), F.lit(sum(1 << level for level in levels))
    )
    return run_step(
        fragments.repartition(*PYRAMID_KEY).sortWithinPartitions(*PYRAMID_KEY),
        _assemble_tiles,
        StructType.fromDDL(f"{_KEY_SCHEMA}, n_sources int"),
        combine_steps(DIGEST_STEP, RGB_STEP),
    )


def _assemble_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[ImageRecord]:
    for _, fragments in iter_groups(batches, PYRAMID_KEY):
        tiles, slots = {}, set()
        for fragment in fragments:
            merge_tile_fragment(tiles, fragment)
            slots.update(fragment["slots"])
        yield fragment | {"n_sources": len(slots)}, tiles[
            fragment["tx"], fragment["ty"]
        ]


def build_pyramid_pieces(tiles: DataFrame, level_mask: Column) -> DataFrame:
    """Downsample each tile from ``limit_tile_duplicates`` to one chip per level in ``level_mask``.

    Chips from the same input chunk with the same parent tile are packed into one row, in the format
    ``merge_tile_fragment`` expects. Duplicate chips map to the same slot. ``pixels`` is compressed
    because a task may buffer the output of its entire input split until the shuffle.
    """
    pixel_column = "pixels" if is_compressed(tiles) else "rgba"
    selected = tiles.select(*TILE_KEY, pixel_column, level_mask.alias("levels"))
    schema = f"{_KEY_SCHEMA}, slots array<int>, pixels binary"
    return selected.filter("levels > 0").mapInArrow(_downsample_tiles, schema)


def _downsample_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        keys = chunk.select(TILE_KEY)
        level_masks = chunk["levels"].to_numpy()
        sums = to_images(_decompress_rgba(chunk), _RGBA_SHAPE)
        for level in range(int(level_masks.max()).bit_length()):
            if level:
                row_sums = np.add(
                    sums[:, ::2],
                    sums[:, 1::2],
                    dtype=np.min_scalar_type(255 * 4**level),
                )
                sums = np.stack(
                    [row_sums[..., ::2, c] + row_sums[..., 1::2, c] for c in range(3)],
                    -1,
                )
            tile_idx = np.flatnonzero(level_masks >> level & 1)
            if len(tile_idx):
                chips = (
                    sums[tile_idx] >> 2 * level if level else drop_alpha(sums[tile_idx])
                )
                yield _pack_chips(keys.take(tile_idx), chips, level)


def _decompress_rgba(tiles: pa.RecordBatch) -> pa.Array:
    if "rgba" in tiles.column_names:
        return tiles["rgba"]
    return pa.array(map(decompress, tiles["pixels"].to_pylist()), pa.binary())


def _pack_chips(keys: pa.RecordBatch, chips: np.ndarray, level: int) -> pa.RecordBatch:
    chips_per_side = 1 << level
    (tx, column), (ty, row) = (
        np.divmod(keys[name].to_numpy(), chips_per_side) for name in ("tx", "ty")
    )
    parent_keys = np.stack([tx, ty, keys["pid"].dictionary_encode().indices.to_numpy()])
    order = np.lexsort(parent_keys)
    offsets = np.flatnonzero(
        np.r_[True, np.diff(parent_keys[:, order]).any(axis=0), True]
    )
    first_idx = order[offsets[:-1]]
    return pa.record_batch(
        {
            "pid": keys["pid"].take(first_idx),
            "zoom_level": np.full(len(first_idx), level, np.int32),
            "tx": tx[first_idx],
            "ty": ty[first_idx],
            "slots": pa.ListArray.from_arrays(
                offsets, (row * chips_per_side + column)[order]
            ),
            "pixels": [
                compress(blob) for blob in to_blobs(chips[order], offsets).to_pylist()
            ],
        }
    )


def thumbnails(tiles: DataFrame, factor: int = THUMBNAIL_FACTOR) -> DataFrame:
    """Return one row (pid, x, y, r, g, b) per ``factor`` x ``factor`` block that overlaps a tile."""
    blocks_per_side = (TILE - 2) // factor + 2

    def compute_block_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            x_masks, y_masks = (
                _build_block_masks(batch[t].to_numpy(), factor, blocks_per_side)
                for t in ("tx", "ty")
            )
            pixels = to_images(batch["rgba"], (TILE, TILE * 4)).astype(np.float32)
            # Sums within one tile stay below 2^24, so single precision is exact.
            sums = x_masks[:, None] @ (y_masks @ pixels).reshape(
                -1, blocks_per_side, TILE, 4
            )
            partial_sums = to_lists(sums[..., :3].astype(np.int32))
            yield batch.drop_columns(["rgba"]).append_column("sums", partial_sums)

    block_sums = filter_valid_tiles(tiles).mapInArrow(
        compute_block_sums, "pid string, tx int, ty int, sums array<int>"
    )
    box = tile_box()
    row = F.col("y") - floor_div(box.top, factor)
    column = F.col("x") - floor_div(box.left, factor)
    offset = ((row * blocks_per_side + column) * 3).cast("int")
    means = [
        floor_div(F.sum(F.col("sums")[offset + channel]), factor**2)
        .cast("int")
        .alias(name)
        for channel, name in enumerate("rgb")
    ]
    return (
        explode_grid_squares(block_sums.distinct(), box, factor, ("x", "y"))
        .groupBy(
            "pid", F.col("x").cast("int").alias("x"), F.col("y").cast("int").alias("y")
        )
        .agg(*means)
    )


def _build_block_masks(
    tile_indices: np.ndarray, factor: int, blocks_per_side: int
) -> np.ndarray:
    """Return a blocks x pixels mask for each tile, with 1 where the pixel lies in the block."""
    blocks = (
        tile_indices.astype(np.int64)[:, None] * TILE % factor + np.arange(TILE)
    ) // factor
    return (blocks[:, None, :] == np.arange(blocks_per_side)[:, None]).astype(
        np.float32
    )
