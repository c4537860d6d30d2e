"""Executor-side pixel helpers. Images are uint8 arrays of shape (height, width, 3)."""

from collections.abc import Buffer, Callable

import numpy as np
import pyarrow as pa

from microtome.functions.batches import Record
from microtome.functions.geometry import TILE

Tiles = dict[tuple[int, int], np.ndarray]
TileLookup = Callable[[tuple[int, int]], np.ndarray | None]

_LENGTH_BYTES = 4


def compress(pixels: Buffer) -> bytes:
    """Compress pixels with zstd to roughly their on-disk size, prefixed with their raw length."""
    length_prefix = memoryview(pixels).nbytes.to_bytes(_LENGTH_BYTES)
    return length_prefix + pa.compress(pixels, "zstd", asbytes=True)


def decompress(data: bytes) -> bytes:
    """Decompress the output of ``compress``."""
    length = int.from_bytes(data[:_LENGTH_BYTES])
    return pa.decompress(data[_LENGTH_BYTES:], length, "zstd", asbytes=True)


def drop_alpha(rgba: np.ndarray) -> np.ndarray:
    """Convert RGBA to RGB by discarding the alpha channel, without blending."""
    rgb = np.empty((*rgba.shape[:-1], 3), rgba.dtype)
    for channel in range(3):
        rgb[..., channel] = rgba[..., channel]
    return rgb


def decode_tile(data: bytes) -> np.ndarray:
    """Decode a tile's compressed RGB or RGBA bytes into an RGB image."""
    pixels = np.frombuffer(decompress(data), np.uint8).reshape(TILE, TILE, -1)
    return pixels if pixels.shape[2] == 3 else drop_alpha(pixels)


def merge_tile_fragment(tiles: Tiles, fragment: Record) -> None:
    """Decompress a fragment's ``pixels`` into tile (tx, ty), updating ``tiles`` in place.

    If the fragment has ``slots``, only those sub-tiles are written; otherwise the whole tile is.
    A tile at zoom level L has 2^L x 2^L slots, one for each level-0 tile it covers.
    """
    tile_key = (fragment["tx"], fragment["ty"])
    slots_per_side = 1 << fragment["zoom_level"]
    if "slots" not in fragment:
        tiles[tile_key] = decode_tile(fragment["pixels"])
        return
    if tile_key not in tiles:
        tiles[tile_key] = np.zeros((TILE, TILE, 3), np.uint8)
    rows, columns = np.divmod(fragment["slots"], slots_per_side)
    pixels = decompress(fragment["pixels"])
    subtiles = np.frombuffer(pixels, np.uint8).reshape(
        len(rows), TILE // slots_per_side, -1
    )
    tiles[tile_key].reshape(slots_per_side, TILE // slots_per_side, slots_per_side, -1)[
        rows, :, columns
    ] = subtiles


def stitch(
    tile_at: TileLookup,
    left: int,
    top: int,
    width: int,
    height: int,
    tile_size: tuple[int, int] = (TILE, TILE),
) -> np.ndarray:
    """Assemble a window of a tiled image. Tiles missing from ``tile_at`` are left black."""
    image = np.zeros((height, width, 3), np.uint8)
    column_overlaps = _tile_overlaps(left, width, tile_size[0])
    for ty, dst_rows, src_rows in _tile_overlaps(top, height, tile_size[1]):
        for tx, dst_columns, src_columns in column_overlaps:
            tile = tile_at((tx, ty))
            if tile is not None:
                image[dst_rows, dst_columns] = tile[src_rows, src_columns]
    return image


def _tile_overlaps(
    start: int, length: int, tile_size: int
) -> list[tuple[int, slice, slice]]:
    """Return (tile index, window slice, tile slice) for each overlapping tile along one axis."""
    overlaps = []
    for index in range(start // tile_size, (start + length - 1) // tile_size + 1):
        origin = index * tile_size
        low = max(start, origin)
        high = min(start + length, origin + tile_size)
        overlaps.append(
            (
                index,
                slice(low - start, high - start),
                slice(low - origin, high - origin),
            )
        )
    return overlaps


def block_means(image: np.ndarray, block_size: int) -> np.ndarray:
    """Return each square block's floored mean. Image sides must be multiples of ``block_size``."""
    n_rows = len(image) // block_size
    n_columns = image.shape[1] // block_size
    band_sums = image.reshape(n_rows, block_size, -1).sum(axis=1, dtype=np.uint32)
    return (
        band_sums.reshape(n_rows, n_columns, block_size, 3).sum(axis=2) // block_size**2
    )


def normalize(images: np.ndarray) -> np.ndarray:
    """Scale uint8 pixels to float32 values in [-1, 1] for neural network input."""
    return (images.astype(np.float32) - np.float32(127.5)) / np.float32(127.5)
