"""Read windows of tiled, Deflate-compressed RGB TIFFs by byte range, without loading the file."""

import functools
import struct
import zlib
from typing import NamedTuple

import numpy as np

from microtome.functions.pixels import stitch
from microtome.sources.files import open_file

# Magic bytes, field types and tag numbers from the TIFF 6.0 specification.
_BYTE_ORDERS = {b"II*\0": "<", b"MM\0*": ">"}
_INTEGER_TYPES = {1: "u1", 3: "u2", 4: "u4"}
_TAGS = {
    256: "width",
    257: "height",
    258: "bits_per_sample",
    259: "compression",
    262: "photometric",
    277: "samples_per_pixel",
    284: "planar_configuration",
    317: "predictor",
    322: "tile_width",
    323: "tile_height",
    324: "offsets",
    325: "byte_counts",
}
# 8-bit interleaved RGB, Deflate, no predictor. The last two tags have defaults if omitted.
_SUPPORTED_TAG_VALUES = {
    "bits_per_sample": 8,
    "compression": 8,
    "photometric": 2,
    "samples_per_pixel": 3,
    "planar_configuration": 1,
    "predictor": 1,
}
_DEFAULT_TAG_VALUES = {"planar_configuration": 1, "predictor": 1}
_MAX_SIDE = (1 << 31) - 1
_CACHE_BYTES = 64 << 20


class UnreadableSlideError(ValueError):
    """The slide is corrupt or unsupported. I/O errors remain ``OSError`` so that tasks retry."""


class Level(NamedTuple):
    """An image file directory (IFD): the dimensions and tile byte ranges of one zoom level."""

    width: int
    height: int
    tile_width: int
    tile_height: int
    offsets: np.ndarray
    byte_counts: np.ndarray

    @property
    def tiles_across(self) -> int:
        return -(-self.width // self.tile_width)

    @property
    def tiles_down(self) -> int:
        return -(-self.height // self.tile_height)

    @property
    def tile_bytes(self) -> int:
        return self.tile_width * self.tile_height * 3


class TiffSlide:
    """A TIFF slide reader. Opening a file validates every IFD but reads no pixel data."""

    def __init__(self, location: str):
        self._file = open_file(location)
        try:
            self._size = self._file.size()
            self.levels = self._read_levels()
        except Exception:
            self.close()
            raise
        max_cached_tiles = 1 + _CACHE_BYTES // self.levels[0].tile_bytes
        self._tile_at = functools.lru_cache(max_cached_tiles)(self._decode_tile)

    def close(self) -> None:
        self._file.close()

    def stored_levels(self, zoom_level: int) -> list[int]:
        """Return the indices of the levels whose size matches ``zoom_level``, in file order."""
        expected_size = [-(-side >> zoom_level) for side in self.levels[0][:2]]
        return [
            index
            for index, level in enumerate(self.levels)
            if list(level[:2]) == expected_size
        ]

    def read(
        self, left: int, top: int, width: int, height: int, level: int = 0
    ) -> np.ndarray:
        """Read a window in ``level`` coordinates. Out-of-bounds pixels are black."""
        tile_size = self.levels[level].tile_width, self.levels[level].tile_height
        return stitch(
            functools.partial(self._tile_at, level), left, top, width, height, tile_size
        )

    def inflate(self, index: int, level: int = 0) -> bytes:
        """Return the decompressed bytes of the tile at the given row-major index."""
        ifd = self.levels[level]
        compressed = self._bytes(int(ifd.offsets[index]), int(ifd.byte_counts[index]))
        decompressor = zlib.decompressobj()
        try:
            data = decompressor.decompress(compressed, ifd.tile_bytes + 1)
        except (zlib.error, OverflowError) as error:
            raise UnreadableSlideError(f"tile {index} does not decompress") from error
        if len(data) != ifd.tile_bytes or not decompressor.eof:
            raise UnreadableSlideError(f"tile {index} has the wrong size")
        return data

    def _decode_tile(self, level: int, position: tuple[int, int]) -> np.ndarray | None:
        ifd, (tx, ty) = self.levels[level], position
        if not (0 <= tx < ifd.tiles_across and 0 <= ty < ifd.tiles_down):
            return None
        data = bytearray(self.inflate(ty * ifd.tiles_across + tx, level))
        tile = np.frombuffer(data, np.uint8).reshape(ifd.tile_height, ifd.tile_width, 3)
        # Zero the padding of edge tiles, which may contain arbitrary data.
        tile[ifd.height - ty * ifd.tile_height :] = 0
        tile[:, ifd.width - tx * ifd.tile_width :] = 0
        return tile

    def _read_levels(self) -> list[Level]:
        byte_order = _BYTE_ORDERS.get(self._bytes(0, 4))
        if byte_order is None:
            raise UnreadableSlideError("not a classic TIFF")
        levels = {}
        (offset,) = struct.unpack(byte_order + "I", self._bytes(4, 4))
        while offset:
            if offset in levels:
                raise UnreadableSlideError("the directories form a loop")
            (n_entries,) = struct.unpack(byte_order + "H", self._bytes(offset, 2))
            ifd_bytes = self._bytes(offset + 2, 12 * n_entries + 4)
            levels[offset] = self._check_level(
                self._read_fields(ifd_bytes[:-4], byte_order)
            )
            (offset,) = struct.unpack(byte_order + "I", ifd_bytes[-4:])
        if not levels:
            raise UnreadableSlideError("no image directory")
        return list(levels.values())

    def _read_fields(self, entries: bytes, byte_order: str) -> dict[str, np.ndarray]:
        fields = {
            name: np.array([value]) for name, value in _DEFAULT_TAG_VALUES.items()
        }
        for tag, field_type, count, data in struct.iter_unpack(
            byte_order + "HHI4s", entries
        ):
            if tag in _TAGS and field_type in _INTEGER_TYPES and count:
                dtype = np.dtype(byte_order + _INTEGER_TYPES[field_type])
                if count * dtype.itemsize > 4:
                    data = self._bytes(
                        *struct.unpack(byte_order + "I", data), count * dtype.itemsize
                    )
                fields[_TAGS[tag]] = np.frombuffer(data, dtype, count).astype(np.int64)
        return fields

    def _check_level(self, fields: dict[str, np.ndarray]) -> Level:
        for name in _TAGS.values():
            if name not in fields:
                raise UnreadableSlideError(f"{name} is missing")
            if (
                name in _SUPPORTED_TAG_VALUES
                and (fields[name] != _SUPPORTED_TAG_VALUES[name]).any()
            ):
                raise UnreadableSlideError(
                    f"{name} is not {_SUPPORTED_TAG_VALUES[name]}"
                )
        dimensions = [
            int(fields[name][0])
            for name in ("width", "height", "tile_width", "tile_height")
        ]
        if not all(0 < side <= _MAX_SIDE for side in dimensions):
            raise UnreadableSlideError("a side has an impossible length")
        level = Level(*dimensions, fields["offsets"], fields["byte_counts"])
        n_tiles = level.tiles_across * level.tiles_down
        if not len(level.offsets) == len(level.byte_counts) == n_tiles:
            raise UnreadableSlideError("the tiles do not cover the image")
        if (level.offsets + level.byte_counts).max() > self._size:
            raise UnreadableSlideError("a tile lies beyond the end of the file")
        return level

    def _bytes(self, offset: int, length: int) -> bytes:
        if offset + length > self._size:
            raise UnreadableSlideError("the file is cut off")
        return self._file.read_at(length, offset)
