"""Build small TIFF files, either valid or deliberately corrupted."""

import struct
import zlib

import numpy as np


def build_tiff(
    image,
    order="<",
    tile=(32, 32),
    levels=1,
    tags=None,
    spoil=None,
    spoiled_level=0,
    loop=False,
):
    """Encode an image as a tiled, Deflate-compressed RGB TIFF.

    ``tags`` overrides TIFF fields. ``spoil`` is a function that corrupts the last compressed
    tile of ``spoiled_level``.
    """
    buffer = bytearray((b"II*\0" if order == "<" else b"MM\0*") + bytes(4))
    ifd_pointer_offset = 4
    for level in range(levels):
        pixels = image[:: 1 << level, :: 1 << level]
        compressed_tiles = _compress_tiles(pixels, *tile)
        if spoil and level == spoiled_level:
            compressed_tiles[-1] = spoil(compressed_tiles[-1])
        tile_offsets = []
        for data in compressed_tiles:
            tile_offsets.append(len(buffer))
            buffer += data
        fields = {
            256: [pixels.shape[1]],
            257: [pixels.shape[0]],
            258: [8, 8, 8],
            259: [8],
            262: [2],
            277: [3],
            322: [tile[0]],
            323: [tile[1]],
            324: tile_offsets,
            325: [len(data) for data in compressed_tiles],
        } | (tags or {})
        entries = [
            _encode_ifd_entry(buffer, order, tag, fields[tag])
            for tag in sorted(fields)
            if fields[tag]
        ]
        ifd_offset = len(buffer)
        struct.pack_into(order + "I", buffer, ifd_pointer_offset, ifd_offset)
        buffer += struct.pack(order + "H", len(entries)) + b"".join(entries)
        ifd_pointer_offset = len(buffer)
        buffer += struct.pack(order + "I", ifd_offset if loop else 0)
    return bytes(buffer)


def _compress_tiles(pixels, tile_width, tile_height):
    padding = (
        (0, -pixels.shape[0] % tile_height),
        (0, -pixels.shape[1] % tile_width),
        (0, 0),
    )
    padded = np.pad(pixels, padding, constant_values=77)
    return [
        zlib.compress(padded[y : y + tile_height, x : x + tile_width].tobytes())
        for y in range(0, padded.shape[0], tile_height)
        for x in range(0, padded.shape[1], tile_width)
    ]


def _encode_ifd_entry(buffer, order, tag, values):
    field_type, format_char = (3, "H") if max(values) < 1 << 16 else (4, "I")
    data = struct.pack(f"{order}{len(values)}{format_char}", *values)
    if len(data) > 4:
        value_offset = len(buffer)
        buffer += data
        data = struct.pack(order + "I", value_offset)
    return struct.pack(order + "HHI4s", tag, field_type, len(values), data)
