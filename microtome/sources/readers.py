"""Format-independent slide file readers for use inside a task."""

import contextlib
import itertools
from typing import Any, Protocol

import numpy as np

from microtome.functions.pixels import block_means, drop_alpha
from microtome.sources.tiff import TiffSlide, UnreadableSlideError

_READ_SIDE = 2048


class SlideReader(Protocol):
    """The reader interface used for patch extraction. Implement it to support other formats."""

    def stored_levels(self, zoom_level: int) -> list[int]:
        """Return the indices of the file's levels that are downsampled by ``2 ** zoom_level``."""

    def read(
        self, left: int, top: int, width: int, height: int, level: int = 0
    ) -> np.ndarray:
        """Read a window in ``level`` coordinates as RGB bytes. Out-of-bounds pixels are black."""

    def close(self) -> None:
        """Close the file."""


def open_slide(location: str) -> SlideReader:
    """Open a tiled Deflate TIFF on any file system.

    Other formats fall back to ``openslide``, if it is installed, and need a locally mounted path.
    """
    try:
        return TiffSlide(location)
    except UnreadableSlideError as error:
        try:
            import openslide
        except ImportError:
            raise UnreadableSlideError(f"{location}: {error}") from error
    try:
        return _OpenSlideReader(openslide.OpenSlide(location.removeprefix("file:")))
    except openslide.OpenSlideError as error:
        raise UnreadableSlideError(f"{location}: {error}") from error


def read_zoomed(slide: SlideReader, zoom_level: int, *box: int) -> np.ndarray:
    """Read a window at a zoom level, downsampling level 0 if no stored level is readable."""
    for level in slide.stored_levels(zoom_level):
        with contextlib.suppress(UnreadableSlideError):
            return slide.read(*box, level)
    return read_reduced(slide, 1 << zoom_level, *box)


def read_reduced(
    slide: SlideReader,
    factor: int,
    left: int,
    top: int,
    width: int,
    height: int,
    level: int = 0,
) -> np.ndarray:
    """Read a window of a stored level, downsampled by ``factor``.

    Each output pixel is the mean of a ``factor`` x ``factor`` block, rounded down. The source is
    read in chunks of a few megabytes.
    """
    if factor == 1:
        return slide.read(left, top, width, height, level)
    image = np.empty((height, width, 3), np.uint8)
    step = max(1, _READ_SIDE // factor)
    for y, x in itertools.product(range(0, height, step), range(0, width, step)):
        chunk = image[y : y + step, x : x + step]
        chunk_height, chunk_width, _ = chunk.shape
        pixels = slide.read(
            *(factor * n for n in (left + x, top + y, chunk_width, chunk_height)), level
        )
        chunk[:] = block_means(pixels, factor)
    return image


class _OpenSlideReader:
    def __init__(self, slide: Any):
        self._slide = slide
        self._scales = [round(scale) for scale in slide.level_downsamples]

    def stored_levels(self, zoom_level: int) -> list[int]:
        return [
            level
            for level, scale in enumerate(self._scales)
            if scale == 1 << zoom_level
        ]

    def read(
        self, left: int, top: int, width: int, height: int, level: int = 0
    ) -> np.ndarray:
        origin = left * self._scales[level], top * self._scales[level]
        return drop_alpha(
            np.asarray(self._slide.read_region(origin, level, (width, height)))
        )

    def close(self) -> None:
        self._slide.close()
