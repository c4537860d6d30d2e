"""Executor-side conversions between Arrow batches and NumPy arrays."""

import itertools
import operator
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa

Record = dict[str, Any]

_CHUNK_BYTES = 30 << 20


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = 128
) -> Iterator[pa.RecordBatch]:
    """Yield a partition in chunks small enough for their working arrays to fit in the CPU cache."""
    # Allocating and freeing a block this large makes glibc reuse smaller blocks instead of
    # returning them to the OS. This avoids a page fault for every 4 KB of pixel data.
    np.empty(_CHUNK_BYTES, np.uint8)
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.slice(start, size)


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Yield a partition's rows as dicts, materializing one chunk at a time."""
    for chunk in iter_chunks(batches):
        yield from chunk.to_pylist()


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[Any, Iterator[Record]]]:
    """Stream a sorted partition as (key, rows) pairs without buffering a whole group."""
    return itertools.groupby(iter_records(batches), operator.itemgetter(*keys))


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a float64 matrix."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert to an Arrow list array with one flattened list per entry along the first axis."""
    offsets = np.arange(len(matrix) + 1) * np.prod(matrix.shape[1:])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matrix.reshape(-1))


def to_images(blobs: pa.Array, shape: tuple[int, ...]) -> np.ndarray:
    """Convert a binary column to a uint8 array of images, each of the given shape."""
    size = int(np.prod(shape))
    fixed_blobs = blobs.cast(pa.binary(size))
    data = np.frombuffer(
        fixed_blobs.buffers()[1],
        np.uint8,
        len(fixed_blobs) * size,
        fixed_blobs.offset * size,
    )
    return data.reshape(len(fixed_blobs), *shape)


def to_blobs(images: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Convert to a binary column with one value per image, or per range between ``offsets``."""
    if offsets is None:
        offsets = np.arange(len(images) + 1)
    byte_offsets = (offsets * np.prod(images.shape[1:])).astype(np.int32)
    data = np.ascontiguousarray(images, np.uint8).reshape(-1)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
