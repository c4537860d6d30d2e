"""Image processing steps that run in the same task that extracts the images.

A patch is about 256 KB, or four times that as floats. Extraction operators therefore accept a
step, so that only the step's output is sent back to the JVM.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from microtome.functions.batches import Record, to_lists
from microtome.functions.pixels import normalize
from microtome.sources.signatures import signature

Images = Sequence[np.ndarray]
Columns = Mapping[str, Any]
ImageRecord = tuple[Record, np.ndarray]

_IMAGE_BATCH_BYTES = 4 << 20


class Step(NamedTuple):
    """``start`` is called once per task and returns a function that maps images to new columns."""

    schema: str
    start: Callable[[], Callable[[Images], Columns]]


def make_per_image_step(schema: str, image_fn: Callable[[np.ndarray], Record]) -> Step:
    """Create a step from a single-image function that needs no per-task initialization."""

    def process_batch(images: Images) -> Columns:
        rows = [image_fn(image) for image in images]
        return {name: [row[name] for row in rows] for name in rows[0]}

    return Step(schema, lambda: process_batch)


def combine_steps(*steps: Step) -> Step:
    """Create a step that applies all the given steps to the same images."""

    def start() -> Callable[[Images], Columns]:
        batch_fns = [step.start() for step in steps]
        return lambda images: {
            k: v for batch_fn in batch_fns for k, v in batch_fn(images).items()
        }

    return Step(", ".join(step.schema for step in steps), start)


def compute_step_signature(step: Step, image_size: int) -> str:
    """Hash the step's output on a fixed image, so that changed model weights are detected."""
    probe_image = np.random.default_rng(0).integers(
        0, 256, (image_size, image_size, 3), np.uint8
    )
    return signature(step.schema, pa.table(step.start()([probe_image])).to_pylist())


def run_step(
    df: DataFrame,
    extract_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[ImageRecord]],
    passthrough_schema: StructType,
    step: Step,
) -> DataFrame:
    """Extract images from each partition; return the passthrough columns and the step's output.

    If ``extract_fn`` yields the same image object for consecutive rows, it is processed only once.
    """
    schemas = passthrough_schema.toNullable(), StructType.fromDDL(step.schema)
    output_schema = StructType([field for schema in schemas for field in schema])
    arrow_record_schema, arrow_step_schema, arrow_output_schema = map(
        to_arrow_schema, (*schemas, output_schema)
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_fn = None
        for records, image_indices, images in _batch_images(extract_fn(batches)):
            batch_fn = batch_fn or step.start()
            results = pa.RecordBatch.from_pydict(batch_fn(images), arrow_step_schema)
            if len(images) < len(records):
                results = results.take(image_indices)
            columns = (
                pa.RecordBatch.from_pylist(records, arrow_record_schema).columns
                + results.columns
            )
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_output_schema)

    return df.mapInArrow(process_partition, output_schema)


def _batch_images(
    image_records: Iterable[ImageRecord],
) -> Iterator[tuple[list[Record], list[int], Images]]:
    """Yield batches of a few megabytes as (records, image index of each record, images)."""
    records = []
    image_indices = []
    images = []
    n_bytes = 0
    for record, image in image_records:
        if not images or image is not images[-1]:
            images.append(image)
        records.append(record)
        image_indices.append(len(images) - 1)
        n_bytes += image.size
        if n_bytes >= _IMAGE_BATCH_BYTES:
            yield records, image_indices, images
            records = []
            image_indices = []
            images = []
            n_bytes = 0
    if records:
        yield records, image_indices, images


def digest(image: np.ndarray) -> Record:
    """Return the size and checksums needed to verify an image without rereading its bytes."""
    row_sums = image.reshape(len(image), -1).sum(axis=1, dtype=np.uint32)
    return {
        "n_bytes": image.size,
        "rgb_sha256": hashlib.sha256(image).hexdigest(),
        "byte_sum": int(row_sums.sum()),
    }


def _normalize_images(images: Images) -> Columns:
    return {"values": to_lists(normalize(np.stack(images)))}


# Raw bytes in row-major order, with interleaved R, G, B channels.
RGB_STEP = make_per_image_step("rgb binary", lambda image: {"rgb": image.tobytes()})
# Length, SHA-256 and sum of the raw bytes.
DIGEST_STEP = make_per_image_step(
    "n_bytes int, rgb_sha256 string, byte_sum bigint", digest
)
# Same order as RGB_STEP, scaled to floats in [-1, 1] for neural network input.
NORMALIZE_STEP = Step("values array<float>", lambda: _normalize_images)
