"""Read WARC files into a DataFrame, reassembling segmented records across files.

Unsegmented records are decoded by the task that reads their file. Only segments are shuffled: they
are grouped by origin record id, sorted by segment number, and streamed through the same decoder.
"""

import gzip
import hashlib
import io
import itertools
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from microtome.llm import warc_format
from microtome.llm.warc_format import CorruptRecordError
from microtome.operators.grouping import estimate_num_partitions
from microtome.operators.joins import salted_join
from microtome.sources.files import list_files, open_file
from microtome.workspace import stage

RECORD_SCHEMA = (
    "file_path string, record_id string, record_type string, url string,"
    " headers map<string, string>, http_status int, payload binary, payload_bytes long,"
    " payload_digest string, status string"
)
# One fragment of a segment. Each segment's first fragment also has the file path and headers.
_FRAGMENT_SCHEMA = "origin string, segment long, piece long, total long, data binary"
_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")

_ARCHIVE_BYTES_PER_TASK = 128 << 20
_BATCH_ROWS, _BATCH_BYTES = 2048, 8 << 20
_GZIP_MAGIC = b"\x1f\x8b"


def read_warc(
    spark: SparkSession, input_dir: str, *, max_payload_bytes: int = 64 << 20
) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files as one ``RECORD_SCHEMA`` row per record.

    The payload is the de-chunked body for HTTP messages and the content block for other records.
    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed regardless of size, but
    ``payload`` is null above ``max_payload_bytes``. All three are null for revisit records until
    ``resolve_revisits`` is applied. Header names are lowercased.

    Corrupt data never fails the job. A corrupt record has a null payload and, instead of ``ok``, a
    ``status`` of ``missing_segment``, ``conflicting_segments``, ``wrong_length``, ``bad_chunking``
    or ``wrong_digest``. A corrupt file yields the records before the error, plus one row with status
    ``truncated``, ``bad_gzip`` or ``bad_header``. Duplicate unsegmented records are preserved, while
    segmented records are deduplicated. A directory without archives produces no rows.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    scanned_schema = StructType.fromDDL(f"{RECORD_SCHEMA}, {_FRAGMENT_SCHEMA}")
    arrow_schemas = to_arrow_schema(scanned_schema), to_arrow_schema(schema)

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_per_file = (
            _scan_file(file["file_path"], max_payload_bytes) for file in _rows(batches)
        )
        return _to_record_batches(
            itertools.chain.from_iterable(rows_per_file), arrow_schemas[0]
        )

    def reassemble_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = itertools.groupby(_rows(batches), lambda fragment: fragment["origin"])
        return _to_record_batches(
            (_reassemble_record(group, max_payload_bytes) for _, group in groups),
            arrow_schemas[1],
        )

    files_df = list_files(spark, input_dir).where(
        F.col("file_name").rlike(r"(?i)\.warc(\.gz)?\z")
    )
    (n_bytes,) = files_df.agg(F.sum("size_bytes")).first()
    n_tasks = estimate_num_partitions(spark, n_bytes or 0, _ARCHIVE_BYTES_PER_TASK)
    scanned_df = stage(
        files_df.select("file_path")
        .repartition(n_tasks)
        .mapInArrow(scan_files, scanned_schema)
    )

    fragments_df = (
        scanned_df.where("origin IS NOT NULL")
        .groupBy(*StructType.fromDDL(_FRAGMENT_SCHEMA).names)
        .agg(
            F.min("file_path").alias("file_path"),
            F.min_by("headers", "file_path").alias("head"),
        )
        .repartition("origin")
        .sortWithinPartitions("origin", "segment", "piece")
    )
    unsegmented_df = scanned_df.where("origin IS NULL").select(*schema.names)
    return unsegmented_df.union(
        stage(fragments_df.mapInArrow(reassemble_records, schema))
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Populate each revisit record's payload columns from the original record it references.

    ``original`` holds the referenced record's headers and is null for non-revisit records. The
    status is ``missing_original`` if the original is missing or corrupt, and ``wrong_digest`` if the
    revisit declares a different digest. Any number of revisits may reference the same record.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit") & (F.col("status") == "ok")
    non_revisits_df = records_df.where(~is_revisit)
    original_struct = F.struct("headers", *_PAYLOAD_COLUMNS).alias("found")
    originals_df = non_revisits_df.where("status = 'ok'").select(
        F.col("record_id").alias("target"), original_struct
    )
    revisits_df = records_df.where(is_revisit).withColumn(
        "target", F.col("headers")["warc-refers-to"]
    )
    joined_df = salted_join(
        revisits_df, originals_df.dropDuplicates(["target"]), ["target"], "left"
    )

    expected_digest = F.regexp_extract(
        F.col("headers")["warc-payload-digest"], r"^sha1:([A-Z2-7]{32})$", 1
    )
    status = (
        F.when(F.isnull("found"), "missing_original")
        .when(
            (expected_digest != "")
            & (expected_digest != F.col("found.payload_digest")),
            "wrong_digest",
        )
        .otherwise("ok")
    )
    payload_cols = {
        name: F.when(status == "ok", F.col("found")[name]) for name in _PAYLOAD_COLUMNS
    }
    resolved_df = joined_df.withColumns(
        {**payload_cols, "status": status, "original": F.col("found.headers")}
    )
    return non_revisits_df.unionByName(
        resolved_df.drop("target", "found"), allowMissingColumns=True
    )


def _scan_file(path: str, max_payload_bytes: int) -> Iterator[dict]:
    """Yield a file's decoded unsegmented records and the raw fragments of its segments."""
    with io.BufferedReader(open_file(path), warc_format.READ_BUFFER_BYTES) as raw:
        stream = gzip.GzipFile(fileobj=raw) if raw.peek(2)[:2] == _GZIP_MAGIC else raw
        try:
            for headers, block in warc_format.iter_warc_records(stream):
                if "warc-segment-number" in headers:
                    yield from _pieces(path, headers, block)
                else:
                    yield _decode_record(path, headers, block, max_payload_bytes)
        except CorruptRecordError as error:
            yield {"file_path": path, "status": str(error)}
        except EOFError:
            yield {"file_path": path, "status": "truncated"}
        except (gzip.BadGzipFile, zlib.error):
            yield {"file_path": path, "status": "bad_gzip"}


def _pieces(
    path: str, headers: dict[str, str], block: Iterator[bytes]
) -> Iterator[dict]:
    segment = {
        "origin": headers.get("warc-segment-origin-id")
        or headers.get("warc-record-id", ""),
        "segment": warc_format.parse_unsigned_int(headers["warc-segment-number"]) or 0,
        "total": warc_format.parse_unsigned_int(
            headers.get("warc-segment-total-length")
        ),
    }
    yield segment | {
        "piece": 0,
        "data": next(block, b""),
        "file_path": path,
        "headers": headers,
    }
    for fragment_index, data in enumerate(block, 1):
        yield segment | {"piece": fragment_index, "data": data}


def _reassemble_record(fragments: Iterator[dict], max_payload_bytes: int) -> dict:
    first = next(fragments)
    block = _iter_verified_block(itertools.chain([first], fragments))
    record = _decode_record(
        first["file_path"], dict(first["head"]), block, max_payload_bytes
    )
    return record | {"record_id": first["origin"]}


def _iter_verified_block(fragments: Iterable[dict]) -> Iterator[bytes]:
    """Yield the data of deduplicated, sorted fragments.

    Validates that they are contiguous and add up to the total length declared by the last one.
    """
    segment = fragment_index = length = 0
    for fragment in fragments:
        position = fragment["segment"], fragment["piece"]
        if position == (segment, fragment_index):
            raise CorruptRecordError("conflicting_segments")
        if position not in ((segment, fragment_index + 1), (segment + 1, 0)):
            raise CorruptRecordError("missing_segment")
        (segment, fragment_index), length = position, length + len(fragment["data"])
        yield fragment["data"]
    if fragment["total"] != length:
        raise CorruptRecordError(
            "missing_segment" if fragment["total"] is None else "wrong_length"
        )


def _decode_record(
    path: str, headers: dict[str, str], block: Iterator[bytes], max_payload_bytes: int
) -> dict:
    record = {
        "file_path": path,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "status": "ok",
    }
    payload_fields, body = {}, block
    try:
        try:
            if headers.get("content-type", "").lower().startswith("application/http"):
                record["http_status"], body = warc_format.parse_http_message(block)
            if record["record_type"] != "revisit":
                payload_fields = _read_payload(
                    body, headers.get("warc-payload-digest", ""), max_payload_bytes
                )
        finally:
            # Segment errors may only surface at the end of the block. They are the root cause of
            # any other error, so they take precedence.
            warc_format.drain(block)
    except CorruptRecordError as error:
        return record | {"status": str(error)}
    return record | payload_fields


def _read_payload(
    body: Iterator[bytes], expected_digest: str, max_payload_bytes: int
) -> dict:
    buffer = []
    size = 0
    sha1 = hashlib.sha1(usedforsecurity=False)
    for data in body:
        size += len(data)
        sha1.update(data)
        if size <= max_payload_bytes:
            buffer.append(data)
    digest = warc_format.format_digest(sha1.digest())
    digest_encodings = (digest.lower(), f"sha1:{sha1.hexdigest()}")
    if (
        expected_digest.lower().startswith("sha1:")
        and expected_digest.lower() not in digest_encodings
    ):
        raise CorruptRecordError("wrong_digest")
    payload = b"".join(buffer) if size <= max_payload_bytes else None
    return dict(zip(_PAYLOAD_COLUMNS, (payload, size, digest.removeprefix("sha1:"))))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row.get("payload") or row.get("data") or b"")
        if len(buffer) == _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
