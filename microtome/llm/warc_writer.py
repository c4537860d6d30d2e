"""Write web pages as WARC files, deduplicating payloads and segmenting long records."""

import gzip
import itertools
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microtome.llm import warc_format
from microtome.operators.joins import join_lookup
from microtome.sources.documents import Folder
from microtome.sources.files import creating_file
from microtome.workspace import stage

PAGE_HEADER = "Page-ID"

_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# URL characters that are exempt from percent-encoding.
_URL_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_ROWS_PER_BATCH = 64


@dataclass(frozen=True)
class WarcLayout:
    """Segmentation, chunking and compression settings for WARC records.

    Blocks longer than ``segment_bytes`` are split into continuation records. Payloads use chunked
    transfer encoding with chunks of ``chunk_bytes``. Each record is a separate gzip member, unless
    ``gzip_level`` is None.
    """

    segment_bytes: int = 1 << 20
    chunk_bytes: int = 4096
    gzip_level: int | None = 1

    def __post_init__(self):
        if min(self.segment_bytes, self.chunk_bytes) < 1:
            raise ValueError("segments and chunks hold at least one byte")


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: WarcLayout = WarcLayout(),
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> int:
    """Write one record per page to a new folder, one file per task, and return the page count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    id is written as a response and the others as revisit records that refer to it. Ties on id are
    broken by a hash of the URL. The id is stored in the ``Page-ID`` header, which is omitted for
    null ids. A null payload is written as empty and a null URL as ``about:blank``. Payloads are
    never truncated. Duplicate rows produce identical records, empty input produces a folder with
    no WARC files, and other columns are ignored.

    Files are written atomically, and a retried task overwrites its own file. ``_SUCCESS`` marks the
    output as complete.
    """
    output_dir = Folder(pages.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty")
    output_uri = output_dir.uri()
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    extension = "warc" if layout.gzip_level is None else "warc.gz"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        n_pages = 0
        partition_id = TaskContext.get().partitionId()
        with creating_file(f"{output_uri}/part-{partition_id:06d}.{extension}") as out:
            for page in itertools.chain([first_row], rows):
                out.write(
                    b"".join(
                        _compress_record(record, layout)
                        for record in _serialize_page(page, date, layout)
                    )
                )
                n_pages += 1
        yield pa.record_batch([[n_pages]], ["n_pages"])

    payloads_df = pages.select(
        F.col(id_column).alias("page_id"),
        F.coalesce(url_column, F.lit("about:blank")).alias("url"),
        F.coalesce(F.col(html_column).cast("binary"), F.lit(b"")).alias("payload"),
    )
    counts_df = _with_original_record_keys(payloads_df, min_revisit_bytes).mapInArrow(
        write_partition, "n_pages long"
    )
    (n_pages,) = counts_df.agg(F.sum("n_pages")).first()
    output_dir.create_text("_SUCCESS", "")
    return n_pages or 0


def _with_original_record_keys(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's ``record`` key and, for duplicate payloads, the ``original`` response's key.

    Digests are aggregated without the payloads, and only duplicated digests are joined back.
    """
    hashed_df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    keyed_df = hashed_df.withColumn(
        "record", F.md5(F.to_json(F.struct("page_id", "url", "content")))
    )
    original_key = F.max(F.struct("page_id", "record"))["record"].alias("original")
    eligible_df = keyed_df.filter(F.octet_length("payload") >= min_revisit_bytes)
    duplicates_df = (
        eligible_df.groupBy("content")
        .agg(original_key, F.count("*").alias("n"))
        .filter("n > 1")
    )
    return join_lookup(
        keyed_df, stage(duplicates_df.drop("n")), ["content"], "left"
    ).drop("content")


def _serialize_page(page: dict, date: str, layout: WarcLayout) -> Iterator[bytes]:
    record_id = uuid.UUID(page["record"], version=3)
    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URL_CHARACTERS),
    }
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        **common_headers,
        "WARC-Payload-Digest": warc_format.compute_payload_digest(page["payload"]),
        "Content-Type": "application/http; msgtype=response",
        PAGE_HEADER: None if page["page_id"] is None else quote(str(page["page_id"])),
    }
    if page["original"] not in (None, page["record"]):
        original_id = uuid.UUID(page["original"], version=3)
        headers["WARC-Type"] = "revisit"
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original_id.urn}>",
        }
        yield warc_format.record(headers, _HTTP_HEAD)
        return

    block = _HTTP_HEAD + warc_format.chunked(page["payload"], layout.chunk_bytes)
    segment_starts = range(0, len(block), layout.segment_bytes)
    if len(segment_starts) == 1:
        yield warc_format.record(headers, block)
        return
    for segment_number, start in enumerate(segment_starts, 1):
        if segment_number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{uuid.uuid5(record_id, str(segment_number)).urn}>",
                **common_headers,
                "WARC-Segment-Origin-ID": f"<{record_id.urn}>",
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(segment_starts) else None
                ),
            }
        segment = block[start : start + layout.segment_bytes]
        yield warc_format.record(
            headers | {"WARC-Segment-Number": segment_number}, segment
        )


def _compress_record(record: bytes, layout: WarcLayout) -> bytes:
    if layout.gzip_level is None:
        return record
    return gzip.compress(record, layout.gzip_level, mtime=0)
