"""Tests for WARC payload round-tripping and error statuses. All records are synthetic."""

import gzip
import random
import re

import pytest
from microtome.llm.warc_reader import read_warc, resolve_revisits
from tests.llm.brute_force import payload_digest

HTTP_HEADERS = b"HTTP/1.1 404 Not Found\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS
    + b"5;note=1\r\nhello\r\n00B\r\n\r\n0\r\n world\r\n0\r\nTrailer: x\r\n\r\n"
)
DECODED_PAYLOAD = b"hello\r\n0\r\n world"


def record(block, *fields):
    header = "\r\n".join(["WARC/1.0", *fields, f"content-length:{len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def response(record_id, block=CHUNKED_RESPONSE, *fields):
    type_fields = (
        "WARC-Type: response",
        "Content-Type: application/http;\r\n msgtype=response",
    )
    return record(block, f"WARC-Record-ID: {record_id}", *type_fields, *fields)


def segments(record_id, message=CHUNKED_RESPONSE, total=len(CHUNKED_RESPONSE)):
    """Split a message into 12 segments, so a lexicographic sort would put 10 before 2."""
    first_block, *other_blocks = (
        message[k : k + 9 if k < 99 else None] for k in range(0, 108, 9)
    )
    records = [response(record_id, first_block, "WARC-Segment-Number: 1")]
    for segment_number, block in enumerate(other_blocks, 2):
        fields = [
            f"WARC-Segment-Origin-ID: {record_id}",
            f"WARC-Segment-Number: {segment_number}",
        ]
        fields += [f"WARC-Segment-Total-Length: {total}"] * (segment_number == 12)
        records.append(record(block, "WARC-Type: continuation", *fields))
    return records


def revisit(record_id, target_id, *fields):
    type_fields = "WARC-Type: revisit", f"WARC-Refers-To: {target_id}"
    return record(b"", f"WARC-Record-ID: {record_id}", *type_fields, *fields)


def test_reassembles_segments_across_files_and_reports_errors(
    spark, tmp_path, as_if_large
):
    mismatched_digest = f"WARC-Payload-Digest: sha1:{payload_digest(b'other')}"
    cases = {
        "whole": ([response("whole")], "ok"),
        "parts": (segments("parts"), "ok"),
        "twice": (segments("twice") * 2, "ok"),
        "plain": (
            [record(DECODED_PAYLOAD, "WARC-Record-ID: plain", "WARC-Type: resource")],
            "ok",
        ),
        "again": ([revisit("again", "parts")], "ok"),
        "headless": (segments("headless")[1:], "missing_segment"),
        "gap": (segments("gap")[:7] + segments("gap")[8:], "missing_segment"),
        "tailless": (segments("tailless")[:-1], "missing_segment"),
        "short": (segments("short", total=len(CHUNKED_RESPONSE) + 1), "wrong_length"),
        "rival": (
            segments("rival") + segments("rival", CHUNKED_RESPONSE.upper()),
            "conflicting_segments",
        ),
        "unframed": ([response("unframed", HTTP_HEADERS + b"hello")], "bad_chunking"),
        "unended": (
            [response("unended", HTTP_HEADERS + b"9\r\nhello")],
            "bad_chunking",
        ),
        "altered": (
            [response("altered", CHUNKED_RESPONSE, mismatched_digest)],
            "wrong_digest",
        ),
        "orphan": ([revisit("orphan", "gap")], "missing_original"),
        "mistaken": ([revisit("mistaken", "whole", mismatched_digest)], "wrong_digest"),
    }
    records = [
        raw_record for case_records, _ in cases.values() for raw_record in case_records
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "deep").mkdir()
    (tmp_path / "a.warc").write_bytes(b"".join(records[0::3]))
    (tmp_path / "b 100%.WARC.gz").write_bytes(gzip.compress(b"".join(records[1::3])))
    (tmp_path / "deep/c.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2::3]))
    )
    (tmp_path / "notes.txt").write_text("no archive")

    rows = resolve_revisits(read_warc(spark, str(tmp_path))).collect()
    expected_statuses = [
        (record_id, status) for record_id, (_, status) in cases.items()
    ]
    assert sorted((row.record_id, row.status) for row in rows) == sorted(
        expected_statuses
    )
    for row in rows:
        payload_fields = (
            DECODED_PAYLOAD,
            len(DECODED_PAYLOAD),
            payload_digest(DECODED_PAYLOAD),
        )
        expected = payload_fields if row.status == "ok" else (None, None, None)
        assert (row.payload, row.payload_bytes, row.payload_digest) == expected
    assert {row.http_status for row in rows if row.record_id in ("whole", "parts")} == {
        404
    }


def test_corrupt_file_returns_records_before_the_error(spark, tmp_path):
    valid_record = response("sound")
    gzipped_record = gzip.compress(response("sound"))
    files = {
        "cut.warc": (valid_record + valid_record[:-30], "truncated"),
        "cut_segment.warc": (valid_record + segments("part")[0][:-6], "truncated"),
        "cut.warc.gz": (gzipped_record + gzipped_record[:40], "truncated"),
        "noise.warc.gz": (
            gzipped_record + gzipped_record[:10] + b"\xff" * 50,
            "bad_gzip",
        ),
        "foreign.warc": (valid_record + b"<html>", "bad_header"),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    rows = read_warc(spark, str(tmp_path)).collect()
    expected = [
        (name, status) for name, (_, error) in files.items() for status in ("ok", error)
    ]
    assert sorted((row.file_path.split("/")[-1], row.status) for row in rows) == sorted(
        expected
    )
