"""Detect changes to a job's input, so a restarted job knows which results it can reuse."""

import hashlib
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from microtome.sources.files import list_files


def checksum(rows: DataFrame) -> Column:
    """Return an aggregate expression that checksums all columns, independent of row order."""
    null_flags = (F.isnull(name) for name in rows.columns)
    return F.sum(F.xxhash64(*rows.columns, *null_flags).cast("decimal(28)"))


def fingerprint(rows: DataFrame) -> Row:
    """Return the row count and ``checksum`` of a DataFrame."""
    return rows.agg(
        F.count("*").alias("n_rows"), checksum(rows).alias("checksum")
    ).first()


def source_files(rows: DataFrame) -> DataFrame:
    """List a DataFrame's input files, whose sizes and mtimes are a cheap proxy for large rows."""
    return list_files(rows.sparkSession, [unquote(file) for file in rows.inputFiles()])


def signature(*parts: object) -> str:
    """Compute a digest for ``Table.made_from``.

    DataFrames are hashed by content and all other parts by ``repr``.
    """
    fingerprints = [
        fingerprint(part) if isinstance(part, DataFrame) else part for part in parts
    ]
    return hashlib.sha256(repr(fingerprints).encode()).hexdigest()
