"""Write uploaded slides from table rows to files, so that tasks can read them in parallel."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microtome.sources.documents import Folder
from microtome.sources.files import write_file
from microtome.workspace import checkpoint


def land_uploads(uploads: DataFrame, folder: str) -> DataFrame:
    """Write each upload to the folder and return its metadata with ``file_path`` and ``size_bytes``.

    Files are named by ``upload_id``, since uploaded file names are neither unique nor path-safe.
    """
    prefix = Folder(uploads.sparkSession, folder).uri() + "/"
    files_df = uploads.withColumns(
        {
            "file_path": F.concat(
                F.lit(prefix), F.col("upload_id").cast("string"), F.lit(".tif")
            ),
            "size_bytes": F.coalesce(F.octet_length("file_bytes"), F.lit(0)).cast(
                "long"
            ),
        }
    )
    return checkpoint(
        files_df.mapInArrow(_write_files, files_df.drop("file_bytes").schema)
    )


def _write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["file_bytes"]):
            write_file(path, content.as_buffer() if content.is_valid else b"")
        yield batch.drop_columns(["file_bytes"])
