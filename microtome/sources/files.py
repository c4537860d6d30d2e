"""File utilities: list files as a DataFrame, and read or write individual files inside a task."""

import contextlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtome.sources.documents import Folder
from microtome.sources.rows import create_small_df

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def list_files(spark: SparkSession, folders: str | list[str]) -> DataFrame:
    """Recursively list the non-empty files under the folders, using the ``slide_files`` schema.

    Only metadata is read, so files of any size can be listed.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folders)
    )
    return files_df.select(
        F.col("path").alias("file_path"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``list_files``, but include empty files, which Spark discovers but skips on read."""
    non_empty_df = list_files(spark, folder)
    uris = (unquote(uri).replace(":///", ":/", 1) for uri in non_empty_df.inputFiles())
    all_paths_df = create_small_df(
        spark, [{"file_path": uri} for uri in uris], "file_path string"
    )
    empty_files = []
    for (path,) in all_paths_df.join(non_empty_df, "file_path", "anti").collect():
        parent, _, name = path.rpartition("/")
        values = path, name, 0, Folder(spark, parent).modified_at(name)
        empty_files.append(dict(zip(non_empty_df.columns, values)))
    return non_empty_df.union(
        create_small_df(spark, empty_files, non_empty_df.schema.toDDL())
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(location)
    return fs.open_input_file(path)


def write_file(location: str, content: bytes | pa.Buffer) -> None:
    """Write a file atomically; see ``creating_file``."""
    with creating_file(location) as stream:
        stream.write(content)


@contextlib.contextmanager
def creating_file(location: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a file that is created atomically, even if task attempts race."""
    fs, path = _resolve_filesystem(location)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    scheme, separator, path = location.partition(":/")
    if not separator:
        return LocalFileSystem(), location
    if scheme == "file":
        return LocalFileSystem(), "/" + path.lstrip("/")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:/{quote(path, safe='/:@')}"
    )
