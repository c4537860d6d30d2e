"""Parquet tables with atomic writes.

Spark's built-in overwrite deletes before it writes, and its append duplicates rows when a job is
rerun. Here every change is written to a new folder under ``data``, and a small commit document
then records the folders or files that make up the table and the loads applied to it. As a result,
an interrupted job leaves the previous version intact, a table can be overwritten with data read
from itself, and loads are idempotent.

Only one application may write to a table at a time. Data is never deleted; ``unused_folders``
lists what a retention policy can safely remove.
"""

import hashlib
import re
import threading
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from microtome.sources.documents import Document, Folder
from microtome.sources.files import list_files

# A load is identified by a name or, for a streaming micro-batch, by its increasing batch ID.
LoadId = str | int

_PARTITION_COLUMN = "part"
_SAFE_NAME_PATTERN = "[a-z0-9_]{1,64}"
_DATA_FILE_PATTERN = f"[0-9a-f]{{32}}/(?:{_PARTITION_COLUMN}=([^/]+)/)?[^/]+$"
_ROW_GROUP_BYTES = 64 << 20
_EMPTY_COMMIT = {"schema": None, "entries": [], "loads": [], "last_batch": -1}


def encode_partition_value(value: Column) -> Column:
    """Encode a partition value as a folder name: unchanged if path-safe, otherwise its MD5 digest.

    Values may be empty, very long, or differ only in case, none of which is safe in a folder name.
    """
    text = F.coalesce(value.cast("string"), F.lit(""))
    digest = F.concat(F.lit("md5-"), F.md5(text))
    return F.when(text.rlike(rf"\A{_SAFE_NAME_PATTERN}\z"), text).otherwise(digest)


def get_source_file() -> Column:
    """Return each table row's source file, in the format of the ``Table.files`` column ``file``."""
    return F.regexp_extract("_metadata.file_path", _DATA_FILE_PATTERN, 0)


def get_large_row_options(row_bytes: int) -> dict[str, object]:
    """Return Parquet options that cap the uncompressed row group size to limit reader memory."""
    return {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": 1,
        "parquet.block.row.count.limit": max(1, _ROW_GROUP_BYTES // row_bytes),
        "parquet.page.size.row.check.min": 1,
        "parquet.enable.dictionary": False,
    }


class Table:
    """A file-based table backed by a commit log.

    ``partition_by`` writes each value of one column to separate folders. ``cluster_by`` instead
    co-locates rows by its first column and sorts them, enabling data skipping on file statistics;
    use it for keys with too few rows to justify a file each. ``row_bytes`` is the row size for
    tables that store pixels or features; see ``get_large_row_options``.

    ``made_from`` is a signature of the input and settings the rows are derived from. A table
    written with a different signature is treated as missing, so jobs never resume from stale data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
        row_bytes: int | None = None,
        rows_per_file: int = 0,
        file_format: str = "parquet",
        made_from: str | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.partition_by = partition_by
        self.cluster_by = list(cluster_by)
        self.row_bytes = row_bytes
        self.rows_per_file = rows_per_file
        self.file_format = file_format
        self.made_from = made_from
        self._commits = Document(spark, f"{path}/_commits")
        self._lock = threading.RLock()

    def exists(self) -> bool:
        return self._state()["schema"] is not None

    def contains(self, load_id: LoadId | None) -> bool:
        """Return whether the load has already been committed."""
        state = self._state()
        return (
            load_id <= state["last_batch"]
            if isinstance(load_id, int)
            else load_id in state["loads"]
        )

    def loads(self) -> list[str]:
        """Return the names of the committed loads, in commit order."""
        return list(self._state()["loads"])

    def entries(self) -> list[str]:
        """Return the relative folder and file paths of the current snapshot, for ``read_files``."""
        return list(self._state()["entries"])

    def read(self, partition: object = None) -> DataFrame:
        """Read the current snapshot, or one partition of it. Later writes are not visible."""
        entries = self.entries()
        if partition is None:
            return self.read_files(entries)
        if self.partition_by is None:
            raise ValueError(f"{self.path} was not opened as a partitioned table")
        partition_dir = _format_partition_dir(partition)
        return self.read_files(
            [entry for entry in entries if _parse_partition_dir(entry) == partition_dir]
        )

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read only the given ``files`` of the table."""
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.path}")
        return self._scan(files, StructType.fromJson(self._state()["schema"]))

    def absent(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table (an anti join)."""
        if not self.exists():
            return df
        existing_keys = self.read().select(*keys).hint("merge")
        return df.join(existing_keys, list(keys), "anti").select(*df.columns)

    def locations(self) -> list[str]:
        """Return the full paths of the current snapshot, for tools that read the files directly."""
        return self._paths(self.entries())

    def files(self) -> DataFrame:
        """List the current data files with size, relative path ``file`` and partition ``part``."""
        file, partition = (
            F.regexp_extract("file_path", _DATA_FILE_PATTERN, group) for group in (0, 1)
        )
        return list_files(self.spark, self.locations()).withColumns(
            {"file": file, _PARTITION_COLUMN: partition}
        )

    def unused_folders(self) -> list[str]:
        """Return the folders of writes that were fully superseded or never committed."""
        active_folders = {entry.partition("/")[0] for entry in self.entries()}
        return self._paths(
            [name for name in self._names_in("") if name not in active_folders]
        )

    def overwrite(self, df: DataFrame, load_id: LoadId | None = None) -> "Table":
        """Replace all rows in the table."""
        return self._apply(df, load_id, keep=lambda old, new: [])

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> "Table":
        """Append rows to the table."""
        return self._apply(df, load_id, keep=lambda old, new: old)

    def replace_partitions(self, df: DataFrame) -> "Table":
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""

        def keep_other_partitions(old: list[str], new: list[str]) -> list[str]:
            replaced_partitions = set(map(_parse_partition_dir, new))
            return [
                entry
                for entry in old
                if _parse_partition_dir(entry) not in replaced_partitions
            ]

        return self._apply(df, None, keep=keep_other_partitions)

    def replace_files(
        self,
        files: Collection[str],
        df: DataFrame,
        load_id: LoadId | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> "Table":
        """Replace the given ``files`` with the rows of ``df`` in a single commit.

        ``check`` receives the rows as written and can abort the commit by raising.
        """
        replaced_files = set(files)
        affected_folders = {file.rpartition("/")[0] for file in files}

        def keep_other_files(old: list[str], new: list[str]) -> list[str]:
            entries = [entry for entry in old if entry not in affected_folders]
            for folder in sorted(affected_folders.intersection(old)):
                entries += [f"{folder}/{name}" for name in self._names_in(folder)]
            return [entry for entry in entries if entry not in replaced_files]

        return self._apply(df, load_id, keep=keep_other_files, check=check)

    def _apply(
        self,
        df: DataFrame,
        load_id: LoadId | None,
        keep: Callable[[list[str], list[str]], list[str]],
        check: Callable[[DataFrame], None] | None = None,
    ) -> "Table":
        if self.contains(load_id):
            return self
        schema = df.schema.toNullable()
        new_entries = self._write(df)
        if check is not None:
            check(self._scan(new_entries, schema))
        with self._lock:
            state = self._state()
            retained_entries = keep(state["entries"], new_entries)
            if retained_entries and _get_column_signatures(
                StructType.fromJson(state["schema"])
            ) != _get_column_signatures(schema):
                raise ValueError(
                    f"{schema.simpleString()} does not fit the table at {self.path}"
                )
            commit = state | {
                "schema": schema.jsonValue(),
                "entries": retained_entries + new_entries,
            }
            commit["made_from"] = self.made_from
            if isinstance(load_id, int):
                commit["last_batch"] = load_id
            elif load_id is not None:
                commit["loads"] = [*state["loads"], load_id]
            self._commits.write(commit)
        return self

    def _write(self, df: DataFrame) -> list[str]:
        """Write ``df`` to a new location and return the folders that contain its data files."""
        write_id = uuid.uuid4().hex
        (target_path,) = self._paths([write_id])
        partition_cols = [_PARTITION_COLUMN] if self.partition_by else []
        if self.partition_by:
            df = df.select(
                "*",
                encode_partition_value(F.col(self.partition_by)).alias(
                    _PARTITION_COLUMN
                ),
            )
        if self.cluster_by:
            # Rebalancing splits skewed keys that are too large for one task.
            df = df.hint("rebalance", F.col(self.cluster_by[0]))
            df = df.sortWithinPartitions(*partition_cols, *self.cluster_by)
        options = get_large_row_options(self.row_bytes) if self.row_bytes else {}
        writer = df.write.options(maxRecordsPerFile=self.rows_per_file, **options)
        writer.partitionBy(*partition_cols).save(target_path, self.file_format)
        return (
            [f"{write_id}/{name}" for name in self._names_in(write_id)]
            if partition_cols
            else [write_id]
        )

    def _scan(self, entries: Collection[str], schema: StructType) -> DataFrame:
        return self.spark.read.load(self._paths(entries), self.file_format, schema)

    def _paths(self, entries: Collection[str]) -> list[str]:
        return [f"{self.path}/data/{entry}" for entry in entries]

    def _names_in(self, folder: str) -> list[str]:
        names = Folder(self.spark, f"{self.path}/data/{folder}").names()
        return [name for name in names if not name.startswith(("_", "."))]

    def _state(self) -> dict:
        with self._lock:
            state = self._commits.read() or _EMPTY_COMMIT
        return (
            state if self.made_from in (None, state.get("made_from")) else _EMPTY_COMMIT
        )


def _format_partition_dir(value: object) -> str:
    text = str(value)
    if not re.fullmatch(_SAFE_NAME_PATTERN, text):
        text = "md5-" + hashlib.md5(text.encode(), usedforsecurity=False).hexdigest()
    return f"{_PARTITION_COLUMN}={text}"


def _parse_partition_dir(entry: str) -> str | None:
    return next(
        (name for name in entry.split("/") if name.startswith(f"{_PARTITION_COLUMN}=")),
        None,
    )


def _get_column_signatures(schema: StructType) -> set[str]:
    return {field.simpleString() for field in schema}
