"""Small versioned JSON documents on any Hadoop file system: models, reports and table commits."""

import contextlib
import json
import logging
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)


class Folder:
    """A directory accessed through the session's Hadoop file system configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    @contextlib.contextmanager
    def temporary(cls, spark: SparkSession, parent: str) -> Iterator[str]:
        """Create a randomly named subfolder of ``parent`` and delete only that folder on exit."""
        location = f"{parent}/scratch-{uuid.uuid4().hex}"
        temp_folder = cls(spark, location)
        temp_folder._system.mkdirs(temp_folder._path)
        try:
            yield location
        finally:
            temp_folder._system.delete(temp_folder._path, True)

    def uri(self) -> str:
        """Return the fully qualified URI of the folder."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._path, name))

    def modified_at(self, name: str) -> datetime:
        status = self._system.getFileStatus(self._new_path(self._path, name))
        return datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` instead of overwriting."""
        temp_path = self._new_path(self._path, f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(
                f"another writer has already made {self.uri()}/{name}"
            )


class Document:
    """A versioned JSON value stored as numbered files in a folder. The highest is current."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)
        stems = (name.removesuffix(".json") for name in self._folder.names())
        self._version = max(
            (int(stem) - 1 for stem in stems if stem.isdigit()), default=0
        )
        self._value = None

    def read(self) -> Any:
        """Return the latest value, or None if nothing has been written yet."""
        while self._folder.has(self._next_name()):
            self._value = json.loads(self._folder.read_text(self._next_name()))
            self._version += 1
        return self._value

    def write(self, value: Any) -> None:
        """Write a new version. Earlier versions are retained."""
        self.read()
        self._folder.create_text(self._next_name(), json.dumps(value))

    def _next_name(self) -> str:
        return f"{self._version + 1:08d}.json"


def write_report(spark: SparkSession, folder: str, name: str, **metrics: Any) -> None:
    """Log a run's metrics and save them under ``reports`` in its output folder."""
    logger.info("%s: %s", name, metrics)
    Document(spark, f"{folder}/reports/{name}").write(metrics)
