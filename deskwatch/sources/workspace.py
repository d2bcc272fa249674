"""Folder operations on any Hadoop-compatible file system, and the workspace that stores a job's outputs."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from deskwatch.errors import StorageError
from deskwatch.session import ensure_shared_folder

WORKSPACE_SETTING = "spark.deskwatch.workspace"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Folder:
    """A folder containing tables and *notes*: small JSON metadata files that are written atomically."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _located(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this folder."""
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._located()
        return fs.exists(path)

    def create(self) -> Folder:
        fs, path = self._located()
        fs.mkdirs(path)
        return self

    def children(self) -> list[Folder]:
        """List the folder's entries sorted by name, or return an empty list if it doesn't exist."""
        fs, path = self._located()
        if not fs.exists(path):
            return []
        # Join the paths in the JVM to avoid a Py4J call per entry: a long-running stream's table has thousands.
        entries = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = self._java("scala.Predef").genericWrapArray(entries).mkString("\n")
        return [
            self / entry.rpartition("/")[2] for entry in sorted(listing.splitlines())
        ]

    def move_to(self, target: Folder) -> None:
        """Commit completed output by renaming it to ``target``. Never overwrites an existing path."""
        fs, path = self._located()
        _, destination = target._located()
        if fs.exists(destination) or not fs.rename(path, destination):
            raise StorageError(f"Cannot move {self.path} to {target.path}.")

    def has_note(self, name: str) -> bool:
        return (self / f"{name}.json").exists()

    def write_note(self, name: str, content: dict) -> None:
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        fs, path = temp_file._located()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.move_to(self / f"{name}.json")

    def read_note(self, name: str) -> dict | None:
        """Read a JSON metadata file, or return None if it doesn't exist."""
        fs, path = (self / f"{name}.json")._located()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


def open_workspace(spark: SparkSession, path: str | None = None) -> Folder:
    """Open ``path``, falling back to ``spark.deskwatch.workspace`` and then to a new workspace in the shared folder."""
    path = path or spark.conf.get(WORKSPACE_SETTING, None)
    if path is None:
        path = f"{ensure_shared_folder(spark).rstrip('/')}/deskwatch-{uuid.uuid4().hex}"
        log.info("No workspace given; writing to %s", path)
    return Folder(spark, str(path).rstrip("/"))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    folder = Folder(
        spark, f"{ensure_shared_folder(spark).rstrip('/')}/scratch-{uuid.uuid4().hex}"
    ).create()
    try:
        yield folder
    finally:
        fs, path = folder._located()
        fs.delete(path, True)
