"""Plain Parquet output tables with atomic commits.

Each write goes to a new folder and is committed by a versioned manifest. The latest manifest lists either all of the
table's writes, or the recent ones plus a pointer to an earlier manifest, so appends never read the full history. An
interrupted write leaves the table unchanged, and files are never overwritten or deleted. Only one application may
write to a table at a time.
"""

from __future__ import annotations

import logging
import threading
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import takewhile
from weakref import WeakValueDictionary

from pyspark.sql import DataFrame, DataFrameReader, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskwatch.errors import StorageError
from deskwatch.operators.frames import union_all
from deskwatch.sources.workspace import Folder

# Compaction threshold. Counts all writes of an upserted table, or the latest small writes of an append-only table.
COMPACT_AFTER = 16
SMALL_WRITE_ROWS = 100_000
WRITES_PER_NOTE = 64

# One lock per table, because models trained concurrently write to the same tables.
_LOCKS: WeakValueDictionary[str, threading.Lock] = WeakValueDictionary()
_LOCK_REGISTRY_LOCK = threading.Lock()

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WriteResult:
    """A committed write. ``partitions`` lists the partitions it overwrote, including any it left empty."""

    folder: Folder
    rows: int
    schema: dict
    batch_id: int | None = None
    partition_by: str | None = None
    partitions: list[str] | None = None

    def reader(self) -> DataFrameReader:
        return self.folder.spark.read.schema(StructType.fromJson(self.schema))

    def read(self) -> DataFrame:
        return self.reader().parquet(self.folder.path)

    def read_partitions(self, partition_names: Iterable[str]) -> DataFrame:
        """Read only the named partition folders, preserving the original column order."""
        paths = [(self.folder / name).path for name in partition_names]
        df = self.reader().option("basePath", self.folder.path).parquet(*paths)
        return df.select(*StructType.fromJson(self.schema).names)


@dataclass(frozen=True)
class OutputTable:
    """A versioned table that supports overwrites and appends. If ``key`` is set, appends upsert on that key."""

    folder: Folder
    key: tuple[str, ...] = ()

    def replace(self, rows: DataFrame, partition_by: str | None = None) -> WriteResult:
        """Overwrite the entire table with ``rows``."""
        with self._lock():
            return self._write(rows, partition_by=partition_by)

    def replace_partitions(
        self, rows: DataFrame, partition_by: str, values: Iterable[object]
    ) -> WriteResult:
        """Overwrite the partitions for ``values`` with ``rows``, leaving other partitions unchanged."""
        partition_names = {
            self._partition_name(partition_by, value) for value in values
        }
        with self._lock():
            retained_writes = [
                write
                for write in self._current()
                if write.partitions is None or set(write.partitions) - partition_names
            ]
            return self._write(
                rows,
                retained_writes,
                partition_by=partition_by,
                partitions=sorted(partition_names),
            )

    def append(self, rows: DataFrame, batch_id: int | None = None) -> WriteResult:
        """Append rows. Replaying the latest ``batch_id``, as a restarted stream does, is a no-op."""
        with self._lock():
            version = self.version()
            recent_writes, parent_version = self._note(version)
            last_batch_id = (
                recent_writes[0].batch_id
                if recent_writes and batch_id is not None
                else None
            )
            if last_batch_id is not None and batch_id < last_batch_id:
                raise StorageError(
                    f"{self.folder.path} is past batch {batch_id}; it belongs to another checkpoint."
                )
            if last_batch_id is not None and batch_id == last_batch_id:
                return recent_writes[0]
            to_compact = (
                recent_writes
                if self.key
                else list(
                    takewhile(
                        lambda write: write.rows < SMALL_WRITE_ROWS, recent_writes
                    )
                )
            )
            if len(to_compact) >= COMPACT_AFTER:
                existing_df = (
                    self._read(to_compact).join(rows, list(self.key), "left_anti")
                    if self.key
                    else self._read(to_compact)
                )
                rows, recent_writes = (
                    rows.unionByName(existing_df).hint("rebalance"),
                    recent_writes[len(to_compact) :],
                )
            elif len(recent_writes) >= WRITES_PER_NOTE:
                recent_writes, parent_version = [], version
            return self._write(rows, recent_writes, parent_version, batch_id=batch_id)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> WriteResult:
        """Insert or update rows by key. Only the changes are written, except for a periodic compaction."""
        return self.append(rows, batch_id)

    def version(self) -> int:
        """Return the number of commits, using exponential search to avoid listing the manifests."""
        upper_bound = 1
        while self._notes.has_note(str(upper_bound)):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda version: not self._notes.has_note(str(version)),
            )
            - 1
        )

    def exists(self) -> bool:
        return self.version() > 0

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        writes = self._current()
        if not writes:
            raise StorageError(f"Nothing has been written to {self.folder.path}.")
        return self._read(writes)

    def read_partition(self, column: str, value: object) -> DataFrame:
        """Read one partition from the latest write that contains or overwrote it, without listing the others."""
        partition_name = self._partition_name(column, value)
        for write in self._current():
            if (write.folder / partition_name).exists():
                return write.read_partitions([partition_name])
            if partition_name in (write.partitions or ()):
                return write.read_partitions([])
        raise StorageError(f"{self.folder.path} holds no rows for {column} {value}.")

    @property
    def _notes(self) -> Folder:
        return self.folder / "_versions"

    def _partition_name(self, column: str, value: object) -> str:
        catalog_utils = (
            self.folder.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        return catalog_utils.getPartitionPathString(column, str(value))

    def _lock(self) -> threading.Lock:
        with _LOCK_REGISTRY_LOCK:
            return _LOCKS.setdefault(self.folder.path, threading.Lock())

    def _note(self, version: int) -> tuple[list[WriteResult], int]:
        """Return the writes in a version's manifest and the version of its parent manifest (0 if none)."""
        manifest = self._notes.read_note(str(version)) or {"writes": [], "earlier": 0}
        writes = [
            WriteResult(**write | {"folder": self.folder / write["folder"]})
            for write in manifest["writes"]
        ]
        return writes, manifest["earlier"]

    def _current(self) -> list[WriteResult]:
        """Return the writes in the current snapshot, newest first."""
        writes, version = [], self.version()
        while version:
            manifest_writes, version = self._note(version)
            writes += manifest_writes
        return writes

    def _read(self, writes: list[WriteResult]) -> DataFrame:
        if writes[0].partitions is not None:
            return union_all(_read_latest_partitions(writes))
        df = writes[0].reader().parquet(*(write.folder.path for write in writes))
        if len(writes) == 1 or not self.key:
            return df
        # Deduplicate by key. Folder names start with the version, so the latest row has the greatest file path.
        non_key_struct = F.struct(
            *(name for name in df.columns if name not in self.key)
        )
        latest = F.max_by(non_key_struct, F.col("_metadata.file_path")).alias("latest")
        return (
            df.groupBy(*self.key)
            .agg(latest)
            .select(*self.key, "latest.*")
            .select(*df.columns)
        )

    def _write(
        self,
        rows: DataFrame,
        kept: Iterable[WriteResult] = (),
        earlier: int = 0,
        **metadata: object,
    ) -> WriteResult:
        version = self.version() + 1
        folder = self.folder / f"{version:010d}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        observed_df.write.parquet(folder.path, partitionBy=metadata.get("partition_by"))
        result = WriteResult(
            folder, observation.get["rows"], rows.schema.jsonValue(), **metadata
        )
        writes = [
            vars(write) | {"folder": write.folder.name} for write in (result, *kept)
        ]
        self._notes.write_note(str(version), {"writes": writes, "earlier": earlier})
        log.info("Wrote %d rows to %s", result.rows, self.folder.path)
        return result


def _read_latest_partitions(
    writes_newest_first: list[WriteResult],
) -> Iterator[DataFrame]:
    seen_partitions = set()
    for write in writes_newest_first:
        written_partitions = {
            child.name
            for child in write.folder.children()
            if child.name.startswith(f"{write.partition_by}=")
        }
        yield write.read_partitions(written_partitions - seen_partitions)
        seen_partitions.update(written_partitions, write.partitions or ())


def overwrite_and_read(rows: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite the table in ``folder`` and read it back."""
    return OutputTable(folder).replace(rows).read()


def quarantine_rows(rows: DataFrame, folder: Folder) -> int:
    """Write rejected rows to a quarantine table, log a warning if there are any, and return the row count."""
    row_count = OutputTable(folder).replace(rows).rows
    if row_count:
        log.warning("Set aside %d rows in %s", row_count, folder.path)
    return row_count
