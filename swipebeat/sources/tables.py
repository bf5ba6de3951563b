"""Table layouts on plain Parquet that support safe reruns and reads during writes.

Numbered versions are immutable and never deleted here; ``obsolete_folders`` lists what a retention
policy may expire. Each table supports a single writer and any number of concurrent readers.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from swipebeat.operators.keyed import latest_per_key, upsert_rows
from swipebeat.sources import files
from swipebeat.sources.delimited import scan_csv_positional, write_delimited

_VERSION_COLUMN = "table_version"
_COMMIT_MARKER = "_published.json"
_LAST = "_last"


@dataclass(frozen=True)
class TableVersion:
    """A committed version of a table, stored in its own directory."""

    number: int
    folder: str
    schema: StructType
    notes: dict[str, Any]


class SnapshotTable:
    """A versioned table in which every write is a full snapshot.

    Each snapshot goes to a new numbered directory and is visible only once its commit marker
    exists, so readers never see an empty or partial table and a failed write leaves the previous
    version current. The name of an empty pointer file records the last allocated version number,
    which avoids listing the version directories. Sorting by ``sort_by`` lets filters on those
    columns skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: tuple[str, ...] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.sort_by = sort_by

    def replace(self, df: DataFrame, **notes: Any) -> TableVersion:
        """Commit ``df`` as a new snapshot, storing ``notes`` as its metadata."""
        version_number = self._take_number()
        version = TableVersion(
            version_number, self._folder(version_number), df.schema, notes
        )
        self._write(df.orderBy(*self.sort_by) if self.sort_by else df, version.folder)
        if self._last_number() > version_number:
            raise RuntimeError(
                f"another job wrote to {self.path} meanwhile; nothing was published"
            )
        return self._publish(version)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read ``version``, defaulting to the current version."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return self._scan(version)

    def current(self) -> TableVersion | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(
            filter(None, map(self._published, range(self._last_number(), 0, -1))), None
        )

    def versions(self) -> list[TableVersion]:
        """Return all committed versions, oldest first."""
        return list(filter(None, map(self._published, self._numbers(self.path))))

    def obsolete_folders(self) -> list[str]:
        """Return directories that new readers will not use: old versions and failed writes."""
        current = self.current()
        return self.folders_before(current.number if current else 0)

    def folders_before(self, version_number: int) -> list[str]:
        """Return all version directories below ``version_number``, committed or not."""
        return [self._folder(n) for n in self._numbers(self.path) if n < version_number]

    def _write(self, df: DataFrame, folder: str) -> None:
        _parquet_writer(df, self.partition_by).save(folder)

    def _scan(self, version: TableVersion) -> DataFrame:
        return self.spark.read.schema(version.schema).parquet(version.folder)

    def _folder(self, version_number: int) -> str:
        return f"{self.path}/{_VERSION_COLUMN}={version_number}"

    def _numbers(self, folder: str) -> list[int]:
        names = files.list_names(self.spark, folder, f"{_VERSION_COLUMN}=")
        return sorted(int(name.partition("=")[2]) for name in names)

    def _last_number(self) -> int:
        # A listing can miss the pointer file mid-rename, so fall back to the version directories.
        return max(
            self._numbers(f"{self.path}/{_LAST}") or self._numbers(self.path), default=0
        )

    def _take_number(self) -> int:
        last_number = self._last_number()
        old_path, new_path = (
            f"{self.path}/{_LAST}/{_VERSION_COLUMN}={n}"
            for n in (last_number, last_number + 1)
        )
        if not files.rename(self.spark, old_path, new_path):
            files.create_file_atomically(self.spark, new_path, b"")
        return last_number + 1

    def _publish(self, version: TableVersion) -> TableVersion:
        marker = {"schema": version.schema.jsonValue(), "notes": version.notes}
        files.create_json_atomically(
            self.spark, f"{version.folder}/{_COMMIT_MARKER}", marker
        )
        return version

    def _published(self, version_number: int) -> TableVersion | None:
        folder = self._folder(version_number)
        if not files.exists(self.spark, f"{folder}/{_COMMIT_MARKER}"):
            return None
        marker = files.read_json(self.spark, f"{folder}/{_COMMIT_MARKER}")
        return TableVersion(
            version_number,
            folder,
            StructType.fromJson(marker["schema"]),
            marker["notes"],
        )


class DelimitedTable(SnapshotTable):
    """A snapshot table stored as comma-delimited text, for tools that cannot read Parquet."""

    def _write(self, df: DataFrame, folder: str) -> None:
        write_delimited(df, folder)

    def _scan(self, version: TableVersion) -> DataFrame:
        return scan_csv_positional(
            self.spark.read, version.folder, version.schema, escaped=True
        )


class _ChangeLog(SnapshotTable):
    """An append-only log of changes. Commit markers are cumulative, so readers open only one."""

    def after(self, version_number: int) -> list[TableVersion]:
        """Return committed versions after ``version_number``, each with the latest's metadata."""
        if (latest := self.current()) is None:
            return []
        committed_numbers = sorted(
            set(range(version_number + 1, latest.number + 1))
            - set(latest.notes["failed"])
        )
        return [
            replace(latest, number=n, folder=self._folder(n)) for n in committed_numbers
        ]

    def _publish(self, version: TableVersion) -> TableVersion:
        previous = self.current() or replace(
            version, number=0, notes={"bytes": 0, "failed": []}
        )
        notes = {
            "bytes": previous.notes["bytes"]
            + files.size_in_bytes(self.spark, version.folder),
            "failed": [
                *previous.notes["failed"],
                *range(previous.number + 1, version.number),
            ],
        }
        return super()._publish(replace(version, notes=notes))


class KeyedTable:
    """A merge-on-read table with one row per key, where the latest write replaces the whole row.

    Upserts append to a change log, which reads merge with the last compacted snapshot. ``compact``
    writes to a separate directory, so it can run concurrently with streaming upserts. With
    ``for_lookups``, compacted data is sorted by key.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: list[str], for_lookups: bool = False
    ):
        self.spark = spark
        self.path = path
        self.keys = keys
        sort_columns = keys if for_lookups else ()
        self._compacted = SnapshotTable(
            spark, f"{path}/compacted", sort_by=sort_columns
        )
        self._changes = _ChangeLog(spark, f"{path}/changes")

    def last_change(self) -> int:
        """Return the version number of the latest upsert, or 0 if there is none."""
        latest = self._changes.current()
        return latest.number if latest else 0

    def changed_since(self, version_number: int) -> DataFrame:
        """Return the latest row for each key upserted after ``version_number``."""
        changes = self._changes.after(version_number)
        return self._latest_of(changes) if changes else self._changes.read().limit(0)

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return self._changes.current() is not None

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return its rows as stored."""
        latest = self._changes.current()
        if latest and _column_types(latest.schema) != _column_types(df.schema):
            raise ValueError(
                f"{self.path} has the columns {_column_types(latest.schema)}"
            )
        return self._changes.read(self._changes.replace(df))

    def read(self) -> DataFrame:
        """Read a snapshot of the table; later writes do not affect the result."""
        return self._merge(*self._layers())

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df``, whose columns must be a subset of the key columns.

        Each layer is filtered with a semi join first, so only matching rows are merged.
        """
        return self._merge(*self._layers(), keys_df)

    def compact(self, min_changes: int = 1, rewrite_share: float = 0.1) -> None:
        """Compact the pending changes into one directory, if there are at least ``min_changes``.

        Until their total size reaches ``rewrite_share`` of the base size, changes are compacted
        into a separate delta, so that a few new rows never trigger a rewrite of a large table.
        """
        (base, *deltas), changes = self._layers()
        if len(changes) < min_changes:
            return
        base_size, *delta_sizes = (
            files.size_in_bytes(self.spark, v.folder) for v in (base, *deltas)
        )
        last_number = changes[-1].number
        bytes_written = changes[-1].notes["bytes"]
        pending_bytes = bytes_written - base.notes.get("bytes_folded", base_size)
        if sum(delta_sizes) + pending_bytes >= rewrite_share * base_size:
            merged_df = self._merge([base, *deltas], changes)
            base_path = None
        else:
            merged_df = self._merge(deltas, changes)
            base_path = base.folder.removeprefix(self.path)
        self._compacted.replace(
            merged_df,
            last_change=last_number,
            bytes_folded=bytes_written,
            beneath=base_path,
        )

    def obsolete_folders(self, needed_from: int | None = None) -> list[str]:
        """Return directories that new readers will not use: old snapshots and compacted changes.

        Changes from version ``needed_from`` onward are retained for later ``changed_since`` calls.
        """
        latest = self._compacted.current()
        if latest is None:
            return []
        last_compacted = latest.notes["last_change"]
        old_snapshots = self._compacted.folders_before(latest.number)
        compacted_changes = self._changes.folders_before(
            min(last_compacted, needed_from or last_compacted)
        )
        in_use = {version.folder for version in self._settled(latest)}
        return [
            folder
            for folder in old_snapshots + compacted_changes
            if folder not in in_use
        ]

    def _settled(self, compacted: TableVersion) -> list[TableVersion]:
        """Return the base version, followed by ``compacted`` if it is a delta on that base."""
        if base_path := compacted.notes["beneath"]:
            return [replace(compacted, folder=self.path + base_path), compacted]
        return [compacted]

    def _layers(self) -> tuple[list[TableVersion], list[TableVersion]]:
        """Return the compacted layers and pending changes; the first change is the initial base."""
        if latest := self._compacted.current():
            return self._settled(latest), self._changes.after(
                latest.notes["last_change"]
            )
        if changes := self._changes.after(0):
            return changes[:1], changes[1:]
        raise FileNotFoundError(f"nothing has been published at {self.path}")

    def _merge(
        self,
        compacted: list[TableVersion],
        changes: list[TableVersion],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        layers = [self._compacted.read(version) for version in compacted]
        if changes:
            layers.append(self._latest_of(changes))
        if keys_df is not None:
            layers = [
                df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)
                for df in layers
            ]
        merged_df = layers.pop()
        while layers:
            merged_df = upsert_rows(layers.pop(), merged_df, self.keys)
        return merged_df

    def _latest_of(self, changes: list[TableVersion]) -> DataFrame:
        if len(changes) == 1:
            return self._changes.read(changes[0])
        reader = self.spark.read.schema(changes[0].schema).option(
            "basePath", self._changes.path
        )
        changes_df = reader.parquet(*(change.folder for change in changes))
        return latest_per_key(changes_df, self.keys, _VERSION_COLUMN).drop(
            _VERSION_COLUMN
        )


class BatchPartitionedTable:
    """A table with one ``<column>=<id>`` partition per batch.

    Rewriting a batch overwrites its partition, so replays are idempotent. The output is a standard
    partitioned Parquet table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column: str = "batch_id",
        partition_by: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.path = path
        self.column = column
        self.partition_by = partition_by

    def write(self, df: DataFrame, batch_id: object) -> None:
        """Overwrite the partition for ``batch_id`` with ``df`` and commit it."""
        _parquet_writer(df, self.partition_by).mode("overwrite").save(
            self._folder(batch_id)
        )
        marker = {"schema": df.schema.jsonValue(), "stamp": f"w{uuid.uuid4().hex}"}
        files.create_json_atomically(
            self.spark, f"{self._folder(batch_id)}/{_COMMIT_MARKER}", marker
        )

    def has(self, batch_id: object) -> bool:
        """Return whether the batch has been committed."""
        return files.exists(self.spark, f"{self._folder(batch_id)}/{_COMMIT_MARKER}")

    def stamp(self, batch_id: object) -> str:
        """Return the batch's unique write ID, which changes whenever the batch is rewritten."""
        return files.read_json(
            self.spark, f"{self._folder(batch_id)}/{_COMMIT_MARKER}"
        )["stamp"]

    def batches(self) -> list[str]:
        """Return the IDs of the committed batches as strings."""
        names = files.list_names(self.spark, self.path, f"{self.column}=")
        return list(filter(self.has, (name.partition("=")[2] for name in names)))

    def read(self, *batch_ids: object) -> DataFrame:
        """Read the given batches (default: all committed), with the batch ID in ``column``."""
        folders = [self._folder(batch_id) for batch_id in batch_ids or self.batches()]
        if not folders:
            raise FileNotFoundError(f"no batch has been written to {self.path}")
        marker = files.read_json(self.spark, f"{folders[-1]}/{_COMMIT_MARKER}")
        reader = self.spark.read.schema(StructType.fromJson(marker["schema"]))
        return reader.option("basePath", self.path).parquet(*folders)

    def _folder(self, batch_id: object) -> str:
        return f"{self.path}/{self.column}={batch_id}"


def _parquet_writer(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrameWriter:
    if partition_by:
        # Rebalance for well-sized files: small partitions are coalesced and large ones are split.
        df = df.hint("rebalance", *partition_by)
    return df.write.format("parquet").partitionBy(*partition_by)


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
