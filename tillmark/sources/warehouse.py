"""A Parquet warehouse with atomic multi-table transactions.

A load writes eight tables and a rebuild four. Overwriting them in place would expose a partial
load to readers, or leave one behind after a failure. Instead, every write goes to a new folder, a
versioned JSON manifest lists each table's folders, and publishing the next manifest commits the
transaction. A table is the union of its listed folders. This module never deletes data;
``Warehouse.unused_paths`` lists the paths a retention job can delete.
"""

from __future__ import annotations

import hashlib
import json
import logging
import threading
import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.columns import with_columns, project, union_by_name
from tillmark.session import scale_shuffle_partitions
from tillmark.sources import files
from tillmark.sources.tables import Tables

_COMMITS_DIR = "_commits"
_PART_COLUMN = "_part"

_commit_lock = threading.Lock()

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partitioning scheme, if any.

    Set either ``partition_by``, the columns readers use for partition pruning, or ``part``, a SQL
    expression that assigns rows to *parts*: numbered partitions that can be overwritten separately.
    """

    partition_by: Sequence[str] = ()
    part: str = ""

    def __bool__(self) -> bool:
        return bool(self.partition_by or self.part)


@dataclass(frozen=True)
class _TableManifest:
    columns: dict[str, str]
    folders: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    part: str = ""


class Snapshot:
    """A view of the warehouse tables as of one commit.

    ``notes`` holds metadata committed with the tables, such as a stream's last batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: dict[str, _TableManifest],
        notes: dict[str, Any],
    ):
        self.spark = spark
        self.notes = notes
        self._root = root
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def read(self, name: str, part_ids: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given parts."""
        manifest = self._listing(name)
        return self._scan(
            manifest,
            [
                f
                for f in manifest.folders
                if part_ids is None or _parse_part_id(f) in part_ids
            ],
        )

    def base_tables(self) -> Tables:
        """Return the current base tables, isolated from later writes."""
        return Tables(
            Snapshot(self.spark, self._root, dict(self._tables), self.notes)._read_base
        )

    def folders(self, names: Iterable[str]) -> list[str]:
        """List the named tables' data folders. Those in the warehouse are relative to its root."""
        return [folder for name in names for folder in self._listing(name).folders]

    def layout(self, name: str) -> PartitionLayout:
        """Return a table's partition layout, or an empty layout if the table does not exist."""
        manifest = self._tables.get(name)
        return (
            PartitionLayout(manifest.partition_by, manifest.part)
            if manifest
            else PartitionLayout()
        )

    def stamp(self, names: Iterable[str]) -> str:
        """Return a fingerprint that changes whenever data in the named tables may have changed."""
        return hashlib.sha256(" ".join(self.folders(names)).encode()).hexdigest()

    def _listing(self, name: str) -> _TableManifest:
        if name not in self:
            raise KeyError(f"No table {name!r} in {self._root}")
        return self._tables[name]

    def _read_base(self, name: str) -> DataFrame:
        scale_shuffle_partitions(self.spark, *self._paths(self.folders([name])))
        return self.read(name)

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [
            folder if ":" in folder else files.join(self._root, folder)
            for folder in folders
        ]

    def _scan(self, manifest: _TableManifest, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            ", ".join(f"`{c}` {t}" for c, t in manifest.columns.items())
        )
        paths = self._paths(folders)
        rows = (
            union_by_name(map(reader.parquet, paths))
            if manifest.partition_by
            else reader.parquet(*paths)
        )
        return project(rows, *manifest.columns)


class Transaction(Snapshot):
    """Changes on top of a snapshot. Reads see them at once, and everyone else after the commit.

    Every write returns the rows it was given, read back from where they now lie. Different tables
    may be written side by side.
    """

    def replace(
        self, name: str, rows: DataFrame, layout: PartitionLayout | None = None
    ) -> DataFrame:
        """Overwrite a table with ``rows``, keeping its partition layout by default."""
        layout = self.layout(name) if layout is None else layout
        manifest = _TableManifest(
            dict(rows.dtypes), [], list(layout.partition_by), layout.part
        )
        return self._write(name, manifest, rows)

    def replace_parts(
        self,
        name: str,
        rows: DataFrame,
        part_ids: Collection[int],
        gathered: bool = False,
    ) -> DataFrame:
        """Overwrite the given parts of a table with ``rows``, leaving the others unchanged.

        Set ``gathered`` to skip the shuffle when ``rows`` is already partitioned by part ID.
        """
        manifest = self._listing(name)
        retained_folders = [
            folder
            for folder in manifest.folders
            if _parse_part_id(folder) not in part_ids
        ]
        return self._write(
            name, replace(manifest, folders=retained_folders), rows, gathered
        )

    def append(
        self, name: str, rows: DataFrame, layout: PartitionLayout | None = None
    ) -> DataFrame:
        """Append rows to a table, creating it with ``layout`` if it does not exist."""
        if name not in self:
            return self.replace(name, rows, layout)
        return self._write(name, self._tables[name], rows)

    def link(self, name: str, path: str, columns: dict[str, str]) -> None:
        """Register existing Parquet files as a table. The files are never modified."""
        self._tables[name] = _TableManifest(
            columns, [files.qualify_path(self.spark, path)]
        )

    def _write(
        self,
        name: str,
        manifest: _TableManifest,
        rows: DataFrame,
        gathered: bool = False,
    ) -> DataFrame:
        rows = project(rows, *manifest.columns)
        if dict(rows.dtypes) != manifest.columns:
            raise TypeError(
                f"Table {name!r} holds {manifest.columns}, not {dict(rows.dtypes)}"
            )
        folder = files.join(name, uuid.uuid4().hex)
        path = files.join(self._root, folder)
        new_folders = [folder]
        if manifest.part:
            with_part_id = with_columns(rows, **{_PART_COLUMN: manifest.part})
            if not gathered:
                with_part_id = with_part_id.hint("rebalance", _PART_COLUMN)
            with_part_id.write.parquet(path, partitionBy=_PART_COLUMN)
            part_paths = files.glob(self.spark, files.join(path, f"{_PART_COLUMN}=*"))
            new_folders = [
                files.join(folder, f"{_PART_COLUMN}={_parse_part_id(part)}")
                for part in part_paths
            ]
        else:
            rows.write.parquet(path, partitionBy=manifest.partition_by or None)
        self._tables[name] = replace(
            manifest, folders=[*manifest.folders, *new_folders]
        )
        return self._scan(manifest, new_folders)


class Warehouse:
    """Tables under one root folder, supporting concurrent readers and a single writer process."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the tables as of the latest commit."""
        _, tables, notes = self._last_commit()
        return Snapshot(self.spark, self.root, tables, notes)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits if the block exits without an error.

        Raises ``FileExistsError`` on a write conflict rather than overwrite another job's changes.
        """
        _, tables, notes = self._last_commit()
        new_tables, new_notes = dict(tables), dict(notes)
        yield Transaction(self.spark, self.root, new_tables, new_notes)
        changed_tables = _changed_entries(new_tables, tables)
        changed_notes = _changed_entries(new_notes, notes)
        if not changed_tables and not changed_notes:
            return
        with _commit_lock:
            version, latest_tables, latest_notes = self._last_commit()
            manifests = {
                name: asdict(manifest)
                for name, manifest in (latest_tables | changed_tables).items()
            }
            commit = {
                "version": version + 1,
                "tables": manifests,
                "notes": latest_notes | changed_notes,
            }
            path = files.join(self.root, _COMMITS_DIR, f"{version + 1:012d}.json")
            conflicts = (
                changed_tables.keys() & _changed_entries(latest_tables, tables).keys()
            )
            if conflicts or not files.create_file_atomically(
                self.spark, path, json.dumps(commit)
            ):
                raise FileExistsError(f"Another job is writing to {self.root}")
        log.info(
            "Commit %d wrote %s",
            version + 1,
            ", ".join(sorted(changed_tables)) or "no table",
        )

    def unused_paths(self) -> list[str]:
        """List superseded or uncommitted folders and old commits, safe to delete while no job runs."""
        snapshot = self.snapshot()
        root = files.qualify_path(self.spark, self.root)
        referenced = {files.join(root, folder) for folder in snapshot.folders(snapshot)}
        in_use = referenced | {
            path.partition(f"/{_PART_COLUMN}=")[0] for path in referenced
        }
        data_glob = files.join(root, "[a-z]*", "[0-9a-f]" * 32)
        part_paths = files.glob(self.spark, files.join(data_glob, f"{_PART_COLUMN}=*"))
        candidates = files.glob(self.spark, data_glob)
        candidates += [part for part in part_paths if part.rpartition("/")[0] in in_use]
        commits = files.glob(self.spark, files.join(root, _COMMITS_DIR, "*.json"))
        return [path for path in candidates if path not in in_use] + commits[:-1]

    def _last_commit(self) -> tuple[int, dict[str, _TableManifest], dict[str, Any]]:
        path = files.last_glob_match(
            self.spark, files.join(self.root, _COMMITS_DIR, "*.json")
        )
        if path is None:
            return 0, {}, {}
        commit = json.loads(files.read_text(self.spark, path))
        tables = {
            name: _TableManifest(**manifest)
            for name, manifest in commit["tables"].items()
        }
        return commit["version"], tables, commit["notes"]


def _parse_part_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _changed_entries(new: dict, old: dict) -> dict:
    return {name: entry for name, entry in new.items() if entry != old.get(name)}
