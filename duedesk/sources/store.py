"""Atomic commits across multiple Parquet tables.

A job opens the store, stages its changes as DataFrames and publishes. Publishing writes new directories
and then a single manifest, so readers see all of a job's changes or none, and an interrupted job
leaves the last version intact. Files are never overwritten or deleted.

Writes are proportional to the size of the change: deleted keys and appended rows are stored as new
parts, which readers apply to the older parts (merge-on-read).
"""

from __future__ import annotations

import dataclasses
import logging
from collections import defaultdict
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duedesk.schemas import TABLES, Table
from duedesk.session import map_concurrently
from duedesk.sources import filesystem
from duedesk.sources.exports import read_export
from duedesk.sources.manifest import (
    Manifest,
    StoredTable,
    commit_manifest,
    has_version,
    load_manifest,
    without,
)
from duedesk.sources.namespace import sync_namespace
from duedesk.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

# Above either limit, a table's delta parts are compacted. Its base part is not rewritten.
MAX_PARTS = 64
MAX_DELETE_PARTS = 6
# Rewrite a table before its delete keys exceed the broadcast threshold, so reads never shuffle it.
MAX_REMOVED_BYTES = 8 << 20


def _name(table: Table | str) -> str:
    return table if isinstance(table, str) else table.name


class Store:
    """The latest version in ``store_dir``, plus any staged changes.

    A declared table is read from the export in ``data_dir`` until a job first modifies it, and from
    the store afterwards. Jobs can store their own tables, such as outcome logs, under any other name.
    Without a ``store_dir`` the store uses a new scratch directory, which makes the job a dry run.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.store_dir = store_dir or new_scratch_path(spark)
        self._exports: dict[str, DataFrame] = {}
        self._start_from(load_manifest(spark, self.store_dir) or Manifest(data_dir))

    def _start_from(self, manifest: Manifest) -> None:
        self._published = manifest
        self.version = manifest.number
        self.namespace = manifest.namespace
        self.progress = dict(manifest.progress)
        self._last_keys = dict(manifest.last_keys)
        # A table's current state is its published parts, minus staged deletes, plus staged appends.
        self._kept = dict(manifest.tables)
        self._removed: dict[str, list[DataFrame]] = {}
        self._unwritten: dict[str, DataFrame] = {}

    def catch_up(self) -> None:
        """Refresh to the latest version if another job has published one. Call before staging changes."""
        if has_version(self.spark, self.store_dir, self.version + 1):
            self._start_from(load_manifest(self.spark, self.store_dir))

    def holds(self, table: Table | str) -> bool:
        """Return whether the table is published or staged in the store, rather than only exported."""
        return _name(table) in self._kept

    def paths(self, table: Table | str) -> list[str]:
        """Return the paths of a published table's parts."""
        return [f"{self.store_dir}/{path}" for path in self._kept[_name(table)].paths]

    def read(self, table: Table | str) -> DataFrame:
        """Read a table with staged changes applied, or a feed as delivered."""
        name = _name(table)
        if not self.holds(name):
            return self.exported(name)
        stored_table = self._kept[name]
        staged_df = self._unwritten.get(name)
        if not stored_table.paths:
            return staged_df
        df = reduce(
            without,
            self._removed.get(name, []),
            stored_table.read(self.spark, self.store_dir),
        )
        return df.unionByName(staged_df) if staged_df else df

    def read_all(self, *tables: Table | str) -> list[DataFrame]:
        """Read several tables, listing and validating them concurrently."""
        return map_concurrently(self.spark, self.read, tables)

    def exported(self, table: Table | str) -> DataFrame:
        """Read a declared table or feed from the export, ignoring any version in the store."""
        name = _name(table)
        if name not in TABLES:
            raise KeyError(f"{self.store_dir} holds no table named {name}")
        if name not in self._exports:
            self._exports[name] = read_export(self.spark, self.data_dir, TABLES[name])
        return self._exports[name]

    def last_key(self, table: Table) -> int:
        """Return the largest key the table has ever contained, or 0 if none."""
        if table.name not in self._last_keys:
            self._last_keys[table.name] = (
                self.exported(table).agg(F.max(table.key)).first()[0] or 0
            )
        return self._last_keys[table.name]

    def revision(self, table: Table) -> int:
        """Return the table's revision, which increases on deletes and updates but not on appends."""
        return self._kept[table.name].revision if self.holds(table) else 0

    def replace(
        self,
        table: Table | str,
        df: DataFrame,
        partition_by: str | None = None,
        last_key: int | None = None,
    ) -> None:
        """Stage a full overwrite of a table. Pass ``last_key`` if its keys were reassigned."""
        name = _name(table)
        revision = self._kept[name].revision if self.holds(name) else 0
        df = df.select(table.columns) if isinstance(table, Table) else df
        self._restart(name, df, revision + 1, partition_by)
        if last_key is not None:
            self._last_keys[name] = last_key

    def append(
        self, table: Table | str, df: DataFrame, last_key: int | None = None
    ) -> None:
        """Stage rows to append. ``last_key`` is the last key assigned to them."""
        name = _name(table)
        self.take_over(name)
        if self.holds(name):
            df = df.select(
                [field["name"] for field in self._kept[name].schema["fields"]]
            )
            self._unwritten[name] = (
                self._unwritten[name].unionByName(df) if name in self._unwritten else df
            )
        else:
            self._restart(name, df)
        if last_key is not None:
            self._last_keys[name] = last_key

    def remove(self, table: Table | str, keys: DataFrame) -> None:
        """Stage a delete of the rows that match ``keys`` on all of its columns. Only the keys are written."""
        name = _name(table)
        self.take_over(name)
        if not self.holds(name):
            return
        stored_table = self._kept[name]
        self._kept[name] = dataclasses.replace(
            stored_table, revision=stored_table.revision + 1
        )
        if stored_table.paths:
            self._removed.setdefault(name, []).append(keys)
        if name in self._unwritten:
            self._unwritten[name] = without(self._unwritten[name], keys)

    def upsert(self, table: Table | str, df: DataFrame, key: str) -> None:
        """Stage an upsert on ``key``. ``df`` is evaluated twice."""
        self.remove(table, df.select(key))
        self.append(table, df)

    def take_over(self, table: Table | str) -> None:
        """Stage a full import of an exported table, as happens on its first modification."""
        name = _name(table)
        if name in TABLES and not self.holds(name):
            self._restart(name, self.exported(name).select(TABLES[name].columns))

    def compact(self) -> None:
        """Stage a rewrite of each published multi-part table into a single part."""
        for name, stored_table in list(self._kept.items()):
            if len(stored_table.paths) > 1:
                self._restart(
                    name,
                    self.read(name),
                    stored_table.revision,
                    stored_table.partition_by,
                )

    def publish(self) -> None:
        """Commit any staged changes as the next version, then sync the SQL namespace."""
        changed = sorted({*self._unwritten, *self._removed})
        if changed or self.namespace != self._published.namespace:
            tables = self._kept | dict(
                zip(changed, map_concurrently(self.spark, self._write_changes, changed))
            )
            data_dir = filesystem.qualify_path(self.spark, self.data_dir)
            manifest = Manifest(
                data_dir,
                self.version + 1,
                tables,
                self._last_keys,
                self.progress,
                self.namespace,
            )
            commit_manifest(self.spark, self.store_dir, manifest)
            self._start_from(manifest)
            logger.info(
                "published version %d of %s, changing %s",
                self.version,
                self.store_dir,
                ", ".join(changed),
            )
        # Sync even without changes, to repair a namespace left stale by a failure right after a commit.
        if self.namespace:
            sync_namespace(self.spark, self.store_dir, self._published)

    def _restart(
        self,
        name: str,
        df: DataFrame,
        revision: int = 0,
        partition_by: str | None = None,
    ) -> None:
        self._kept[name] = StoredTable(
            df.schema.jsonValue(), partition_by=partition_by, revision=revision
        )
        self._unwritten[name] = df
        self._removed.pop(name, None)

    def _write_changes(self, name: str) -> StoredTable:
        if name in TABLES:
            self.last_key(TABLES[name])
        table = self._extended(
            name,
            self._kept[name],
            self._removed.get(name, []),
            self._unwritten.get(name),
        )
        if (
            sum(
                filesystem.size(self.spark, f"{self.store_dir}/{path}")
                for path in table.removals
            )
            > MAX_REMOVED_BYTES
        ):
            empty_table = dataclasses.replace(table, paths=[], removals={})
            return self._extended(
                name, empty_table, [], table.read(self.spark, self.store_dir)
            )
        if len(table.removals) > MAX_DELETE_PARTS or len(table.paths) > MAX_PARTS:
            return self._with_changes_merged(name, table)
        return table

    def _with_changes_merged(self, name: str, table: StoredTable) -> StoredTable:
        """Compact the table to its base part, one delete part per set of key columns, and one append part."""
        paths_by_key_columns = defaultdict(list)
        for path, columns in table.removals.items():
            paths_by_key_columns[tuple(columns)].append(f"{self.store_dir}/{path}")
        delete_keys = [
            self.spark.read.parquet(*paths).distinct()
            for paths in paths_by_key_columns.values()
        ]
        appended_df = dataclasses.replace(table, paths=table.paths[1:]).read(
            self.spark, self.store_dir
        )
        base_table = dataclasses.replace(table, paths=table.paths[:1], removals={})
        return self._extended(
            name, base_table, delete_keys, appended_df and appended_df.hint("rebalance")
        )

    def _extended(
        self,
        name: str,
        table: StoredTable,
        delete_keys: list[DataFrame],
        df: DataFrame | None,
    ) -> StoredTable:
        """Write the delete keys and then the appended rows as new parts of the table."""
        paths = list(table.paths)
        delete_parts = dict(table.removals)
        for part in filter(None, [*delete_keys, df]):
            paths.append(f"tables/{name}/{uuid4().hex}")
            partition_by = table.partition_by if part is df else None
            part.write.parquet(
                f"{self.store_dir}/{paths[-1]}", partitionBy=partition_by
            )
            if part is not df:
                delete_parts[paths[-1]] = part.columns
        return dataclasses.replace(table, paths=paths, removals=delete_parts)
