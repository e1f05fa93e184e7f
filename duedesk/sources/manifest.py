"""The JSON manifest that lists the Parquet directories making up one version of a store.

::

    <store>/tables/<table>/<part>/...     immutable Parquet files
    <store>/versions/0000000007.json      the manifest of version 7
"""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duedesk.sources import filesystem


class ConcurrentPublishError(RuntimeError):
    """Raised when another job published the version first. Nothing was changed; retry the job."""


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and its parts, oldest first, as directories relative to the store.

    Attributes:
        removals: the key columns of each tombstone part, which holds only keys to delete from earlier parts.
        revision: the number of changes to the table other than appends.
    """

    schema: dict
    paths: list[str] = field(default_factory=list)
    partition_by: str | None = None
    removals: dict[str, list[str]] = field(default_factory=dict)
    revision: int = 0

    def layers(self) -> list[tuple[list[str] | None, list[str]]]:
        """Group consecutive parts that can be read together into (tombstone key columns or None, paths) pairs."""
        return [
            (keys, list(paths))
            for keys, paths in groupby(self.paths, self.removals.get)
        ]

    def read(self, spark: SparkSession, store_dir: str) -> DataFrame | None:
        """Read the table, applying tombstones.

        Returns None only if there are no data parts, which never happens for a published table.
        """
        schema = StructType.fromJson(self.schema)
        df = None
        for keys, paths in self.layers():
            paths = [f"{store_dir}/{path}" for path in paths]
            if keys:
                tombstones = spark.read.schema(
                    StructType([schema[key] for key in keys])
                ).parquet(*paths)
                df = df and without(df, tombstones)
                continue
            # Spark's partition discovery handles only one root path at a time.
            for root_paths in zip(paths) if self.partition_by else [paths]:
                appended = spark.read.schema(schema).parquet(*root_paths)
                df = df.unionByName(appended) if df else appended
        return df


@dataclass(frozen=True)
class Manifest:
    """The metadata for one version of a store.

    Attributes:
        data_dir: the export that supplies the feeds and any tables that are not in the store.
        last_keys: the last key assigned for each table. It is retained after deletes, so keys are never reused.
        progress: the checkpoint of each incremental job, such as a stream's last batch ID.
        namespace: the database that exposes the tables to SQL users, if any.
    """

    data_dir: str
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    last_keys: dict[str, int] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    namespace: str | None = None


def without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` with ``keys`` on all columns of ``keys``, preserving column order."""
    return rows.join(keys, keys.columns, "left_anti").select(rows.columns)


def _file_name(version: int) -> str:
    return f"{version:010}.json"


def has_version(spark: SparkSession, store_dir: str, version: int) -> bool:
    return filesystem.exists(spark, f"{store_dir}/versions/{_file_name(version)}")


def latest_version(spark: SparkSession, store_dir: str) -> int:
    """Return the latest version number, or 0 if there is none.

    Versions are consecutive from 1, so a binary search avoids listing them all.
    """
    upper_bound = 1
    while has_version(spark, store_dir, upper_bound):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        key=lambda version: not has_version(spark, store_dir, version),
    )


def load_manifest(
    spark: SparkSession, store_dir: str, version: int | None = None
) -> Manifest | None:
    """Load the manifest of a version, defaulting to the latest. Returns None if nothing has been published."""
    version = version or latest_version(spark, store_dir)
    if not version:
        return None
    content = json.loads(
        filesystem.read_text(spark, f"{store_dir}/versions/{_file_name(version)}")
    )
    content["tables"] = {
        table: StoredTable(**entry) for table, entry in content["tables"].items()
    }
    return Manifest(**content)


def commit_manifest(spark: SparkSession, store_dir: str, manifest: Manifest) -> None:
    """Write the manifest atomically, making its version visible to readers."""
    text = json.dumps(asdict(manifest), indent=1)
    try:
        filesystem.create_atomically(
            spark, f"{store_dir}/versions", _file_name(manifest.number), text
        )
    except FileExistsError as error:
        raise ConcurrentPublishError(
            f"version {manifest.number} of {store_dir} exists already"
        ) from error
