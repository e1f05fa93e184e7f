"""Scratch storage for intermediate results that must survive executor loss.

Results are written under the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from duedesk.sources.filesystem import OwnedFolder

_run_folders: WeakKeyDictionary[SparkContext, OwnedFolder] = WeakKeyDictionary()
_run_folders_lock = Lock()
# A local property propagates to the concurrent actions its thread starts, but not to other threads.
_SCOPE = "duedesk.scratch.scope"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="duedesk-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this application's scratch directory."""
    if scope_path := spark.sparkContext.getLocalProperty(_SCOPE):
        return f"{scope_path}/{uuid4().hex}"
    with _run_folders_lock:
        if spark.sparkContext not in _run_folders:
            _run_folders[spark.sparkContext] = OwnedFolder(spark, shared_folder(spark))
        return f"{_run_folders[spark.sparkContext].path}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data that the calling thread wrote inside the block."""
    context = spark.sparkContext
    outer_scope = context.getLocalProperty(_SCOPE)
    folder = OwnedFolder(spark, shared_folder(spark))
    context.setLocalProperty(_SCOPE, folder.path)
    try:
        yield
    finally:
        context.setLocalProperty(_SCOPE, outer_scope)
        folder.remove()


def materialise(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to scratch as Parquet and read it back, optionally into another session.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream and lets
    Spark choose join strategies from the actual data size instead of an estimate.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch data. DataFrames returned by jobs become unreadable."""
    with _run_folders_lock:
        folder = _run_folders.pop(spark.sparkContext, None)
    if folder:
        folder.remove()
