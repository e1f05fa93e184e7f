"""Helpers for applying Python functions to whole texts on the executors, in size-bounded chunks."""

from __future__ import annotations

import gc
import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from duedesk.functions.columns import ColumnOrName, as_column
from duedesk.llm.arrays import CHUNK_BYTES, iter_chunk_slices, flatten
from duedesk.sources.filesystem import OwnedFolder, qualify_path, create_atomically
from duedesk.sources.scratch import shared_folder

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and limit the Arrow batch size, unless the session already sets it.

    The JVM and the Python workers each retain off-heap buffers sized for the largest batch they have processed.
    """
    spark.conf.set(
        _BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, None) or CHUNK_BYTES
    )
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make duedesk importable on the executors, whether or not it is installed there."""
    with _ship_lock:
        # A package imported from an archive has already been distributed via --py-files.
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        # Use a dedicated folder, because executors that start after scratch is cleared still need the archive.
        folder = OwnedFolder(spark, shared_folder(spark)).path
        create_atomically(spark, folder, "duedesk-code.zip", _zip_package())
        spark.sparkContext.addPyFile(qualify_path(spark, f"{folder}/duedesk-code.zip"))
        _shipped_contexts.add(spark.sparkContext)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def resolve_local_path(path: str) -> str | None:
    """Convert a fully qualified path to a local filesystem path, or return None for HDFS and object stores."""
    return (
        "/" + path.removeprefix("file:").lstrip("/")
        if path.startswith("file:")
        else None
    )


def utf8_bytes(text: ColumnOrName) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(as_column(text).cast("binary"), lit(b""))


class _FreeMemoryOnUnpickle:
    """A wrapper that unpickles to its content after freeing the previous operator's caches on the worker."""

    def __init__(self, content: object) -> None:
        self._content = content

    def __reduce__(self) -> tuple:
        return _free_memory_and_return, (self._content,)


def _free_memory_and_return(content: object) -> object:
    gc.collect()
    pa.default_memory_pool().release_unused()
    return content


def apply_per_chunk(
    spark: SparkSession, func: Callable[..., Sequence], schema: str, *columns: Column
) -> Column:
    """Apply ``func`` to chunks of non-null binary or array columns and return a struct column with ``schema``.

    ``func`` takes one Arrow array per column and returns one sequence per field. It is broadcast,
    so each worker unpickles it once and reuses its caches across tasks.
    """
    prepare_workers(spark)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))
    broadcast_func = spark.sparkContext.broadcast(_FreeMemoryOnUnpickle(func))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            first_column = batch.field(0)
            bounds = (
                first_column.offsets.to_numpy()
                if pa.types.is_list(first_column.type)
                else flatten(first_column)[1]
            )
            for row_slice in iter_chunk_slices(bounds):
                outputs = zip(
                    broadcast_func.value(*batch[row_slice].flatten()),
                    fields,
                    strict=True,
                )
                arrays = [pa.array(values, field.type) for values, field in outputs]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return arrow_udf(apply, return_type)(
        struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    )
