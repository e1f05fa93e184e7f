"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, pmod, xxhash64

from duedesk.llm.tasks import utf8_bytes
from duedesk.sources.scratch import new_scratch_path, scratch_scope

# With one or two numeric columns per row, a hash table of this size stays under 100 MB.
MAX_BROADCAST_KEYS = 1_000_000
KEY_COLUMNS = ["key", "checksum"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_saved_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_settings_lock = Lock()


def document_key() -> list[Column]:
    """Return the ``KEY_COLUMNS`` used to join results back to documents, even if doc_id is null or duplicated."""
    key = coalesce(col("doc_id").cast("long"), xxhash64(utf8_bytes("text")))
    return [key.alias("key"), crc32(utf8_bytes("text")).alias("checksum")]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select the ``KEY_COLUMNS`` and nest the original row in a ``doc`` struct to avoid name collisions."""
    return docs.select(*document_key(), F.struct("*").alias("doc"))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any with the same names."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key_col``, independently of the partitioning."""
    key_hash = pmod(xxhash64(key_col), lit(1 << 52))
    # Pre-filter so the task that applies the final limit doesn't receive ``max_rows`` rows per partition.
    fraction = min(1.0, (1.2 * max_rows + 50) / max(df.count(), 1))
    return df.filter(key_hash < fraction * (1 << 52)).orderBy(key_hash).limit(max_rows)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised key table if it is small enough; otherwise let the join shuffle."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def run_and_materialise(
    spark: SparkSession, step: Callable[[], DataFrame]
) -> DataFrame:
    """Run a step and materialise its result in the shared scratch directory.

    The step's scratch tables and shuffle files are deleted, so a job's peak disk usage is that of its largest step.
    """
    path = new_scratch_path(spark)
    with scratch_scope(spark), _shuffle_cleanup_enabled(spark):
        df = step()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query. The last step to finish restores the original setting."""
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_settings[spark].pop())
