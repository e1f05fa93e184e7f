"""Write a stream to a store, applying each micro-batch exactly once."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from duedesk.schemas import Table
from duedesk.sources.exports import read_feed_stream
from duedesk.sources.scratch import materialise, scratch_scope
from duedesk.sources.store import Store


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a stream.

    Attributes:
        files_per_batch: maximum feed files per micro-batch; by default, all available files.
        poll_seconds: keep running and poll for new files at this interval; by default, stop when done.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()

# Stages one micro-batch's changes in the store.
BatchHandler = Callable[[Store, DataFrame], None]


def open_feed_stream(store: Store, feed: Table, trigger: TriggerConfig) -> DataFrame:
    """Open a feed from the store's export as a streaming DataFrame."""
    return read_feed_stream(store.spark, store.data_dir, feed, trigger.files_per_batch)


def run_stream(
    store: Store,
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    trigger: TriggerConfig,
) -> None:
    """Call ``handler`` on each micro-batch and publish the changes it stages.

    Spark replays an uncommitted batch after a restart, so the handler must be idempotent.
    For a non-idempotent handler, use ``run_stream_exactly_once``.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.catch_up()
        handler(store, batch_df)
        store.publish()

    _run(store, name, stream, process_batch, trigger)


def run_stream_exactly_once(
    store: Store,
    name: str,
    stream: DataFrame,
    dedup_keys: list[str],
    handler: BatchHandler,
    trigger: TriggerConfig,
) -> None:
    """Like ``run_stream``, for a handler that accumulates rows and so must see each event exactly once.

    Spark's state store deduplicates events. The batch id is committed together with the batch's
    changes, so a batch replayed after a restart is detected and skipped.
    """
    progress_key = f"{name}_last_batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Even a skipped batch must be evaluated, exactly once, so that the state store records its ids.
        events = materialise(batch_df, store.spark)
        store.catch_up()
        last_applied = store.progress.get(progress_key, -1)
        if batch_id < last_applied:
            raise RuntimeError(
                f"the checkpoint of {name} is older than its store, which has batch {last_applied}"
            )
        if batch_id > last_applied:
            handler(store, events)
            store.progress[progress_key] = batch_id
            store.publish()

    _run(store, name, stream.dropDuplicates(dedup_keys), process_batch, trigger)


def _run(
    store: Store,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger: TriggerConfig,
) -> None:
    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch_with_cleanup)
    writer = writer.option("checkpointLocation", f"{store.store_dir}/streams/{name}")
    if trigger.poll_seconds:
        writer = writer.trigger(processingTime=f"{trigger.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    try:
        # Waiting in Python rather than in the JVM lets an interrupt stop a polling stream cleanly.
        while trigger.poll_seconds and query.isActive:
            time.sleep(1)
        query.awaitTermination()
    finally:
        query.stop()
