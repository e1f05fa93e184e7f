"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* is a content-defined substring of
about half that length, so identical windows have identical anchors. Consecutive windows that share
the same anchor occurrence form a *segment*. Segments are sharded by anchor, so a shard's suffix
array covers every occurrence of its windows. No sampling is used.

The search returns the unique windows and treats all others as duplicates. This avoids joining
matches back to the millions of locations where a frequent passage occurs.

Four optimisations limit shard size and skew, assuming no 64-bit hash collisions:

* A segment with a unique anchor cannot contain a duplicate, so its bytes are never shuffled.
* Identical segments are counted and deduplicated before sharding. If every segment of an anchor is
  duplicated, so are all of their windows, and the anchor needs no sorting.
* Every window of a segment contains the full anchor, so shards store the anchor's hash in its place.
* Segments of anchors that remain skewed are split again using longer anchors, if necessary until
  each window is its own anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    first,
    inline,
    isnull,
    least,
    length,
    lit,
    lpad,
    octet_length,
    overlay,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from duedesk.llm.arrays import GOLDEN_RATIO, flatten, run_boundaries
from duedesk.llm.frames import (
    KEY_COLUMNS,
    broadcast_if_small,
    document_key,
    with_document_key,
    run_and_materialise,
)
from duedesk.llm.induced_sorting import build_suffix_array
from duedesk.llm.spill import Workspace
from duedesk.llm.tasks import resolve_local_path, prepare_workers, utf8_bytes
from duedesk.operators.joins import join_summary
from duedesk.session import shuffle_partitions
from duedesk.sources.filesystem import OwnedFolder, qualify_path
from duedesk.sources.scratch import materialise, new_scratch_path

_SEGMENT_KEY = ["anchor", "content"]
_GRAM_BYTES = _HASH_BYTES = 8
_WINDOWS_PER_SLAB = 1 << 16
_SLABS_PER_AGGREGATION = 128


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding and spill settings. These do not affect the result.

    ``shard_bytes`` is the target shard size. An anchor with more than ``crowd`` distinct segments is
    treated as skewed and split. Each queue and array used by the sort keeps ``memory_bytes`` on the heap
    and spills the rest to ``spill_dir``, a directory mounted on the executors. It defaults to a path in
    the shared folder; if that isn't mounted (e.g. an object store), shards are sorted in memory.
    """

    shard_bytes: int = 2 << 20
    crowd: int = 50_000
    memory_bytes: int = 16 << 20
    spill_dir: str | None = None


def find_repeats(
    docs: DataFrame, min_bytes: int = 200, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Find the byte spans covered by duplicate substrings of at least ``min_bytes``, within or across documents.

    Takes (doc_id, text) and returns, per row: doc_id, n_bytes, ``spans`` (the maximal duplicate spans
    as sorted (start, stop) byte offsets) and ``kept`` (the remaining bytes). All occurrences are
    reported, including the first and any that overlap.

    Null text is treated as empty. Rows with a null or duplicate doc_id are processed normally, so two
    identical rows are duplicates of each other. Other columns are ignored. Empty input gives an empty result.
    """
    text = utf8_bytes("doc.text")
    return _with_spans(docs, min_bytes, sharding).select(
        "doc.doc_id",
        length(text).cast("long").alias("n_bytes"),
        "spans",
        array_join(_pieces_between_spans(text), "").cast("binary").alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from ``text``, preserving all other columns.

    Characters that straddle a span boundary are removed entirely, and documents left empty are dropped.
    Texts without duplicates, including null and empty ones, are unchanged.
    """
    remaining_text = array_join(
        _pieces_between_spans(utf8_bytes("doc.text"), whole_characters=True), ""
    )
    has_no_duplicates = F.size("spans") == 0
    retained_docs = _with_spans(docs, min_bytes, sharding).filter(
        has_no_duplicates | (remaining_text != "")
    )
    text = when(has_no_duplicates, col("doc.text")).otherwise(remaining_text)
    return retained_docs.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _with_spans(docs: DataFrame, min_bytes: int, sharding: ShardingConfig) -> DataFrame:
    if min_bytes < _GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {_GRAM_BYTES}")
    prepare_workers(docs.sparkSession)
    texts = docs.select(*document_key(), utf8_bytes("text").alias("bytes"))
    choices = (min_bytes - _GRAM_BYTES) // 2 + 1
    unique_runs = run_and_materialise(
        docs.sparkSession,
        lambda: _merge_ranges(
            _find_unique_windows(texts, min_bytes, choices, sharding)
        ),
    )
    joined = (
        with_document_key(docs)
        .join(unique_runs, KEY_COLUMNS, "left")
        .withColumn("size", coalesce(octet_length("doc.text"), lit(0)))
    )
    size = col("size")

    def to_unique_span(run: Column) -> Column:
        """Return the byte span covered only by this run of unique windows, or null if there is none."""
        start = when(run["start"] > 0, run["start"] + min_bytes - 1).otherwise(0)
        stop = when(run["stop"] + min_bytes <= size, run["stop"]).otherwise(size)
        return when(start < stop, struct(start.alias("start"), stop.alias("stop")))

    unique_spans = array_compact(transform(coalesce("runs", array()), to_unique_span))
    starts = array_prepend("kept.stop", 0)
    stops = array_append("kept.start", size)
    gaps = zip_with(
        starts,
        stops,
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )
    duplicate_spans = F.filter(
        gaps, lambda gap: gap["stop"] - gap["start"] >= min_bytes
    )
    return joined.withColumn("kept", unique_spans).select(
        "doc", duplicate_spans.alias("spans")
    )


def _pieces_between_spans(text: Column, whole_characters: bool = False) -> Column:
    """Return the substrings outside the spans. Their ends may be invalid UTF-8 unless ``whole_characters`` is set."""

    def extract_substring(data: Column, start: Column, stop: Column) -> Column:
        if whole_characters:
            start = _align_to_char_boundary(data, start, 1)
            stop = _align_to_char_boundary(data, stop, -1)
        return data.substr(start + 1, stop - start).cast("string")

    starts = concat(array(lit(0)), col("spans.stop"))
    stops = concat(col("spans.start"), array(length(text)))
    # Bind the bytes to a lambda variable so the text is converted once instead of once per substring.
    return transform(
        array(text),
        lambda data: zip_with(
            starts, stops, lambda start, stop: extract_substring(data, start, stop)
        ),
    )[0]


def _align_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary, searching up to three bytes forwards (1) or backwards (-1)."""
    *candidates, fallback = (offset + step * direction for step in range(4))
    continuation_range = lit(b"\x80"), lit(b"\xbf")
    return coalesce(
        *(
            when(~substring(data, pos + 1, 1).between(*continuation_range), pos)
            for pos in candidates
        ),
        fallback,
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges into a sorted array. Returns (key, checksum, runs)."""
    window_spec = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = ranges.withColumn("after_gap", col("start") > prev_max_stop)
    with_run_ids = with_gap_flags.withColumn(
        "run", count_if("after_gap").over(window_spec)
    )
    runs = with_run_ids.groupBy(*KEY_COLUMNS, "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return runs.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "stop"))).alias("runs")
    )


def _find_unique_windows(
    texts: DataFrame, window: int, choices: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the start offsets of unique windows in (key, checksum, bytes) as (key, checksum, start, stop) ranges.

    ``choices`` is the number of candidate anchor positions per window; fewer positions give longer anchors.
    """
    spark = texts.sparkSession
    schema = "key long, checksum long, start int, length int, lead int, anchor long, content long, copies long"
    occurrences = materialise(
        texts.mapInArrow(partial(_preaggregate_segments, window, choices), schema)
    )
    anchors = run_and_materialise(
        spark, lambda: _find_singleton_and_mixed_anchors(occurrences)
    )
    singletons = anchors.filter(isnull("anchor")).withColumn(
        "stop", col("start") + col("length") - window + 1
    )

    def load_unresolved_segments() -> DataFrame:
        mixed_occurrences = occurrences.join(
            broadcast_if_small(anchors.select("anchor").dropna()), "anchor", "left_semi"
        )
        segments = materialise(
            mixed_occurrences.groupBy(*_SEGMENT_KEY).agg(
                F.sum("copies").alias("copies"), *_any_location_aggs("lead")
            )
        )
        return _with_segment_bytes(
            _find_unresolved_segments(segments, sharding.crowd),
            texts,
            window - choices + 1,
        )

    return singletons.select(*KEY_COLUMNS, "start", "stop").union(
        _compare_segments(
            run_and_materialise(spark, load_unresolved_segments), choices, sharding
        )
    )


def _compare_segments(
    segments: DataFrame, choices: int, sharding: ShardingConfig
) -> DataFrame:
    """Find unique windows in the segments that need comparison. The output schema matches ``_find_unique_windows``."""
    spark = segments.sparkSession
    window = choices - 1 + _HASH_BYTES
    spill_dir = sharding.spill_dir or resolve_local_path(
        qualify_path(spark, OwnedFolder(spark, new_scratch_path(spark)).path)
    )
    search_partition = partial(
        _search_shards,
        window,
        sharding.shard_bytes,
        Workspace(spill_dir, sharding.memory_bytes),
    )
    # Set the partition count explicitly: Spark would coalesce by byte size, but sorting costs far more than reading.
    partitioned = segments.filter(~col("crowded")).repartition(
        shuffle_partitions(spark), "anchor"
    )
    unique_ranges = partitioned.sortWithinPartitions("anchor").mapInArrow(
        search_partition, "key long, checksum long, start int, stop int"
    )
    skewed_segments = segments.filter("crowded")
    if skewed_segments.isEmpty():
        return unique_ranges
    # Recurse with each skewed segment as a separate text, emitted twice if it has duplicates.
    replicated_bytes = explode(
        array_repeat("bytes", least("copies", lit(2)).cast("int"))
    )
    relative_ranges = _find_unique_windows(
        skewed_segments.select(*_SEGMENT_KEY, replicated_bytes).toDF(
            *KEY_COLUMNS, "bytes"
        ),
        window,
        choices // 16 or 1,
        sharding,
    )
    joined = skewed_segments.join(
        relative_ranges.toDF(*_SEGMENT_KEY, "from", "to"), _SEGMENT_KEY
    )
    start = col("start")
    return unique_ranges.union(
        joined.select(*KEY_COLUMNS, start + col("from"), start + col("to"))
    )


def _any_location_aggs(*extra_columns: str) -> list[Column]:
    """Return aggregates that select one location per group. The columns are never null, so all use the same row."""
    return [
        first(name).alias(name)
        for name in (*KEY_COLUMNS, "start", "length", *extra_columns)
    ]


def _find_singleton_and_mixed_anchors(occurrences: DataFrame) -> DataFrame:
    """Return anchors with multiple distinct segments, plus the locations of singletons with ``anchor`` set to null."""
    is_mixed = (F.min("content") < F.max("content")).alias("mixed")
    anchor_stats = occurrences.groupBy("anchor").agg(
        F.sum("copies").alias("count"), is_mixed, *_any_location_aggs()
    )
    singleton_or_mixed = anchor_stats.filter((col("count") == 1) | col("mixed"))
    return singleton_or_mixed.withColumn(
        "anchor", when(col("mixed"), col("anchor"))
    ).drop("count", "mixed")


def _find_unresolved_segments(segments: DataFrame, skew_threshold: int) -> DataFrame:
    """Return all segments of anchors with at least one unique segment, flagging skewed anchors as ``crowded``."""
    anchor_stats = segments.groupBy("anchor").agg(
        F.min("copies").alias("fewest"), (count("*") > skew_threshold).alias("crowded")
    )
    return join_summary(
        segments,
        anchor_stats.filter(col("fewest") == 1).drop("fewest"),
        "anchor",
        "inner",
    )


def _with_segment_bytes(
    segments: DataFrame, texts: DataFrame, anchor_bytes: int
) -> DataFrame:
    """Add each segment's ``bytes``, replacing the anchor at offset ``lead`` with its hash."""
    segments_by_doc = segments.groupBy(*KEY_COLUMNS).agg(
        collect_list(struct(*segments.drop(*KEY_COLUMNS).columns)).alias("all")
    )
    segment_bytes = substring("bytes", col("start") + 1, "length")
    compacted_bytes = overlay(
        segment_bytes,
        unhex(lpad(F.hex("anchor"), 2 * _HASH_BYTES, "0")),
        col("lead") + 1,
        anchor_bytes,
    )
    joined = texts.join(segments_by_doc, KEY_COLUMNS).select(
        *KEY_COLUMNS, "bytes", inline("all")
    )
    return joined.select(
        *KEY_COLUMNS,
        "start",
        *_SEGMENT_KEY,
        "copies",
        "crowded",
        compacted_bytes.alias("bytes"),
    )


def _preaggregate_segments(
    window: int, choices: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate segments map-side, a few megabytes at a time, recording their counts in ``copies``."""
    slabs = _split_into_segments(window, choices, batches)
    while slab_group := list(islice(slabs, _SLABS_PER_AGGREGATION)):
        segments = pa.Table.from_batches(slab_group)
        content_hashes = segments["content"].to_numpy()
        order = np.lexsort((content_hashes, segments["anchor"].to_numpy()))
        run_bounds = run_boundaries(content_hashes[order])
        counts = np.zeros(len(segments), np.int64)
        counts[order[run_bounds[:-1]]] = np.diff(run_bounds)
        yield from segments.append_column("copies", [counts]).filter(
            counts > 0
        ).to_batches()


def _split_into_segments(
    window: int, choices: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = flatten(batch["bytes"])
        for offset in range(0, len(data) - window + 1, _WINDOWS_PER_SLAB):
            slab = data[offset : offset + _WINDOWS_PER_SLAB + window - 1].tobytes()
            anchors = _anchor_positions(slab, window, choices)
            doc_ends = (
                bounds[slice(*bounds.searchsorted([offset + 1, offset + len(slab)]))]
                - offset
            )
            for end in doc_ends.tolist():
                anchors[max(0, end - window + 1) : end] = -1
            run_bounds = run_boundaries(anchors)
            is_within_doc = anchors[run_bounds[:-1]] >= 0
            starts = run_bounds[:-1][is_within_doc]
            stops = run_bounds[1:][is_within_doc] + window - 1
            rows = bounds.searchsorted(starts + offset, side="right") - 1
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in KEY_COLUMNS},
                    "start": (starts + offset - bounds[rows]).astype(np.int32),
                    "length": (stops - starts).astype(np.int32),
                    "lead": (anchors[starts] - starts).astype(np.int32),
                    "anchor": _hashes(
                        slab,
                        anchors[starts],
                        anchors[starts] + window - choices + 1,
                        seed=0,
                    ),
                    "content": _hashes(slab, starts, stops, seed=1),
                }
            )


def _anchor_positions(data: bytes, window: int, choices: int) -> np.ndarray:
    """Return each window's anchor position: its start plus the offset of its minimum 8-gram hash modulo ``choices``.

    This is the mod-minimiser of Groot Koerkamp and Pibiri (2024), which gives long anchors that rarely change.
    """
    positions = np.arange(len(data) - _GRAM_BYTES + 1, dtype=np.uint32)
    grams = np.ndarray(len(positions), "<u8", data, strides=1)
    min_hashes = (grams * GOLDEN_RATIO) & np.uint64(0xFFFFFFFF << 32) | positions
    grams_covered = 1
    grams_per_window = window - _GRAM_BYTES + 1
    while grams_covered < grams_per_window:
        step = min(grams_covered, grams_per_window - grams_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        grams_covered += step
    starts = positions[: len(min_hashes)]
    return (starts + (min_hashes.astype(np.uint32) - starts) % np.uint32(choices)).view(
        np.int32
    )


def _hashes(
    data: bytes, starts: np.ndarray, stops: np.ndarray, seed: int
) -> np.ndarray:
    hashes = [
        xxh3_64_intdigest(data[start:stop], seed)
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _search_shards(
    window: int,
    shard_bytes: int,
    workspace: Workspace,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, shard in groupby(_assign_shard_ids(batches, shard_bytes), itemgetter(0)):
        yield from _search_shard(map(itemgetter(1), shard), window, workspace)


def _assign_shard_ids(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Assign shard ids to segments sorted by anchor, without splitting an anchor across shards."""
    shard_id, current_bytes, last_anchor = 0, 0, None
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        if current_bytes >= shard_bytes and anchors[-1] != last_anchor:
            split_index = int(anchors.searchsorted(last_anchor, side="right"))
            yield shard_id, batch[:split_index]
            shard_id = shard_id + 1
            current_bytes = 0
            batch = batch[split_index:]
        yield shard_id, batch
        current_bytes = current_bytes + batch["bytes"].nbytes
        last_anchor = anchors[-1]


def _search_shard(
    batches: Iterable[pa.RecordBatch], window: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    """Stream one shard's segments to disk, build their suffix array, and yield the ranges of unique windows."""
    with workspace.file() as text_file, workspace.file() as counts_file, workspace.file() as metadata_file:
        n_batches = 0
        for n_batches, batch in enumerate(batches, 1):
            data, bounds = flatten(batch["bytes"])
            lengths = np.diff(bounds)
            text_file.write(data)
            # Known occurrence count of the window starting at each byte, capped at 2; 0 if no window starts there.
            initial_counts = np.column_stack(
                (np.minimum(batch["copies"].to_numpy(), 2), 0 * lengths)
            ).astype(np.uint8)
            counts_file.write(
                initial_counts.repeat(
                    np.column_stack(
                        (lengths - window + 1, 0 * lengths + window - 1)
                    ).ravel()
                )
            )
            np.save(
                metadata_file,
                np.stack(
                    [
                        *(batch[name].to_numpy() for name in (*KEY_COLUMNS, "start")),
                        lengths,
                    ]
                ),
            )

        counts = workspace.mapped(counts_file, np.uint8)
        _mark_duplicate_windows(
            workspace.mapped(text_file, np.uint8), counts, window, workspace
        )
        metadata_file.seek(0)
        for _ in range(n_batches):
            keys, checksums, starts, lengths = np.load(metadata_file)
            bounds = np.append(0, lengths.cumsum())
            run_bounds = np.flatnonzero(
                np.diff(counts[: bounds[-1]] == 1, prepend=False, append=False)
            )
            rows = bounds.searchsorted(run_bounds[::2], side="right") - 1
            start, stop = (
                run_bounds.reshape(-1, 2).T - bounds[rows] + starts[rows]
            ).astype(np.int32, order="C")
            yield pa.record_batch(
                {
                    "key": keys[rows],
                    "checksum": checksums[rows],
                    "start": start,
                    "stop": stop,
                }
            )
            counts = counts[bounds[-1] :]


def _mark_duplicate_windows(
    text: np.ndarray, counts: np.ndarray, window: int, workspace: Workspace
) -> None:
    """Set ``counts`` to 2 for windows that share a suffix array interval with an LCP of at least ``window``."""
    suffix_array, lcp = build_suffix_array(text, workspace)
    starts = suffix_array[:0]
    interval_ids = np.zeros(0, np.int64)
    n_intervals = 0
    for block in workspace.blocks(len(text)):
        block_interval_ids = n_intervals + np.cumsum(lcp[block] < window)
        n_intervals = block_interval_ids[-1]
        window_indices = counts.take(suffix_array[block]).nonzero()[0]
        starts = np.append(starts[-1:], suffix_array[block][window_indices])
        interval_ids = np.append(interval_ids[-1:], block_interval_ids[window_indices])
        duplicate_indices = np.flatnonzero(interval_ids[1:] == interval_ids[:-1])
        counts[starts[duplicate_indices]] = counts[starts[duplicate_indices + 1]] = 2
