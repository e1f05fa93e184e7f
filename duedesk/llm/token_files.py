"""Read and write a tokenised corpus as flat binary files that a training loop can memory-map.

The folder has three little-endian files per shard, and a manifest that lists the shards in order:

    <shard>.tokens    concatenated token ids: uint16 if the vocabulary fits, else uint32
    <shard>.offsets   uint64: each document's start offset in .tokens, plus the final end offset
    <shard>.doc_ids   int64: the non-null document ids (documents with a null id come first)
    manifest.json     the token dtype, and each shard's name, sizes and base

A shard's base is the number of tokens in all preceding shards, so base plus offset is a document's
global offset. Each task attempt writes under a unique name, and the manifest, written last, lists
only successful attempts. A lost executor can therefore leave orphaned files but cannot corrupt data.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from duedesk.llm.arrays import iter_chunk_slices, flatten, split_at
from duedesk.llm.tasks import resolve_local_path, prepare_workers, utf8_bytes
from duedesk.llm.token_encoder import DocumentEncoder
from duedesk.sources.filesystem import (
    qualify_path,
    create_atomically,
    exists,
    read_text,
)

MANIFEST = "manifest.json"


class Shard(NamedTuple):
    name: str
    n_documents: int
    n_tokens: int
    base: int


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str | Path, end_id: int = 0
) -> list[Shard]:
    """Tokenise the full text of each (doc_id, text) row, append ``end_id``, and write shards in doc_id order.

    ``tokenizer_file`` is a tokenizers library file on the driver. No special tokens are added. A null
    or empty text encodes to just the end id. Every row is written: null ids first, and rows with
    duplicate ids in a deterministic order. Other columns are ignored, and an empty input produces a
    manifest with no shards. Raises FileExistsError if the folder already has a manifest.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder}/{MANIFEST}")
    prepare_workers(spark)
    encoder = DocumentEncoder(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)
    # The checksum breaks ties between duplicate ids and lets range partitioning split them.
    sort_keys = ["doc_id", crc32("text")]
    texts = docs.select(col("doc_id").cast("long"), utf8_bytes("text").alias("text"))
    write = partial(
        _write_shard, qualify_path(spark, folder), spark.sparkContext.broadcast(encoder)
    )
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys, "text"
    )
    # Collects at most one summary row per partition.
    stats = sorted(
        sorted_df.mapInArrow(
            write, "partition long, name string, n_documents long, n_tokens long"
        ).collect()
    )
    base_offsets = accumulate((row.n_tokens for row in stats), initial=0)
    shards = [Shard(*row[1:], base) for row, base in zip(stats, base_offsets)]
    manifest = {
        "dtype": encoder.dtype,
        "end_id": end_id,
        "shards": [shard._asdict() for shard in shards],
    }
    create_atomically(spark, folder, MANIFEST, json.dumps(manifest, indent=1))
    return shards


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) per document, one task per shard. ``start`` is the global token offset.

    ``ids`` ends with the end id. It is an array, or little-endian uint32 bytes if ``packed`` is set.
    """
    prepare_workers(spark)
    manifest = json.loads(read_text(spark, f"{folder}/{MANIFEST}"))
    shards = [Shard(**shard) for shard in manifest["shards"]]
    broadcast_shards = spark.sparkContext.broadcast(shards)
    read = partial(
        _read_shards,
        qualify_path(spark, folder),
        broadcast_shards,
        manifest["dtype"],
        packed,
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<long>'}"
    return spark.range(0, len(shards), numPartitions=max(len(shards), 1)).mapInArrow(
        read, schema
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path. Locally accessible files are memory-mapped; others use range reads."""
    path = resolve_local_path(folder)
    return (
        (LocalFileSystem(use_mmap=True), path) if path else FileSystem.from_uri(folder)
    )


def _write_shard(
    folder: str, encoder: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    name = f"shard-{partition_id:06d}-{uuid4().hex}"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    n_documents = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}/{name}.tokens") as tokens_file,
        filesystem.open_output_stream(f"{path}/{name}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{path}/{name}.doc_ids") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            doc_ids_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_documents += len(batch)
            for chunk in iter_chunk_slices(flatten(batch["text"])[1]):
                ids, end_offsets = encoder.value(batch["text"][chunk])
                tokens_file.write(ids)
                offsets_file.write((n_tokens + end_offsets).astype("<u8"))
                n_tokens += len(ids)
    summary = {
        "partition": partition_id,
        "name": name,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([summary])


def _read_shards(
    folder: str,
    shards: Broadcast,
    dtype: str,
    packed: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    for shard in (
        shards.value[index] for batch in batches for index in batch["id"].to_pylist()
    ):
        with (
            filesystem.open_input_file(f"{path}/{shard.name}.tokens") as tokens_file,
            filesystem.open_input_file(f"{path}/{shard.name}.offsets") as offsets_file,
            filesystem.open_input_file(f"{path}/{shard.name}.doc_ids") as doc_ids_file,
        ):
            offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
            if (
                len(offsets) != shard.n_documents + 1
                or tokens_file.size() != shard.n_tokens * np.dtype(dtype).itemsize
            ):
                raise ValueError(
                    f"{shard.name} doesn't have the size that the manifest states"
                )
            non_null = np.frombuffer(doc_ids_file.read(), "<i8")
            doc_ids = pa.concat_arrays(
                [
                    pa.nulls(shard.n_documents - len(non_null), pa.int64()),
                    pa.array(non_null),
                ]
            )
            for chunk in iter_chunk_slices(offsets):
                bounds = offsets[chunk.start : chunk.stop + 1] - offsets[chunk.start]
                values = np.frombuffer(
                    tokens_file.read_buffer(int(bounds[-1]) * np.dtype(dtype).itemsize),
                    dtype,
                )
                if packed:
                    ids = split_at(values.astype("<u4"), 4 * bounds).cast(pa.binary())
                else:
                    ids = pa.ListArray.from_arrays(bounds, values.astype(np.int64))
                start = shard.base + offsets[chunk]
                columns = {
                    "doc_id": doc_ids[chunk],
                    "start": start,
                    "n_tokens": np.diff(bounds),
                    "ids": ids,
                }
                yield pa.record_batch(columns)
