"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage is a function of (spark, docs, data_dir) and consumes the full output of the previous one.
Its result is materialised as Parquet on shared storage, so losing an executor recomputes only part
of one stage. Every stage except the last preserves its input columns.

In every stage null text is treated as empty, nulls in other columns and extra columns pass through,
and empty input produces empty output. Near-duplicate removal also deduplicates identical rows.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from duedesk.llm.decontamination import drop_contaminated
from duedesk.llm.frames import run_and_materialise
from duedesk.llm.jobs import (
    MIN_QUALITY,
    encode_documents,
    train_quality_model,
    read_table,
    read_texts,
)
from duedesk.llm.near_duplicates import drop_near_duplicates
from duedesk.llm.quality import drop_low_quality
from duedesk.llm.repeats import remove_repeats
from duedesk.session import build_session
from duedesk.sources.scratch import clear_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents in ``data_dir`` and drop low-quality documents."""
    return drop_low_quality(docs, train_quality_model(spark, data_dir), MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte passages and recompute ``n_chars`` if the column exists."""
    deduped_df = remove_repeats(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, returning (doc_id, n_tokens, ids, lossless)."""
    return encode_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("repeated_passages", cut_repeats),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_texts(spark, data_dir)
    for _, stage in STAGES:
        docs = run_and_materialise(spark, partial(stage, spark, docs, data_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for the encoded documents")
    args = parser.parse_args()
    spark = build_session()
    try:
        run(spark, args.data_dir).write.parquet(args.output_dir)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
