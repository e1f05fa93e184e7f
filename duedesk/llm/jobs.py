"""Jobs that take (spark, data_dir) and run the corpus operators with production settings.

``data_dir`` contains the Parquet tables documents (doc_id, text, ...), labels (doc_id, quality, toxic),
benchmark (item_id, text), embeddings (vec_id, embedding) and pages (page_id, url, html).
By default, tokenizer files are loaded from the directory in the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    exists,
    length,
    lit,
    sha2,
    size,
)

from duedesk.llm.decontamination import find_leaks
from duedesk.llm.extraction import extract_main_text
from duedesk.llm.near_duplicates import Resemblance, group_near_duplicates
from duedesk.llm.neighbours import build_index, find_nearest_neighbours
from duedesk.llm.piece_model import PieceModel
from duedesk.llm.pieces import encode_pieces
from duedesk.llm.quality import QualityModel, fit_quality, score_quality
from duedesk.llm.repeats import find_repeats
from duedesk.llm.token_files import read_token_files, write_token_files
from duedesk.llm.toxicity import fit_toxicity, score_toxicity
from duedesk.llm.urls import ALLOW, BLOCK, BLOCKLIST_RULES, UrlRule, classify_urls
from duedesk.sources.scratch import new_scratch_path

MIN_TOXICITY = 0.5
MIN_QUALITY = 0.3
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SITE_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using the training split's confirmed toxic documents as positives."""
    docs = read_texts(spark, data_dir)
    labels = _read_training_labels(spark, data_dir)
    # Negative labels are only used to estimate the class prior. Smoothing keeps it strictly between 0 and 1.
    (prior,) = labels.agg(
        (count_if(col("toxic") == 1) + 0.1) / (count("toxic") + 1)
    ).first()
    model = fit_toxicity(
        docs.filter(~held_out()), labels.filter(col("toxic") == 1), prior
    )
    return _select_predictions(score_toxicity(docs, model), MIN_TOXICITY)


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and flag whether they decode back to the original text."""
    return encode_documents(read_texts(spark, data_dir), tokenizer_dir)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, every: int = 100, k: int = 10
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is divisible by ``every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        build_index(embeddings, k), embeddings.filter(col("vec_id") % every == 0), k
    )
    return neighbours.withColumnRenamed("distance", "score").orderBy("query_id", "rank")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, either verbatim or with numbers and names changed."""
    doc_leaks = find_leaks(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return doc_leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        col("leaks.item_id").alias("item_ids"),
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("coverage"),
        exists("leaks", lambda leak: leak["changed_slots"] > 0).alias(
            "reparameterised"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model fitted on the training split's labelled documents."""
    docs = read_texts(spark, data_dir)
    return _select_predictions(
        score_quality(docs, train_quality_model(spark, data_dir)), MIN_QUALITY
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Report how much of each document is duplicated anywhere in the corpus, with a hash of the remaining bytes."""
    return find_repeats(read_texts(spark, data_dir), min_bytes).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Group near-duplicate documents into connected components and flag the first of each as ``kept``."""
    components = group_near_duplicates(
        read_texts(spark, data_dir), Resemblance(shingle_words)
    )
    return components.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the site rules, falling back to the URL blocklist when none matches."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), SITE_RULES, BLOCKLIST_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "fallback")


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files (to scratch by default) and read back each document's offset and checksum."""
    folder = folder or new_scratch_path(spark)
    write_token_files(
        read_texts(spark, data_dir),
        folder,
        _resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    stored = read_token_files(spark, folder, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_texts(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_subtrees")


JOBS = {
    job.__name__: job
    for job in (
        page_texts,
        url_verdicts,
        quality_scores,
        toxicity_scores,
        near_duplicate_components,
        repeated_passages,
        benchmark_leaks,
        piece_encoding,
        token_file_digests,
        nearest_embeddings,
    )
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table for CPU-intensive processing, repartitioning it if it has fewer partitions than cores."""
    df = read_table(spark, data_dir, table_name)
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout excluded from training. False for a null doc_id."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return fit_quality(
        read_texts(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode (doc_id, text) rows with SentencePiece and return (doc_id, n_tokens, ids, lossless)."""
    encoded = encode_pieces(
        docs, PieceModel.load(_resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    )
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "lossless"
    )


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)
