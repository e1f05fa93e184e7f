"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

1. Documents with the same shingle set collapse into one *node*, identified by their smallest doc_id.
2. Nodes whose signatures match on a band share an LSH bucket. Each is paired only with the bucket's
   hub (its smallest node), so the number of candidate pairs is linear in the bucket size.
3. Candidates are verified on their full shingle sets, and the edges form connected components.
4. Two members may be similar to each other but not to their hub, so members of buckets that still
   span several components go through an exact prefix filter, which finds all remaining edges.

Bucket sizes are not capped. An edge is missed only if its nodes share no bucket: with the default
bands, about five times in a million at a similarity of 0.8, and far less often above it.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    isnotnull,
    least,
    max_by,
    row_number,
    size,
    struct,
    when,
)

from duedesk.llm.arrays import as_bytes
from duedesk.llm.frames import broadcast_if_small, run_and_materialise, expand_struct
from duedesk.llm.minhash import MinHashSketcher, shingle_hashes, shingle_set
from duedesk.llm.tasks import apply_per_chunk, utf8_bytes
from duedesk.operators.components import find_connected_components
from duedesk.operators.joins import join_summary
from duedesk.sources.scratch import materialise


@dataclass(frozen=True)
class Resemblance:
    """Documents match if their sets of ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``.

    For a lower threshold, increase ``bands`` or decrease ``rows_per_band``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows_per_band: int = 6

    def reached(self, intersection_size: Column, total_size: Column) -> Column:
        """Check without rounding whether two sets, whose sizes sum to ``total_size``, meet the Jaccard threshold."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return (
            intersection_size * ratio.denominator
            >= (total_size - intersection_size) * ratio.numerator
        )


def group_near_duplicates(
    docs: DataFrame, config: Resemblance = Resemblance()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for each (doc_id, text) row.

    component_id is the smallest doc_id in the document's connected component. Null texts and texts
    without words match nothing. Rows with a null doc_id also match nothing and get a null component_id.
    Other rows that share a doc_id are treated as one document with the matches of all their texts.
    Other columns are ignored, and empty input gives an empty result.
    """
    return run_and_materialise(
        docs.sparkSession,
        lambda: _find_components(docs.select("doc_id", "text"), config),
    )


def drop_near_duplicates(
    docs: DataFrame, config: Resemblance = Resemblance()
) -> DataFrame:
    """Keep the row with the smallest doc_id, unchanged, from each ``group_near_duplicates`` component.

    If several rows share that doc_id, the one whose text sorts last is kept. Rows with a null doc_id are all kept.
    """

    def find_duplicate_ids() -> DataFrame:
        components = _find_components(docs.select("doc_id", "text"), config).filter(
            isnotnull("doc_id")
        )
        id_counts = components.groupBy(
            "doc_id", (col("doc_id") == col("component_id")).alias("stays")
        ).count()
        return id_counts.filter(~col("stays") | (col("count") > 1)).drop("count")

    duplicate_ids = run_and_materialise(docs.sparkSession, find_duplicate_ids)
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )
    tied_ids = duplicate_ids.filter("stays")
    if tied_ids.isEmpty():
        return unique_docs
    tied_docs = docs.select("doc_id", struct("*").alias("doc")).join(
        broadcast_if_small(tied_ids), "doc_id", "left_semi"
    )
    return unique_docs.union(
        tied_docs.groupBy("doc_id")
        .agg(max_by("doc", utf8_bytes("doc.text")).alias("doc"))
        .select("doc.*")
    )


def _find_components(docs: DataFrame, config: Resemblance) -> DataFrame:
    spark = docs.sparkSession
    sketcher = MinHashSketcher(config.shingle_words, config.bands, config.rows_per_band)
    sketches = materialise(
        expand_struct(
            docs, apply_per_chunk(spark, sketcher, sketcher.schema, utf8_bytes("text"))
        ).drop("text")
    )
    by_digest = sketches.dropna(subset=["doc_id", "digest"]).groupBy("digest")
    nodes = materialise(
        by_digest.agg(F.min("doc_id").alias("node"), first("buckets").alias("buckets"))
    )

    star_edges = run_and_materialise(spark, lambda: _bucket_star_edges(nodes))
    candidate_pairs = materialise(
        star_edges.select(col("node").alias("a"), col("hub").alias("b")).distinct()
    )
    candidate_nodes = materialise(
        candidate_pairs.select(explode(array("a", "b")).alias("node")).distinct()
    )
    texts = materialise(
        docs.toDF("node", "text")
        .join(broadcast_if_small(candidate_nodes), "node", "left_semi")
        .distinct()
    )
    id_edges = _duplicate_id_edges(sketches, nodes)
    roots = run_and_materialise(
        spark,
        lambda: find_connected_components(
            _verify_candidates(candidate_pairs, texts, config).unionByName(id_edges)
        ),
    )

    unresolved_nodes = materialise(
        texts.join(_find_nodes_in_mixed_buckets(star_edges, roots), "node")
    )
    if not unresolved_nodes.isEmpty():
        new_edges = _verify_candidates(
            _find_prefix_candidates(unresolved_nodes, config), unresolved_nodes, config
        )
        roots = materialise(
            _update_roots(
                roots,
                find_connected_components(
                    new_edges.select("root_a", "root_b").toDF("a", "b")
                ),
            )
        )

    component_ids = roots.groupBy("root").agg(F.min("node").alias("smallest"))
    labelled_nodes = nodes.select("digest", "node").join(
        join_summary(roots, component_ids, "root", "inner"), "node", "left"
    )
    return join_summary(sketches.drop("buckets"), labelled_nodes, "digest").select(
        "doc_id",
        "n_shingles",
        when(isnotnull("doc_id"), coalesce("smallest", "node", "doc_id")).alias(
            "component_id"
        ),
    )


def _bucket_star_edges(nodes: DataFrame) -> DataFrame:
    """Return (bucket, node, hub) edges connecting each bucket's smallest node, the hub, to its other members."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("size")
    )
    hubs = buckets.filter(col("size") > 1).drop("size")
    return join_summary(members, hubs, "bucket", "inner").filter(
        col("node") != col("hub")
    )


def _duplicate_id_edges(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return (a, b) edges from each duplicate doc_id to the nodes of its texts, which may have smaller ids."""
    digests = sketches.select("doc_id", "digest").dropna()
    duplicate_ids = materialise(
        digests.groupBy("doc_id").count().filter(col("count") > 1).drop("count")
    )
    duplicate_id_digests = digests.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_semi"
    ).distinct()
    edges = join_summary(
        duplicate_id_digests, nodes.select("digest", "node"), "digest", "inner"
    )
    return (
        edges.filter(col("doc_id") != col("node"))
        .select("doc_id", "node")
        .toDF("a", "b")
    )


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, config: Resemblance
) -> DataFrame:
    """Return the pairs (a, b, ...) whose full shingle sets meet the similarity threshold."""
    # Join the hub side (b) second: its rows then include a text, so hot keys are detectable by their data size.
    for side in "ab":
        pairs = join_summary(
            pairs,
            texts.select(col("node").alias(side), col("text").alias(f"text_{side}")),
            side,
        )
    overlap_fn = partial(_compute_overlaps, config.shingle_words)
    overlap = apply_per_chunk(
        pairs.sparkSession,
        overlap_fn,
        "common long, sizes long",
        utf8_bytes("text_a"),
        utf8_bytes("text_b"),
    )
    return pairs.filter(config.reached(overlap["common"], overlap["sizes"])).drop(
        "text_a", "text_b"
    )


def _compute_overlaps(
    shingle_words: int, ones: pa.Array, others: pa.Array
) -> list[list[int]]:
    intersection_sizes, total_sizes = [], []
    for texts in zip(ones, others):
        shingles_a, shingles_b = (
            shingle_set(text.as_py(), shingle_words) for text in texts
        )
        intersection_sizes.append(len(shingles_a & shingles_b))
        total_sizes.append(len(shingles_a) + len(shingles_b))
    return [intersection_sizes, total_sizes]


def _find_nodes_in_mixed_buckets(star_edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return (node, root) for non-hub nodes that share a bucket with a non-hub node of another component."""
    members = star_edges.join(roots, "node", "left").select(
        "bucket", "node", coalesce("root", "node").alias("root")
    )
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    return (
        join_summary(members, mixed_buckets, "bucket", "left_semi")
        .select("node", "root")
        .distinct()
    )


def _find_prefix_candidates(nodes: DataFrame, config: Resemblance) -> DataFrame:
    """Return cross-component candidate pairs (a, b, root_a, root_b) from (node, text, root) rows.

    Prefix filtering has no false negatives. With shingles ordered rarest first, the overlap of two
    sets is bounded by the shorter suffix starting at their first common shingle, so matching sets
    must share a shingle at which both suffixes are long enough to meet the threshold.
    """
    prefixes = run_and_materialise(
        nodes.sparkSession, lambda: _build_prefix_index(nodes, config)
    )
    component_stats = prefixes.groupBy("shingle", "root").agg(
        count("*").alias("members"), F.min("size").alias("size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(struct("members", "root"))["root"].alias("main"),
        F.min("size").alias("least"),
        count("*").alias("n"),
    )
    shared_prefixes = join_summary(
        prefixes, shingle_stats.filter(col("n") > 1), "shingle", "inner"
    )
    entries = materialise(
        shared_prefixes.filter(config.reached(col("left"), col("size") + col("least")))
    )
    # Keep each shingle's largest component on one side of the self-join to avoid quadratic work on large duplicate clusters.
    left = entries.filter(col("root") != col("main")).alias("one")
    right = entries.alias("other")
    is_cross_component = (col("other.root") == col("other.main")) | (
        col("one.root") < col("other.root")
    )
    can_match = config.reached(
        least("one.left", "other.left"), col("one.size") + col("other.size")
    )
    pairs = left.join(right, "shingle").filter(is_cross_component & can_match)
    endpoints = pairs.select("one.node", "other.node", "one.root", "other.root")
    return endpoints.toDF("a", "b", "root_a", "root_b").distinct()


def _build_prefix_index(nodes: DataFrame, config: Resemblance) -> DataFrame:
    """Return (shingle, node, root, size, left) for shared shingles whose suffix length, ``left``, allows a match."""
    hash_fn = partial(_shingle_lists, config.shingle_words)
    shingles = apply_per_chunk(
        nodes.sparkSession, hash_fn, "all array<long>", utf8_bytes("text")
    )
    shingle_sets = materialise(expand_struct(nodes, shingles).drop("text"))
    postings = shingle_sets.select(
        "node",
        "root",
        size("all").cast("long").alias("size"),
        explode("all").alias("shingle"),
    )
    shared_postings = join_summary(
        postings,
        postings.groupBy("shingle").count().filter(col("count") > 1),
        "shingle",
        "inner",
    )
    # Ranking by descending frequency gives the suffix length; shingles unique to one set would rank last.
    # This overcounts for a node with several texts, which adds candidates but never loses any.
    suffix_length = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    ranked = shared_postings.withColumn("left", suffix_length).drop("count")
    return ranked.filter(config.reached(col("left"), col("size") + col("left")))


def _shingle_lists(shingle_words: int, texts: pa.Array) -> list[list[np.ndarray]]:
    return [
        [shingle_hashes(text, shingle_words).view(np.int64) for text in as_bytes(texts)]
    ]


def _update_roots(roots: DataFrame, merges: DataFrame) -> DataFrame:
    """Return (node, root) after applying ``merges``, which remaps existing roots and adds previously unassigned nodes."""
    remapped = join_summary(roots, merges.toDF("root", "new_root"), "root")
    return (
        remapped.select("node", coalesce("new_root", "root").alias("root"))
        .union(merges)
        .distinct()
    )
