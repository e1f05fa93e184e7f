"""Exact set similarity join: find all pairs of token sets with a high Jaccard similarity.

Two similar sets can differ by only a few tokens. With each set's tokens ordered rarest first, their
first three common tokens therefore lie within a short prefix of both. Every combination of three
prefix tokens is a signature, and only sets with a common signature are compared. This is the
multi-token prefix filter (Wang, Li and Feng, SIGMOD 2012). Single tokens or MinHash bands would pair
up all titles that follow one template, such as "The Silver Mill of ..."; three rare tokens don't.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from duedesk.operators.joins import join_summary
from duedesk.sources.scratch import materialise

SIGNATURE_TOKENS = 3

# Pairs of sets larger than this would generate too many triples, so they use single-token signatures.
LARGE_SET_THRESHOLD = 48


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return (a, b, similarity) with a < b, given materialised (set_id, tokens) rows with distinct token sets."""
    ratio = Fraction(str(threshold))
    if not 0 < ratio < 1:
        raise ValueError("the threshold must lie strictly between 0 and 1")
    # Distinct sets differ by at least one token, so they need this many common tokens to reach the threshold.
    min_overlap = math.ceil(ratio / (1 - ratio))
    sorted_sets = materialise(
        _sort_tokens_by_rarity(sets.filter(F.size("tokens") >= min_overlap))
    )

    pairs = _find_candidate_pairs(
        sorted_sets, ratio, min(SIGNATURE_TOKENS, min_overlap)
    )
    for side in ("a", "b"):
        pairs = pairs.join(sorted_sets.toDF(side, f"tokens_{side}"), side)
    intersection_size = F.size(array_intersect("tokens_a", "tokens_b")).cast("bigint")
    union_size = F.size("tokens_a") + F.size("tokens_b") - intersection_size
    similar_pairs = pairs.filter(
        intersection_size * ratio.denominator >= union_size * ratio.numerator
    )
    return similar_pairs.select(
        "a", "b", (intersection_size / union_size).alias("similarity")
    )


def _sort_tokens_by_rarity(sets: DataFrame) -> DataFrame:
    tokens = sets.select("set_id", explode("tokens").alias("token"))
    tokens_with_counts = join_summary(
        tokens, tokens.groupBy("token").count(), "token", "inner"
    )
    sorted_tokens = sort_array(collect_list(struct("count", "token")))
    return tokens_with_counts.groupBy("set_id").agg(
        sorted_tokens["token"].alias("tokens")
    )


def _find_candidate_pairs(
    sorted_sets: DataFrame, ratio: Fraction, signature_length: int
) -> DataFrame:
    """Return the pairs (a, b) that share a signature.

    The smaller set of a similar pair shares a higher fraction of its tokens than the larger, so in that
    role a set has a shorter prefix. The smaller set's size also determines the pair's signature length.
    """
    size = F.size("tokens")

    def build_signatures(
        role: str, min_overlap: Column, smaller_size: Column
    ) -> DataFrame:
        small_set_signatures = _signatures(
            sorted_sets.filter(smaller_size <= LARGE_SET_THRESHOLD),
            size - min_overlap,
            signature_length,
        )
        large_set_signatures = _signatures(
            sorted_sets.filter(size > LARGE_SET_THRESHOLD), size - min_overlap, 1
        )
        return small_set_signatures.unionByName(large_set_signatures).withColumnRenamed(
            "by_size", role
        )

    smaller = build_signatures(
        "smaller", _min_token_count(2 * ratio / (1 + ratio)), size
    )
    larger = build_signatures(
        "larger", _min_token_count(ratio), _min_token_count(ratio)
    )
    id_cols = ("smaller.set_id", "larger.set_id")
    # Force a sort-merge join: Spark's size estimate ignores the fan-out into signatures, so it might broadcast them.
    return (
        smaller.join(larger.hint("merge"), "signature")
        .filter(col("smaller") < col("larger"))
        .select(least(*id_cols).alias("a"), greatest(*id_cols).alias("b"))
        .distinct()
    )


def _min_token_count(fraction: Fraction) -> Column:
    """Return the number of tokens in the given fraction of a set, rounded up."""
    return ceil(
        F.size("tokens").cast("bigint") * fraction.numerator / fraction.denominator
    ).cast("int")


def _signatures(sets: DataFrame, max_skipped: Column, length: int) -> DataFrame:
    """Hash each ``length``-token combination skipping at most ``max_skipped`` tokens. Collisions only add candidates."""
    signature_tokens, skipped = [], lit(0)
    for i in range(length):
        sets = sets.withColumn(f"_skipped_{i}", explode(sequence(skipped, max_skipped)))
        skipped = col(f"_skipped_{i}")
        signature_tokens.append(get("tokens", skipped + i))
    return sets.select(
        struct(F.size("tokens"), "set_id").alias("by_size"),
        xxhash64(*signature_tokens).alias("signature"),
    )
