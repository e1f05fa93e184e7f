"""Exact set overlap join: find all pairs of sets with a minimum number of elements in common.

A self-join on element is quadratic in the most frequent element: one institution that has borrowed
half of the catalogue would pair every item with every other. Prefix filtering avoids that (Chaudhuri,
Ganti and Kaushik, ICDE 2006). Each set is split into a *suffix* (the ``tail`` column), its ``min_shared - 1``
most frequent elements, and a *prefix*, the rest. Two sets with ``min_shared`` common elements must have
the rarest of them in both prefixes, so only prefixes generate candidate pairs, and the most frequent
elements, which are in no prefix, generate none. The short suffixes then complete each candidate's count.

Each set also has a small bitmap of its hashed elements. Two bitmaps give an upper bound on the overlap,
which prunes most false positives as they are generated, before any shuffle, and never drops a true match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from duedesk.operators.joins import join_summary
from duedesk.operators.ranking import top_per_group
from duedesk.session import shuffle_partitions
from duedesk.sources.scratch import materialise

# For an element in more sets than this, candidate pairs are generated in separate tiles of this side length.
TILE_SIDE = 1000

# The 64-bit words of a set's bitmap.
_BITMAP_COLUMNS = [f"word_{i}" for i in range(8)]


def find_overlapping_sets(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return (a, b, shared, similarity) with a < b, given distinct, materialised (set_id, element) rows.

    ``similarity`` is the Jaccard index: the size of the intersection divided by the size of the union.
    """
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2, or every two sets of an element are a result"
        )
    frequencies = memberships.groupBy("element").agg(count("*").alias("frequency"))
    elements = join_summary(memberships, frequencies, "element", "inner")
    eligible_sets = _sizes_and_bitmaps(memberships).filter(col("size") >= min_shared)
    sets = materialise(
        eligible_sets.join(_collect_suffixes(elements, min_shared - 1), "set_id")
    )
    prefixes = elements.join(sets, "set_id").filter(_rarity_order() < col("tail")[0])
    return (
        _count_total_overlap(
            _count_prefix_overlap(prefixes, min_shared), sets, memberships, min_shared
        )
        .filter(col("shared") >= min_shared)
        .select(
            "a",
            "b",
            "shared",
            (col("shared") / (col("sizes") - col("shared"))).alias("similarity"),
        )
    )


def _rarity_order() -> Column:
    """Return the global sort key for elements, rarest first."""
    return struct("frequency", "element")


def _sizes_and_bitmaps(memberships: DataFrame) -> DataFrame:
    """Return (set_id, size, collisions, *words), where ``collisions`` counts elements whose bit was already set."""
    bit = pmod(F.hash("element"), lit(64 * len(_BITMAP_COLUMNS)))
    words = (
        expr(f"bit_or(if(bit div 64 = {i}, shiftleft(1L, bit % 64), 0L))").alias(word)
        for i, word in enumerate(_BITMAP_COLUMNS)
    )
    sets = (
        memberships.withColumn("bit", bit)
        .groupBy("set_id")
        .agg(count("*").alias("size"), *words)
    )
    return sets.withColumn(
        "collisions", col("size") - sum(map(bit_count, _BITMAP_COLUMNS))
    )


def _collect_suffixes(elements: DataFrame, length: int) -> DataFrame:
    """Return (set_id, tail), where ``tail`` holds the set's ``length`` most frequent elements, rarest first."""
    most_frequent = top_per_group(
        elements, ["set_id"], [desc("frequency"), desc("element")], length
    )
    return most_frequent.groupBy("set_id").agg(
        sort_array(collect_list(_rarity_order())).alias("tail")
    )


def _count_prefix_overlap(prefixes: DataFrame, min_shared: int) -> DataFrame:
    """Return (a, b, in_heads): the prefix overlap of pairs that share a prefix element and pass the bitmap filter."""
    num_buckets = ceil(col("frequency") / TILE_SIDE)
    bucket = pmod(xxhash64("set_id"), num_buckets)
    # An element's sets are hashed into buckets (the ``strip`` column). A tile is an unordered pair of buckets.
    tile_keys = ["element", "row", "column"]
    tiled = (
        prefixes.withColumn("other", explode(sequence(lit(0), num_buckets - 1)))
        .withColumns(
            {
                "row": least(bucket, "other"),
                "column": greatest(bucket, "other"),
                "strip": bucket,
            }
        )
        .select(*tile_keys, "strip", "set_id", "collisions", *_BITMAP_COLUMNS)
        # A tile's input is tiny relative to its compute cost, so AQE must not coalesce partitions by input size.
        .repartition(shuffle_partitions(prefixes.sparkSession), *tile_keys)
    )
    belongs_to_tile = expr(
        "x.set_id < y.set_id AND (row = column OR x.strip <> y.strip)"
    )
    common_bits = " + ".join(
        f"bit_count(x.{word} & y.{word})" for word in _BITMAP_COLUMNS
    )
    max_overlap = expr(f"{common_bits} + least(x.collisions, y.collisions)")
    return (
        tiled.alias("x")
        .join(tiled.alias("y").hint("merge"), tile_keys)
        .filter(belongs_to_tile & (max_overlap >= min_shared))
        .groupBy(col("x.set_id").alias("a"), col("y.set_id").alias("b"))
        .agg(count("*").alias("in_heads"))
    )


def _count_total_overlap(
    candidates: DataFrame, sets: DataFrame, memberships: DataFrame, min_shared: int
) -> DataFrame:
    """Return (a, b, sizes, shared) for the candidate pairs that can still reach ``min_shared``.

    A common element that is not in both prefixes is either in both suffixes, or in the suffix that
    starts earlier and the other set's prefix. Only the last case needs a lookup.
    """
    for side in ("a", "b"):
        candidates = candidates.join(
            sets.select("set_id", "size", "tail").toDF(
                side, f"size_{side}", f"tail_{side}"
            ),
            side,
        )
    a_starts_first = col("tail_a")[0] < col("tail_b")[0]
    earlier_suffix = when(a_starts_first, col("tail_a")).otherwise(col("tail_b"))
    later_suffix_start = greatest(col("tail_a")[0], col("tail_b")[0])
    suffix_overlap = size(array_intersect("tail_a.element", "tail_b.element"))
    pairs = candidates.select(
        "a",
        "b",
        (col("size_a") + col("size_b")).alias("sizes"),
        (col("in_heads") + suffix_overlap).alias("known"),
        when(a_starts_first, col("b")).otherwise(col("a")).alias("set_id"),
        earlier_suffix.alias("early_tail"),
        later_suffix_start.alias("late_start"),
    )
    num_lookups = sum(
        (col("early_tail")[i] < col("late_start")).cast("int")
        for i in range(min_shared - 1)
    )
    return (
        pairs.filter(col("known") + num_lookups >= min_shared)
        .withColumn(
            "element", explode_outer(F.slice("early_tail.element", 1, num_lookups))
        )
        .join(memberships.withColumn("found", lit(True)), ["set_id", "element"], "left")
        .filter(isnotnull("found") | (col("known") >= min_shared))
        .groupBy("a", "b", "sizes", "known")
        .agg((col("known") + count("found")).alias("shared"))
    )
