"""Detect benchmark items in a corpus, including copies with altered numbers, names and units.

Items and documents are converted to templates, whose token windows are joined by hash. A size-capped
Bloom filter discards non-matching document windows map-side. Matching windows that align an item
to roughly the same document position form an *instance*. An instance is a leak if it covers
enough of the item and fills the slots consistently: values repeated in the item must repeat in the
document, and distinct values must stay distinct. Text that only shares phrasing does not qualify.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    inline_outer,
    lag,
    least,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from duedesk.llm.frames import (
    KEY_COLUMNS,
    broadcast_if_small,
    document_key,
    with_document_key,
    run_and_materialise,
)
from duedesk.llm.tasks import apply_per_chunk, utf8_bytes
from duedesk.llm.templates import BloomFilter, TemplateWindows
from duedesk.sources.scratch import materialise

# 16 MB. An oversized benchmark only raises the false positive rate; the join determines the actual matches.
_MAX_FILTER_BITS = 1 << 27
_FILTER_BITS_PER_WINDOW = 256


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds. An instance's windows must cover ``min_tokens`` of an item, or all of a shorter item.

    A window is ``window`` tokens, or a whole shorter item. A window with fewer than ``min_words`` plain words
    must match verbatim, or within a span of ``min_tokens`` tokens (or a whole shorter item) that has that many.
    Insertions and deletions of up to ``max_drift`` tokens don't split an instance. The fraction of
    consistent slots must be at least ``min_consistency``, unless enough tokens are copied verbatim.
    """

    min_tokens: int = 13
    window: int = 7
    min_words: int = 3
    max_drift: int = 4
    min_consistency: float = 0.85


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return (doc_id, leaks) per (doc_id, text) row, listing the (item_id, text) benchmark items it contains.

    ``leaks`` is sorted by item_id. Each leak is a struct of item_id, token ``coverage`` of the item, slot
    ``consistency`` and the number of ``changed_slots``, which is 0 for a verbatim copy. If an item has
    several instances, the one with the highest coverage is reported.

    Null and empty texts never match on either side, nor do items with fewer than ``min_words`` tokens.
    Rows with a null or duplicate doc_id are evaluated normally. A duplicate item_id, including null,
    is reported once. Other columns are ignored. If the benchmark is empty, every list is empty.
    """
    leaks_df = _find_leaks_by_key(docs, benchmark, config)
    leaks = coalesce("leaks", array()).alias("leaks")
    return (
        docs.select("doc_id", *document_key())
        .join(leaks_df, KEY_COLUMNS, "left")
        .select("doc_id", leaks)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak and return the rest unchanged."""
    contaminated_keys_df = broadcast_if_small(
        _find_leaks_by_key(docs, benchmark, config).select(KEY_COLUMNS)
    )
    return (
        with_document_key(docs)
        .join(contaminated_keys_df, KEY_COLUMNS, "left_anti")
        .select("doc.*")
    )


def _find_leaks_by_key(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    return run_and_materialise(
        docs.sparkSession,
        lambda: _evaluate_matches(_match_windows(docs, benchmark, config), config),
    )


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    def extract_windows(extractor: TemplateWindows) -> Column:
        return apply_per_chunk(
            docs.sparkSession, extractor, extractor.schema, utf8_bytes("text")
        ).alias("cut")

    all_widths = range(max(config.window, config.min_tokens), config.min_words - 1, -1)
    items_df = benchmark.select("item_id", "text").distinct()
    windowed_df = items_df.select(
        "*",
        extract_windows(TemplateWindows(all_widths, config.window, config.min_words)),
    )
    item = struct("item_id", "cut.n_tokens", xxhash64("text").alias("wording")).alias(
        "item"
    )
    item_windows_df = materialise(
        windowed_df.select(item, inline("cut.windows")).toDF(
            "item", "item_at", "template", "item_slots"
        )
    )

    widths = [
        width
        for (width,) in item_windows_df.select(size("item_slots")).distinct().collect()
    ]
    doc_extractor = TemplateWindows(
        widths,
        config.window,
        config.min_words,
        _build_bloom_filter(item_windows_df.select("template")),
    )
    # With a plain inline, Spark would extract each document's windows twice, just to filter out empty arrays.
    doc_windows_df = docs.select(
        *document_key(), extract_windows(doc_extractor)
    ).select(*KEY_COLUMNS, inline_outer("cut.windows"))
    return doc_windows_df.join(item_windows_df, "template")


def _build_bloom_filter(templates_df: DataFrame) -> BloomFilter:
    n_bits = min(
        _MAX_FILTER_BITS,
        1 << (_FILTER_BITS_PER_WINDOW * (templates_df.count() + 1)).bit_length(),
    )
    hashes_df = templates_df.select(
        explode(array("template", shiftrightunsigned("template", 32))).alias("hash")
    )
    bit_index = col("hash").bitwiseAND(n_bits - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    # Collects at most one row per 64-bit word of the filter to the driver.
    nonzero_words = (
        hashes_df.groupBy(shiftright(bit_index, 6).alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_bits // 64, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(words.view(np.uint8))


def _evaluate_matches(matches_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Return (key, checksum, leaks) for documents with an instance that meets the match thresholds."""
    instances_df = (
        _covered_tokens(matches_df, config)
        .groupBy(*KEY_COLUMNS, "item", "instance")
        .agg(
            count("*").alias("covered"),
            count_if("verbatim").alias("copied"),
            (F.max("last_at") - F.min("first_at") + 1).alias("span"),
            collect_list(when(col("slot.item_slots") != 0, col("slot"))).alias("slots"),
        )
    )

    def count_distinct(array_col: str) -> Column:
        return size(array_distinct(array_col))

    # A one-to-one substitution has as many distinct pairs as distinct values on either side.
    conflicts = count_distinct("slots") - least(
        count_distinct("slots.item_slots"), count_distinct("slots.slots")
    )
    consistency = 1 - conflicts / greatest(size("slots"), lit(1))
    min_tokens = least("item.n_tokens", lit(config.min_tokens))
    is_leak = (col("copied") >= min_tokens) | (col("covered") >= min_tokens) & (
        consistency >= config.min_consistency
    )
    # Require a minimum span: one window of zeros matches at every position of a longer run, but is not a copy of it.
    is_leak &= col("span") >= min_tokens
    leak = struct(
        col("item.item_id").alias("item_id"),
        (col("covered") / col("item.n_tokens")).alias("coverage"),
        consistency.alias("consistency"),
        size(F.filter("slots", lambda slot: slot["item_slots"] != slot["slots"])).alias(
            "changed_slots"
        ),
    )
    top_leaks_df = (
        instances_df.filter(is_leak)
        .groupBy(*KEY_COLUMNS, "item.item_id")
        .agg(F.max(leak).alias("leak"))
    )
    return top_leaks_df.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_list("leak")).alias("leaks")
    )


def _covered_tokens(matches_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per instance and covered item token, with the item and document slot values."""
    # Every later step groups by document, so this is the only shuffle.
    shifts_df = matches_df.withColumn("shift", col("at") - col("item_at")).repartition(
        *KEY_COLUMNS
    )
    shift_window = Window.partitionBy(*KEY_COLUMNS, "item").orderBy("shift")
    flagged_df = shifts_df.withColumn(
        "apart", col("shift") - lag("shift").over(shift_window) > config.max_drift
    )
    numbered_df = flagged_df.withColumn(
        "instance", count_if("apart").over(shift_window)
    )
    is_verbatim = (col("slots") == col("item_slots")).alias("verbatim")
    exploded_slots = posexplode(arrays_zip("item_slots", "slots")).alias(
        "offset", "slot"
    )
    # A list's template also matches when misaligned by a few tokens, so read values at the most common shift.
    support = (
        count("*")
        .over(shift_window.rangeBetween(Window.currentRow, Window.currentRow))
        .alias("support")
    )
    tokens_df = numbered_df.select("*", support).select(
        *KEY_COLUMNS,
        "item",
        "instance",
        "at",
        "item_at",
        "support",
        is_verbatim,
        exploded_slots,
    )
    return tokens_df.groupBy(
        *KEY_COLUMNS, "item", "instance", col("item_at") + col("offset")
    ).agg(
        bool_or("verbatim").alias("verbatim"),
        F.max(when(col("slot.item_slots") != 0, struct("support", "slot")))[
            "slot"
        ].alias("slot"),
        F.min(col("at") + col("offset")).alias("first_at"),
        F.max(col("at") + col("offset")).alias("last_at"),
    )
