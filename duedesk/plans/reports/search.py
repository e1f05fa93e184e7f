"""Catalogue search by title. See ``duedesk.functions.patterns`` for the wildcard syntax."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    col,
    concat,
    contains,
    count,
    desc,
    explode,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    right,
    rlike,
    sequence,
    split,
    translate,
    when,
)

from duedesk.functions.columns import zero_if_null
from duedesk.functions.patterns import (
    PATTERN_LENGTH,
    longest_literal,
    search_pattern,
    search_regex,
)
from duedesk.operators.joins import join_summary
from duedesk.operators.ranking import top_per_group
from duedesk.plans.reports.requests import filter_requests_by_kind
from duedesk.schemas import CATALOGUE, REQUESTS, TEXT
from duedesk.session import shuffle_partitions
from duedesk.sources.scratch import materialise
from duedesk.sources.tables import read_table, read_tables

_NGRAM_LENGTH = 3


def _newest_first() -> list[Column]:
    return [desc("year_of_publication"), asc("item_id")]


def search_titles(catalogue: DataFrame, search_text: str | None) -> DataFrame:
    """Return the items whose title matches ``search_text``, newest first. A null search matches nothing."""
    items = catalogue.withColumn("_search", lit(search_text).cast(TEXT))
    return (
        items.filter(rlike(lower("item_title"), search_regex("_search")))
        .drop("_search")
        .orderBy(_newest_first())
    )


def _blocking_key(literal: Column) -> Column:
    """Return a literal's blocking key: its last trigram, its last character if shorter, or an empty string."""
    return right(
        literal, when(F.length(literal) >= _NGRAM_LENGTH, _NGRAM_LENGTH).otherwise(1)
    )


def _title_blocking_keys(title_col: str) -> Column:
    """Return a title's distinct blocking keys: its trigrams, its characters and the empty string."""
    ngrams = regexp_extract_all(title_col, lit(f"(?s)(?=(.{{{_NGRAM_LENGTH}}}))."), 1)
    return array_distinct(concat(ngrams, split(title_col, ""), array(lit(""))))


def _salt_buckets(spark: SparkSession) -> Column:
    """Return the salt bucket count. Short blocking keys occur in most titles, so they are salted to avoid skew."""
    return when(
        F.length("anchor") < _NGRAM_LENGTH, shuffle_partitions(spark)
    ).otherwise(1)


def with_blocking_keys(patterns: DataFrame) -> DataFrame:
    """Add the longest ``literal`` and its blocking key, ``anchor``, to each (pattern, regex) row."""
    with_literal = patterns.withColumn("literal", longest_literal(col("pattern")))
    return with_literal.withColumn("anchor", _blocking_key(col("literal")))


def match_patterns(
    keyed_patterns: DataFrame, catalogue: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Return (pattern, item_id, year_of_publication) for every match of the patterns from ``with_blocking_keys``.

    Patterns are equi-joined to titles on a blocking key, a substring that every match must contain, so
    a title is tested only against patterns that share a key with it. Only patterns with no literal
    characters are compared with every title.
    """
    spark = catalogue.sparkSession
    salted = keyed_patterns.withColumn(
        "lane", explode(sequence(lit(0), _salt_buckets(spark) - 1))
    )
    titles = (
        catalogue.select(
            "item_id", lower("item_title").alias("title"), "year_of_publication"
        )
        # Each title explodes into dozens of blocking keys, so the input partitions would be too coarse.
        .repartition(shuffle_partitions(spark), "item_id")
        .withColumn("anchor", explode(_title_blocking_keys("title")))
        .withColumn("lane", pmod(F.hash("item_id"), _salt_buckets(spark)))
    )
    is_literal = col("pattern") == col("literal")
    is_match = (
        lit(condition)
        & contains("title", "literal")
        & (is_literal | rlike("title", "regex"))
    )
    return (
        titles.join(salted, ["anchor", "lane"])
        .filter(is_match)
        .select("pattern", "item_id", "year_of_publication")
    )


def _search_by_text(patterns: DataFrame, catalogue: DataFrame, shown: int) -> DataFrame:
    """Return each pattern's match count and its ``shown`` newest matches, using two passes.

    The first pass counts matches by year to find a cutoff year; the second ranks only matches from that year on.
    Both reduce the matches map-side, so the full set of matches is never written or shuffled.
    """
    keyed_patterns = materialise(with_blocking_keys(patterns))
    year = col("year_of_publication")
    yearly_counts = (
        match_patterns(keyed_patterns, catalogue).groupBy("pattern", year).count()
    )
    newer_count = F.sum("count").over(
        Window.partitionBy("pattern").orderBy(year.desc())
    ) - col("count")
    counts = yearly_counts.withColumn(
        "reached", when(newer_count < shown, year)
    ).groupBy("pattern")
    counts = materialise(
        counts.agg(F.sum("count").alias("match_count"), F.min("reached").alias("since"))
    )
    candidates = match_patterns(
        materialise(keyed_patterns.join(counts, "pattern")),
        catalogue,
        year >= col("since"),
    )
    return top_per_group(candidates, ["pattern"], _newest_first(), shown).join(
        counts.drop("since"), "pattern"
    )


def _search_by_length(
    patterns: DataFrame, catalogue: DataFrame, shown: int
) -> DataFrame:
    """Match patterns containing only ``%`` and ``_`` by length: a title needs at least one character per ``_``."""
    length = least(F.length(lower("item_title")), lit(PATTERN_LENGTH)).alias("length")
    titles = catalogue.select("item_id", "year_of_publication", length)
    min_length = explode(sequence(lit(0), "length")).alias("needs")
    counts = (
        titles.groupBy("length")
        .count()
        .select("count", min_length)
        .groupBy("needs")
        .agg(F.sum("count"))
    )
    newest_per_length = top_per_group(titles, ["length"], _newest_first(), shown)
    candidates = newest_per_length.select("item_id", "year_of_publication", min_length)
    ranked = top_per_group(candidates, ["needs"], _newest_first(), shown)
    results = ranked.join(counts.toDF("needs", "match_count"), "needs")
    pattern_lengths = patterns.select(
        "pattern", F.length(translate("pattern", "%", "")).alias("needs")
    )
    return join_summary(pattern_lengths, results, "needs", "inner").drop("needs")


def run_searches(searches: DataFrame, catalogue: DataFrame, shown: int) -> DataFrame:
    """Return the match count and newest matches per distinct ``search_text``. ``place`` is 0 if nothing matches."""
    queries = (
        searches.select("search_text")
        .dropna()
        .distinct()
        .withColumn("pattern", search_pattern("search_text"))
    )
    patterns = queries.select(
        "pattern", search_regex("search_text").alias("regex")
    ).distinct()
    is_wildcard_only = translate("pattern", "%_", "") == ""
    results = _search_by_text(
        patterns.filter(~is_wildcard_only), catalogue, shown
    ).unionByName(
        _search_by_length(patterns.filter(is_wildcard_only), catalogue, shown)
    )
    with_titles = materialise(results).join(
        catalogue.select("item_id", "item_title"), "item_id"
    )
    return (
        join_summary(queries, with_titles, "pattern")
        .withColumns(zero_if_null("place", "match_count"))
        .select(
            "search_text",
            "place",
            "match_count",
            "item_id",
            "item_title",
            "year_of_publication",
        )
    )


def find_frequent_searches(requests: DataFrame, min_share: float) -> DataFrame:
    """Return the search patterns that account for at least ``min_share`` of all title searches.

    Deduplicating redelivered requests already requires a shuffle, after which exact counts cost no
    more than a sketch. ``estimated_requests`` is therefore exact.
    """
    searches = filter_requests_by_kind(requests, "title", "search_text").dropna()
    counts = searches.groupBy(search_pattern("search_text").alias("search_key")).agg(
        count("*").alias("estimated_requests")
    )
    total_searches = counts.agg(F.sum("estimated_requests")).scalar()
    return counts.filter(col("estimated_requests") / total_searches >= min_share)


def catalogue_search(
    spark: SparkSession, data_dir: str, search_text: str | None = "the "
) -> DataFrame:
    """Find the items whose title contains the search text, newest publication first."""
    return search_titles(read_table(spark, data_dir, CATALOGUE), search_text)


def catalogue_search_requests(
    spark: SparkSession, data_dir: str, shown: int = 10
) -> DataFrame:
    """Return the match count and newest matches for all title searches in one batch, with wildcard support."""
    requests, catalogue = read_tables(spark, data_dir, REQUESTS, CATALOGUE)
    return run_searches(
        requests.filter(col("request_kind") == "title"), catalogue, shown
    )


def approx_frequent_searches(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the most frequent title searches and their counts."""
    return find_frequent_searches(read_table(spark, data_dir, REQUESTS), min_share)
