"""Fuzzy entity resolution across members, the archive and applications, tolerating typos and changed fields.

Records that share one of the match keys below form a block of candidates. Each key omits fields that
may have changed or been mistyped, and each block is linked to a single hub record instead of pairwise.
Every candidate link is then scored on all fields, and only those above the threshold are clustered.
Where a block spans several clusters, a second pass finds the links between them, so the resulting
clusters are the same as if every candidate pair had been scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    dayofmonth,
    explode,
    greatest,
    inline,
    isnull,
    least,
    levenshtein,
    lit,
    lower,
    month,
    nullif,
    overlay,
    regexp_replace,
    sequence,
    struct,
    trim,
    when,
    year,
)

from duedesk.functions.text import malformed_email, phone_key
from duedesk.operators.components import find_connected_components, star_edges
from duedesk.operators.joins import (
    join_summary,
    find_rows_with_duplicate_key,
    union_all,
)
from duedesk.schemas import APPLICATIONS, ARCHIVE, MEMBERS, TEXT, Table
from duedesk.sources.scratch import materialise
from duedesk.sources.tables import read_tables

# Blocking keys: the fields that must match exactly, and an optional field that may contain a typo.
MATCH_KEYS = (
    (("first", "born"), "last"),
    (("last", "born"), "first"),
    (("first", "last", "phone"), "born"),
    (("first", "last", "address"), "born"),
    (("first", "last", "phone", "born_either_way"), None),
    (("first", "last", "address", "born_either_way"), None),
    (("first", "born", "phone"), None),
    (("first", "born", "address"), None),
    (("email", "born"), None),
    (("email", "first"), None),
)

# The (agreement, disagreement) weights of each field, in bits of evidence for a match.
# People move and change their email far more often than their first name or birth date.
MATCH_WEIGHTS = {
    "first": (7.0, -6.0),
    "last": (8.0, -3.0),
    "born": (13.0, -10.0),
    "email": (16.0, -1.0),
    "phone": (6.0, -1.0),
    "address": (6.0, -1.0),
}
# Weights for fields that differ by a typo. Many distinct first names are one edit apart, like Maria and Mario.
TYPO_WEIGHTS = {"first": -1.5, "last": 5.5, "born": 6.0}
# The total weight at which a match and a non-match are equally likely.
EVEN_ODDS_SCORE = 18.0

# Shorter names must match exactly: Jon and Jan are different people.
_MIN_LENGTH_FOR_TYPO = 4
_MAX_TYPO_EDITS = 2

_MATCH_FIELDS = (*MATCH_WEIGHTS, "born_either_way")
# Fields compared by exact match only, with no typo tolerance.
_CONTACT_FIELDS = tuple(field for field in MATCH_WEIGHTS if field not in TYPO_WEIGHTS)


def _normalise_text(text: Column | str) -> Column:
    """Lowercase the text and keep only letters and digits, returning null if there are none."""
    return nullif(regexp_replace(lower(text), r"[^\p{L}\p{Nd}]+", ""), lit(""))


def _swap_invariant_date(date_col: str) -> Column:
    """Encode a date as a digit string that is unchanged when its day and month are swapped."""
    parts = month(date_col), dayofmonth(date_col)
    return (year(date_col) * 10_000 + least(*parts) * 100 + greatest(*parts)).cast(TEXT)


def person_records(df: DataFrame, table: Table) -> DataFrame:
    """Return each row's normalised match fields, with a ``node`` that identifies its source table and key."""
    return df.select(
        struct(
            lit(table.name).alias("source"), col(table.key).alias("record_id")
        ).alias("node"),
        _normalise_text("first_name").alias("first"),
        _normalise_text("last_name").alias("last"),
        col("date_of_birth").cast(TEXT).alias("born"),
        _swap_invariant_date("date_of_birth").alias("born_either_way"),
        when(~malformed_email("email_address"), lower(trim("email_address"))).alias(
            "email"
        ),
        phone_key("telephone_number").alias("phone"),
        _normalise_text(concat("address_line1", "postcode")).alias("address"),
    )


def _explode_name_variants(
    records: DataFrame, fields: Sequence[str], name: str
) -> DataFrame:
    """Explode each record that shares its ``fields`` with another into one row per ``spelling`` of its name.

    Two names one edit apart (an insertion, deletion, substitution or transposition) become equal when
    at most one character is deleted from each. If all records in a group have the same name, every
    variant would produce the same block, so only the original name is emitted.
    """
    groups = records.groupBy(*fields).agg(
        count("*").alias("count"), (F.min(name) != F.max(name)).alias("varied")
    )
    duplicate_groups = groups.filter(col("count") > 1).drop("count")
    length = F.length(name)
    needs_variants = col("varied") & (length >= _MIN_LENGTH_FOR_TYPO)
    # The position after the last character deletes nothing, which yields the original name.
    positions = sequence(when(needs_variants, 1).otherwise(length + 1), length + 1)
    return (
        join_summary(records, duplicate_groups, list(fields), "inner")
        .withColumn("dropped", explode(positions))
        .withColumn("spelling", overlay(name, lit(""), "dropped", 1))
    )


def _build_match_keys(records: DataFrame) -> DataFrame:
    """Return (node, kind, value) for every match key that has no null fields and is shared with another record."""
    keys = []
    for kind, (fields, name) in enumerate(MATCH_KEYS):
        df, key_cols = (
            (_explode_name_variants(records, fields, name), [*fields, "spelling"])
            if name
            else (records, fields)
        )
        value = concat_ws("\n", *key_cols).alias("value")
        keys.append(
            df.dropna(subset=key_cols).select("node", lit(kind).alias("kind"), value)
        )
    return find_rows_with_duplicate_key(materialise(union_all(keys)), ["kind", "value"])


def _evidence(detail: str) -> Column:
    match_weight, mismatch_weight = MATCH_WEIGHTS[detail]
    left = col("details_a")[detail]
    right = col("details_b")[detail]
    weight = when(left.isNull() | right.isNull(), 0.0).when(left == right, match_weight)
    if detail == "born":
        is_swapped = col("details_a.born_either_way") == col(
            "details_b.born_either_way"
        )
        weight = weight.when(
            is_swapped | (levenshtein(left, right, 1) > 0), TYPO_WEIGHTS[detail]
        )
    elif detail in TYPO_WEIGHTS:
        weight = weight.when(
            levenshtein(left, right, _MAX_TYPO_EDITS) > 0, TYPO_WEIGHTS[detail]
        )
    return weight.otherwise(mismatch_weight)


def _with_details(links: DataFrame, records: DataFrame) -> DataFrame:
    fields = struct(*_MATCH_FIELDS)
    for side in ("a", "b"):
        links = links.join(
            records.select(col("node").alias(side), fields.alias(f"details_{side}")),
            side,
        )
    return links


def _score_and_filter_links(links: DataFrame, min_score: float) -> DataFrame:
    """Return (a, b, score, agreeing) for each link (a, b, details_a, details_b) that scores above ``min_score``."""
    score = 1 / (1 + F.pow(2.0, EVEN_ODDS_SCORE - sum(map(_evidence, MATCH_WEIGHTS))))
    left = col("details_a")
    right = col("details_b")
    matching = concat_ws(
        ",", *(when(left[field] == right[field], field) for field in MATCH_WEIGHTS)
    )
    return links.select(
        "a", "b", score.alias("score"), matching.alias("agreeing")
    ).filter(col("score") > min_score)


def _find_candidate_links(
    keys: DataFrame, roots: DataFrame, records: DataFrame
) -> DataFrame:
    """Return candidate links (a, b, details_a, details_b) between separate clusters that share a match key.

    Each block is grouped by every subset of its contact fields, including the empty one. A group has
    one hub per *profile*: the names, the birth date and which contact fields are null. If two records
    match, then in the group for their shared contacts, so does any pair with the same profiles, and
    the hubs connect them. The cost is therefore O(records * profiles) rather than O(records^2).
    """
    key = ["kind", "value"]
    group_cols = ["kind", "value", "contacts"]
    clustered = keys.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    blocks = clustered.groupBy(*key).agg(
        (F.min("root") != F.max("root")).alias("divided")
    )
    candidates = materialise(
        join_summary(clustered, blocks.filter("divided"), key, "left_semi").join(
            records, "node"
        )
    )

    subsets = product(
        *((col(field), lit(None).cast(TEXT)) for field in _CONTACT_FIELDS)
    )
    grouped = candidates.select(
        *key,
        explode(array_distinct(array(*(array(*subset) for subset in subsets)))).alias(
            "contacts"
        ),
        struct(*TYPO_WEIGHTS, *map(isnull, _CONTACT_FIELDS)).alias("profile"),
        struct("node", "root", struct(*_MATCH_FIELDS).alias("details")).alias("record"),
    )
    hubs = (
        grouped.groupBy(*group_cols, "profile")
        .agg(F.min("record").alias("hub"))
        .drop("profile")
    )
    pairs = join_summary(grouped, hubs, group_cols, "inner").filter(
        col("record.root") != col("hub.root")
    )
    links = pairs.select("record.node", "hub.node", "record.details", "hub.details")
    return links.toDF("a", "b", "details_a", "details_b")


def _get_best_links(links: DataFrame) -> DataFrame:
    """Return (node, score, partner, agreeing) for each linked record's highest-scoring link."""
    edges = array(
        *(
            struct(col(src).alias("node"), col(dst).alias("partner"))
            for src, dst in ("ab", "ba")
        )
    )
    return (
        links.select("score", "agreeing", inline(edges))
        .groupBy("node")
        .agg(F.max(struct("score", "partner", "agreeing")).alias("best"))
        .select("node", "best.*")
    )


def match_people(records: DataFrame, min_score: float) -> DataFrame:
    """Return one row per record that matches another, given the ``person_records`` of one or more tables.

    ``person_source`` and ``person_id`` identify the first record in the person's cluster, and
    ``person_records`` is the cluster size. ``match_score``, above ``min_score`` and below 1, is the score
    of the link to the matched record, and ``agreeing_details`` lists the fields on which the two agree.
    """
    records = materialise(records)
    keys = materialise(_build_match_keys(records))
    candidates = materialise(star_edges(keys, ["kind", "value"]).distinct())
    links = materialise(
        _score_and_filter_links(_with_details(candidates, records), min_score)
    )
    roots = materialise(find_connected_components(links))
    new_links = materialise(
        _score_and_filter_links(
            _find_candidate_links(keys, roots, records), min_score
        ).distinct()
    )
    if not new_links.isEmpty():
        links = links.union(new_links)
        roots = materialise(find_connected_components(links))
    clusters = roots.groupBy("root").agg(
        F.min("node").alias("person"), count("*").alias("person_records")
    )
    return (
        join_summary(roots, clusters, "root")
        .join(_get_best_links(links), "node")
        .select(
            "node.source",
            "node.record_id",
            col("person.source").alias("person_source"),
            col("person.record_id").alias("person_id"),
            "person_records",
            col("partner.source").alias("matched_source"),
            col("partner.record_id").alias("matched_id"),
            col("score").alias("match_score"),
            col("agreeing").alias("agreeing_details"),
        )
    )


def fuzzy_member_matching(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Score matches across members, archived members and applicants, tolerating typos and name or address changes."""
    members, archive, applications = read_tables(
        spark, data_dir, MEMBERS, ARCHIVE, APPLICATIONS
    )
    applicants = person_records(applications, APPLICATIONS).distinct()
    records = union_all(
        [person_records(members, MEMBERS), person_records(archive, ARCHIVE), applicants]
    )
    return match_people(records, min_score)
