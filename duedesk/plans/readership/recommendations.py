"""Community-based item recommendations with a popularity fallback.

Each member is recommended the items with the most borrowers in their community. The cost is linear
in the number of loans, whereas item-based collaborative filtering needs item pairs, and scoring a
matrix factorisation model would need a cross join of members and items.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
)

from duedesk.operators.identity import assign_keys
from duedesk.operators.joins import union_all
from duedesk.operators.modularity import bipartite_communities
from duedesk.operators.ranking import top_per_group
from duedesk.operators.running import running_total, with_running_values
from duedesk.plans.readership.borrowing import get_member_item_pairs
from duedesk.schemas import CATALOGUE, LOANS
from duedesk.session import run_concurrently, tasks_for
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store

RECOMMENDATIONS = "item_recommendations"
RECOMMENDATION_METRICS = "item_recommendations_quality"

_MEMBER_ITEM_KEYS = ["member_id", "item_id"]
_RANKS_PER_ROW = 1000


def _get_top_unborrowed(
    members: DataFrame,
    member_items: DataFrame,
    rankings: DataFrame,
    group_cols: list[str],
    count: int,
) -> DataFrame:
    """Return (member_id, place, item_id, score) for each member's top ``count`` unborrowed items.

    ``rankings`` holds a 1-based ``rank`` and a ``score`` per item, partitioned by ``group_cols``.
    For a member with ``degree`` n, only the top n + ``count`` ranks need to be checked. These are split
    into small chunks to spread bulk borrowers across tasks. Borrowed ranks are removed from each
    chunk before it is exploded, so only the selected candidates become rows.
    """
    rank = col("rank")
    first_rank = col("first_rank")
    max_rank = col("degree") + count
    members = members.select("member_id", "degree", *group_cols)
    rankings = materialise(rankings).hint("merge")
    borrowed_ranks = (
        member_items.join(members, "member_id")
        .join(rankings, [*group_cols, "item_id"])
        .filter(rank <= max_rank)
        .groupBy("member_id", (rank - (rank - 1) % _RANKS_PER_ROW).alias("first_rank"))
        .agg(collect_list("rank").alias("struck"))
    )
    chunk = sequence(first_rank, least(first_rank + (_RANKS_PER_ROW - 1), max_rank))
    candidate_ranks = (
        members.withColumn(
            "first_rank", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
        )
        .join(borrowed_ranks.hint("merge"), ["member_id", "first_rank"], "left")
        .select(
            "member_id",
            *group_cols,
            F.slice(array_except(chunk, coalesce("struck", array())), 1, count).alias(
                "free"
            ),
        )
        .repartition(
            tasks_for(members.sparkSession, count * members.count()), "member_id"
        )
        .select("member_id", *group_cols, explode("free").alias("rank"))
    )
    top_ranks = top_per_group(candidate_ranks, ["member_id"], ["rank"], count)
    return top_ranks.join(rankings, [*group_cols, "rank"]).select(
        "member_id", "place", "item_id", "score"
    )


def recommend_by_community(
    member_items: DataFrame, catalogue: DataFrame, count: int
) -> DataFrame:
    """Recommend each member's top unborrowed items, scored as the borrower count in their community plus 1."""
    members, _ = bipartite_communities(member_items, "member_id", "item_id")
    labelled = member_items.join(members, "member_id")
    popularity = labelled.groupBy("label", "item_id").agg(
        (-F.count("*")).alias("fewer_borrowers")
    )
    candidates = materialise(popularity.join(catalogue, "item_id", "left_semi"))
    ranked = with_running_values(
        candidates, "label", ["fewer_borrowers", "item_id"], rank=running_total(lit(1))
    )
    rankings = ranked.select(
        "label", "rank", "item_id", (1.0 - col("fewer_borrowers")).alias("score")
    )
    return _get_top_unborrowed(members, member_items, rankings, ["label"], count)


def recommend_by_popularity(
    member_items: DataFrame, catalogue: DataFrame, count: int
) -> DataFrame:
    """Recommend each member's top unborrowed items by overall borrower count, with scores of at most 1."""
    popularity = catalogue.select("item_id").join(
        member_items.groupBy("item_id").count(), "item_id", "left"
    )
    popularity = materialise(
        popularity.select(
            "item_id", (-coalesce("count", lit(0))).alias("fewer_borrowers")
        )
    )
    ranking = assign_keys(popularity, "rank", ["fewer_borrowers", "item_id"]).rows
    ranking = ranking.select("rank", "item_id", (1 / col("rank")).alias("score"))
    members = materialise(
        member_items.groupBy("member_id").agg(F.count("*").alias("degree"))
    )
    return _get_top_unborrowed(members, member_items, ranking, [], count)


def _fill_with_popular(
    personalised: DataFrame, popular: DataFrame, count: int
) -> DataFrame:
    """Pad personalised recommendations with popular items, skipping duplicates. Expects materialised inputs."""
    candidates = union_all(
        [
            personalised.withColumn("own", lit(True)),
            popular.withColumn("own", lit(False)),
        ]
    )
    deduplicated = (
        candidates.drop("place")
        .repartition(
            tasks_for(candidates.sparkSession, candidates.count()), "member_id"
        )
        .withColumn(
            "is_personal", F.max("own").over(Window.partitionBy(*_MEMBER_ITEM_KEYS))
        )
        .filter(col("own") | ~col("is_personal"))
    )
    return top_per_group(
        deduplicated, ["member_id"], [desc("score"), "item_id"], count
    ).select(personalised.columns)


def count_hits(
    recommended: DataFrame, baseline: DataFrame, holdout_loans: DataFrame
) -> DataFrame:
    """Return one row counting all members, those who later borrowed a recommended item, and those with a baseline hit."""
    combined = union_all(
        [
            recommended.withColumn("ours", lit(True)),
            baseline.withColumn("ours", lit(False)),
        ]
    )
    holdout_pairs = (
        holdout_loans.select(*_MEMBER_ITEM_KEYS)
        .distinct()
        .withColumn("taken", lit(True))
    )
    per_member = (
        combined.join(holdout_pairs, _MEMBER_ITEM_KEYS, "left")
        .groupBy("member_id")
        .agg(
            bool_or(expr("taken AND ours")).alias("hit"),
            bool_or(expr("taken AND NOT ours")).alias("base"),
        )
    )
    return per_member.agg(
        F.count("*").alias("members"),
        count_if("hit").alias("hits"),
        count_if("base").alias("baseline_hits"),
    )


def item_recommendations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    learn_before: date = date(2022, 7, 1),
    count: int = 10,
) -> DataFrame:
    """Recommend items to each member, training on all loans made before ``learn_before``.

    Publishes ``item_recommendations`` and ``item_recommendations_quality``, which evaluates the
    recommendations and a popularity baseline against the held-out loans from that date onwards.
    """
    store = Store(spark, data_dir, store_dir)
    loans, catalogue = store.read_all(LOANS, CATALOGUE)
    is_training = col("loan_date") < learn_before
    member_items = get_member_item_pairs(loans.filter(is_training))
    personalised, popular = run_concurrently(
        spark,
        lambda: materialise(recommend_by_community(member_items, catalogue, count)),
        lambda: materialise(recommend_by_popularity(member_items, catalogue, count)),
    )
    store.replace(RECOMMENDATIONS, _fill_with_popular(personalised, popular, count))
    store.publish()
    store.replace(
        RECOMMENDATION_METRICS,
        count_hits(store.read(RECOMMENDATIONS), popular, loans.filter(~is_training)),
    )
    store.publish()
    return store.read(RECOMMENDATIONS)
