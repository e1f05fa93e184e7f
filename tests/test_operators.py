"""Test operators against brute-force results on small random inputs with a hot key."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, floor, lit, when

from duedesk.operators import blocks, overlap, similarity
from duedesk.operators.blocks import BLOCK_COLUMN, sample_split_points, with_block_id
from duedesk.operators.components import find_connected_components
from duedesk.operators.identity import assign_keys
from duedesk.operators.joins import asof_join_next, join_summary
from duedesk.operators.propagation import bipartite_pagerank
from duedesk.operators.running import (
    next_value,
    previous_value,
    running_total,
    with_running_values,
)
from duedesk.sources.scratch import materialise
from tests.support import (
    assert_same_rows,
    make_dataframe,
    sort_rows,
    get_physical_plan,
    rows_of,
    settings,
)


@examples(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(st.none() | st.integers(0, 5), max_size=80),
    num_partitions=st.integers(1, 5),
    last_key=st.integers(0, 2**50),
)
def test_keys_are_consecutive_under_any_partitioning(
    spark, values, num_partitions, last_key
):
    rows = [(value, row_id) for row_id, value in enumerate(values)]
    keyed = assign_keys(
        make_dataframe(spark, "value int, id int", rows).repartition(num_partitions),
        "key",
        ["value", "id"],
        last_key,
    )
    assert rows_of(keyed.rows) == [
        (*row, key) for key, row in enumerate(sort_rows(rows), last_key + 1)
    ]
    assert keyed.last_key == last_key + len(rows)


def test_keys_are_assigned_only_to_rows_matching_predicate(spark):
    keyed = assign_keys(
        spark.range(500), "key", ["id"], 10, where=when(col("id") % 5 == 0, True)
    )
    assert rows_of(keyed.rows) == [
        (row_id, None if row_id % 5 else 11 + row_id // 5) for row_id in range(500)
    ]
    assert keyed.last_key == 110


def test_assign_keys_with_many_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_MIN_BLOCK_ROWS", 1)
    with settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        keyed = assign_keys(spark.range(0, 300_000, 3, 2), "key", ["id"])
        assert keyed.rows.filter(col("key") != col("id") / 3 + 1).collect() == []


def test_blocks_split_hot_key_within_single_day(spark):
    df = spark.range(100_000).select(
        lit(7).alias("member_id"), lit(1).alias("day"), "id"
    )
    block_sizes_df = (
        with_block_id(df, df.columns, sample_split_points(df, df.columns))
        .groupBy(BLOCK_COLUMN)
        .count()
    )
    assert max(size for _, size in block_sizes_df.collect()) < 20_000


@pytest.mark.parametrize("hot_share", [0, 0.7])
def test_running_values(spark, hot_share):
    rng = random.Random(1)
    rows = [
        (
            (
                rng.choice([3, 40])
                if rng.random() < hot_share
                else rng.choice([None, *range(300)])
            ),
            position,
            rng.randint(-9, 9) if rng.random() < 0.1 else None,
        )
        for position in range(1500)
    ]
    expected = []
    for group, position, value in rows:
        non_null = [
            (pos, val) for key, pos, val in rows if key == group and val is not None
        ]
        preceding = [val for pos, val in non_null if pos < position]
        following = [val for pos, val in non_null if pos > position]
        nearest = (
            preceding[-1] if preceding else None,
            following[0] if following else None,
        )
        expected.append(
            (group, position, value, sum(preceding) + (value or 0), *nearest)
        )
    result_df = with_running_values(
        make_dataframe(
            spark, "member bigint, position int, value int", rows
        ).repartition(4),
        "member",
        ["position"],
        so_far=running_total("value"),
        before=previous_value("value"),
        after=next_value("value"),
    )
    assert rows_of(result_df) == sort_rows(expected)
    assert (BLOCK_COLUMN in get_physical_plan(result_df)) == bool(hot_share)


def test_running_totals_across_hundreds_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_MIN_BLOCK_ROWS", 1)
    df = spark.range(10_000).withColumn("member", col("id") % 2)
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        actual = rows_of(
            with_running_values(
                df,
                "member",
                ["id"],
                so_far=running_total(lit(1)),
                after=next_value("id"),
            )
        )
    assert actual == [
        (n, n % 2, n // 2 + 1, n + 2 if n < 9998 else None) for n in range(10_000)
    ]


def test_asof_join_finds_first_event_at_or_after(spark):
    rng = random.Random(2)
    rows, events = (
        [(rng.choice([1, 1, 1, 2, n]), rng.randrange(40), n) for n in range(size)]
        for size in (400, 60)
    )
    schema = "item int, at int, id int"
    joined_df = asof_join_next(
        make_dataframe(spark, schema, rows),
        make_dataframe(spark, schema, events),
        "item",
        "at",
        "id",
    )
    expected = [
        (
            row[2],
            min(
                (
                    event
                    for event in events
                    if event[0] == row[0] and event[1] >= row[1]
                ),
                default=[None] * 3,
            )[2],
        )
        for row in rows
    ]
    assert rows_of(joined_df, "id", "next.id") == expected


def test_join_summary_splits_skewed_partition(spark):
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    df = materialise(spark.range(0, 200_000, 1, 8).withColumn("key", skewed_key))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_summary(df, df.groupBy("key").count(), "key")
        assert joined_df.toArrow().num_rows == 200_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_connected_components_with_long_chains_and_large_stars(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(300)] + [
        (5000, leaf) for leaf in range(1000, 1500)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    actual = defaultdict(list)
    for node, root in find_connected_components(
        make_dataframe(spark, "a bigint, b bigint", edges)
    ).collect():
        actual[root].append(node)
    assert all(
        sorted(nodes) == sorted(component_by_node[root])
        for root, nodes in actual.items()
    )
    assert sum(map(len, actual.values())) == len(component_by_node)


@pytest.mark.parametrize("min_shared", [2, 5])
def test_overlapping_sets_are_exact_with_many_frequent_elements(
    spark, monkeypatch, min_shared
):
    monkeypatch.setattr(overlap, "TILE_SIDE", 16)
    rng = random.Random(4)
    sets = [
        {
            element
            for element in range(40)
            if rng.random() < (0.55 if element < 7 else 0.12)
        }
        for _ in range(120)
    ]
    sets.append(set(range(40)))
    membership_rows = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    memberships_df = make_dataframe(spark, "set_id int, element int", membership_rows)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]
    assert (
        rows_of(overlap.find_overlapping_sets(memberships_df, min_shared)) == expected
    )


def test_elements_common_to_all_sets_do_not_cause_pair_explosion(spark):
    common_elements = explode(lit([-1, -2, -3, -4])).alias("element")
    common_elements_df = spark.range(100_000).select(
        col("id").alias("set_id"), common_elements
    )
    pair_elements_df = spark.range(100_000).select(
        col("id").alias("set_id"), floor(col("id") / 2).alias("element")
    )
    assert (
        overlap.find_overlapping_sets(
            materialise(common_elements_df.union(pair_elements_df)), 5
        ).count()
        == 50_000
    )


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_similar_sets_are_exact_for_all_sizes(spark, threshold):
    rng = random.Random(5)
    distinct_sets = set()
    for size in [*range(1, 16), *range(40, 64, 2), 300]:
        base_tokens = rng.sample(range(2 * size + 10), size)
        for _ in range(6):
            sampled_tokens = rng.sample(base_tokens, size - rng.randint(0, size // 5))
            distinct_sets.add(
                frozenset(
                    map(
                        str,
                        sampled_tokens
                        + rng.sample(range(1000, 1100), rng.randint(0, 1 + size // 9)),
                    )
                )
            )
    sets = sorted(distinct_sets, key=sorted)
    expected = [
        (a, b, float(jaccard))
        for a, b in itertools.combinations(range(len(sets)), 2)
        if (jaccard := Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        >= Fraction(str(threshold))
    ]
    sets_df = make_dataframe(
        spark,
        "set_id int, tokens array<string>",
        [(set_id, list(tokens)) for set_id, tokens in enumerate(sets)],
    )
    assert rows_of(similarity.find_similar_sets(sets_df, threshold)) == expected


def test_pagerank_with_odd_iteration_count(spark):
    rng = random.Random(6)
    edges = {
        (0 if rng.random() < 0.4 else rng.randrange(30), rng.randrange(60))
        for _ in range(300)
    }
    directed_edges = [
        edge
        for member, item in edges
        for edge in ((("m", member), ("i", item)), (("i", item), ("m", member)))
    ]
    degrees = Counter(node for node, _ in directed_edges)
    scores = dict.fromkeys(degrees, 1.0)
    for _ in range(3):
        scores = {
            node: 0.3
            + 0.7 * sum(scores[b] / degrees[b] for a, b in directed_edges if a == node)
            for node in degrees
        }
    ranked_df = bipartite_pagerank(
        make_dataframe(spark, "member int, item int", edges), "item", "member", 3, 0.7
    )
    assert_same_rows(
        rows_of(ranked_df),
        [(node[1], degrees[node], scores[node]) for node in degrees if node[0] == "i"],
    )
