"""Bipartite community detection by modularity-maximising label propagation (Barber and Clark, 2009)."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from duedesk.operators.joins import join_summary
from duedesk.session import tasks_for
from duedesk.sources.scratch import materialise

# A node with more edges than this is a hub. Its adjacency list is salted into chunks of about this size.
_EDGES_PER_LIST = 5_000
# Broadcast up to this many labels (two numbers each). Above that, use a regular join.
_MAX_BROADCAST_LABELS = 2_000_000
# Votes are fully recomputed in the first iteration and whenever the iteration count has grown by this factor.
_RECOUNT_FACTOR = 3


def bipartite_communities(
    edges: DataFrame, left_col: str, right_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return (node, label, ties, degree) for each side, where ``ties`` counts edges into community ``label``.

    ``edges`` must be materialised, with one row per pair. The sides are updated alternately: each node
    takes the label whose frequency among its neighbours most exceeds that expected by chance, so a node
    connected to everything does not merge communities. Modularity never decreases and the lowest label
    breaks ties, so the labels always converge. No node pairs are generated. Edges and vote counts stay
    cached between iterations, so most iterations shuffle only the labels and the votes of relabelled nodes.
    """
    n_edges = edges.count()
    for side in (left_col, right_col):
        degrees = edges.groupBy(side).agg(count("*").alias(f"{side}_degree"))
        edges = materialise(join_summary(edges, degrees, side, "inner"))
    left_labels = _initial_labels(edges, left_col, right_col, n_edges)
    right_labels = None
    with closing(_BipartiteSide(edges, left_col, right_col, n_edges)) as left, closing(
        _BipartiteSide(edges, right_col, left_col, n_edges)
    ) as right:
        while True:
            previous_labels, right_labels = right_labels, right.best_labels(left_labels)
            if previous_labels and _same_labels(
                previous_labels, right_labels, right_col
            ):
                return left_labels, right_labels
            left_labels = left.best_labels(right_labels)


def _initial_labels(
    edges: DataFrame, node: str, neighbour: str, n_edges: int
) -> DataFrame:
    """Seed each node's label with the ID of its highest-degree neighbour.

    Labels merge but never split. A neighbour whose degree exceeds the square root of the edge count,
    where edges to it are expected by chance, therefore seeds only nodes that have no alternative.
    """
    degree = col(f"{neighbour}_degree")
    priority = when(degree <= n_edges**0.5, degree).otherwise(-degree)
    seeds = edges.groupBy(node).agg(
        F.max(struct(priority, neighbour))[neighbour], count("*")
    )
    return materialise(seeds.toDF(node, "label", "degree"))


class _BipartiteSide:
    """One side of a bipartite graph, with the cached DataFrames used to update its labels in each iteration."""

    def __init__(
        self, edges: DataFrame, node: str, neighbour: str, n_edges: int
    ) -> None:
        self._node = node
        self._neighbour = neighbour
        self._n_edges = n_edges
        self._tasks = tasks_for(edges.sparkSession, n_edges)
        self._turn = 0
        self._next_recount = 1
        self._few_labels = False
        self._kept: dict[str, DataFrame] = {}

        is_hub = col(f"{node}_degree") > _EDGES_PER_LIST
        self._has_hubs = not edges.filter(is_hub).isEmpty()
        salt = pmod(xxhash64(node), ceil(col(f"{neighbour}_degree") / _EDGES_PER_LIST))
        self._audiences = (
            edges.select(neighbour, salt.alias("lane"), node, is_hub.alias("is_hub"))
            .repartition(self._tasks, neighbour, "lane")
            .groupBy(neighbour, "lane")
            .agg(
                collect_list(when(~col("is_hub"), col(node))).alias("ordinary"),
                collect_list(when(col("is_hub"), col(node))).alias("hubs"),
            )
            .sortWithinPartitions(neighbour, "lane")
        )
        degrees = edges.select(node, col(f"{node}_degree").alias("degree")).distinct()
        self._degrees = degrees.repartition(self._tasks, node).sortWithinPartitions(
            node
        )

    def best_labels(self, neighbours: DataFrame) -> DataFrame:
        """Return materialised (node, label, ties, degree) rows, given each neighbour's ``label`` and ``degree``."""
        votes = self._votes(neighbours).join(self._degrees.hint("merge"), self._node)
        shares = neighbours.groupBy("label").agg(
            (F.sum("degree") / max(self._n_edges, 1)).alias("share")
        )
        # The number of labels never grows, so skip the count once they are few enough to broadcast.
        self._few_labels = self._few_labels or shares.count() <= _MAX_BROADCAST_LABELS
        if self._few_labels:
            candidates = votes.join(broadcast(shares), "label")
        else:
            candidates = join_summary(votes, shares, "label", "inner")
        sort_key = struct(
            col("degree") * col("share") - col("ties"), "label", "ties", "degree"
        )
        best = candidates.groupBy(self._node).agg(F.min(sort_key).alias("best"))
        return materialise(
            best.select(self._node, "best.label", "best.ties", "best.degree")
        )

    def close(self) -> None:
        self._release(*reversed(self._kept))

    def _votes(self, neighbours: DataFrame) -> DataFrame:
        """Return (node, label, ties) for each label among a node's neighbours, partitioned by node."""
        self._turn += 1
        if self._turn == 1:
            self._keep(audiences=self._audiences, degrees=self._degrees)
        join_keys = [self._neighbour, "lane"]
        salts = sequence(lit(0), floor(col("degree") / _EDGES_PER_LIST))
        labels = neighbours.select(
            self._neighbour, explode(salts).alias("lane"), "label"
        )
        labels = labels.repartition(self._tasks, *join_keys)

        if self._turn == self._next_recount:
            self._next_recount *= _RECOUNT_FACTOR
            self._release("votes", "labels")
            self._keep(
                labels=labels,
                votes=self._added_up(self._heard(labels.withColumn("ties", lit(1)))),
            )
            return self._kept["votes"]

        joined = labels.join(
            self._kept["labels"].withColumnRenamed("label", "counted").hint("merge"),
            join_keys,
        )
        changed = joined.filter(col("label") != col("counted"))
        vote_deltas = changed.select(
            *join_keys, expr("stack(2, label, 1, counted, -1)").alias("label", "ties")
        )
        return self._added_up(self._heard(vote_deltas).union(self._kept["votes"]))

    def _heard(self, messages: DataFrame) -> DataFrame:
        """Send each (neighbour, lane, label, ties) along its salt bucket's edges and repartition by target node."""
        joined = self._audiences.join(messages.hint("merge"), [self._neighbour, "lane"])

        def explode_votes(targets_col: str) -> DataFrame:
            # Sort by label so that consecutive votes differ only by node and compress well.
            sorted_df = joined.select(
                targets_col, "label", col("ties").cast("bigint")
            ).sortWithinPartitions("label")
            return sorted_df.select(
                explode(targets_col).alias(self._node), "label", "ties"
            )

        votes = explode_votes("ordinary")
        if self._has_hubs:
            # Pre-aggregate a hub's votes so that its task receives one row per label instead of one per edge.
            votes = votes.union(self._added_up(explode_votes("hubs")))
        return votes.repartition(self._tasks, self._node)

    def _added_up(self, votes: DataFrame) -> DataFrame:
        return (
            votes.groupBy(self._node, "label")
            .agg(F.sum("ties").alias("ties"))
            .filter(col("ties") != 0)
        )

    def _keep(self, **dfs: DataFrame) -> None:
        for name, df in dfs.items():
            self._kept[name] = df.persist()
            # Populate the cache eagerly, since Spark only uses its partitioning once it is materialised.
            df.write.format("noop").mode("append").save()

    def _release(self, *names: str) -> None:
        for name in names:
            if name in self._kept:
                self._kept.pop(name).unpersist()


def _same_labels(previous: DataFrame, current: DataFrame, node: str) -> bool:
    # Hashes of unchanged labels cancel out under XOR, so almost every change is detected without a join.
    (hash_diff,) = previous.union(current).agg(bit_xor(xxhash64(node, "label"))).first()
    return (
        not hash_diff and current.join(previous, [node, "label"], "left_anti").isEmpty()
    )
