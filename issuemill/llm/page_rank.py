"""Personalised PageRank with residual bounds for multiple signals, each with its own graph.

A node is keyed by ``signal`` and ``host``. Its score is its seed score plus the contributions from paths
of any length. Edges are grouped into adjacency lists and partitioned once, so each step shuffles only the
previous step's score deltas (``gain``). A round runs several steps in one query plan, then checkpoints.

A node's residual, the total that later rounds add to its score, is limited by the smaller of two bounds:

* The total delta across all nodes decays by the damping factor at each step, and in the worst case
  all of it flows to a single node.
* If no node's delta exceeds ``r`` times its delta in the previous round, the same holds in all later
  rounds, because a step is linear and non-negative. For ``r < 1`` this gives a geometric series in
  the node's own delta, which does not grow with the size of the graph.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from issuemill.operators.keyed import broadcast_if_small, lookup_join
from issuemill.session import shuffle_partitions
from issuemill.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_NODE = ["signal", "host"]
_PIECE = [*_NODE, "piece"]
# Nodes above this out-degree are hubs, whose adjacency lists are split into chunks of about this many edges.
_PIECE_EDGES = 10_000
_ROUND_STEPS = 4


def page_rank(
    edges: DataFrame,
    seeds: DataFrame,
    signals: list[str],
    damping: float,
    has_converged: Callable[[DataFrame, float], bool],
) -> DataFrame:
    """Return the ``signal``, ``host`` and PageRank ``score`` of every node reached from the seeds.

    ``edges`` link a node to the destination host ``next``, and ``seeds`` assign nodes a positive ``score``.
    After each round, ``has_converged`` is called with the scores and their residual bound ``to_come``,
    followed by the bound for nodes not yet reached.
    """
    edges, edge_count = materialize_with_count(edges)
    if not edge_count:
        return seeds
    graph = _Graph.of(edges, damping)
    seeds = materialize(seeds.select(*_NODE, col("score").alias("gain")))
    try:
        deltas = seeds
        for _ in range(_ROUND_STEPS - 1):
            deltas = _sum_by_node(graph.step(deltas).union(seeds))
        state = materialize(deltas.withColumn("score", col("gain")))
        while True:
            deltas = state.filter(col("gain") > 0).select(*_NODE, "gain")
            for _ in range(_ROUND_STEPS - 1):
                deltas = _sum_by_node(graph.step(deltas))
            contributions = graph.step(deltas).withColumns(
                {"score": col("gain"), "before": lit(0.0)}
            )
            prev_state = state.withColumns({"before": col("gain"), "gain": lit(0.0)})
            metrics = {signal: _delta_stats(signal) for signal in signals}
            state, stats_by_signal = materialize_with_metrics(
                _sum_by_node(contributions.unionByName(prev_state)), **metrics
            )
            residual_bound, unreached_bound = _residual_bounds(stats_by_signal, damping)
            if has_converged(
                state.select(*_NODE, "score", residual_bound.alias("to_come")),
                unreached_bound,
            ):
                return state.select(*_NODE, "score")
    finally:
        graph.lists.unpersist()


@dataclass(frozen=True)
class _Graph:
    """A graph stored as chunked adjacency lists.

    ``lists`` holds each chunk's destinations (``nexts``) and the ``share`` of a delta that each receives.
    ``hubs`` holds the number of chunks (``pieces``) for each hub.
    """

    lists: DataFrame
    hubs: DataFrame | None

    @classmethod
    def of(cls, edges: DataFrame, damping: float) -> _Graph:
        degrees = (
            edges.groupBy(*_NODE)
            .agg(count("*").alias("degree"))
            .filter(col("degree") > _PIECE_EDGES)
        )
        hubs = broadcast_if_small(
            degrees.withColumn("pieces", ceil(col("degree") / _PIECE_EDGES))
        )
        chunk_id = pmod(xxhash64("next"), coalesce("pieces", lit(1))).alias("piece")
        edge_weight = damping / coalesce(F.max("degree"), count("*"))
        chunks = lookup_join(edges, hubs, _NODE).groupBy(*_NODE, chunk_id)
        adjacency = materialize(
            chunks.agg(collect_list("next").alias("nexts"), edge_weight.alias("share"))
        )

        # Caching preserves the partitioning, unlike a checkpoint. Lost cache blocks are recomputed from the checkpoint.
        hubs, join_keys = (None, _NODE) if hubs.isEmpty() else (hubs, _PIECE)
        adjacency = adjacency.repartition(
            shuffle_partitions(edges.sparkSession), *join_keys
        ).sortWithinPartitions(*join_keys)
        adjacency.persist(StorageLevel.MEMORY_AND_DISK).count()
        return cls(adjacency, hubs)

    def step(self, deltas: DataFrame) -> DataFrame:
        """Propagate each node's ``gain`` along its outgoing edges, returning one contribution per edge."""
        if self.hubs is None:
            joined = self.lists.hint("merge").join(deltas, _NODE)
        else:
            chunk_id = explode(sequence(lit(0), coalesce("pieces", lit(1)) - 1)).alias(
                "piece"
            )
            joined = self.lists.hint("merge").join(
                deltas.join(self.hubs, _NODE, "left").select("*", chunk_id), _PIECE
            )
        return joined.select(
            "signal",
            explode("nexts").alias("host"),
            (col("gain") * col("share")).alias("gain"),
        )


def _sum_by_node(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_NODE).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in _NODE)
    )


def _delta_stats(signal: str) -> Column:
    """Aggregate a signal's deltas into their ``total`` and maximum ``ratio`` to the previous round, capped at 1."""
    delta = when((col("signal") == signal) & (col("gain") > 0), col("gain"))
    ratio = delta / greatest(delta, "before")
    return struct(
        zeroifnull(F.sum(delta)).alias("total"), zeroifnull(F.max(ratio)).alias("ratio")
    )


def _residual_bounds(
    stats_by_signal: dict[str, dict[str, float]], damping: float
) -> tuple[Column, float]:
    """Return residual upper bounds for reached nodes, given their ``gain``, and for nodes not yet reached."""
    round_decay = damping**_ROUND_STEPS
    bounds = []
    unreached_bound = 0.0
    for signal, stats in stats_by_signal.items():
        global_bound = stats["total"] * round_decay / (1 - round_decay)
        ratio = stats["ratio"]
        if ratio < 1:
            bound = least(lit(global_bound), col("gain") * (ratio / (1 - ratio)))
        else:
            bound = lit(global_bound)
            unreached_bound = max(unreached_bound, global_bound)
        bounds.append(when(col("signal") == signal, bound))
    return coalesce(*bounds), unreached_bound
