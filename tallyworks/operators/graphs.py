"""PageRank and shortest paths on a directed graph of `node` rows and `source`, `target` edges.

Each iteration is one join to the edges and one aggregation. Results are checkpointed to shared storage every
iteration or every few, which truncates the lineage and limits recomputation after an executor is lost.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.skew import SaltedRows, can_broadcast, join_lookup
from tallyworks.workspace import materialize

ITERATIONS_PER_CHECKPOINT = 5
LEVELS_PER_CHECKPOINT = 16

# PageRank prefixes real node IDs so that the empty ID is free for the dangling-node pool.
_POOL, _PREFIX = "", "+"


@contextmanager
def _edge_traversal(
    edges: DataFrame,
) -> Iterator[Callable[[DataFrame, Column], DataFrame]]:
    """Yield a function that joins nodes to their outgoing edges and aggregates by target node.

    The edges are materialized and shuffled at most once, regardless of the number of iterations.
    """
    edges = materialize(edges, "edges")
    salted = (
        None if can_broadcast(edges) else SaltedRows(edges, ["source"], spread="target")
    )

    def propagate(nodes: DataFrame, aggregate: Column) -> DataFrame:
        sources = nodes.withColumnRenamed("node", "source")
        out_edges = (
            salted.join(sources)
            if salted
            else sources.join(F.broadcast(edges), "source")
        )
        return (
            out_edges.groupBy("target")
            .agg(aggregate)
            .withColumnRenamed("target", "node")
        )

    if salted:
        salted.persist()
    try:
        yield propagate
    finally:
        if salted:
            salted.unpersist()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's PageRank `score` over a fixed number of iterations, starting from uniform scores.

    A node distributes its score over its outgoing edges, weighted by `share`. A dangling node (one with no outgoing
    edges) distributes it uniformly over all nodes.
    """
    node_flags = nodes.select("node", F.lit(True).alias("dead_end")).union(
        edges.select("source", F.lit(False))
    )
    nodes = materialize(
        node_flags.groupBy("node").agg(F.bool_and("dead_end").alias("dead_end")),
        "nodes",
    )
    num_nodes, num_dangling = nodes.agg(F.count("*"), F.count_if("dead_end")).first()
    if not num_nodes:
        return nodes.select("node", F.lit(0.0).alias("score"))

    pool = nodes.sparkSession.range(1, numPartitions=1).select(
        F.lit(_POOL), F.lit(num_dangling / num_nodes)
    )
    scores = nodes.select(
        _add_prefix("node"), F.lit(1 / num_nodes).alias("score")
    ).union(pool)
    teleport = F.when(F.col("source") == _POOL, 1 - damping).otherwise(0.0)
    new_score = F.sum(F.col("share") * (damping * F.col("score") + teleport)).alias(
        "score"
    )
    with _edge_traversal(
        _add_dangling_pool(edges, nodes.where("dead_end"), scores)
    ) as propagate:
        for iteration in range(1, iterations + 1):
            scores = propagate(scores, new_score)
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores, "scores")
    return scores.where(F.col("node") != _POOL).withColumn(
        "node", F.substr("node", F.lit(len(_PREFIX) + 1))
    )


def _add_prefix(name: str) -> Column:
    return F.concat(F.lit(_PREFIX), name).alias(name)


def _add_dangling_pool(
    edges: DataFrame, dangling_nodes: DataFrame, initial_scores: DataFrame
) -> DataFrame:
    """Add a pool node that tracks the total score of dangling nodes, avoiding an extra aggregation per iteration.

    The pool receives a copy of every contribution to a dangling node and redistributes its score uniformly.
    """
    to_dangling = join_lookup(
        edges,
        dangling_nodes.select(F.col("node").alias("target")),
        ["target"],
        spread="source",
    )
    return (
        edges.select(_add_prefix("source"), _add_prefix("target"), "share")
        .union(to_dangling.groupBy(_add_prefix("source"), F.lit(_POOL)).sum("share"))
        .union(initial_scores.select(F.lit(_POOL), "node", "score"))
    )


def shortest_path_lengths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node reachable from `start_nodes`, with its minimum hop count as `depth`.

    Breadth-first search expands only the frontier, so each node and edge is visited once regardless of graph depth.
    """
    frontier = materialize(
        start_nodes.select("node", F.lit(0).alias("depth")), "frontier"
    )
    visited = frontier
    with _edge_traversal(edges.select("source", "target")) as propagate:
        for depth in count(1):
            neighbours = propagate(frontier, (F.min("depth") + 1).alias("depth"))
            excluded = visited
            if not can_broadcast(visited):
                # Semi-join first so that a small frontier can be matched without shuffling all visited nodes.
                neighbours = materialize(neighbours, "onward")
                excluded = visited.join(neighbours, "node", "left_semi")
            frontier = materialize(
                neighbours.join(excluded, "node", "left_anti"), "frontier"
            )
            if frontier.isEmpty():
                return visited
            visited = visited.union(frontier)
            if depth % LEVELS_PER_CHECKPOINT == 0:
                visited = materialize(visited, "distances")
