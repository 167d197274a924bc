"""Graph algorithms over cliques: rows whose ``members`` array lists mutually adjacent nodes.

Every iteration ends in a reliable checkpoint, so plans stay short and a lost executor costs at most one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import joins
from tillroll.storage.scratch import materialize

_PASSES_BY_ID = 3


def connected_components(cliques: DataFrame) -> DataFrame:
    """Label each non-isolated node ``id`` with its ``component``, the id of a representative node.

    Uses randomised contraction (Bögeholz et al. 2020): each node merges into the minimum of its neighbourhood, under
    an ordering that is rehashed every iteration. The graph shrinks by a constant factor each time, even if it is one
    long chain. The first iterations order by id instead, which contracts a star at once if callers give hubs small ids.
    """
    edges = cliques.select(
        F.array_min("members").alias("id"), F.explode("members").alias("neighbour")
    )
    edges = materialize(edges.filter(F.col("id") != F.col("neighbour")))
    merges = [_find_merge_targets(edges, 0)]
    while not (edges := _contract_edges(edges, merges[-1])).isEmpty():
        merges.append(_find_merge_targets(edges, len(merges)))

    def compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
        next_targets = later.toDF("component", "onward")
        component = F.coalesce("onward", "component")
        return earlier.join(next_targets, "component", "left").select(
            "id", component.alias("component")
        )

    return reduce(compose_merges, reversed(merges))


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(node_col: str):
        return (
            F.col(node_col)
            if iteration < _PASSES_BY_ID
            else F.xxhash64(node_col, F.lit(iteration))
        )

    min_endpoint = F.when(
        sort_key("id") < sort_key("neighbour"), F.col("id")
    ).otherwise(F.col("neighbour"))
    candidates = edges.select(
        F.explode(F.array("id", "neighbour")).alias("id"), min_endpoint.alias("first")
    )
    return materialize(
        candidates.groupBy("id").agg(
            F.min_by("first", sort_key("first")).alias("component")
        )
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the edges between merged nodes. Join inputs are materialized, so Spark can split skewed partitions."""
    return materialize(
        edges.join(merges.toDF("id", "one"), "id")
        .join(merges.toDF("neighbour", "other"), "neighbour")
        .filter(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("id"),
            F.greatest("one", "other").alias("neighbour"),
        )
        .distinct()
    )


def find_nearest_sources(cliques: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``hops`` to the nearest ``source`` for each other node reachable from ``sources`` (``id``, ``source``).

    Ties are broken by the smallest ``source``. This is a breadth-first search with no depth limit.
    The cliques are materialized once, and each hop materializes only newly visited nodes: the graph is undirected, so
    a neighbour of the frontier is unvisited unless it is in the frontier or the previous level.
    """
    adjacency = materialize(cliques.select(F.explode("members").alias("id"), "members"))
    levels = [materialize(sources.select("id", F.lit(0).alias("hops"), "source"))]
    while frontier_bytes := joins.estimate_size_bytes(levels[-1]):
        frontier = (
            F.broadcast(levels[-1])
            if frontier_bytes <= joins.BROADCAST_BYTES
            else levels[-1]
        )
        neighbours = adjacency.join(frontier, "id").select(
            F.explode("members"), F.col("hops") + 1, "source"
        )
        reached = reduce(DataFrame.union, [*levels[-2:], neighbours])
        nearest = (
            reached.groupBy("id")
            .agg(F.min(F.struct("hops", "source")).alias("nearest"))
            .select("id", "nearest.*")
        )
        levels.append(materialize(nearest.filter(F.col("hops") == len(levels))))
    return reduce(DataFrame.union, levels).filter(F.col("hops") > 0)
