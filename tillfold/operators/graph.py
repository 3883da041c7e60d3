"""Graph algorithms implemented as joins and aggregations over edge lists, without collecting adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.functions.numbers import coalesce_zero
from tillfold.operators.joins import join_null_safe
from tillfold.sinks.scratch import WorkingTable, materialize

_STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component. Roots have no row.

    Alternates large-star and small-star steps (Kiveris et al., 2014), so even a long chain converges in a number
    of iterations logarithmic in its length.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    checkpoint = WorkingTable("links")
    directed_edges = checkpoint.replace(
        directed_edges.filter("node <> root").distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = checkpoint.replace(
            _small_star(_large_star(directed_edges)).distinct()
        )
    return directed_edges


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `root` with that node's own smallest root, if it has one."""
    joined = join_null_safe(
        edges, _min_roots(edges).toDF("root", "least"), ["root"], "left"
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and connect its other smaller neighbours to that one."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return join_null_safe(edges, _min_roots(edges), ["node"]).select(
        new_node.alias("node"), F.col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root has exactly one and is not itself a root."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("ends"), F.bool_or(F.col("role") == "node").alias("linked")
    )
    return degrees.filter("linked AND ends > 1").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank on an undirected graph, returning each `node` with its `neighbours` and `score`.

    `nodes` has one row per node; `edges` has one row per edge, with its two endpoints and a weight. Dangling
    nodes distribute their score uniformly. They all share one score, which can be derived from their count,
    so no global aggregation is needed between iterations.
    """
    edges = materialize(edges.toDF("source", "target", "weight"), "links")
    symmetric_edges = edges.union(edges.select("target", "source", "weight"))
    degrees = symmetric_edges.groupBy("source").agg(
        F.count("*").alias("neighbours"), F.sum("weight").alias("total")
    )
    nodes = materialize(
        join_null_safe(nodes.toDF("source"), degrees, ["source"], "left"), "nodes"
    )
    node_count, connected_count = nodes.agg(F.count("*"), F.count("neighbours")).first()
    share = (F.col("weight") / F.col("total")).alias("share")
    transitions = materialize(
        join_null_safe(symmetric_edges, nodes, ["source"]).select(
            "source", "target", share
        ),
        "flows",
    )

    uniform_score = base_score = 1 / max(node_count, 1)
    scores = nodes.select("source", F.lit(uniform_score).alias("score"))
    checkpoint = WorkingTable("scores")
    for step in range(1, iterations + 1):
        base_score = uniform_score * (
            1 - damping + damping * base_score * (node_count - connected_count)
        )
        incoming_score = F.sum(F.col("score") * F.col("share"))
        scores = (
            join_null_safe(transitions, scores, ["source"])
            .groupBy(F.col("target").alias("source"))
            .agg((base_score + damping * incoming_score).alias("score"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0 and step < iterations:
            scores = checkpoint.replace(scores)
    return join_null_safe(nodes, scores, ["source"], "left").select(
        F.col("source").alias("node"),
        coalesce_zero("neighbours").alias("neighbours"),
        F.coalesce("score", F.lit(base_score)).alias("score"),
    )
