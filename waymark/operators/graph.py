"""Graph algorithms over edge tables with the columns ``src`` and ``dst``.

Every step is a join or a ``groupBy`` with partial aggregation, so a node with a third of all edges is not a
bottleneck. Every iteration is materialized, so losing an executor recomputes at most one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.text import fill_null
from waymark.operators.lookups import aggregate_per_key
from waymark.operators.maintenance import remap_column
from waymark.runtime import drop_materialized, materialize, materialize_with_metrics


def _materialize_undirected_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the distinct undirected edges, excluding self-loops, and return them with their count."""
    normalized = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    materialized, metrics = materialize_with_metrics(
        normalized.filter("src != dst").distinct(), n_edges=F.count("*")
    )
    return materialized, metrics["n_edges"]


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, component): the node's min-hash neighbour or that neighbour's own, whichever hashes lower."""

    def hash_node(column: str) -> Column:
        return F.xxhash64(column, F.lit(seed))

    neighbours = edges.toDF("node", "other").unionByName(edges.toDF("other", "node"))
    min_neighbours = materialize(
        neighbours.groupBy("node").agg(
            F.min_by("other", hash_node("other")).alias("first")
        )
    )
    two_hops = min_neighbours.join(min_neighbours.toDF("first", "second"), "first")
    representative = F.when(
        hash_node("first") <= hash_node("second"), F.col("first")
    ).otherwise(F.col("second"))
    return two_hops.select("node", representative.alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node connected to another. A component's id is one of its node ids.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each pass merges every node into a nearby
    representative, shrinking the graph by a constant factor. A star graph takes one pass and a path takes
    a logarithmic number. Fully contracted components drop out early.
    """
    edges, n_edges = _materialize_undirected_edges(edges)
    mappings = []
    while n_edges:
        mapping = _choose_representatives(edges, seed=len(mappings))
        mappings.append(mapping)
        contracted, n_edges = _materialize_undirected_edges(
            remap_column(remap_column(edges, "src", mapping), "dst", mapping)
        )
        drop_materialized(edges)
        edges = contracted

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = remap_column(mapping, "component", components)
    return components


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return PageRank as (node, score) after a fixed number of power iterations from uniform scores.

    ``nodes`` is a single-column DataFrame containing both endpoints of every edge. Duplicate edges add
    weight, and a dangling node (one without outgoing edges) distributes its score over all nodes.

    A score is ``base`` plus the contributions from incoming edges. Since scores sum to 1, the base can be
    derived from the total contributions, so dangling and isolated nodes stay out of the iterations.
    """
    nodes = nodes.toDF("node")
    n_nodes = max(nodes.count(), 1)
    weights = edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))
    out_degrees = aggregate_per_key(weights, ["src"], F.sum("weight").alias("outgoing"))
    share = damping * F.col("weight") / F.col("outgoing")
    transitions = weights.join(out_degrees, "src").select(
        F.col("src").alias("node"), "dst", share.alias("share")
    )
    transitions = materialize(transitions)

    base = 1 / n_nodes
    received = nodes.filter(F.lit(False)).withColumn("received", F.lit(0.0))
    for _ in range(iterations):
        contribution = F.col("share") * (base + fill_null("received", 0.0))
        by_destination = transitions.join(received, "node", "left").groupBy(
            F.col("dst").alias("node")
        )
        previous_received = received
        received, metrics = materialize_with_metrics(
            by_destination.agg(F.sum(contribution).alias("received")),
            total=fill_null(F.sum("received"), 0.0),
        )
        drop_materialized(previous_received)
        base = (1 - metrics["total"]) / n_nodes
    score = base + fill_null("received", 0.0)
    return nodes.join(received, "node", "left").select("node", score.alias("score"))
