"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.storage import materialise
from tillwatch.operators.skew import lookup_join


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`, the smallest reachable id. Roots are omitted.

    Each step aggregates a minimum per node and joins it back, so adjacency lists are never collected. A chain
    of n nodes converges in about log n steps.
    """
    edges = materialise(_canonicalise_edges(pairs))
    while not _is_star_forest(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))))
    return edges.toDF("node", "component")


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    endpoint_cols = edges.columns
    return (
        edges.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("other"),
        )
        .filter("node > other")
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    return lookup_join(
        edges, neighbours.groupBy("node").agg(F.min("other").alias("least")), ["node"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.toDF("other", "node")
    return _canonicalise_edges(
        _with_min_neighbour(reversed_edges, edges).select(
            "other", F.coalesce("least", "node").alias("least")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    members = F.explode(F.array("node", "other")).alias("member")
    return _canonicalise_edges(
        _with_min_neighbour(edges, edges).select(members, "least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("other", "node")).alias("points", "id")
    )
    return (
        not endpoints.groupBy("id")
        .agg(F.expr("count(*) > 1 AND max(points) = 1").alias("open"))
        .filter("open")
        .count()
    )
