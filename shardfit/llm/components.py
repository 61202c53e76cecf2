"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shardfit.llm.frames import materialize, with_group_aggregates

_SYMMETRIC_EDGES_EXPR = "stack(2, node, other, other, node) AS (node, other)"


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node connected to a smaller node in the two-column ``edge_list``.

    ``component`` is the minimum reachable node. The number of iterations is logarithmic in the
    component size, and a node's neighbours are never collected into a single task.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    while not _is_star_forest(edges := materialize(edges.distinct())):
        # Connect each node's larger neighbours (large-star), then its smaller ones (small-star), to its neighbourhood minimum.
        larger_neighbours = _with_min_neighbour(
            edges.selectExpr(_SYMMETRIC_EDGES_EXPR)
        ).filter("other > node")
        edges = materialize(
            larger_neighbours.selectExpr("other", "least(node, low)").toDF(
                "node", "other"
            )
        )
        edges = (
            _with_min_neighbour(edges)
            .selectExpr("if(other = low, node, other)", "low")
            .toDF("node", "other")
        )
    return edges.toDF("node", "component")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, "node", "other", low=F.min("other"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    node_stats = (
        edges.selectExpr(_SYMMETRIC_EDGES_EXPR)
        .groupBy("node")
        .agg(F.min("other").alias("low"), count("*").alias("n"))
    )
    return node_stats.filter("low < node AND n > 1").count() == 0
