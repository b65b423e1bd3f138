"""Connected components using alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.joins import lookup_join
from termweave.sources.workspace import materialize_with_metrics, release


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component, given (``node``, ``other_node``) edges.

    The root is the smallest node and has no row of its own. The number of iterations is logarithmic
    in the path length, the edge count never grows, and no node's neighbours are collected in a
    single task. Every update lowers an endpoint, so the edges have converged once their sum stops changing.
    """
    edges, metrics = _written(
        input_edges.where("node != other_node").selectExpr(
            "greatest(node, other_node) AS high", "least(node, other_node) AS low"
        )
    )
    previous_sum = None
    while metrics["edge_sum"] != previous_sum:
        previous_edges = edges
        previous_sum = metrics["edge_sum"]
        n_edges = metrics["n_edges"]
        edges, metrics = _written(
            _small_star(_large_star(previous_edges, n_edges), n_edges)
        )
        release(previous_edges)
    return edges.toDF("node", "root")


def _written(edges: DataFrame) -> tuple[DataFrame, dict[str, Any]]:
    return materialize_with_metrics(
        edges, n_edges="count(*)", edge_sum="sum(CAST(high AS decimal(28, 0)) + low)"
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Replace the lower endpoint of each edge with its smallest lower neighbour, if it has one."""
    min_neighbours = _find_min_neighbours(edges).toDF("low", "lowest")
    return lookup_join(edges, min_neighbours, ["low"], n_edges, "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    joined = lookup_join(edges, _find_min_neighbours(edges), ["high"], n_edges)
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
