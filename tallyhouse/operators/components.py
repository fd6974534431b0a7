"""Connected components computed with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from tallyhouse.operators.joins import join_null_safe, with_group_totals
from tallyhouse.sources.scratch import materialize


def connected_components(
    nodes: DataFrame, node_col: str, input_edges: DataFrame, output_col: str
) -> DataFrame:
    """Label each node with the smallest node reachable through ``input_edges`` (columns a, b).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. The number of iterations is
    logarithmic in the longest path, and no step collects a node's neighbours into a single task.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.toDF(node_col, output_col)
    return nodes.join(roots, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lower")
    joined = join_null_safe(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr("high", "coalesce(lower, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its smallest neighbour."""
    annotated = with_group_totals(edges, ["high"], {"lowest": F.min("low")})
    return annotated.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    not_converged = bool_or("is_high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
