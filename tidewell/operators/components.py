"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step halves path lengths, the
number of edges never grows, and no node's adjacency list is ever collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.joins import join_lookup
from tidewell.session import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node connected to another; the component id is its minimum node.

    ``pairs`` has two columns of the same orderable type. Edge direction, duplicates and self-loops are ignored.
    """
    left, right = pairs.columns
    edges = pairs.select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    )
    edges = materialize(edges.filter("high <> low").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")), "edges"
        )
    roots = edges.selectExpr("low as node", "low as component").distinct()
    return edges.toDF("node", "component").union(roots)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    minima = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, minima, ["low"], ["high"], "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_lookup(edges, _min_neighbours(edges), ["high"], ["low"])
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf connected to exactly one root."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) as (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter("points = 1 and degree > 1").isEmpty()
