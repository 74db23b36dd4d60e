"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in path length, and the number of edges never grows. The root of a
large component is a hot key, so the joins are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.joins import salted_join
from meterhouse.operators.staging import stage


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_roots, ["root"], "left", spread_by="node")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, probe: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_roots = _min_root_per_node(edges)
    joined = salted_join(
        edges, min_roots, ["node"], "inner", spread_by="root", probe=probe
    )
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node, "lowest").toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one root and is not itself a root."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter("side = 0 AND links > 1").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges `a` < `b`, map each `node` to its `root`, the smallest id in its component.

    Roots have no row of their own. Runs until convergence, with no iteration limit.
    """
    edges = stage(pairs.selectExpr("b AS node", "a AS root"))
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges), probe=edges))
    return edges
