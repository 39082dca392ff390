"""Connected components of nodes linked by shared key values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import Scratch


def find_connected_components(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Group the nodes in ``node_col`` that share a ``key_col`` value, directly or transitively.

    Returns ``node_col`` and ``root``, the smallest node in the component, for every non-root node.
    Each node is linked only to the smallest node with the same key, so the number of edges per key
    is linear rather than quadratic in the number of nodes.
    """
    node_keys = df.select(col(node_col).alias("child"), key_col).dropna()
    min_nodes = node_keys.groupBy(key_col).agg(F.min("child").alias("parent"))
    edges = skew_aware_join(node_keys, min_nodes, key_col, "inner").filter(
        "child != parent"
    )
    return resolve_component_roots(edges, Scratch(df.sparkSession)).toDF(
        node_col, "root"
    )


def resolve_component_roots(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``child`` to a single ``parent``, the smallest node in its connected component.

    Edges must point from the larger node to the smaller one. They are rewired by alternating
    large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014), which never increase the edge count and flatten a chain in a logarithmic number of
    iterations. Only the last iteration's output is retained in ``scratch``.
    """
    edges = scratch.keep(edges.select("child", "parent").distinct())
    while not _is_flat(edges):
        previous_edges = edges
        edges = scratch.keep(_small_star(_large_star(edges)))
        scratch.discard(previous_edges)
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's smallest parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("child", "parent")
    joined = skew_aware_join(edges, grandparents, "parent")
    return joined.select("child", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = expr("if(parent = lowest, child, parent)")
    joined = skew_aware_join(edges, _min_parents(edges), "child", "inner")
    return joined.select(child.alias("child"), col("lowest").alias("parent")).distinct()


def _is_flat(edges: DataFrame) -> bool:
    """Return whether every child appears in exactly one edge, meaning all parents are roots."""
    endpoints = edges.unpivot([], ["child", "parent"], "role", "node")
    nodes = endpoints.groupBy("node").agg(
        expr("count(*) > 1 AND any(role = 'child')").alias("inner")
    )
    return nodes.filter(col("inner")).isEmpty()
