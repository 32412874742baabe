"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from sshsift.operators.joins import skew_join
from sshsift.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column edge list; the minimum node is the component ID.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Chains shrink geometrically, and the edge count never increases.
    Neighbours are only ever aggregated, so a high-degree node does not overload a single task.
    """
    pairs = edges.toDF("a", "b").filter(col("a") != col("b"))
    links = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    links = materialize(links.distinct(), "links")
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)), "links")
    roots = links.select(col("parent").alias("node"), "parent").distinct()
    return links.unionByName(roots).withColumnRenamed("parent", "component")


def build_group_edges(df: DataFrame, group_cols: list[str], node_col: str) -> DataFrame:
    """Connect each node to its group's minimum node, which avoids generating all pairs."""
    min_nodes = df.groupBy(*group_cols).agg(F.min(node_col).alias("_least"))
    return skew_join(df, min_nodes, group_cols).select(node_col, "_least")


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's parent with that parent's minimum parent, if it has one."""
    grandparents = _min_parents(links).withColumnRenamed("node", "parent")
    return (
        skew_join(links, grandparents, ["parent"], "left")
        .select("node", coalesce("least", "parent").alias("parent"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return (
        skew_join(links, _min_parents(links), ["node"])
        .select(child.alias("node"), col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node with a parent has degree 1."""
    nodes = links.select(posexplode(array("parent", "node")).alias("is_child", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter((col("is_child") == 1) & (col("n") > 1)).isEmpty()
