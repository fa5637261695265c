"""Connected components of nodes linked transitively by shared tokens.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The iteration count grows logarithmically with path length,
the edge count never increases, and no step collects a node's neighbours in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.operators.frames import union_by_name
from chronomart.operators.joins import join_dimension
from chronomart.storage.scratch import Materialiser, materialise, workspace


def connected_components(node_tokens: DataFrame) -> DataFrame:
    """Given (`node`, `token`) rows, return each `node` with its smallest connected node as `component`.

    Nodes that share a token are connected; null tokens create no edges.
    """
    non_null_tokens = node_tokens.filter(F.col("token").isNotNull())
    min_node_per_token = non_null_tokens.groupBy("token").agg(
        F.min("node").alias("parent")
    )
    with workspace(node_tokens.sparkSession, "component-passes") as checkpoint:
        edges = join_dimension(non_null_tokens, min_node_per_token, "token").select(
            "node", "parent"
        )
        components = materialise(merge_linked_nodes(edges, checkpoint), "components")
    singletons = node_tokens.select("node", F.col("node").alias("component"))
    return (
        union_by_name([singletons, components])
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )


def merge_linked_nodes(edge_list: DataFrame, checkpoint: Materialiser) -> DataFrame:
    """Return each non-root `node` in the two-column `edge_list` with its smallest connected node as `component`.

    `checkpoint` truncates the lineage after each iteration. The result is valid only while its workspace exists.
    """
    endpoints = edge_list.toDF("one", "other")
    directed_edges = endpoints.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("parent"),
    )
    edges = checkpoint(_distinct_edges(directed_edges))
    while not _is_star_forest(edges):
        edges = checkpoint(_distinct_edges(_apply_small_star(_large_star(edges))))
    return edges.withColumnRenamed("parent", "component")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges from a `node` to a smaller `parent`."""
    return (
        edges.filter(F.col("parent") < F.col("node"))
        .select("node", "parent")
        .distinct()
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    with_grandparent = join_dimension(
        edges,
        _get_min_parents(edges).withColumnRenamed("node", "parent"),
        "parent",
        "left",
    )
    return with_grandparent.select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return join_dimension(edges, _get_min_parents(edges), "node").select(
        child.alias("node"), F.col("least").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree one, meaning all parents are roots."""
    endpoints = union_by_name(
        [
            edges.select("node", F.lit(True).alias("is_child")),
            edges.select(F.col("parent").alias("node")),
        ]
    )
    degrees = endpoints.groupBy("node").agg(
        F.some("is_child").alias("has_parent"), F.count("*").alias("edges")
    )
    return degrees.filter("has_parent AND edges > 1").isEmpty()
