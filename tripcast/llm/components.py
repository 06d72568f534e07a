"""Distributed connected components, computed without collecting the graph to the driver."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from tripcast.operators.joins import salted_left_join
from tripcast.sources.workspace import WorkingTable


def reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with an edge from every other node to its smallest node."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Point each node at its grandparent, and move all other edges to their endpoints' parents.

    A node's parent is the smallest node it has an edge to. ``moved`` flags the edges that changed.
    """
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    joined_df = salted_left_join(edges, parents, ["node"])
    joined_df = salted_left_join(
        joined_df, parents.toDF("root", "above"), ["root"], same_keys=edges
    )
    is_parent_edge = col("root") == col("parent")
    endpoints = when(is_parent_edge, col("node")).otherwise(col("parent")), coalesce(
        "above", "root"
    )
    return (
        joined_df.filter(endpoints[0] != endpoints[1])
        .groupBy(greatest(*endpoints).alias("node"), least(*endpoints).alias("root"))
        .agg(bool_or(~is_parent_edge | col("above").isNotNull()).alias("moved"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two node columns. Uses the connect, shortcut and alter algorithm of Liu and Tarjan
    (2019), which converges in a polylogarithmic number of iterations even on chains. Each iteration
    is materialized in the shared directory.
    """
    non_loop_edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    table = WorkingTable(edges)
    table.replace(
        non_loop_edges.selectExpr(
            "greatest(*) AS node", "least(*) AS root", "true AS moved"
        )
    )
    while not table.rows.filter("moved").isEmpty():
        table.replace(_contract_edges(table.rows.drop("moved")))
    return table.rows.drop("moved")
