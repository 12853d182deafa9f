"""Distributed connected components for graphs of any size, using iterative joins.

Each node takes its smallest neighbour as its parent. One step of pointer jumping follows, and all
other edges are relabelled with the parents of their endpoints (Liu and Tarjan, "Simple Concurrent
Connected Components Algorithms"). The edge count never grows, and long chains halve each iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally.distributed.joins import join_lookup_table
from tracktally.storage.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), return each node's `id` and `component`, the smallest reachable id.

    The smallest node of each component is omitted. Every iteration is materialised to shared
    storage, and the edges of a high-degree node are never gathered in a single task.
    """
    edges_df = _orient_edges(edges_df)
    while True:
        parents_df = materialize(edges_df.groupBy("a").agg(F.min("b").alias("parent")))
        relabelled_df = materialize(_relabel_edges(edges_df, parents_df))
        if not relabelled_df.filter("changed").count():
            return parents_df.toDF("id", "component")
        edges_df = relabelled_df.select("a", "b")


def _orient_edges(edges_df: DataFrame, *extra_cols: str) -> DataFrame:
    larger = F.greatest("a", "b").alias("a")
    smaller = F.least("a", "b").alias("b")
    return edges_df.filter("a != b").select(larger, smaller, *extra_cols)


def _relabel_edges(edges_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    n_parents = parents_df.count()
    joined_df = join_lookup_table(
        edges_df, parents_df.toDF("b", "above_b"), ["b"], at_most=n_parents
    )
    joined_df = join_lookup_table(
        joined_df, parents_df.toDF("a", "above_a"), ["a"], at_most=n_parents
    )
    is_parent_edge = F.col("b") == F.col("above_a")
    relabelled_df = joined_df.select(
        F.when(is_parent_edge, F.col("a")).otherwise(F.col("above_a")).alias("a"),
        F.coalesce("above_b", "b").alias("b"),
        (~is_parent_edge | F.col("above_b").isNotNull()).alias("changed"),
    )
    return _orient_edges(relabelled_df, "changed")
