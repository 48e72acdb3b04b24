"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from crossfoot.sources.scratch import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node id in its component.

    Each iteration hooks every node to its smallest neighbour, shortcuts it to that neighbour's
    parent, and rewires its other edges to the parents of their endpoints (Liu and Tarjan, 2019).
    The edge count never grows, and even a long path converges in polylogarithmically many
    iterations.

    Args:
        input_edges: Edge list with two columns of node ids.
    """
    src, dst = input_edges.columns
    ordered_cols = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    edges = materialize(
        input_edges.filter(col(src) != col(dst)).select(*ordered_cols).distinct()
    )
    changed = not edges.isEmpty()
    while changed:
        edges = materialize(_hook_and_compress(edges))
        changed = not edges.filter("moved").isEmpty()
    return edges.select("node", "root")


def _hook_and_compress(edges: DataFrame) -> DataFrame:
    parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
    joined_df = edges.join(parents, "node").join(
        parents.toDF("root", "above"), "root", "left"
    )
    new_dst = coalesce("above", "root")
    is_parent_edge = col("root") == col("parent")
    new_src = when(is_parent_edge, col("node")).otherwise(col("parent"))
    return (
        joined_df.filter(new_src != new_dst)
        .groupBy(
            greatest(new_src, new_dst).alias("node"),
            least(new_src, new_dst).alias("root"),
        )
        .agg(F.max(~is_parent_edge | col("above").isNotNull()).alias("moved"))
    )
