"""Connected components of a graph in which nodes are connected by shared links."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from crossfoot.operators.groups import annotate, find_hot_groups
from crossfoot.operators.tasks import apply_to_group_batches
from crossfoot.sources.scratch import checkpoint, materialize


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label every node with its connected component, with no limit on path length.

    Regular regions are solved by union-find within tasks, after a single shuffle. A hot region is
    first reduced by randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges
    into a neighbour, so each pass is expected to remove a constant fraction of the nodes.

    Args:
        memberships: Non-null string columns ``region``, ``node`` and ``link``. Nodes that share a
            link are connected. Each node and each link must belong to a single region.

    Returns:
        One row per ``node``, with an arbitrary node of the same component as ``component``.
    """
    return _label_components(materialize(memberships), depth=0)


def _label_components(memberships: DataFrame, depth: int) -> DataFrame:
    is_hot = find_hot_groups(memberships, ["region"])
    regular_df = memberships if is_hot is None else memberships.filter(~is_hot)
    labelled_df = apply_to_group_batches(
        regular_df, ["region"], _union_find, "node string, component string"
    )
    if is_hot is None:
        return labelled_df

    leaders_df = _assign_leaders(memberships.filter(is_hot), seed=depth)
    contracted_df = leaders_df.filter("shared").select(
        "region", col("leader").alias("node"), "link"
    )
    leader_labels_df = _label_components(
        materialize(contracted_df.distinct()), depth + 1
    ).toDF("leader", "component")
    node_labels_df = (
        leaders_df.select("node", "leader")
        .distinct()
        .join(leader_labels_df, "leader", "left")
    )
    # A leader with no shared link already represents its entire component.
    component = coalesce("component", "leader").alias("component")
    return labelled_df.union(materialize(node_labels_df.select("node", component)))


def _assign_leaders(memberships: DataFrame, seed: int) -> DataFrame:
    """Add ``leader``, the node with the lowest seeded hash among a node and its neighbours.

    ``shared`` is true if the link connects multiple nodes; other links can be dropped.
    """

    def min_by_hash_sql(column: str) -> str:
        return f"min_by({column}, struct(xxhash64({seed}, {column}), {column}))"

    by_link_df = annotate(
        memberships, ["link"], link_leader=min_by_hash_sql("node"), members="count(1)"
    )
    by_node_df = annotate(
        checkpoint(by_link_df), ["node"], leader=min_by_hash_sql("link_leader")
    )
    is_shared = (col("members") > 1).alias("shared")
    return materialize(by_node_df.select("region", "node", "link", "leader", is_shared))


def _union_find(memberships: pa.Table) -> pa.Table:
    nodes = memberships["node"].combine_chunks().dictionary_encode()
    links = memberships["link"].combine_chunks().dictionary_encode()
    parent = list(range(len(nodes.dictionary)))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    first_node_by_link: dict[int, int] = {}
    for node, link in zip(
        nodes.indices.to_numpy().tolist(), links.indices.to_numpy().tolist()
    ):
        parent[find_root(node)] = find_root(first_node_by_link.setdefault(link, node))
    components = nodes.dictionary.take([find_root(node) for node in range(len(parent))])
    return pa.table({"node": nodes.dictionary, "component": components})
