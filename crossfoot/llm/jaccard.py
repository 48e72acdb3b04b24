"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Shingle sets that could have a match are assigned to bounded-size partitions (the ``page`` column),
with similar sets mostly co-located. Each partition is indexed by an R-tree of count vectors (see
``count_vectors``). Cross-partition matches use prefix filtering: a set probes only the partitions
where one of its rarest shingles is also among another set's rarest. Any two sets that meet the
similarity threshold share such a shingle.

Texts are split on ASCII whitespace and ASCII letters are lowercased. A text shorter than a shingle
forms a single shingle. A null text, or one with no words, has an empty set and matches nothing.
Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from crossfoot.llm.components import find_connected_components
from crossfoot.llm.count_vectors import EDGE_SCHEMA, SCORED_EDGE_SCHEMA, SearchPartition
from crossfoot.llm.frames import (
    deal_into_parts,
    select_unique_documents,
    lookup,
    dedup_sort_key,
)
from crossfoot.llm.shingle_sets import shingle_sets
from crossfoot.operators.groups import repartition_by_key
from crossfoot.sources.scratch import materialize


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Match criteria, plus tuning parameters that affect only speed and memory use.

    Attributes:
        shingle_words: The number of words in a shingle.
        percent: The minimum Jaccard similarity for two sets to match, as a percentage.
        groups: The number of dimensions of a count vector.
        page_values: The target partition size, counted in shingles plus count vector elements.
        slab_bytes: The approximate bytes of text shingled per batch. Increase with executor memory.
    """

    shingle_words: int = 5
    percent: int = 80
    groups: int = 256
    page_values: int = 1 << 18
    slab_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must lie between 1 and 100"
            )


def find_near_duplicate_groups(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Group near-duplicates into connected components without enumerating all similar pairs.

    The first pass probes each partition with its own sets and a few sets from other partitions,
    which fully merges nearly every group. The second pass routes only the sets that still have a
    candidate match in a different component.

    Returns:
        A DataFrame with ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the group's
        smallest id), ``group_size`` (its row count) and ``leads`` (whether the row is the group's
        canonical document). Rows with the same id and text have the same ``leads`` value. A row
        with a null id is canonical only if its group has no non-null id.
    """
    index = _PrefixIndex(docs, config)
    unmerged = index.sets.withColumn("component", col("set_id"))
    initial_edges = index.search(
        unmerged,
        _route_probe_sets(index.entries),
        SearchPartition.merged_components,
        EDGE_SCHEMA,
    )
    merged = _relabel_components(unmerged, initial_edges)

    unresolved_entries = materialize(
        _filter_multi_component_entries(index.entries, merged)
    )
    routes = materialize(
        _route_to_partitions(
            unresolved_entries.filter("travels"),
            unresolved_entries,
            _has_other_components(),
        )
    )
    if not routes.isEmpty():
        unresolved_sets = merged.join(unresolved_entries, "set_id", "left_semi")
        edges = index.search(
            unresolved_sets,
            routes,
            SearchPartition.merged_components,
            EDGE_SCHEMA,
            at_home=False,
        )
        merged = _relabel_components(merged, edges)

    labelled = lookup(
        index.members, merged.select("set_id", "component"), "set_id", "left"
    )
    doc_components = labelled.withColumn("component", coalesce("component", "set_id"))
    groups = doc_components.groupBy("component").agg(
        F.min(dedup_sort_key()).alias("first"), count("*").alias("n")
    )
    canonical = coalesce("first", dedup_sort_key())
    return lookup(doc_components, groups.filter("n > 1"), "component", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        canonical["doc_id"].alias("component_id"),
        coalesce("n", lit(1)).alias("group_size"),
        (canonical == dedup_sort_key()).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all input columns."""
    return select_unique_documents(
        docs, find_near_duplicate_groups(docs, config).filter("leads")
    )


def find_similar_pairs(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all pairs of shingle sets that meet the similarity threshold.

    Use this when group membership is not enough. The number of pairs grows quadratically with the
    number of near-duplicates in a group.

    Returns:
        A tuple of (pairs, members). Pairs has one row per pair, with ``set_id``, a larger
        ``other_set_id`` and their ``similarity``. Members has ``doc_id``, ``text_hash``, ``set_id``
        and ``n_shingles`` for every input row. Documents with the same ``set_id`` are duplicates.
    """
    index = _PrefixIndex(docs, config)
    entries = index.entries.withColumn("component", col("set_id"))
    routes = _route_to_partitions(entries, entries, col("page") < col("host"))
    sets = index.sets.withColumn("component", col("set_id"))
    return (
        index.search(sets, routes, SearchPartition.all_links, SCORED_EDGE_SCHEMA),
        index.members,
    )


class _PrefixIndex:
    """A partitioned prefix index over the documents' shingle sets.

    Attributes:
        members: The mapping from each input row to its shingle set.
        sets: The ``set_id``, ``page`` and ``weight`` of each set that could have a match.
        entries: The prefix shingles that could produce a cross-partition match.
    """

    def __init__(self, docs: DataFrame, config: JaccardJoinConfig) -> None:
        self._join = config
        self.members, self._contents = shingle_sets(
            docs, config.shingle_words, config.percent, config.slab_bytes
        )
        weighted_sets = self._contents.withColumn(
            "weight", F.size("shared") + config.groups
        )
        # Partition by MinHash: two sets share it with a probability of at least their similarity.
        assigned_sets, _ = deal_into_parts(
            weighted_sets,
            array_min("shared"),
            col("weight"),
            col("set_id"),
            config.page_values,
        )
        partitioned_sets = assigned_sets.withColumnRenamed("part", "page")
        self.sets = materialize(partitioned_sets.select("set_id", "page", "weight"))
        self.entries = materialize(
            _filter_cross_partition_entries(
                _build_prefix_entries(partitioned_sets, config.percent)
            )
        )

    def search(
        self,
        sets: DataFrame,
        routes: DataFrame,
        search_fn: Callable[[SearchPartition], pa.Table],
        schema: str,
        at_home: bool = True,
    ) -> DataFrame:
        """Probe each partition's R-tree with the sets routed to it and, if ``at_home``, its own sets.

        A partition with many incoming probes is replicated, and the probes are split across the
        replicas (the ``shift`` column) to bound the weight each one receives.
        """
        routed_sets = materialize(routes.join(sets.drop("page"), "set_id"))
        num_replicas = ceil(F.sum("weight") / self._join.page_values).alias("shifts")
        replica_counts = materialize(routed_sets.groupBy("page").agg(num_replicas))
        replica_ids = explode(sequence(lit(0), coalesce("shifts", lit(1)) - 1))
        local_sets = sets.join(replica_counts, "page", "left" if at_home else "inner")
        build_side = local_sets.withColumn("shift", replica_ids).withColumns(
            {"indexed": lit(True), "searching": (col("shift") == 0) & lit(at_home)}
        )
        assigned_replica = pmod(xxhash64("set_id", "page"), "shifts")
        probe_side = routed_sets.join(replica_counts, "page").withColumns(
            {"shift": assigned_replica, "indexed": lit(False), "searching": lit(True)}
        )
        search_input = build_side.unionByName(probe_side).join(self._contents, "set_id")
        percent = self._join.percent
        groups = self._join.groups
        by_replica = repartition_by_key(search_input, ["page", "shift"]).groupBy(
            "page", "shift"
        )
        return by_replica.applyInArrow(
            lambda table: search_fn(SearchPartition(table, percent, groups)), schema
        )


def _build_prefix_entries(partitioned_sets: DataFrame, percent: int) -> DataFrame:
    """Explode each set's prefix: the shingles that could be the rarest it shares with a match.

    ``reach`` is the positional filter bound: the size of the largest set that could still meet the
    threshold using only the shingles from that position onward.
    """
    size = col("n_shingles")
    n_shared = F.size("shared").cast("long")
    prefix_length = n_shared - ceil(percent * size / 100) + 1
    prefix = posexplode(F.slice("shared", 1, prefix_length.cast("int"))).alias(
        "at", "shingle"
    )
    entries = partitioned_sets.select(
        "set_id", "page", size.alias("size"), n_shared.alias("n_shared"), prefix
    )
    max_match_size = floor(
        (col("n_shared") - col("at")) * (100 + percent) / percent
    ) - col("size")
    return entries.select(
        "shingle", "set_id", "page", "size", max_match_size.alias("reach")
    )


def _size_bound_aggregates() -> list[Column]:
    return [F.min("size").alias("least_size"), F.max("reach").alias("most_reach")]


def _within_size_bounds() -> Column:
    return (col("least_size") <= col("reach")) & (col("size") <= col("most_reach"))


def _filter_cross_partition_entries(entries: DataFrame) -> DataFrame:
    """Keep entries whose shingle occurs in multiple partitions and that pass the size filter."""
    is_cross_partition = (F.min("page") < F.max("page")).alias("on_several")
    shingles = (
        entries.groupBy("shingle")
        .agg(is_cross_partition, *_size_bound_aggregates())
        .filter("on_several")
    )
    return (
        lookup(entries, shingles, "shingle")
        .filter(_within_size_bounds())
        .select(*entries.columns)
    )


def _route_probe_sets(entries: DataFrame) -> DataFrame:
    """Route two sets per shingle to its other partitions: the likeliest to match and a random one."""
    best_candidate = max_by("set_id", struct(col("reach") / col("size"), "set_id"))
    probe_sets = entries.groupBy("shingle").agg(
        array(best_candidate, min_by("set_id", xxhash64("set_id"))).alias("scouts")
    )
    shingle_partitions = entries.select("shingle", "page").distinct()
    routes = lookup(shingle_partitions, probe_sets, "shingle").select(
        explode("scouts").alias("set_id"), "page"
    )
    return routes.distinct().join(entries, ["set_id", "page"], "left_anti")


def _filter_multi_component_entries(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep entries whose shingle occurs in multiple components.

    ``travels`` flags the entries that need routing: those outside the shingle's largest component.
    """
    labelled = materialize(entries.join(sets.select("set_id", "component"), "set_id"))
    largest = max_by("component", struct("count", "component")).alias("largest")
    component_counts = labelled.groupBy("shingle", "component").count()
    multi_component_shingles = (
        component_counts.groupBy("shingle")
        .agg(largest, count("*").alias("n"))
        .filter("n > 1")
    )
    needs_routing = (col("component") != col("largest")).alias("travels")
    return lookup(labelled, multi_component_shingles, "shingle").select(
        *labelled.columns, needs_routing
    )


def _route_to_partitions(
    probe_entries: DataFrame, indexed_entries: DataFrame, condition: Column
) -> DataFrame:
    """Return (``set_id``, ``page``) for each other partition where a probe set could have a match."""
    component_bounds = F.min("component").alias("lowest"), F.max("component").alias(
        "highest"
    )
    partition_stats = indexed_entries.groupBy("shingle", col("page").alias("host")).agg(
        *_size_bound_aggregates(), *component_bounds
    )
    is_candidate = (col("page") != col("host")) & _within_size_bounds()
    candidates = lookup(probe_entries, partition_stats, "shingle").filter(
        is_candidate & condition
    )
    return candidates.select("set_id", col("host").alias("page")).distinct()


def _has_other_components() -> Column:
    return (col("component") != col("lowest")) | (col("component") != col("highest"))


def _relabel_components(sets: DataFrame, edges: DataFrame) -> DataFrame:
    roots = find_connected_components(edges).withColumnRenamed("node", "component")
    joined = sets.join(roots, "component", "left")
    return materialize(
        joined.withColumn("component", coalesce("root", "component")).drop("root")
    )
