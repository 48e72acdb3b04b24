"""Greedy one-to-one matching of candidate pairs, lowest cost first."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from crossfoot.operators.groups import find_hot_groups, task_rows
from crossfoot.operators.tasks import apply_to_group_batches, apply_to_parts
from crossfoot.sources.scratch import materialize

_ENDPOINT_COLUMNS = ("left", "right")
_SORT_COLUMNS = ("cost", *_ENDPOINT_COLUMNS)
_PAIR_SCHEMA = "left long, right long"

# A candidate is only three numbers, so this many fit in a task's budget for one ledger line.
_CANDIDATES_PER_ROW = 8


def match_greedily(candidates: DataFrame) -> DataFrame:
    """Select candidates in order of cost and ids, skipping any with an already matched endpoint.

    The result is identical to a single sequential pass. Non-skewed regions are each matched in one
    such pass within a task. Hot regions are split into chunks; each chunk commits only the pairs
    that no other chunk can invalidate, and the rest are deferred to the next iteration.

    Args:
        candidates: Pairs of ``left`` and ``right`` ids, with an integer ``cost`` and a ``region``.
            Pairs that share an endpoint must be in the same region. The DataFrame is read
            multiple times, so its plan should be a plain scan.

    Returns:
        The ``left`` and ``right`` ids of the selected pairs.
    """
    pending_df = candidates.select("region", *_SORT_COLUMNS)
    matched_df = pending_df.select(*_ENDPOINT_COLUMNS).limit(0)
    while (is_hot := find_hot_groups(pending_df, ["region"])) is not None:
        hot_df = pending_df.filter(is_hot)
        new_matches_df = materialize(
            _match_whole_regions(pending_df.filter(~is_hot)).union(
                _match_chunks(hot_df)
            )
        )
        for endpoint in _ENDPOINT_COLUMNS:
            hot_df = hot_df.join(new_matches_df.select(endpoint), endpoint, "left_anti")
        matched_df = matched_df.union(new_matches_df)
        pending_df = materialize(hot_df)
    return matched_df.union(_match_whole_regions(pending_df))


def _match_whole_regions(candidates: DataFrame) -> DataFrame:
    uncontested_df = candidates.withColumn("contested", lit(False))
    return apply_to_group_batches(
        uncontested_df, ["region"], _select_greedy_pairs, _PAIR_SCHEMA
    )


def _match_chunks(candidates: DataFrame) -> DataFrame:
    """Range-partition the candidates into chunks and match each chunk independently.

    A pair is ``contested`` if it shares an endpoint with an earlier-sorting pair in another chunk.
    """
    chunk_size = _CANDIDATES_PER_ROW * task_rows(candidates.sparkSession)
    num_chunks = math.ceil(candidates.count() / chunk_size)
    partitioned_df = candidates.repartitionByRange(
        num_chunks, "region", *_ENDPOINT_COLUMNS
    )
    chunked_df = materialize(
        partitioned_df.select(*_SORT_COLUMNS, spark_partition_id().alias("chunk"))
    )
    sort_key = struct(*_SORT_COLUMNS)
    flagged_df = chunked_df.withColumn("contested", lit(False))
    for endpoint in _ENDPOINT_COLUMNS:
        endpoint_window = Window.partitionBy(endpoint).orderBy("first_turn")
        other_chunks_min_key = when(
            row_number().over(endpoint_window) == 1,
            lead("first_turn").over(endpoint_window),
        ).otherwise(first("first_turn").over(endpoint_window))
        conflicts_df = materialize(
            chunked_df.groupBy(endpoint, "chunk")
            .agg(F.min(sort_key).alias("first_turn"))
            .select(endpoint, "chunk", other_chunks_min_key.alias("rival_turn"))
            .filter(col("rival_turn").isNotNull())
        )
        has_earlier_conflict = coalesce(col("rival_turn") < sort_key, lit(False))
        flagged_df = flagged_df.join(conflicts_df, [endpoint, "chunk"], "left")
        flagged_df = flagged_df.withColumn(
            "contested", col("contested") | has_earlier_conflict
        ).drop("rival_turn")
    return apply_to_parts(
        flagged_df, col("chunk"), num_chunks, _select_greedy_pairs, _PAIR_SCHEMA
    )


def _select_greedy_pairs(candidates: pa.Table) -> pa.Table:
    """Return the pairs that are safe to commit.

    Contested pairs are deferred, as is any later pair that shares an endpoint with a deferred one.
    """
    sorted_candidates = candidates.sort_by(
        [(name, "ascending") for name in _SORT_COLUMNS]
    )
    columns = (
        memoryview(sorted_candidates[name].to_numpy())
        for name in (*_ENDPOINT_COLUMNS, "contested")
    )
    left_to_right: dict[int, int] = {}
    matched_right = set()
    deferred_left = set()
    deferred_right = set()
    for left, right, is_contested in zip(*columns):
        if left in left_to_right or right in matched_right:
            continue
        if is_contested or left in deferred_left or right in deferred_right:
            deferred_left.add(left)
            deferred_right.add(right)
        else:
            left_to_right[left] = right
            matched_right.add(right)
    id_arrays = (
        pa.array(ids, pa.int64())
        for ids in (left_to_right.keys(), left_to_right.values())
    )
    return pa.table(list(id_arrays), names=_ENDPOINT_COLUMNS)
