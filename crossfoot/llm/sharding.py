"""Balance shards by byte size using the Karmarkar-Karp largest differencing method.

The algorithm is sequential, so it is applied hierarchically. Items are hash-partitioned into
bundles, and each bundle is split into one subset (``lot``) per shard. The lots become the
indivisible items of the next level, until few enough remain for a single task. An oversized item
gets its own lot and is balanced at a higher level. Two bundles per level pass through unmerged, so
that higher levels still have small items with which to correct any remaining imbalance.
"""

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, pmod, sha2, unhex, xxhash64

from crossfoot.llm.frames import lookup, add_row_ids, select_texts
from crossfoot.llm.tasks import register_pickle_by_value
from crossfoot.operators.groups import RowNumberSpec, number_rows, repartition_by_key
from crossfoot.sources.scratch import materialize

# Size of the length prefix stored with each row's text in a shard.
ROW_OVERHEAD_BYTES = 8

_UNMERGED_BUNDLES = 2
_FINAL_BUNDLES = 4


def partition_by_largest_differencing(
    weights: Sequence[int], num_parts: int
) -> list[int]:
    """Assign each weight to one of ``num_parts`` parts, numbered by descending total weight.

    Each weight starts as its own partial partition. The two with the largest spread are repeatedly
    merged, pairing the heaviest part with the lightest, until one remains.
    """
    # Each partial partition lists its non-empty parts as (weight, members), heaviest first.
    heap = [(-weight, item, [(weight, [item])]) for item, weight in enumerate(weights)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, parts), (_, _, other_parts) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        num_empty = num_parts - len(parts)
        for i, (weight, members) in enumerate(other_parts[num_empty:], start=1):
            target_weight, target_members = parts[-i]
            smaller, larger = sorted((target_members, members), key=len)
            larger.extend(smaller)
            parts[-i] = (target_weight + weight, larger)
        parts = sorted(parts + other_parts[:num_empty], reverse=True)
        min_weight = parts[-1][0] if len(parts) == num_parts else 0
        heapq.heappush(heap, (min_weight - parts[0][0], tiebreaker, parts))
    assignments = [0] * len(weights)
    for part_id, (_, members) in enumerate(heap[0][2] if heap else ()):
        for item in members:
            assignments[item] = part_id
    return assignments


def balance_items(
    items: DataFrame, num_shards: int, bundle_items: int = 4096
) -> DataFrame:
    """Assign distinct, non-null ``item`` keys to a ``shard``, balancing the total ``weight``.

    Each task holds at most about four bundles. The result does not depend on the input partitioning.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    register_pickle_by_value()
    return _balance_recursively(
        items, num_shards, max(bundle_items, 8 * num_shards), level=0
    )


def shard_documents(
    docs: DataFrame, num_shards: int, bundle_items: int = 4096
) -> DataFrame:
    """Assign each row to a shard, co-locating identical texts and balancing shards by byte size.

    Null texts are treated as empty. A group of identical texts larger than the target shard size
    gets its own shard. If there are fewer groups than shards, the trailing shards are empty.

    Returns:
        ``doc_id``, ``text_hash``, the row's ``size`` in bytes, ``text_crc32``, ``shard``, and
        ``slot``, the row's zero-based position within the shard in ID order.
    """
    text_bytes = col("text").cast("binary")
    rows = add_row_ids(
        select_texts(docs).select(
            "doc_id",
            "text_hash",
            (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            unhex(sha2(text_bytes, 256)).alias("item"),
        )
    )
    groups = rows.groupBy("item").agg(F.sum("size").alias("weight"))
    sharded = lookup(
        rows, balance_items(groups, num_shards, bundle_items), "item"
    ).drop("item")
    numbered = number_rows(
        sharded, RowNumberSpec("slot", ("doc_id", "text_hash", "row")), ["shard"]
    )
    return numbered.withColumn("slot", col("slot") - 1).drop("row")


def _balance_recursively(
    items: DataFrame, num_shards: int, bundle_items: int, level: int
) -> DataFrame:
    items = materialize(items.select("item", col("weight").cast("long")))
    key_type = items.schema["item"].dataType.simpleString()
    schema = f"item {key_type}, weight long, shard int, lot {key_type}"

    def partition_bundle(bundle: pa.Table) -> pa.Table:
        """Split a bundle into balanced lots, each identified by the key of its first item."""
        bundle = bundle.select(["item", "weight"]).sort_by("item")
        part_ids = partition_by_largest_differencing(
            bundle["weight"].to_pylist(), num_shards
        )
        first_indices: dict[int, int] = {}
        lot_keys = bundle["item"].take(
            [first_indices.setdefault(part_id, i) for i, part_id in enumerate(part_ids)]
        )
        return bundle.append_column(
            "shard", pa.array(part_ids, pa.int32())
        ).append_column("lot", lot_keys)

    num_bundles = math.ceil(items.count() / bundle_items)
    if num_bundles <= _FINAL_BUNDLES:
        single_bundle = items.withColumn("bundle", lit(0)).groupBy("bundle")
        return single_bundle.applyInArrow(partition_bundle, schema).select(
            "item", "shard"
        )

    bundled = items.withColumn(
        "bundle", pmod(xxhash64(lit(level), "item"), lit(num_bundles))
    )
    is_passthrough = col("bundle") < _UNMERGED_BUNDLES
    by_bundle = repartition_by_key(bundled.filter(~is_passthrough), ["bundle"]).groupBy(
        "bundle"
    )
    merged = by_bundle.applyInArrow(partition_bundle, schema).select(
        "item", "weight", "lot"
    )
    item_lots = materialize(
        merged.union(bundled.filter(is_passthrough).select("item", "weight", "item"))
    )
    lot_weights = item_lots.groupBy(col("lot").alias("item")).agg(
        F.sum("weight").alias("weight")
    )
    lot_shards = _balance_recursively(
        lot_weights, num_shards, bundle_items, level + 1
    ).withColumnRenamed("item", "lot")
    return lookup(item_lots, lot_shards, "lot").select("item", "shard")
