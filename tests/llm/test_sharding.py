"""Tests for largest differencing (Karmarkar-Karp) partitioning and shard invariants."""

import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from crossfoot.llm.queries import document_shards
from crossfoot.llm.sharding import (
    balance_items,
    partition_by_largest_differencing,
    shard_documents,
)
from tests.llm.corpus import make_documents_df, edge_case_documents, random_text
from tests.support import assert_same_rows, create_df


def compute_partition_loads(weights, assignments, num_partitions):
    loads = Counter()
    for weight, partition in zip(weights, assignments, strict=True):
        loads[partition] += weight
    return [loads[partition] for partition in range(num_partitions)]


def assert_valid_slots_and_groups(rows):
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.size, row.text_crc32].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=40))
def test_two_way_imbalance_matches_reference_differencing(weights):
    remaining = sorted(weights)
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    max_load, min_load = compute_partition_loads(
        weights, partition_by_largest_differencing(weights, 2), 2
    )
    assert max_load - min_load == remaining[0]


def test_differencing_beats_greedy_on_textbook_case():
    weights = [5, 5, 5, 4, 4, 3, 3, 1]
    assert compute_partition_loads(
        weights, partition_by_largest_differencing(weights, 3), 3
    ) == [11, 10, 9]
    assert compute_partition_loads(
        range(4, 9), partition_by_largest_differencing(range(4, 9), 2), 2
    ) == [16, 14]


def test_skewed_weights_are_balanced_across_levels_regardless_of_partitioning(spark):
    rng = random.Random(1)
    weights = [rng.randint(1, 1000) for _ in range(6000)] + [400_000, 250_000, 90_000]
    items_df = create_df(spark, "item long, weight long", enumerate(weights))
    shard_by_item = dict(balance_items(items_df, 6, bundle_items=64).collect())
    loads = compute_partition_loads(
        weights, map(shard_by_item.get, range(len(weights))), 6
    )
    assert max(loads) - min(loads) < 100
    assert (
        dict(balance_items(items_df.repartition(3), 6, bundle_items=64).collect())
        == shard_by_item
    )


def test_handles_edge_case_rows_and_many_duplicates(spark):
    rng = random.Random(2)
    duplicate_text = random_text(rng, 400)
    texts = [random_text(rng, rng.randint(1, 500)) for _ in range(600)] + [
        duplicate_text
    ] * 300
    rows = [*enumerate(texts), *edge_case_documents()]
    actual = shard_documents(
        make_documents_df(spark, rows), 5, bundle_items=40
    ).collect()
    payloads = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in payloads]
    assert_same_rows(
        [(row.doc_id, row.size, row.text_crc32) for row in actual], expected
    )
    assert_valid_slots_and_groups(actual)
    max_load, *other_loads = compute_partition_loads(
        [row.size for row in actual], [row.shard for row in actual], 5
    )
    assert max_load == 300 * (len(duplicate_text) + 8)
    assert max(other_loads) - min(other_loads) < 0.002 * max(other_loads)


def test_fewer_groups_than_shards(spark):
    sharded_df = shard_documents(
        make_documents_df(spark, [(1, "a"), (2, "bb"), (3, "a")]), 24
    )
    assert_same_rows(
        sharded_df.select("doc_id", "shard", "slot"), [(1, 0, 0), (3, 0, 1), (2, 1, 0)]
    )
    assert shard_documents(make_documents_df(spark, []), 24).collect() == []


def test_sample_corpus_shards_are_balanced(spark, sample_dir):
    rows = document_shards(spark, sample_dir).collect()
    assert_valid_slots_and_groups(rows)
    loads = compute_partition_loads(
        [row.size for row in rows], [row.shard for row in rows], 24
    )
    assert max(loads) < 1.005 * min(loads)
