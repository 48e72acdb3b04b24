"""Test the Jaccard join against brute force, along with its R-tree and connected components."""

import random
import re
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from crossfoot.llm.components import find_connected_components
from crossfoot.llm.frames import deal_into_parts
from crossfoot.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from crossfoot.llm.queries import near_duplicates
from crossfoot.llm.rtree import RTree
from crossfoot.llm.tables import read_corpus_table
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    smallest_id,
    with_extra_columns,
    random_words,
)
from tests.support import assert_same_rows, create_df

TINY_PARTITION_LIMITS = {"groups": 16, "page_values": 600, "slab_bytes": 20_000}


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def all_links(shingle_sets, threshold_pct):
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            overlap = len(a & b)
            if 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
                yield i, j


def expected_groups(rows, width, threshold_pct):
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for left, right in all_links(shingle_sets, threshold_pct):
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for i in merged:
                components[i] = merged
    return [
        (
            doc_id,
            len(doc_shingles),
            smallest_id(rows[i][0] for i in members),
            len(members),
        )
        for (doc_id, _), doc_shingles, members in zip(rows, shingle_sets, components)
    ]


def make_near_duplicate_corpus(seed):
    """Build near duplicates around the threshold, a transitive chain, templates and exact copies."""
    rng = random.Random(seed)

    def apply_random_edits(tokens, num_edits):
        tokens = list(tokens)
        for word in random_words(rng, num_edits):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + rng.randint(0, 1)] = [word]
        return tokens

    token_lists = [random_words(rng, rng.randint(1, 60)) for _ in range(40)]
    for size in (2, 2, 3, 5, 8, 60):
        base = random_words(rng, rng.randint(60, 140))
        token_lists += [
            apply_random_edits(base, rng.randint(0, 3)) for _ in range(size)
        ]
    chain_tokens = random_words(rng, 400)
    template = random_words(rng, 80)
    token_lists += [chain_tokens[start : start + 100] for start in range(0, 300, 6)]
    token_lists += [template + random_words(rng, rng.randint(4, 22)) for _ in range(40)]
    token_lists += [random_words(rng, 50)] * 120
    token_lists += [rng.choices(["a", "b"], k=rng.randint(3, 40)) for _ in range(60)]
    rng.shuffle(token_lists)
    return [(doc_id, " ".join(tokens)) for doc_id, tokens in enumerate(token_lists)]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(4, 85, **TINY_PARTITION_LIMITS),
        JaccardJoinConfig(5, 80, **TINY_PARTITION_LIMITS),
    ],
)
def test_groups_match_brute_force(spark, join):
    rows = make_near_duplicate_corpus(join.percent) + edge_case_documents()
    groups = find_near_duplicate_groups(make_documents_df(spark, rows), join)
    actual = groups.select("doc_id", "n_shingles", "component_id", "group_size")
    assert_same_rows(actual, expected_groups(rows, join.shingle_words, join.percent))


def test_pairs_and_members_cover_each_similar_pair_once(spark):
    rows = make_near_duplicate_corpus(1)
    edges, members = find_similar_pairs(
        make_documents_df(spark, rows), JaccardJoinConfig(**TINY_PARTITION_LIMITS)
    )
    ids_by_set = defaultdict(list)
    for member in members.collect():
        ids_by_set[member.set_id].append(member.doc_id)
    shingle_sets = [shingles(text, 5) for _, text in rows]
    pairs = [
        pair for doc_ids in ids_by_set.values() for pair in combinations(doc_ids, 2)
    ]
    for left_set_id, right_set_id, similarity in edges.collect():
        a = shingle_sets[ids_by_set[left_set_id][0]]
        b = shingle_sets[ids_by_set[right_set_id][0]]
        assert similarity == len(a & b) / len(a | b)
        pairs += [
            (left, right)
            for left in ids_by_set[left_set_id]
            for right in ids_by_set[right_set_id]
        ]
    assert_same_rows(map(sorted, pairs), all_links(shingle_sets, 80))


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    tokens = [f"w{i}" for i in range(14)]
    unique_rows = [
        (1, " ".join(tokens[:12])),
        (3, " ".join(tokens[3:])),
        (4, ""),
        (5, ""),
        (6, None),
    ]
    duplicate_rows = [
        unique_rows[0],
        (2, "\n".join(tokens).upper()),
        (None, " ".join(tokens)),
    ]
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, duplicate_rows + unique_rows)),
        with_extra_columns(unique_rows),
    )


def test_heavily_duplicated_rows_are_shingled_once_and_fully_counted(
    spark, monkeypatch
):
    partition_sizes = []

    def record_partition_sizes(*args):
        partitioned_df, partitions = deal_into_parts(*args)
        partition_sizes.extend(
            size for _, size in partitioned_df.groupBy("part").count().collect()
        )
        return partitioned_df, partitions

    monkeypatch.setattr(
        "crossfoot.llm.shingle_sets.deal_into_parts", record_partition_sizes
    )
    monkeypatch.setattr("crossfoot.operators.tasks._MAX_TASKS", 2)
    text, other_text = (
        " ".join(random_words(random.Random(seed), 80)) for seed in (1, 2)
    )
    rows = [(None, text), (5, other_text), (None, None)] * 400
    rows += [
        (1, f"{text} more"),
        (2, text),
        (5, "short"),
        (7, other_text),
        (7, other_text),
    ]
    groups = find_near_duplicate_groups(
        make_documents_df(spark, rows), JaccardJoinConfig(**TINY_PARTITION_LIMITS)
    )
    actual = groups.select("doc_id", "n_shingles", "component_id", "group_size")
    assert_same_rows(actual, expected_groups(rows, 5, 80))
    assert sum(partition_sizes) == 3 + 5


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(near_duplicates(spark, sample_dir), expected_groups(rows, 4, 85))


@pytest.mark.parametrize("size", [0, 1, 8, 9, 700])
def test_rtree_matches_full_scan_with_fewer_comparisons(size):
    rng = np.random.default_rng(size)
    points = rng.integers(0, 100, (size, 3))
    queries = rng.integers(0, 100, (20, 3))
    comparison_counts = []

    def is_within_range(query_points, low, high):
        comparison_counts.append(len(query_points))
        return ((low - 9 <= query_points) & (query_points <= high + 9)).all(axis=1)

    actual = zip(*RTree(points).search(queries, is_within_range))
    assert_same_rows(
        actual, np.argwhere((abs(queries[:, None] - points) <= 9).all(axis=2))
    )
    assert sum(comparison_counts) <= len(queries) * (12 + size / 4)


def test_chain_and_star_components_use_smallest_node_as_root(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (7, 7),
        (5000, 5000),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in range(1001, 1200)
    ]
    roots = find_connected_components(create_df(spark, "a long, b long", edges))
    assert_same_rows(roots, [*expected, (2000, 1000)])
