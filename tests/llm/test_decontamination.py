"""Test benchmark overlap detection against a brute-force n-gram search."""

import random
import re
from collections import defaultdict

import pytest

from crossfoot.llm import decontamination
from crossfoot.llm.decontamination import drop_contaminated, find_contamination
from crossfoot.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    with_extra_columns,
    random_words,
)
from tests.support import assert_matches_sql, assert_same_rows, create_df

ITEMS_SCHEMA = "item_id long, text string"


def split(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def expected_overlap(rows, items, length):
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = split(text)
        for start in range(max(len(tokens) - length + 1, bool(tokens))):
            ids_by_ngram[tokens[start : start + length]].add(item_id)
    for doc_id, text in rows:
        tokens = split(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, ids_by_ngram)):
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ids_by_ngram[tokens[start : start + size]]
        yield doc_id, len(tokens), tuple(sorted(hit_positions)), len(
            hit_positions
        ), tuple(sorted(item_ids - {None}))


def actual_overlap(spark, rows, items, length=10):
    overlap_df = find_contamination(
        make_documents_df(spark, rows), create_df(spark, ITEMS_SCHEMA, items), length
    )
    for row in overlap_df.collect():
        hit_positions = tuple(pos for span in row.spans for pos in range(*span))
        yield row.doc_id, row.n_words, hit_positions, row.n_hit, tuple(row.item_ids)


def make_contaminated_corpus():
    rng = random.Random(1)
    passages = [random_words(rng, size) for size in (2, 3, 4, 5, 9, 10, 11, 30, 30)]
    passages += [
        ["one"],
        ["ünï", "i̇ß"],
        rng.choices("ab", k=25),
        passages[-1][5:20],
        ["a"] * 12,
    ]
    items = [
        *enumerate(map(" ".join, passages)),
        (50, None),
        (51, "?!"),
        (None, "two words"),
    ]
    items += [items[0], (1, "a second text under one id")]
    token_lists = [rng.choices("ab", k=60) for _ in range(20)] + [["a"] * 30] + passages
    for _ in range(120):
        passage = rng.choice(passages)
        excerpt = passage[rng.choice([0, 0, 1, 7]) : rng.choice([None, None, -1, 16])]
        token_lists.append(
            random_words(rng, rng.randint(0, 9))
            + excerpt * rng.randint(1, 2)
            + random_words(rng, 3)[1:]
        )
    texts = [
        rng.choice([" ", ", ", "_\n"]).join(tokens).capitalize()
        for tokens in token_lists
    ]
    return [*enumerate(texts), *edge_case_documents()], items


@pytest.mark.parametrize("length", [10, 3])
def test_overlap_matches_brute_force(spark, length):
    rows, items = make_contaminated_corpus()
    assert_same_rows(
        actual_overlap(spark, rows, items, length),
        expected_overlap(rows, items, length),
    )


def test_join_is_exact_when_bitmap_filter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_BITMAP_BITS", 64)
    rows, items = make_contaminated_corpus()
    assert_same_rows(
        actual_overlap(spark, rows, items), expected_overlap(rows, items, 10)
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    clean_rows = [
        (1, "x a b c d e"),
        (2, "f g h i j x"),
        (2, "f g h i j x"),
        (None, None),
        (3, "fine"),
    ]
    docs = make_documents_df(
        spark, [*clean_rows, (3, "A b c d e-f g h i j."), (None, "a b c d e f g h i j")]
    )
    benchmark = create_df(spark, ITEMS_SCHEMA, [(1, "a b c d e f g h i j k")])
    assert_same_rows(
        drop_contaminated(docs.coalesce(1), benchmark), with_extra_columns(clean_rows)
    )


def test_empty_tables(spark):
    assert list(actual_overlap(spark, [(1, "a b")], [])) == [(1, 2, (), 0, ())]
    assert list(actual_overlap(spark, [], [(1, "a b")])) == []


def test_sample_corpus_matches_sql(spark, sample_dir):
    assert assert_matches_sql(
        benchmark_overlap(spark, sample_dir), sample_dir, "benchmark_overlap"
    )
