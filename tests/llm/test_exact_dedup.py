"""Test exact deduplication against in-memory grouping, including fingerprint collisions."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from crossfoot.llm.exact_dedup import (
    chunk_documents,
    build_chunk_recipes,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from crossfoot.llm.queries import exact_duplicates
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    physical_plan,
    random_text,
    with_extra_columns,
)
from tests.support import assert_matches_sql, assert_same_rows


def normalize_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalize_whitespace(text)].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("fingerprint_bits", [64, 1])
def test_groups_documents_by_normalized_text(spark, fingerprint_bits):
    rng = random.Random(1)
    originals = [random_text(rng, rng.randint(1, 600)) for _ in range(25)]
    transforms = [
        str,
        str,
        str.upper,
        " {}".format,
        lambda text: text.replace(" ", " \r\n\t"),
    ]
    texts = [rng.choice(transforms)(rng.choice(originals)) for _ in range(150)]
    rows = [*enumerate(texts), *edge_case_documents()]
    groups = find_exact_duplicate_groups(
        make_documents_df(spark, rows), fingerprint_bits
    )
    assert_same_rows(groups.drop("text_hash"), expected_groups(rows))


def test_chunks_concatenate_to_normalized_text(spark):
    rows = edge_case_documents()
    chunked = chunk_documents(make_documents_df(spark, rows)).collect()
    assert ["".join(row.chunks) for row in chunked] == [
        normalize_whitespace(text) for _, text in rows
    ]


def test_insertion_changes_only_nearby_chunks(spark):
    text = random_text(random.Random(2), 10_000)
    docs = make_documents_df(
        spark, [(1, text), (2, f"{text[:100]} new words {text[100:]}")]
    )
    before, after = (set(row.chunks) for row in chunk_documents(docs).collect())
    assert len(before) > 30
    assert len(before ^ after) <= 4


def test_keeps_one_unmodified_row_per_group(spark):
    unique_rows = [(1, "a  b"), (1, "other"), (None, "nameless"), (3, None), (9, " ")]
    duplicate_rows = [
        (1, "a  b"),
        (2, "a\nb"),
        (None, "a b"),
        (None, "nameless"),
        (4, ""),
    ]
    assert_same_rows(
        drop_exact_duplicates(make_documents_df(spark, duplicate_rows + unique_rows)),
        with_extra_columns(unique_rows),
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_chunk_recipe_plan_has_no_python_udf_or_document_shuffle(spark):
    plan = physical_plan(
        build_chunk_recipes(chunk_documents(make_documents_df(spark, [(1, "a")])))
    )
    assert not re.search("Python|Arrow|hashpartitioning", plan)


def test_sample_corpus_matches_sql(spark, sample_dir):
    assert assert_matches_sql(
        exact_duplicates(spark, sample_dir), sample_dir, "exact_duplicates"
    )
