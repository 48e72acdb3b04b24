"""Tests for the CRF against brute force, and the toxicity model on synthetic and held-out rows."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from crossfoot.llm.crf import LinearChainCRF, TokenSequences, fit_crf
from crossfoot.llm.queries import toxicity_scores
from crossfoot.llm.tables import read_corpus_table
from crossfoot.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    physical_plan,
    with_extra_columns,
    random_words,
)
from tests.support import assert_same_rows, create_df

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic placeholders for insults.
TOXIC_WORDS = ("zorblax", "quenching", "wuxwit", "jaxxer")


def compute_brute_force_marginals(scores, coupling):
    tag_sequences = np.array(list(product([0, 1], repeat=len(scores))))
    pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
    weights = np.exp(tag_sequences @ scores + coupling * pair_counts)
    return (
        weights @ tag_sequences / weights.sum(),
        weights @ pair_counts / weights.sum(),
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 2.5])
def test_forward_backward_matches_brute_force(coupling):
    offsets = np.cumsum([0, 1, 0, 7, 2, 10, 0])
    weights = np.random.default_rng(1).normal(0, 4, offsets[-1])
    sequences = TokenSequences(np.arange(offsets[-1])[None, :], offsets)
    marginals, pair_count = LinearChainCRF(weights, -1.0, coupling).expectations(
        sequences
    )
    expected = [
        compute_brute_force_marginals(weights[a:b] - 1, coupling)
        for a, b in pairwise(offsets)
        if a < b
    ]
    assert marginals == pytest.approx(np.concatenate([probs for probs, _ in expected]))
    assert pair_count == pytest.approx(sum(count for _, count in expected))


def test_crf_learns_positive_coupling_from_consecutive_tags():
    tags = np.tile([False] * 20 + [True] * 5, 40)
    has_feature = tags & (np.random.default_rng(2).random(len(tags)) < 0.6)
    sequences = TokenSequences(
        has_feature[None, :].astype(int), np.array([0, len(tags)])
    )
    model = fit_crf([(sequences, tags)], n_features=2)
    assert model.coupling > 1
    assert ((model.marginals(sequences) > 0.5) == tags).mean() > (
        has_feature == tags
    ).mean()


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(3)
    rows = edge_case_documents()
    labels = [(None, 1), (0, None), (0, 0), (900_000, 0), (900_002, 1)]
    for doc_id in range(300):
        words = random_words(rng, rng.randint(20, 200))
        is_toxic = doc_id % 5 == 0
        for _ in range(is_toxic * (2 + len(words) // 50)):
            words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(is_toxic)))
    return make_documents_df(spark, rows), create_df(spark, LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity_model(*examples)


def test_model_is_independent_of_partitioning(examples, model):
    refit_model = fit_toxicity_model(*(df.repartition(7) for df in examples))
    assert np.array_equal(refit_model.tagger.weights, model.tagger.weights)
    assert np.array_equal(refit_model.calibration, model.calibration)


def test_spans_use_code_point_offsets_and_reach_end_of_long_text(spark, model):
    short_text = "😀é bade, ZORBLAX wuxwit! kale jaxxer"
    long_text = " ".join(random_words(random.Random(4), 200_000)) + " wuxwit"
    scored_df = score_toxicity(
        make_documents_df(spark, [(1, short_text), (2, "jaxxer"), (3, long_text)]),
        model,
    )
    first, second, third = scored_df.orderBy("doc_id").collect()
    assert [short_text[start:end] for start, end in first.spans] == [
        "ZORBLAX wuxwit",
        "jaxxer",
    ]
    assert second.spans == [(0, 6)]
    assert third.spans == [(len(long_text) - 6, len(long_text))]
    assert third.score < 0.5 < first.score
    assert "Exchange" not in physical_plan(scored_df)


def test_edge_case_rows_are_scored_and_retained(spark, model):
    rows = edge_case_documents()
    docs_df = make_documents_df(spark, [*rows, (5, "you zorblax, you jaxxer")])
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == len(rows) + 1
    assert all(0 <= row.score <= 1 for row in scores)
    assert [row.score for row in scores if row.doc_id in (900_000, 900_002)] == [0, 0]
    assert_same_rows(drop_toxic(docs_df, model), with_extra_columns(rows))
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(900_012, 0)], [(900_012, 1)], [(900_000, 1)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs_df = make_documents_df(spark, edge_case_documents())
    model = fit_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    assert {row.score for row in score_toxicity(docs_df, model).collect()} == {0}


def test_held_out_recall_and_false_positive_rate(spark, sample_dir):
    scores_df = toxicity_scores(spark, sample_dir).filter("held_out")
    rows = scores_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.8
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.02
