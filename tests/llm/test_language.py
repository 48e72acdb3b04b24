"""Test language identification on synthetic languages, edge cases and held-out documents."""

import random

import numpy as np
import pytest

from crossfoot.llm.language import fit_language_model, identify_languages
from crossfoot.llm.queries import document_languages
from crossfoot.llm.tables import read_corpus_table
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    edge_case_documents,
    random_text,
)
from tests.support import create_df

TRAINING_SCHEMA = "text string, lang string"
LANGUAGE_SYLLABLES = [
    ("plain", SYLLABLES),
    ("twofold", ("sch", "ung", "keit", "ö", "tz", "ein", "ver")),
    ("twofold", ("ска", "ни", "ев", "жо", "ру", "ть", "щи")),
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (random_text(rng, 80, syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES
        for _ in range(40)
    ]
    invalid_rows = [
        (None, "plain"),
        ("", "empty"),
        ("123", "digits"),
        ("bade kale", None),
    ]
    return fit_language_model(
        create_df(spark, TRAINING_SCHEMA, rows + rows[:5] + invalid_rows)
    )


def test_each_script_of_a_language_has_its_own_centroid(spark, model):
    rng = random.Random(2)
    docs = make_documents_df(
        spark,
        enumerate(
            random_text(rng, 60, syllables) for _, syllables in LANGUAGE_SYLLABLES
        ),
    )
    predictions = identify_languages(docs, model).orderBy("doc_id").collect()
    assert [row.lang for row in predictions] == [lang for lang, _ in LANGUAGE_SYLLABLES]
    assert min(row.similarity for row in predictions) > 0.75
    assert set(model.languages) == {"plain", "twofold"}
    assert np.linalg.norm(model.centroids, axis=1) == pytest.approx(1)


def test_rejects_unseen_language(spark, model):
    unseen_text = random_text(random.Random(3), 80, ("αβ", "γδ", "λο", "μυ", "ba"))
    (prediction,) = identify_languages(
        make_documents_df(spark, [(1, unseen_text)]), model
    ).collect()
    assert (prediction.lang, prediction.nearest_lang) == ("und", "plain")


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(4)
    text = "1 " * 600_000 + random_text(rng, 300, LANGUAGE_SYLLABLES[1][1])
    assert (
        identify_languages(make_documents_df(spark, [(1, text)]), model).first().lang
        == "twofold"
    )


def test_only_texts_without_letters_have_no_nearest_language(spark, model):
    rows = edge_case_documents()
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for (_, text), row in zip(rows, predictions):
        assert (row.nearest_lang != "und") == any(map(str.isalpha, text or ""))
        assert 0 <= row.similarity <= 1
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(create_df(spark, TRAINING_SCHEMA, []))
    prediction = identify_languages(
        make_documents_df(spark, [(1, "bade")]), model
    ).first()
    assert (prediction.lang, prediction.nearest_lang, prediction.similarity) == (
        "und",
        "und",
        0,
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = document_languages(spark, sample_dir).filter("held_out")
    rows = predictions.join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97
    assert np.mean([row.rejected for row in rows]) <= 0.05
