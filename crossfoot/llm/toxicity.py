"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

Labels are document-level, so token labels are derived first by weak supervision: a word in a toxic
document is labelled toxic if it, or its stem, is significantly overrepresented in toxic text. The
CRF then tags every word of every text, and its marginals are aggregated into a document score.
"""

import math
import unicodedata
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from crossfoot.llm.arrays import (
    offsets_to_parent_indices,
    find_true_runs,
    to_list_array,
)
from crossfoot.llm.crf import LinearChainCRF, TokenSequences, fit_crf
from crossfoot.llm.frames import select_texts
from crossfoot.llm.tasks import (
    apply_to_texts,
    register_pickle_by_value,
    iter_text_batches,
)
from crossfoot.llm.words import normalize_code_points, hash_shingles

TOXICITY_THRESHOLD = 0.5

# A word's features are the word itself and its stems (prefixes) of these lengths.
_STEM_LENGTHS = (7, 6, 5, 4, 3)
_NUM_FEATURES = 1 << 20
_TRAINING_BATCH_BYTES = 1 << 16
# Lower marginals are excluded from the score because they accumulate without bound in long texts.
_SUSPECT_WORD_THRESHOLD = 0.2
# Minimum toxic-to-clean frequency ratio and minimum toxic document count for a cue.
_MIN_CUE_LIFT = 10
_MIN_CUE_DOCUMENTS = 3
# Approximate number of false positives allowed among all candidates tested for one feature type.
_FALSE_CUE_RATE = 0.1
# Calibration coefficients that give every text a score of 0.
_NON_TOXIC_CALIBRATION = (-math.inf, 0.0, 0.0)
_PARAMETER_SCHEMA = (
    "weights binary, bias double, coupling double, calibration array<double>"
)


@dataclass(frozen=True)
class _Tokens:
    """A tokenized batch of texts: word positions, and one row of ``hashes`` per feature type."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def chains(self) -> TokenSequences:
        feature_types = np.arange(len(self.hashes))[:, None]
        features = (self.hashes.view(np.int64) + feature_types) & (_NUM_FEATURES - 1)
        return TokenSequences(features.astype(np.int32), self.offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic ``calibration`` that converts its marginals into a score."""

    tagger: LinearChainCRF
    calibration: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score``, ``toxic_words`` and ``spans``; see ``score_toxicity``."""
        schema = "score double, toxic_words double, spans array<struct<start: long, end: long>>"
        return apply_to_texts(self._assess, text, schema)

    def _assess(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        tokens = _tokenize(texts)
        marginals = self.tagger.marginals(tokens.chains())
        expected_toxic_words = np.bincount(
            offsets_to_parent_indices(tokens.offsets), marginals, len(texts)
        )
        has_words = np.diff(tokens.offsets) > 0
        scores = has_words * _sigmoid(
            _build_calibration_features(tokens, marginals) @ self.calibration
        )
        return (
            scores,
            expected_toxic_words,
            _extract_spans(tokens, marginals >= TOXICITY_THRESHOLD),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 2000,
    sample_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Train a model on a bounded sample of the labelled documents.

    Training runs in a single task, which returns only the parameters (about 4 MB) to the driver.

    Null labels and null ids are ignored, and a document with conflicting labels counts as toxic.
    If too few toxic or clean examples exist to identify any cue word, the model flags nothing.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with ``doc_id`` and ``toxic`` (0 or 1).
        sample_documents: Maximum number of training documents per label.
        sample_bytes: Maximum bytes of training text per label.
    """
    register_pickle_by_value()
    sample = _sample_training_documents(docs, labels, sample_documents, sample_bytes)
    params = sample.groupBy().applyInArrow(_fit_parameters, _PARAMETER_SCHEMA).first()
    if params is None:
        return ToxicityModel(
            fit_crf([], _NUM_FEATURES), np.array(_NON_TOXIC_CALIBRATION)
        )
    tagger = LinearChainCRF(
        np.frombuffer(params.weights, np.float32), params.bias, params.coupling
    )
    return ToxicityModel(tagger, np.array(params.calibration))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full text of every document, without a shuffle.

    Returns:
        ``doc_id``, ``text_hash``, a ``score`` from 0 to 1, the expected number of ``toxic_words``,
        and the toxic ``spans`` as end-exclusive code point offsets. A text without words scores 0.
    """
    scored_df = select_texts(docs).withColumn("found", model.assess("text"))
    return scored_df.select("doc_id", "text_hash", "found.*")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below ``TOXICITY_THRESHOLD``, preserving all columns."""
    return docs.filter(model.assess("text")["score"] < TOXICITY_THRESHOLD)


def _sample_training_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    valid_labels_df = labels.select("doc_id", "toxic").dropna()
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("toxic")
    )
    sample_key = xxhash64("doc_id")
    toxic_df, clean_df = (
        doc_labels_df.filter(col("toxic") == label)
        .orderBy(sample_key)
        .limit(max_documents)
        for label in (True, False)
    )
    text_bytes = octet_length("text")
    sampled_df = (
        select_texts(docs)
        .filter(text_bytes <= max_bytes)
        .join(broadcast(toxic_df.union(clean_df)), "doc_id")
    )
    # Reapply the limit after the join because ids may be duplicated.
    limited_df = (
        sampled_df.distinct().orderBy(sample_key, "text_hash").limit(2 * max_documents)
    )
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("toxic").orderBy(sample_key, "text_hash")
    )
    within_budget_df = limited_df.withColumn("so_far", cumulative_bytes).filter(
        col("so_far") <= max_bytes
    )
    return within_budget_df.select("text_hash", "toxic", "text")


def _fit_parameters(sample: pa.Table) -> pa.Table:
    """Fit the model and return its parameters as one row, independent of input row order."""
    sample = sample.sort_by([("text_hash", "ascending"), ("toxic", "ascending")])
    is_toxic = sample["toxic"].to_numpy()
    # Tokens use ten times the memory of their text, so each step re-tokenizes one batch at a time.
    batches = list(
        iter_text_batches(sample["text"].combine_chunks(), _TRAINING_BATCH_BYTES)
    )
    token_labels = _label_tokens(batches, is_toxic)
    sequences = (_tokenize(batch).chains() for batch in batches)
    tagger = fit_crf(list(zip(sequences, token_labels)), _NUM_FEATURES)
    params = {
        "weights": tagger.weights.tobytes(),
        "bias": tagger.bias,
        "coupling": tagger.coupling,
        "calibration": _calibrate(tagger, batches, is_toxic),
    }
    return pa.Table.from_pylist([params])


def _calibrate(
    tagger: LinearChainCRF, batches: list[pa.Array], is_toxic: np.ndarray
) -> np.ndarray:
    if not tagger.weights.any():
        return np.array(_NON_TOXIC_CALIBRATION)
    features = [
        _build_calibration_features(tokens, tagger.marginals(tokens.chains()))
        for tokens in map(_tokenize, batches)
    ]
    return _fit_logistic(np.concatenate(features), is_toxic)


def _tokenize(texts: pa.Array) -> _Tokens:
    normalized = normalize_code_points(
        texts, lambda character: unicodedata.category(character)[0] in "LMN"
    )
    starts, ends = find_true_runs(normalized.codes != 0)
    hash_up_to = normalized.span_hasher(starts)
    stem_hashes = [
        hash_up_to(np.minimum(starts + length, ends)) for length in _STEM_LENGTHS
    ]
    offsets = np.searchsorted(starts, normalized.offsets)
    text_starts = np.repeat(normalized.offsets[:-1], np.diff(offsets))
    return _Tokens(
        np.stack([hash_up_to(ends), *stem_hashes]),
        offsets,
        starts - text_starts,
        ends - text_starts,
    )


def _label_tokens(batches: list[pa.Array], is_toxic: np.ndarray) -> list[np.ndarray]:
    """Return one mask per batch marking the tokens that are cue words in a toxic document."""
    if not batches:
        return []
    batch_vocabularies = [
        np.unique_counts(_tokenize(batch).hashes[0]).values for batch in batches
    ]
    vocabulary = np.unique_counts(np.concatenate(batch_vocabularies)).values
    hashes = np.zeros((len(_STEM_LENGTHS) + 1, len(vocabulary)), np.uint64)
    texts = []
    for tokens in map(_tokenize, batches):
        word_ids = np.searchsorted(vocabulary, tokens.hashes[0]).astype(np.int32)
        hashes[:, word_ids] = tokens.hashes
        texts += np.split(word_ids, tokens.offsets[1:-1])
    is_cue = _flag_cue_words(texts, hashes, is_toxic)
    token_labels = (is_cue[words] & label for words, label in zip(texts, is_toxic))
    return [np.concatenate(list(islice(token_labels, len(batch)))) for batch in batches]


def _flag_cue_words(
    texts: list[np.ndarray], hashes: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return a mask, indexed by word id, of the words that are cues or start with one."""
    unique_doc_indices = _deduplicate_texts(texts, hashes[0])
    words_per_doc = [np.unique_counts(texts[i]).values for i in unique_doc_indices]
    doc_indices = np.repeat(unique_doc_indices, list(map(len, words_per_doc)))
    word_ids = np.concatenate(words_per_doc)
    word_scores = np.zeros(hashes.shape[1])
    for feature_hashes in hashes:
        cues, word_to_cue = np.unique(feature_hashes, return_inverse=True)
        cue_scores = _score_cues(
            word_to_cue[word_ids], doc_indices, is_toxic, len(cues)
        )
        # Use a stem only if it scores higher than every longer cue that starts with it.
        longer_cue_scores = np.zeros(len(cues))
        np.maximum.at(longer_cue_scores, word_to_cue, word_scores)
        word_scores = np.where(
            (cue_scores > longer_cue_scores)[word_to_cue],
            cue_scores[word_to_cue],
            word_scores,
        )
    return word_scores > 0


def _deduplicate_texts(texts: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """Return one text index per near-duplicate group, so duplicated words do not become cues."""
    shingles = (hash_shingles(hashes[words], min(len(words), 4)) for words in texts)
    return np.unique(
        [np.sort(text_shingles)[:2].sum() for text_shingles in shingles],
        return_index=True,
    )[1]


def _score_cues(
    cue_ids: np.ndarray, doc_indices: np.ndarray, is_toxic: np.ndarray, n_cues: int
) -> np.ndarray:
    """Return each cue's log-likelihood ratio for association with toxic text, or 0 if insignificant."""
    in_toxic_doc = is_toxic[doc_indices]
    if in_toxic_doc.all() or not in_toxic_doc.any():
        return np.zeros(n_cues)
    base_rate = in_toxic_doc.mean()
    toxic_counts = np.bincount(cue_ids[in_toxic_doc], minlength=n_cues)
    clean_counts = np.bincount(cue_ids[~in_toxic_doc], minlength=n_cues)
    toxic_rate = (toxic_counts + 1e-9) / (toxic_counts + clean_counts + 2e-9)
    llr = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
        (1 - toxic_rate + 1e-12) / (1 - base_rate)
    )
    cue_doc_pairs = np.unique_counts(
        cue_ids[in_toxic_doc] << 32 | doc_indices[in_toxic_doc]
    ).values
    has_min_documents = (
        np.bincount(cue_doc_pairs >> 32, minlength=n_cues) >= _MIN_CUE_DOCUMENTS
    )
    has_min_lift = (
        toxic_counts * (1 - base_rate) >= _MIN_CUE_LIFT * clean_counts * base_rate
    )
    n_tests = np.count_nonzero(toxic_counts + clean_counts >= _MIN_CUE_DOCUMENTS)
    is_significant = llr >= math.log((n_tests + 1) / _FALSE_CUE_RATE)
    return np.where(has_min_documents & has_min_lift & is_significant, llr, 0.0)


def _build_calibration_features(tokens: _Tokens, marginals: np.ndarray) -> np.ndarray:
    """Return each text's intercept and the marginal-weighted diversity and density of suspect words.

    With both features, neither one repeated word nor a few isolated hits in a long text has to
    produce a high score.
    """
    lengths = np.diff(tokens.offsets)
    suspect_indices = np.flatnonzero(marginals >= _SUSPECT_WORD_THRESHOLD)
    doc_indices = np.searchsorted(tokens.offsets, suspect_indices, side="right") - 1
    first_indices = np.unique(
        tokens.hashes[0, suspect_indices].view(np.int64) + doc_indices,
        return_index=True,
    )[1]
    diversity = np.bincount(
        doc_indices[first_indices],
        marginals[suspect_indices[first_indices]],
        len(lengths),
    )
    per_hundred_words = (
        100
        * np.bincount(doc_indices, marginals[suspect_indices], len(lengths))
        / (lengths + 20)
    )
    return np.column_stack(
        [np.ones(len(lengths)), np.log1p(diversity), np.log1p(per_hundred_words)]
    )


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        scores = _sigmoid(features @ weights)
        hessian = (features.T * scores * (1 - scores)) @ features + l2_penalty * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (scores - is_toxic) + l2_penalty * weights
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _extract_spans(tokens: _Tokens, is_flagged: np.ndarray) -> pa.Array:
    """Return the spans of consecutive flagged words in each text."""
    flagged_indices = np.flatnonzero(is_flagged)
    doc_indices = np.searchsorted(tokens.offsets, flagged_indices, side="right") - 1
    is_span_start = np.diff(flagged_indices + doc_indices, prepend=-2) > 1
    bounds = [
        tokens.starts[flagged_indices[is_span_start]],
        tokens.ends[flagged_indices[np.roll(is_span_start, -1)]],
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return to_list_array(spans, doc_indices[is_span_start], len(tokens.offsets) - 1)
