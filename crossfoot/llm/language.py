"""Language identification with a nearest-centroid classifier and multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character 1-, 2- and 3-grams.
Each language's training texts are clustered with spherical k-means, so that different scripts and
registers get their own centroids. A text is rejected if its cosine distance to the nearest centroid
exceeds that cluster's radius.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, pmod, xxhash64

from crossfoot.llm.arrays import from_list_array, offsets_to_parent_indices
from crossfoot.llm.frames import lookup, select_texts
from crossfoot.llm.tasks import (
    apply_to_texts,
    register_pickle_by_value,
    iter_text_batches,
)
from crossfoot.llm.words import normalize_code_points
from crossfoot.operators.groups import repartition_by_key

UNDETERMINED = "und"

_VECTOR_SCHEMA = "grams array<int>, weights array<float>"
_CLUSTER_SCHEMA = "lang string, radius double, centroid array<float>"
_NGRAM_HASH_BITS = 16
_NUM_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_NGRAM_HASH_BASE = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 8
# Caps the model size at 512 MB, since every task holds a copy.
_MAX_CENTROIDS = 2048
_MIN_CLUSTER_TEXTS = 10
# A cluster accepts similarities down to this fraction of its members' 5th percentile similarity.
_RADIUS_FACTOR = 0.6


@dataclass(frozen=True)
class _SparseVectors:
    """One sparse vector per text in CSR layout: n-gram indices (``grams``) and their ``weights``."""

    grams: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def sum_each(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one element per stored n-gram, within each text."""
        non_empty = np.diff(self.offsets) > 0
        sums = np.zeros(len(non_empty))
        sums[non_empty] = np.add.reduceat(values, self.offsets[:-1][non_empty])
        return sums

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix, with shape (n_centroids, n_texts)."""
        return np.stack(
            [
                self.sum_each(centroid[self.grams] * self.weights)
                for centroid in centroids
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the IDF weights, and the centroids with their languages and radii."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    radii: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang``, ``nearest_lang`` and ``similarity``; see ``identify_languages``."""
        schema = "lang string, nearest_lang string, similarity double"
        return apply_to_texts(self._identify, text, schema)

    def _identify(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        labels = pa.array([UNDETERMINED, *self.languages])
        if not self.languages:
            undetermined = labels.take(np.zeros(len(texts), int))
            return undetermined, undetermined, np.zeros(len(texts))
        vectors = _compute_tfidf_vectors(texts, self.idf)
        similarities = vectors.cosines(self.centroids)
        nearest = similarities.argmax(axis=0)
        max_similarity = similarities.max(axis=0).clip(0, 1)
        label_indices = np.where(np.diff(vectors.offsets) > 0, nearest + 1, 0)
        within_radius = 1 - max_similarity <= self.radii[nearest]
        return (
            labels.take(label_indices * within_radius),
            labels.take(label_indices),
            max_similarity,
        )


def fit_language_model(
    docs: DataFrame, centroids_per_language: int = 4, sample_per_language: int = 1000
) -> LanguageModel:
    """Fit a model on the rows that have a non-null ``lang`` and a ``text`` with at least one letter.

    Args:
        docs: Training data with ``text`` and ``lang`` columns. Document frequencies are computed
            over all eligible rows, not just the sample.
        centroids_per_language: The maximum number of clusters per language.
        sample_per_language: The maximum number of distinct texts to cluster per language.
    """
    register_pickle_by_value()
    labelled = docs.select("lang", "text").dropna().filter(col("text").rlike(r"\p{L}"))
    idf = _compute_idf(labelled)
    vector = apply_to_texts(partial(_vectorize_to_arrow, idf), "text", _VECTOR_SCHEMA)
    sample = _sample_per_language(labelled, sample_per_language).withColumn(
        "vector", vector
    )

    def fit_clusters(texts: pa.Table) -> pa.Table:
        return _fit_spherical_kmeans(
            texts.sort_by("draw")[:sample_per_language], centroids_per_language
        )

    by_language = sample.select("lang", "draw", "vector.*").groupBy("lang")
    clusters = by_language.applyInArrow(fit_clusters, _CLUSTER_SCHEMA)
    cluster_table = (
        clusters.orderBy("lang", "radius").limit(_MAX_CENTROIDS + 1).toArrow()
    )
    if len(cluster_table) > _MAX_CENTROIDS:
        raise ValueError(f"the languages need more than {_MAX_CENTROIDS} centroids")
    centroids = from_list_array(cluster_table["centroid"])[0].reshape(
        -1, _NUM_NGRAM_BUCKETS
    )
    languages = tuple(cluster_table["lang"].to_pylist())
    return LanguageModel(idf, centroids, languages, cluster_table["radius"].to_numpy())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document from its full text, without a shuffle.

    Returns:
        A DataFrame with ``doc_id``, ``text_hash``, ``lang``, ``nearest_lang`` and the cosine
        ``similarity`` to the nearest centroid. ``lang`` is the nearest language, or ``und`` if the
        text is rejected. Both are ``und``, with similarity 0, if the text has no letters or the
        model has no languages. Ties are broken in favour of the language that sorts first.
    """
    predictions = select_texts(docs).withColumn("found", model.identify("text"))
    return predictions.select("doc_id", "text_hash", "found.*")


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` distinct texts per language, by hash, before shuffling any text."""
    hashed = labelled.withColumn("draw", xxhash64("text"))
    distinct_counts = hashed.groupBy("lang").agg(
        approx_count_distinct("draw").alias("texts")
    )
    sampled = lookup(hashed, distinct_counts, "lang").filter(
        pmod("draw", "texts") < sample_size
    )
    return repartition_by_key(sampled.distinct(), ["draw"])


def _count_ngrams(texts: pa.Array) -> _SparseVectors:
    """Count the hashed character n-grams of each text.

    Each letter yields a unigram, a bigram with the next character and a trigram with both neighbours.
    """
    normalized = normalize_code_points(texts, str.isalpha)
    codes = normalized.codes
    is_letter = codes[1:-1] != 0
    base_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _NGRAM_HASH_BITS
    text_keys = np.repeat(base_keys[:-1], np.diff(normalized.offsets))[:-1][is_letter]
    keys, ngram_hash = [], np.uint32(0)
    for shifted_codes in (codes[1:-1], codes[2:], codes[:-2]):
        ngram_hash = (ngram_hash + shifted_codes[is_letter]) * _NGRAM_HASH_BASE
        ngram_hash ^= ngram_hash >> 15
        keys.append(text_keys | (ngram_hash >> (32 - _NGRAM_HASH_BITS)))
    unique_keys, counts = np.unique_counts(np.concatenate(keys))
    ngram_indices = (unique_keys & (_NUM_NGRAM_BUCKETS - 1)).astype(np.intp)
    return _SparseVectors(
        ngram_indices,
        counts.astype(np.float32),
        np.searchsorted(unique_keys, base_keys),
    )


def _compute_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    term_counts = _count_ngrams(texts)
    weights = (1 + np.log(term_counts.weights)) * idf[term_counts.grams]
    norms = np.sqrt(term_counts.sum_each(weights**2)).astype(np.float32)
    normalized_weights = weights / np.repeat(norms, np.diff(term_counts.offsets))
    return _SparseVectors(term_counts.grams, normalized_weights, term_counts.offsets)


def _vectorize_to_arrow(idf: np.ndarray, texts: pa.Array) -> list[pa.Array]:
    vectors = _compute_tfidf_vectors(texts, idf)
    offsets = vectors.offsets.astype(np.int32)
    return [
        pa.ListArray.from_arrays(offsets, values)
        for values in (vectors.grams, vectors.weights)
    ]


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights, pre-aggregating so each task shuffles only one row per n-gram."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra element after the last n-gram bucket holds the total document count.
        doc_counts = np.zeros(_NUM_NGRAM_BUCKETS + 1, np.int64)
        for batch in batches:
            doc_counts[_NUM_NGRAM_BUCKETS] += len(batch)
            for text_batch in iter_text_batches(batch["text"]):
                doc_counts += np.bincount(
                    _count_ngrams(text_batch).grams, minlength=_NUM_NGRAM_BUCKETS + 1
                )
        nonzero_buckets = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"gram": nonzero_buckets, "texts": doc_counts[nonzero_buckets]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_frequencies, "gram long, texts long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("texts").alias("texts")).toArrow()
    frequencies = np.zeros(_NUM_NGRAM_BUCKETS + 1)
    frequencies[totals["gram"].to_numpy()] = totals["texts"].to_numpy()
    return (
        1
        + np.log(
            (1 + frequencies[_NUM_NGRAM_BUCKETS])
            / (1 + frequencies[:_NUM_NGRAM_BUCKETS])
        )
    ).astype(np.float32)


def _fit_spherical_kmeans(texts: pa.Table, max_clusters: int) -> pa.Table:
    """Run spherical k-means on one language's sample, reassigning members of undersized clusters."""
    ngram_indices, offsets = from_list_array(texts["grams"])
    vectors = _SparseVectors(
        ngram_indices.astype(np.intp), from_list_array(texts["weights"])[0], offsets
    )
    text_indices = offsets_to_parent_indices(offsets)
    assignments = np.arange(len(texts)) % min(
        max_clusters, len(texts) // _MIN_CLUSTER_TEXTS or 1
    )
    for _ in range(_KMEANS_ITERATIONS):
        sizes = np.bincount(assignments)
        retained_clusters = np.flatnonzero(
            sizes >= min(_MIN_CLUSTER_TEXTS, sizes.max())
        )
        sums = np.bincount(
            assignments[text_indices] * _NUM_NGRAM_BUCKETS + ngram_indices,
            vectors.weights,
            len(sizes) * _NUM_NGRAM_BUCKETS,
        )
        centroids = sums.reshape(-1, _NUM_NGRAM_BUCKETS)[retained_clusters].astype(
            np.float32
        )
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        similarities = vectors.cosines(centroids)
        assignments = similarities.argmax(axis=0)
    non_empty_clusters = np.unique(assignments)
    radii = [
        1
        - _RADIUS_FACTOR
        * np.quantile(similarities[cluster, assignments == cluster], 0.05)
        for cluster in non_empty_clusters
    ]
    languages = [texts["lang"][0].as_py()] * len(non_empty_clusters)
    return pa.table(
        {
            "lang": languages,
            "radius": radii,
            "centroid": list(centroids[non_empty_clusters]),
        }
    )
