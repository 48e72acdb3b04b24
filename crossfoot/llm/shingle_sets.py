"""Build each document's word shingle set, pruned to the shingles other texts may also contain.

Texts are partitioned by hash to co-locate duplicates. Each partition sends arrays of its distinct
shingles to counting buckets and receives the totals of those seen more than once. A shingle thus
costs four shuffled bytes, and even the most frequent one reaches its bucket once per partition.

Shingles are counted by a short fingerprint. A collision only overestimates their frequency, which
can add work but never causes a missed match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    when,
)

from crossfoot.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    to_list_array,
)
from crossfoot.llm.frames import deal_into_parts, lookup, select_texts
from crossfoot.llm.tasks import ROW_BYTES, register_pickle_by_value, iter_text_batches
from crossfoot.llm.words import hash_shingles, split_words
from crossfoot.operators.tasks import group_parts
from crossfoot.sources.scratch import materialize

_MEMBER_COLUMNS = ("doc_id", "text_hash", "set_id", "n_shingles")
_COUNT_SCHEMA = "part int, bucket int, fingerprints array<int>, counts array<int>"
_SET_SCHEMA = (
    "doc_id long, text_hash long, set_id long, n_shingles long, shared array<long>"
)


def shingle_sets(
    docs: DataFrame, width: int, percent: int, partition_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Build each document's shingle set for a join at a Jaccard threshold of ``percent``.

    Returns:
        Two DataFrames. The first has ``doc_id``, ``text_hash``, ``set_id`` and ``n_shingles`` for
        every row; rows that share a ``set_id`` have the same non-empty set. The second holds the
        candidate sets for the join: ``set_id``, ``n_shingles`` and ``shared``, the 64-bit hashes
        of their potentially shared shingles, rarest first.
    """
    texts = select_texts(docs).withColumn("identity", _document_key())
    # Duplicate texts are salted by ID, so many rows that also share an ID would skew one partition.
    is_hot_key = (count("*") > 1) & (F.sum(_estimated_row_bytes()) > partition_bytes)
    hot_keys = materialize(
        texts.groupBy("identity").agg(is_hot_key.alias("floods")).filter("floods")
    )
    if hot_keys.isEmpty():
        doc_sets = _describe(texts, width, percent, partition_bytes)
        members = doc_sets.select(*_MEMBER_COLUMNS)
    else:
        regular_texts, hot_texts = (
            texts.join(hot_keys, "identity", how) for how in ("anti", "semi")
        )
        doc_sets = _describe(
            regular_texts.union(hot_texts.distinct()), width, percent, partition_bytes
        )
        keyed_members = doc_sets.select(
            *_MEMBER_COLUMNS, _document_key().alias("identity")
        )
        regular_members, representatives = (
            keyed_members.join(hot_keys, "identity", how) for how in ("anti", "semi")
        )
        hot_members = lookup(hot_texts.select("identity"), representatives, "identity")
        # Rows without words never count as duplicates, so each gets a unique set ID. Negative IDs
        # cannot collide with those assigned within partitions.
        empty_set_id = when(col("n_shingles") == 0, -1 - monotonically_increasing_id())
        hot_members = hot_members.withColumn("set_id", coalesce(empty_set_id, "set_id"))
        members = materialize(
            regular_members.unionByName(hot_members).select(*_MEMBER_COLUMNS)
        )
    return members, doc_sets.filter(size("shared") > 0).select(
        "set_id", "n_shingles", "shared"
    )


def _document_key() -> Column:
    return struct("doc_id", "text_hash")


def _estimated_row_bytes() -> Column:
    return octet_length("text") + ROW_BYTES


def _describe(
    texts: DataFrame, width: int, percent: int, partition_bytes: int
) -> DataFrame:
    """Assign each row to a shingle set. Only one row per set carries the ``shared`` shingles."""
    register_pickle_by_value()
    partitioned, num_partitions = deal_into_parts(
        texts.drop("identity"),
        col("text_hash"),
        _estimated_row_bytes(),
        col("doc_id"),
        partition_bytes,
    )
    stages = _ShingleStages(width, percent, buckets=num_partitions)
    # Both passes over the partitions reuse this shuffle.
    by_partition = group_parts(partitioned, "part", num_partitions)
    partial_counts = by_partition.applyInArrow(
        lambda partition: stages.report(partition), _COUNT_SCHEMA
    )
    total_counts = group_parts(partial_counts, "bucket", num_partitions).applyInArrow(
        _aggregate_fingerprint_counts, _COUNT_SCHEMA
    )
    cogrouped = by_partition.cogroup(group_parts(total_counts, "part", num_partitions))
    return materialize(
        cogrouped.applyInArrow(
            lambda partition, counts: stages.describe(partition, counts), _SET_SCHEMA
        )
    )


@dataclass(frozen=True)
class _ShingleStages:
    width: int
    percent: int
    buckets: int

    def report(self, partition: pa.Table) -> pa.Table:
        """Return the partition's fingerprints by bucket, with their counts over distinct texts."""
        shingles, _ = self._sets(pc.unique(partition["text"]))
        keys, counts = np.unique_counts(self._cells(shingles))
        buckets, bucket_rows = np.unique_counts(keys >> 32)
        bucket_rows = np.repeat(np.arange(len(buckets)), bucket_rows)
        return pa.table(
            {
                "part": np.full(len(buckets), partition["part"][0].as_py(), np.int32),
                "bucket": buckets.astype(np.int32),
                "fingerprints": to_list_array(
                    keys.astype(np.int32), bucket_rows, len(buckets)
                ),
                "counts": to_list_array(
                    counts.astype(np.int32), bucket_rows, len(buckets)
                ),
            }
        )

    def describe(self, partition: pa.Table, total_counts: pa.Table) -> pa.Table:
        """Return the partition's rows with their shingle sets, matching ``_SET_SCHEMA``."""
        texts = partition["text"].combine_chunks().dictionary_encode()
        row_to_text = texts.indices.to_numpy()
        first_rows = np.unique(row_to_text, return_index=True)[1]
        shingles, offsets = self._sets(texts.dictionary)
        sizes = np.diff(offsets)
        text_indices = offsets_to_parent_indices(offsets)

        counts = _lookup_counts(self._cells(shingles), total_counts)
        n_shared = np.bincount(text_indices[counts > 1], minlength=len(sizes))
        shared_indices = np.flatnonzero(
            (counts > 1) & (100 * n_shared >= self.percent * sizes)[text_indices]
        )
        # The sort is stable, so shingles with equal counts stay in hash order.
        shared_indices = shared_indices[
            np.lexsort((counts[shared_indices], text_indices[shared_indices]))
        ]

        representative_rows = np.where(
            sizes[row_to_text] > 0, first_rows[row_to_text], np.arange(len(partition))
        )
        shared = shingles[shared_indices].view(np.int64)
        return pa.table(
            {
                "doc_id": partition["doc_id"],
                "text_hash": partition["text_hash"],
                "set_id": (partition["part"][0].as_py() << 32) + representative_rows,
                "n_shingles": sizes[row_to_text],
                "shared": to_list_array(
                    shared, first_rows[text_indices[shared_indices]], len(partition)
                ),
            }
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles, sizes = zip(
            *(
                _hash_distinct_shingles(batch, self.width)
                for batch in iter_text_batches(texts)
            )
        )
        return np.concatenate(shingles), lengths_to_offsets(np.concatenate(sizes))

    def _cells(self, shingles: np.ndarray) -> np.ndarray:
        """Build 64-bit keys with the bucket in the high 32 bits and the fingerprint in the low."""
        buckets = (shingles >> 32) * np.uint64(self.buckets) >> 32
        return (buckets << 32 | shingles & 0xFFFFFFFF).view(np.int64)


def _hash_distinct_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and count. A short text is one shingle."""
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
    padded = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], padded_lengths - lengths), 0
    )
    counts = np.maximum(padded_lengths - width + 1, 0)
    shingles = hash_shingles(padded, width)[
        ranges(lengths_to_offsets(padded_lengths)[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


def _aggregate_fingerprint_counts(reports: pa.Table) -> pa.Table:
    """Sum the partial counts and return each partition's fingerprints whose total exceeds one."""
    fingerprints, offsets = from_list_array(reports["fingerprints"])
    codes = pa.array(fingerprints).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, from_list_array(reports["counts"])[0])[codes]
    is_repeated = totals > 1
    row_indices = offsets_to_parent_indices(offsets)[is_repeated]
    counts = np.minimum(totals[is_repeated], np.iinfo(np.int32).max).astype(np.int32)
    columns = {
        "part": reports["part"],
        "bucket": reports["bucket"],
        "fingerprints": to_list_array(
            fingerprints[is_repeated], row_indices, len(reports)
        ),
        "counts": to_list_array(counts, row_indices, len(reports)),
    }
    return pa.table(columns).take(np.unique(row_indices))


def _lookup_counts(keys: np.ndarray, total_counts: pa.Table) -> np.ndarray:
    fingerprints, offsets = from_list_array(total_counts["fingerprints"])
    buckets = np.repeat(
        total_counts["bucket"].to_numpy().astype(np.int64), np.diff(offsets)
    )
    indices = pc.index_in(
        keys, value_set=pa.array(buckets << 32 | fingerprints.view(np.uint32))
    )
    return (
        pc.take(from_list_array(total_counts["counts"])[0], indices)
        .fill_null(1)
        .to_numpy()
    )
