"""Benchmark contamination detection using a prefix-filtered set containment join.

Each window of a benchmark item is treated as a set of word shingles. A document that contains the
window contains all of its shingles, so with shingles ordered by corpus frequency, the prefix filter
needs only the rarest one. That shingle is the join key between documents and windows. Candidate
matches are bounds-checked on both sides and then verified word by word.

Before the join, a fixed-size Bloom filter reduces each text to the passages whose shingles may all
be in the benchmark. A very large benchmark raises the false positive rate, but there are no false
negatives.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from crossfoot.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    to_list_array,
)
from crossfoot.llm.frames import lookup, add_row_ids, select_texts, without
from crossfoot.llm.tasks import apply_to_texts
from crossfoot.llm.words import TokenizedTexts, hash_shingles, split_words
from crossfoot.sources.scratch import materialize

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SHINGLE_WORDS = 4
_BITS_PER_SHINGLE = 256
_MAX_BITMAP_BITS = 1 << 28
_ITEM_SCHEMA = "words array<string>, hashes array<long>"
_PASSAGE_SCHEMA = "n_words long, passages array<struct<start: long, width: int, words: array<string>>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find every occurrence of ``window_words`` consecutive words of a benchmark item.

    A shorter item forms a single window; an item with no words or a null text has no windows. ASCII
    letters are lowercased. Items with the same id are reported as one. An item with a null id still
    produces matches, but is omitted from ``item_ids``.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        benchmark: Benchmark items with ``item_id`` and ``text`` columns.
        window_words: The number of words in a window.

    Returns:
        A DataFrame with ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (matched word ranges,
        zero-based, end exclusive), ``n_hit`` (total matched words) and ``item_ids`` (ascending).
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    width = min(_SHINGLE_WORDS, window_words)
    tokenized = apply_to_texts(
        partial(_tokenize_items, width), "text", _ITEM_SCHEMA
    ).alias("item")
    items = materialize(
        benchmark.select("item_id", tokenized).select("item_id", "item.*")
    )
    items = items.filter(size("words") > 0)
    bloom_filter = _Screen.of(items, width, window_words)
    passages = apply_to_texts(bloom_filter.passages, "text", _PASSAGE_SCHEMA)
    with_passages = select_texts(docs).withColumn("found", passages)
    doc_passages = add_row_ids(with_passages.select("doc_id", "text_hash", "found.*"))

    windows = materialize(_build_benchmark_windows(items, window_words))
    hits = materialize(_find_occurrences(doc_passages, windows, width, window_words))
    matched_items = hits.select("row", "window").distinct().join(windows, "window")
    item_ids_by_row = matched_items.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return lookup(
        doc_passages, _covered(hits).join(item_ids_by_row, "row"), "row", "left"
    ).select(
        "doc_id",
        "text_hash",
        "n_words",
        coalesce("spans", array()).alias("spans"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all input columns."""
    return without(
        docs, find_contamination(docs, benchmark, window_words).filter("n_hit > 0")
    )


@dataclass(frozen=True)
class _Screen:
    """A single-hash Bloom filter over the benchmark's shingles.

    Attributes:
        bitmap: The bit array, with one bit set for each benchmark shingle.
        shortest: The minimum window length for each shingle width.
    """

    bitmap: np.ndarray
    shortest: dict[int, int]

    @classmethod
    def of(cls, items: DataFrame, width: int, window_words: int) -> "_Screen":
        word_count = size("words")
        effective_width = least(word_count, lit(width))
        stats_by_width = (
            items.groupBy(effective_width)
            .agg(F.min(word_count), F.sum(word_count))
            .collect()
        )
        target_bits = _BITS_PER_SHINGLE * sum(
            total_words for _, _, total_words in stats_by_width
        )
        num_bits = min(1 << max(target_bits.bit_length(), 6), _MAX_BITMAP_BITS)
        bit_indices = items.select(explode("hashes").alias("hash")).select(
            col("hash").bitwiseAND(num_bits - 1).cast("int").alias("slot")
        )
        mask = expr("bit_or(shiftleft(1L, slot % 64))")
        block_indices, block_masks = (
            bit_indices.groupBy(shiftright("slot", 6)).agg(mask).toArrow().columns
        )
        bitmap = np.zeros(num_bits // 64, "<i8")
        bitmap[block_indices.to_numpy()] = block_masks.to_numpy()
        min_window_lengths = {
            width: min(min_words, window_words)
            for width, min_words, _ in stats_by_width
        }
        return cls(bitmap.view(np.uint8), min_window_lengths or {width: window_words})

    def passages(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's word count and candidate passages.

        A candidate passage is a run of shingles that pass the filter, long enough to hold a window.
        """
        words = split_words(texts, _SEPARATORS)
        hashes = words.hashes()
        runs = np.hstack([self._runs(words, hashes, width) for width in self.shortest])
        text_indices, starts, lengths, widths = runs[
            :, np.argsort(runs[0], kind="stable")
        ]
        passage_words = words.values.take(ranges(starts, lengths))
        columns = {
            "start": starts - words.offsets[text_indices],
            "width": widths.astype(np.int32),
            "words": pa.ListArray.from_arrays(
                lengths_to_offsets(lengths).astype(np.int32), passage_words
            ),
        }
        passages = pa.record_batch(columns).to_struct_array()
        return np.diff(words.offsets), to_list_array(passages, text_indices, len(texts))

    def _runs(
        self, words: TokenizedTexts, hashes: np.ndarray, width: int
    ) -> np.ndarray:
        bit_indices = hash_shingles(hashes, width).view(np.int64) & (
            8 * len(self.bitmap) - 1
        )
        positions = np.flatnonzero(
            self.bitmap[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
        )
        text_indices = np.searchsorted(words.offsets, positions, side="right") - 1
        in_bounds = positions + width <= words.offsets[text_indices + 1]
        positions = positions[in_bounds]
        text_indices = text_indices[in_bounds]
        is_run_start = np.diff(positions + text_indices, prepend=-2) > 1
        lengths = positions[np.roll(is_run_start, -1)] + width - positions[is_run_start]
        runs = np.stack(
            [
                text_indices[is_run_start],
                positions[is_run_start],
                lengths,
                np.full(len(lengths), width),
            ]
        )
        return runs[:, lengths >= self.shortest[width]]


def _tokenize_items(width: int, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the words and shingle hashes of each benchmark item."""
    words = split_words(texts, _SEPARATORS)
    word_hashes_by_item = np.split(words.hashes(), words.offsets[1:-1])
    hashes = [
        hash_shingles(item, min(width, len(item))).view(np.int64)
        for item in word_hashes_by_item
    ]
    return to_list_array(
        words.values, offsets_to_parent_indices(words.offsets), len(texts)
    ), pa.array(hashes)


def _slices(words: str, length: Column) -> Column:
    """Generate one row per zero-based start offset of a slice of ``length`` words."""
    return explode(sequence(lit(0), size(words) - length))


def _build_benchmark_windows(items: DataFrame, window_words: int) -> DataFrame:
    length = least(size("words"), lit(window_words))
    with_offsets = items.select(
        "item_id", "words", _slices("words", length).alias("at")
    )
    window = F.slice("words", col("at") + 1, length).alias("window")
    return with_offsets.select(window, "item_id").distinct()


def _find_occurrences(
    doc_passages: DataFrame, windows: DataFrame, width: int, window_words: int
) -> DataFrame:
    """Return the ``row``, ``window``, ``start`` and ``end`` of every window occurrence."""
    passages = doc_passages.select("row", inline("passages"))
    shingle_pos = col("at")
    words_before = least(shingle_pos, lit(window_words - width))
    probes = passages.withColumn("at", _slices("words", col("width"))).select(
        "row",
        xxhash64(F.slice("words", shingle_pos + 1, "width")).alias("shingle"),
        (col("start") + shingle_pos).alias("position"),
        words_before.alias("before"),
        F.slice(
            "words", shingle_pos - words_before + 1, words_before + window_words
        ).alias("context"),
    )
    frequencies = probes.groupBy("shingle").count()
    context_offset = col("before") - col("offset")
    length = size("window")
    in_bounds = (context_offset >= 0) & (context_offset + length <= size("context"))
    is_match = when(
        in_bounds, F.slice("context", context_offset + 1, length) == col("window")
    )
    start = col("position") - col("offset")
    matches = lookup(
        probes, _select_rarest_shingles(windows, frequencies, width), "shingle"
    ).filter(is_match)
    return matches.select(
        "row", "window", start.alias("start"), (start + length).alias("end")
    )


def _select_rarest_shingles(
    windows: DataFrame, frequencies: DataFrame, width: int
) -> DataFrame:
    """Return each window's rarest ``shingle`` and its ``offset``.

    Windows with a shingle that is absent from the corpus cannot match and are dropped.
    """
    effective_width = least(size("window"), lit(width))
    with_offsets = windows.select(
        "window", _slices("window", effective_width).alias("offset")
    )
    shingle = xxhash64(F.slice("window", col("offset") + 1, effective_width))
    with_counts = lookup(
        with_offsets.withColumn("shingle", shingle), frequencies, "shingle", "left"
    )
    rarest = F.min(struct("count", "offset", "shingle")).alias("rarest")
    rarest_by_window = (
        with_counts.groupBy("window").agg(rarest).select("window", "rarest.*")
    )
    return rarest_by_window.filter(col("count").isNotNull()).drop("count")


def _covered(hits: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent matches into ``spans`` and count the words covered."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_starts = hits.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    spans = (
        with_span_starts.withColumn("span", count_if("opens").over(window_spec))
        .groupBy("row", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return spans.groupBy("row").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("n_hit"),
    )
