"""Packing documents, in the order of their ids, into token sequences of bounded length.

The corpus is dealt into consecutive blocks by one shuffle. Within a block, a dynamic programme
chooses the cuts that minimise the padding plus a penalty for each document or sentence cut apart.
"""

import math
from collections import deque
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from crossfoot.llm.frames import select_texts
from crossfoot.llm.tasks import (
    ROW_BYTES,
    cache_per_worker,
    register_pickle_by_value,
    iter_text_batches,
    estimate_text_bytes,
)
from crossfoot.llm.tokenizing import ID_TYPE, Encoded, Encoder
from crossfoot.sources.scratch import materialize

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long"
)
_SORT_KEY_DTYPE = np.dtype([("rank", np.int64), ("text_hash", np.int64)])
# Blocks grow rather than exceed this number, which bounds the list of their borders.
_MAX_BLOCKS = 1 << 17
_SAMPLES_PER_BLOCK = 16
_ENCODING_BATCH_BYTES = 4 << 20
_BATCH_TOKENS = 1 << 20


@dataclass(frozen=True)
class PackingConfig:
    """The shape of the sequences, and what a cut costs, in tokens of padding.

    Attributes:
        length: The most tokens in a sequence.
        end_id: The id that follows every document.
        sentence_penalty: For a cut between two sentences of a document.
        break_penalty: For a cut inside a sentence. It is possible only in sentences longer than a
            sixteenth of a sequence, at steps of that length.
        block_bytes: About so much text goes to one task, and at most twice as much is planned at
            once. The last sequence of each plan may be short.
    """

    length: int = 4096
    end_id: int = 2
    sentence_penalty: int = 16
    break_penalty: int = 128
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("a sequence must hold at least one token")


def choose_split_points(
    places: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Choose among ascending places, the first and last included, at the least total cost.

    A window from ``i`` to ``j`` costs its padding ``length - (places[j] - places[i])`` and
    ``penalties[j]``. So the best start for ``j`` has the least ``cost[i] + places[i]`` within
    reach, which a monotone queue gives in constant time. Neighbours must be within reach.
    """
    queue = deque([(places[0], places[0], 0)])
    previous = [0] * len(places)
    for at in range(1, len(places)):
        place = places[at]
        while queue[0][1] < place - length:
            queue.popleft()
        best, _, previous[at] = queue[0]
        value = best + length + penalties[at]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, at))
    chosen = [len(places) - 1]
    while chosen[-1]:
        chosen.append(previous[chosen[-1]])
    return [places[at] for at in reversed(chosen)]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise every row, append the end id, and cut the whole into pieces of sequences.

    A null or empty text is the end id alone. Null ids come first, and each of repeated rows is
    packed. The result does not depend on the partitioning.

    Returns:
        For each piece: ``doc_id``, its ``start`` in the document, its ``length``, its ``ids`` as
        little-endian 32-bit numbers, the document's ``doc_tokens``, its ``sequence_id`` and its
        ``offset`` there. Sequence ids ascend with the documents, but have gaps.
    """
    register_pickle_by_value()
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = cache_per_worker(docs.sparkSession, Encoder, definition)
    rank = coalesce("doc_id", lit(np.iinfo(np.int64).min))
    texts = select_texts(docs).withColumns(
        {"rank": rank, "text": make_valid_utf8("text")}
    )
    borders = docs.sparkSession.sparkContext.broadcast(
        _compute_block_boundaries(texts, packing.block_bytes)
    )

    @arrow_udf("int")
    def block_of(ranks: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(borders.value, _build_sort_keys(ranks, hashes)), pa.int32()
        )

    def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = 0
        for run in _runs(batches, 2 * packing.block_bytes):
            first_id = max(next_id, run["block"][0].as_py() << 32)
            next_id = yield from _pack_run(run, encoder(), packing, first_id)

    placed = texts.withColumn("block", block_of("rank", "text_hash"))
    blocks = placed.repartitionById(len(borders.value) + 1, "block")
    return blocks.sortWithinPartitions(*_SORT_KEY_DTYPE.names).mapInArrow(
        pack_block, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Join the pieces into ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``.

    The ids are padded to ``length``, unless their number is a power of two.
    """
    in_order = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), in_order
    )
    missing = when(bit_count("n_tokens") == 1, 0).otherwise(length - col("n_tokens"))
    padding = array_repeat(
        lit(np.array(pad_id, ID_TYPE).tobytes()), missing.cast("int")
    )
    ids = array_join(concat("pieces.ids", padding).cast("array<string>"), "").cast(
        "binary"
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


def _compute_block_boundaries(texts: DataFrame, block_bytes: int) -> np.ndarray:
    """The last key of each block but the last.

    Documents are marked by their hash, with a chance in proportion to their size. Unlike the sample
    of a range partitioning, these marks are the same in every run.
    """
    size = (octet_length("text") + ROW_BYTES).alias("size")
    sizes = materialize(texts.select(*_SORT_KEY_DTYPE.names, size))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    stride = math.ceil(max(block_bytes, total / _MAX_BLOCKS) / _SAMPLES_PER_BLOCK)
    marked = sizes.filter(
        pmod(xxhash64(*_SORT_KEY_DTYPE.names), lit(stride)) < col("size")
    )
    marks = np.sort(
        _build_sort_keys(
            *marked.select(*_SORT_KEY_DTYPE.names).distinct().toArrow().columns
        )
    )
    return marks[_SAMPLES_PER_BLOCK - 1 :: _SAMPLES_PER_BLOCK].copy()


def _build_sort_keys(ranks: pa.Array, hashes: pa.Array) -> np.ndarray:
    return (
        np.column_stack([ranks.to_numpy(), hashes.to_numpy()])
        .view(_SORT_KEY_DTYPE)
        .ravel()
    )


def _runs(
    batches: Iterator[pa.RecordBatch], run_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into runs of about so many bytes, wherever the batches happen to end."""

    def numbered_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        before = 0
        for batch in batches:
            so_far = before + np.cumsum(estimate_text_bytes(batch["text"]))
            numbers, starts, sizes = np.unique(
                so_far // run_bytes, return_index=True, return_counts=True
            )
            yield from zip(numbers, map(batch.slice, starts, sizes))
            before = so_far.max(initial=before)

    for _, slices in groupby(numbered_slices(), key=itemgetter(0)):
        yield pa.concat_batches([rows for _, rows in slices])


def _pack_run(
    run: pa.RecordBatch, encoder: Encoder, packing: PackingConfig, first_id: int
) -> Generator[pa.RecordBatch, None, int]:
    """Yield the pieces of a run in small batches, and return the next free sequence id."""
    parts = (
        encoder.encode(slab)
        for slab in iter_text_batches(run["text"], _ENCODING_BATCH_BYTES)
    )
    tokens = Encoded.concatenate([part.ended_with(packing.end_id) for part in parts])
    # Arrow would keep what tokenising has freed, although only NumPy works from here on.
    pa.default_memory_pool().release_unused()
    cuts = np.array(
        choose_split_points(*_find_split_candidates(tokens, packing), packing.length)
    )
    pieces = _build_piece_batch(run["doc_id"], tokens, cuts, first_id)
    yield from pa.table(pieces).to_batches(max(1, _BATCH_TOKENS // packing.length))
    return first_id + len(cuts) - 1


def _find_split_candidates(
    tokens: Encoded, packing: PackingConfig
) -> tuple[list[int], list[int]]:
    """The places where a sequence may end, and their penalties."""
    natural = np.union1d(tokens.offsets, tokens.sentence_ends)
    step = max(1, packing.length // 16)
    overlong = np.flatnonzero(np.diff(natural) > step)
    breaks = [np.arange(natural[at] + step, natural[at + 1], step) for at in overlong]
    places = np.sort(np.concatenate([natural, *breaks]))
    penalties = np.full(len(places), packing.break_penalty)
    penalties[np.searchsorted(places, tokens.sentence_ends)] = packing.sentence_penalty
    penalties[np.searchsorted(places, tokens.offsets)] = 0
    return places.tolist(), penalties.tolist()


def _build_piece_batch(
    doc_ids: pa.Array, tokens: Encoded, cuts: np.ndarray, first_id: int
) -> pa.RecordBatch:
    edges = np.union1d(tokens.offsets, cuts)
    starts = edges[:-1]
    document = np.searchsorted(tokens.offsets, starts, side="right") - 1
    sequence = np.searchsorted(cuts, starts, side="right") - 1
    byte_edges = (edges * ID_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_edges), pa.py_buffer(tokens.ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(document),
            "start": starts - tokens.offsets[document],
            "length": np.diff(edges),
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
            "doc_tokens": np.diff(tokens.offsets)[document],
            "sequence_id": first_id + sequence,
            "offset": starts - cuts[sequence],
        }
    )
