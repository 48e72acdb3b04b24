"""Tests for sequence packing, checked against an O(n^2) DP and the reference tokenizer."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crossfoot.llm import tokenizing
from crossfoot.llm.packing import (
    PackingConfig,
    assemble_sequences,
    choose_split_points,
    pack_documents,
)
from crossfoot.llm.queries import TOKENIZER_NAME, packed_pieces
from crossfoot.llm.tables import read_corpus_table
from crossfoot.llm.tokenizing import Encoder
from tests import support
from tests.llm.corpus import make_documents_df, edge_case_documents, random_text

EDGE_CASE_CHARS = [
    *"aZéÉßİΣς'sT.,!?;:<|>1²日😀\u0301\u0338\u212a \t\n\x0b\x1c\x85\xa0\u2028\x00"
]
EDGE_CASE_CHARS += ["<|endoftext|>", "<|ENDOFTEXT|>", "J\u030c", "I\u0307"]


def get_tokenizer_path(name=TOKENIZER_NAME):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_reference_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


@pytest.fixture(scope="module", params=[TOKENIZER_NAME, "byte_bpe_50k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


def get_sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_CHARS)).map("".join), min_size=1
    )
)
@example(texts=["İ.", "\u0958!", "naïve, café."])
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    encoded = encoder.encode(pa.array(texts)).ended_with(2)
    actual = [ids.tolist() for ids in np.split(encoded.ids, encoded.offsets[1:-1])]
    assert actual == [encode_reference_ids(tokenizer, text) for text in texts]


def test_encoder_is_correct_when_word_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 3000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rng = random.Random(2)
    encoder = Encoder(tokenizer.to_str())
    for text in [random_text(rng, 100) for _ in range(6)] * 2:
        assert (
            encoder.encode(pa.array([text])).ids.tolist()
            == encode_reference_ids(tokenizer, text)[:-1]
        )


def test_sentences_end_at_punctuation_followed_by_whitespace(encoders):
    encoded = encoders[0].encode(pa.array(["a b. c.d e! f.", "", "g? h"])).ended_with(2)
    assert encoded.offsets.tolist() == [0, 11, 12, 16]
    assert encoded.sentence_ends.tolist() == [3, 8, 14]


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), min_size=1, max_size=40)
)
def test_split_cost_matches_quadratic_dp_optimum(steps):
    positions = [0, *accumulate(step for step, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]
    min_cost = {0: 0}
    for end, penalty in zip(positions[1:], penalties[1:]):
        costs = [
            cost + 10 - (end - start)
            for start, cost in min_cost.items()
            if end - start <= 10
        ]
        min_cost[end] = penalty + min(costs)
    splits = choose_split_points(positions, penalties, 10)
    paddings = [10 - (end - start) for start, end in pairwise(splits)]
    assert (splits[0], splits[-1]) == (0, positions[-1]) and min(paddings) >= 0
    assert (
        sum(paddings) + sum(penalties[positions.index(split)] for split in splits)
        == min_cost[positions[-1]]
    )


def test_edge_case_rows_round_trip_in_order_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (doc_id * 1000 - 9000, random_text(rng, rng.randint(0, 200)))
        for doc_id in range(300)
    ]
    rows += edge_case_documents() + [rows[0]] * 200
    config = PackingConfig(length=200, block_bytes=30_000)
    docs_df = make_documents_df(spark, rows)
    pieces = pack_documents(docs_df, get_tokenizer_path(), config).collect()
    assert pieces == sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 3
    assert max(get_sequence_lengths(pieces)) <= 200

    rebuilt = []
    for piece in pieces:
        if piece.start == 0:
            rebuilt.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.start, 4 * piece.length) == (len(rebuilt[-1][2]), len(piece.ids))
        rebuilt[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoded = [(doc_id, encode_reference_ids(tokenizer, text)) for doc_id, text in rows]
    expected = [(doc_id, len(ids), *ids) for doc_id, ids in encoded]
    support.assert_same_rows(
        [(doc_id, size, *ids) for doc_id, size, ids in rebuilt], expected
    )
    non_null_doc_ids = [doc_id for doc_id, _, _ in rebuilt if doc_id is not None]
    assert non_null_doc_ids == sorted(non_null_doc_ids)

    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert (
            pack_documents(
                docs_df.repartition(3), get_tokenizer_path(), config
            ).collect()
            == pieces
        )


def test_document_is_split_only_when_it_saves_a_sequence(spark):
    def pack_texts(*texts):
        docs_df = make_documents_df(spark, enumerate(texts))
        pieces_df = pack_documents(
            docs_df, get_tokenizer_path(), PackingConfig(length=20, sentence_penalty=3)
        )
        return [
            (piece.doc_id, piece.length, piece.sequence_id)
            for piece in pieces_df.collect()
        ]

    text = "a a a a a. a a a a a."
    assert pack_texts(text, text) == [(0, 13, 0), (1, 13, 1)]
    assert pack_texts(text, text, text) == [
        (0, 13, 0),
        (1, 6, 0),
        (1, 7, 1),
        (2, 13, 1),
    ]
    assert pack_texts() == []


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    docs_df = make_documents_df(spark, [(1, "a a a a"), (2, None), (3, "a a a")])
    pieces_df = pack_documents(
        docs_df.filter("doc_id <> 2"), get_tokenizer_path(), PackingConfig(length=8)
    )
    sequences = (
        assemble_sequences(pieces_df, 8, pad_id=255).orderBy("sequence_id").collect()
    )
    a_id, _ = encode_reference_ids(Tokenizer.from_file(get_tokenizer_path()), "a")
    actual = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]
    assert actual == [[a_id, a_id, a_id, a_id, 2, 255, 255, 255], [a_id, a_id, a_id, 2]]


def test_sample_corpus_is_packed_with_little_padding(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    docs = read_corpus_table(spark, sample_dir, "documents").collect()
    ids_by_doc = {
        doc.doc_id: np.array(encode_reference_ids(tokenizer, doc.text), "<u4")
        for doc in docs
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    lengths = get_sequence_lengths(pieces)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values())) > 0.98 * 4096 * len(lengths)
    )
    assert max(lengths) <= 4096
