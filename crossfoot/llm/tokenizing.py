"""Batch encoding of texts into token ids and sentence boundaries with a pretrained tokenizer."""

import os
import re
import string
import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crossfoot.llm.arrays import lengths_to_offsets
from crossfoot.llm.words import split_on_whitespace

ID_TYPE = np.dtype("<u4")

_SENTENCE_PUNCTUATION = ".!?"
_TRAILING_PUNCTUATION = _SENTENCE_PUNCTUATION + ",;:"
_SENTENCE_END = re.compile(rf"[{_SENTENCE_PUNCTUATION}](?!\S)", re.ASCII)
_REMEMBERED_BYTES = 24 << 20
# If per-word and full-text encoding agree on this text, the tokenizer ignores case and whitespace.
_PROBE_TEXT = " The  QUICK fox\tisn't slow, is it?\r\n\nÇa va; 3.14 (naïve)... Zyxwv!\x0b日本語 END. "


@dataclass(frozen=True)
class Encoded:
    """Flattened token ``ids`` for a batch of texts, with text offsets and sentence end positions."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_ends: np.ndarray

    @classmethod
    def concatenate(cls, parts: Sequence["Encoded"]) -> "Encoded":
        part_offsets = lengths_to_offsets(np.array([len(part.ids) for part in parts]))
        return cls(
            np.concatenate([part.ids for part in parts]),
            lengths_to_offsets(
                np.concatenate([np.diff(part.offsets) for part in parts])
            ),
            np.concatenate(
                [
                    part.sentence_ends + offset
                    for part, offset in zip(parts, part_offsets)
                ]
            ),
        )

    def ended_with(self, end_id: int) -> "Encoded":
        """Append ``end_id`` to every text as part of its last sentence."""
        interior_ends = self.sentence_ends[~np.isin(self.sentence_ends, self.offsets)]
        return Encoded(
            np.insert(self.ids, self.offsets[1:], end_id),
            self.offsets + np.arange(len(self.offsets)),
            interior_ends + np.searchsorted(self.offsets, interior_ends) - 1,
        )


class Encoder:
    """Encodes texts to the same ids as full-text tokenization, without adding special tokens.

    If the tokenizer ignores case and whitespace, each distinct word is encoded once and stored in
    a size-bounded cache, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_pieces = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        probe = pa.array([_PROBE_TEXT])
        self._by_word = np.array_equal(
            self._encode_words(probe).ids, self._encode_whole(probe).ids
        )

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode a batch of texts, which must be non-null and valid UTF-8."""
        return self._encode_words(texts) if self._by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> Encoded:
        parts = []
        for text in texts.to_pylist():
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            char_ends = [match.end() for match in _SENTENCE_END.finditer(text)]
            sentence_ends = np.searchsorted(
                [start for start, _ in encoding.offsets], char_ends
            )
            ids = np.array(encoding.ids, ID_TYPE)
            parts.append(Encoded(ids, np.array([0, len(ids)]), sentence_ends))
        return Encoded.concatenate(parts)

    def _encode_words(self, texts: pa.Array) -> Encoded:
        words = split_on_whitespace(texts)
        word_dict = words.values.dictionary_encode()
        piece_dict = _split_trailing_punctuation(
            word_dict.dictionary
        ).dictionary_encode()
        piece_ids = self._encode_distinct(piece_dict.dictionary).take(
            piece_dict.indices
        )
        word_ids = pc.binary_join_element_wise(
            piece_ids[::2], piece_ids[1::2], b""
        ).take(word_dict.indices)
        word_offsets = (
            lengths_to_offsets(pc.binary_length(word_ids).to_numpy())
            // ID_TYPE.itemsize
        )
        ids = np.frombuffer(word_ids.buffers()[2] or b"", ID_TYPE, word_offsets[-1])
        has_terminator = pc.not_equal(
            pc.ascii_rtrim(word_dict.dictionary, _SENTENCE_PUNCTUATION),
            word_dict.dictionary,
        )
        is_sentence_end = has_terminator.to_numpy(zero_copy_only=False)[
            word_dict.indices.to_numpy()
        ]
        return Encoded(
            ids, word_offsets[words.offsets], word_offsets[1:][is_sentence_end]
        )

    def _encode_distinct(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as bytes, caching new pieces until the cache is full."""
        # Build the hash table on the smaller array and probe it with the larger one.
        piece_indices = (
            pc.index_in(self._known_pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(piece_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[cache_hits]] = cache_hits
        is_new = cache_indices < 0
        new_pieces = pieces.filter(is_new)
        new_ids = pa.array(
            map(self._encode_piece, new_pieces.to_numpy(False)), pa.binary()
        )
        cached_ids = self._known_ids.take(pa.array(cache_indices, mask=is_new))
        if self._known_pieces.nbytes + self._known_ids.nbytes < _REMEMBERED_BYTES:
            self._known_pieces = pa.concat_arrays([self._known_pieces, new_pieces])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return pc.replace_with_mask(cached_ids, is_new, new_ids)

    def _encode_piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isalpha():
            # Normalization and pre-tokenization are no-ops for a lowercase ASCII word.
            ids = [token.id for token in self._tokenizer.model.tokenize(piece)]
        else:
            ids = self._tokenizer.encode_batch_fast([piece], add_special_tokens=False)[
                0
            ].ids
        return struct.pack(f"<{len(ids)}I", *ids)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into an alphabetic stem and trailing punctuation, or itself and an empty piece.

    The stem must end in an ASCII letter: normalization can leave other letters, such as ``İ``,
    ending in a combining mark, which is then grouped with the punctuation.

    Only alphabetic pieces are ASCII-lowercased, since other pieces may contain a special token.
    """
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    lengths = pc.binary_length(words)
    ends_in_ascii = pc.not_equal(pc.ascii_rtrim(stems, string.ascii_letters), stems)
    is_splittable = pc.and_(pc.utf8_is_alpha(stems), ends_in_ascii)
    prefix_lengths = pc.if_else(
        is_splittable, pc.binary_length(stems), lengths
    ).to_numpy()
    offsets = lengths_to_offsets(
        np.column_stack([prefix_lengths, lengths.to_numpy() - prefix_lengths]).ravel()
    ).astype(np.int32)
    data_buffer = words.buffers()[2] or pa.py_buffer(b"")
    pieces = pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), data_buffer
    )
    return pc.if_else(pc.utf8_is_alpha(pieces), pc.ascii_lower(pieces), pieces)
