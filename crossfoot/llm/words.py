"""Vectorized word-level and character-level tokenization for batches of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crossfoot.llm.arrays import HASH_BASE, lengths_to_offsets, mix_hashes

WHITESPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class TokenizedTexts:
    """A flat array of the tokens in a batch of texts, with ``offsets`` marking each text's start."""

    values: pa.Array
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        encoded = self.values.cast(pa.binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return vocab_hashes[encoded.indices.to_numpy()]


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Lowercase ASCII letters and split on runs of whitespace or ASCII ``separators``."""
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized = [
        text.translate(translation_table)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return split_on_whitespace(pa.array(normalized, pa.binary()).view(pa.string()))


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split on runs of ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    return TokenizedTexts(
        tokens.values.filter(non_empty),
        lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
    )


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each full sliding window of ``width`` words."""
    num_shingles = max(len(word_hashes) - width + 1, 0)
    shingle_hashes = word_hashes[:num_shingles].copy()
    for offset in range(1, width):
        shingle_hashes *= np.uint64(HASH_BASE)
        shingle_hashes += word_hashes[offset : offset + num_shingles]
    return mix_hashes(shingle_hashes)


@dataclass(frozen=True)
class CodePoints:
    """Lowercased code points for a batch of texts, with non-word characters replaced by 0.

    An extra 0 is inserted before, between and after the texts. Text ``i`` starts at ``offsets[i]``.
    """

    codes: np.ndarray
    offsets: np.ndarray

    def span_hasher(self, starts: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that hashes the spans from ``starts`` to given ends, in O(1) each."""
        size = len(self.codes)
        powers = np.cumprod(np.full(size, HASH_BASE, np.uint64))
        inverse_powers = np.cumprod(
            np.full(size, pow(HASH_BASE, -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.cumsum(self.codes * powers)
        start_sums = prefix_sums[starts - 1]
        scale = inverse_powers[starts]
        return lambda ends: mix_hashes((prefix_sums[ends - 1] - start_sums) * scale)


def normalize_code_points(
    texts: pa.Array, is_word_char: Callable[[str], bool]
) -> CodePoints:
    """Lowercase the characters that pass ``is_word_char`` and zero the rest, preserving positions."""
    decoded = [
        text.decode(errors="replace") for text in texts.cast(pa.binary()).to_pylist()
    ]
    code_points = np.frombuffer(
        "\0".join(["", *decoded, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), np.uint32)
    for character in filter(is_word_char, map(chr, np.flatnonzero(counts).tolist())):
        lookup[ord(character)] = ord(character.lower()[0])
    return CodePoints(
        lookup[code_points],
        lengths_to_offsets(np.array([len(text) + 1 for text in decoded])) + 1,
    )
