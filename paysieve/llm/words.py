"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash

from paysieve.llm.arrays import expand_ranges, to_bytes
from paysieve.runtime import ship_module_to_executors

ship_module_to_executors(__name__)

# Both patterns split on ASCII whitespace. The second also splits on ASCII punctuation and uppercase letters.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = (
    np.uint64(0x9E3779B97F4A7C15),
    np.uint64(0xBF58476D1CE4E5B9),
    np.uint64(0x94D049BB133111EB),
)
_LANE_BYTES = 8
_LANES_PER_WORD = 4
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values in place. Distinct inputs never collide."""
    values ^= values >> np.uint64(30)
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> np.uint64(27)
    values *= _HASH_MULTIPLIERS[2]
    values ^= values >> np.uint64(31)
    return values


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a signed 64-bit hash for each n-gram of ``width`` words, indexed by its first word."""
    num_ngrams = max(len(word_hashes) - width + 1, 0)
    combined = word_hashes[:num_ngrams].copy()
    for offset in range(1, width):
        combined *= _HASH_MULTIPLIERS[0]
        combined += word_hashes[offset : offset + num_ngrams]
    return mix_bits(combined).view(np.int64)


class TokenizedTexts:
    """The words in a text column, indexed consecutively across all rows. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans word indices ``bounds[t]`` to
    ``bounds[t + 1]`` (exclusive). ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: pa.Array,
        pattern: str = WHITESPACE_TOKEN_PATTERN,
        lower: bool = False,
    ):
        encoded_texts = to_bytes(texts)
        joined = b" ".join([b"", *encoded_texts, b" " * _LANE_BYTES])
        self.data = joined.lower() if lower else joined
        word_bytes = b"".join(re.findall(pattern.encode(), bytes(range(256))))
        is_word_byte = np.frombuffer(
            self.data.translate(bytes(byte in word_bytes for byte in range(256))), bool
        )
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded_texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def passage(self, start: int, end: int) -> bytes:
        """Return the bytes of words ``start`` to ``end`` (exclusive), including the separators between them."""
        return self.data[self.starts[start] : self.ends[end - 1]]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``width`` words within a text."""
        return expand_ranges(
            self.bounds[:-1], np.maximum(self.bounds[:-1], self.bounds[1:] - width + 1)
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each full word, computed eight bytes at a time."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = lanes[self.starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]
        hashes = mix_bits(hashes + lengths.astype(np.uint64) * _HASH_MULTIPLIERS[0])
        pending_indices = np.flatnonzero(lengths > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _LANE_BYTES * _LANES_PER_WORD, _LANE_BYTES):
            lane = (
                lanes[self.starts[pending_indices] + offset]
                & _LANE_MASKS[
                    np.minimum(lengths[pending_indices] - offset, _LANE_BYTES)
                ]
            )
            hashes[pending_indices] = mix_bits(hashes[pending_indices] ^ lane)
            pending_indices = pending_indices[
                lengths[pending_indices] > offset + _LANE_BYTES
            ]
        for word_index in pending_indices:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.passage(word_index, word_index + 1)
            )
        return hashes
