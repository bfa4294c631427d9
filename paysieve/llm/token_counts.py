"""Exact token counts for texts of any length, in bounded memory.

Tokenizing a text takes about 100 times its size in memory, so long texts are encoded in overlapping
chunks. Splitting changes the tokens near chunk boundaries, so two chunks are spliced only where both
start the same complete word at the same offset, away from those boundaries. Token merges never cross
a word start, and words are split left to right without lookbehind, so the left chunk is exact up to
the splice point and the right chunk is exact after it. The overlap doubles until a splice point is found.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column

from paysieve.llm.arrays import is_run_start, slice_by_size, to_strings
from paysieve.llm.frames import make_text_udf
from paysieve.llm.words import TokenizedTexts
from paysieve.runtime import ship_module_to_executors

ship_module_to_executors(__name__)

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

_CACHE_SLOTS = 1 << 21
# Normalizers that process each ASCII-whitespace-delimited word independently, and splitters that drop that whitespace.
_WORDWISE_NORMALIZERS = (
    *(
        {"type": name}
        for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLITTERS = (
    *({"type": name} for name in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class _JsonEncoder:
    """Encoder for a ``tokenizers`` JSON file. The pre-tokenizer determines word boundaries."""

    def __init__(self, content: bytes):
        self.tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.post_processor = None
        config = json.loads(content)
        self.margin = 1 + max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )
        normalizer = config["normalizer"] or {"normalizers": []}
        pre_tokenizer = config["pre_tokenizer"] or {}
        first_step, *other_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
        self.is_wordwise = (
            all(
                step in _WORDWISE_NORMALIZERS
                for step in normalizer.get("normalizers", [normalizer])
            )
            and first_step in _WORDWISE_SPLITTERS
            and all(step["type"] == "ByteLevel" for step in other_steps)
            and all(
                token["content"].split() == [token["content"]]
                for token in config["added_tokens"]
            )
        )

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def with_offsets(
        self, text: str
    ) -> tuple[list[int], list[tuple[int, int]], np.ndarray]:
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        return encoded.ids, encoded.offsets, is_run_start(np.array(encoded.word_ids))

    def word_counts(self, words: list[str]) -> np.ndarray:
        encoded = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))


class _SentencePieceEncoder:
    """Encoder for a SentencePiece model. Words start at the space marker, unless a vocabulary piece spans it."""

    is_wordwise = False

    def __init__(self, content: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self.processor.id_to_piece(list(range(len(self.processor))))
        self.margin = 1 + max(map(len, pieces))
        has_word_boundaries = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.opens = np.array(
            [has_word_boundaries and piece.startswith("▁") for piece in pieces]
        )
        self.closes = np.array([not piece.endswith("▁") for piece in pieces])

    def ids(self, text: str) -> list[int]:
        return self.processor.encode(text)

    def with_offsets(
        self, text: str
    ) -> tuple[list[int], list[tuple[int, int]], np.ndarray]:
        encoded = self.processor.encode(text, return_type="offset_mapping")
        return (
            encoded["ids"],
            encoded["offsets"],
            self.opens[encoded["ids"]] & np.roll(self.closes[encoded["ids"]], 1),
        )


_ENCODERS = {".json": _JsonEncoder, ".model": _SentencePieceEncoder}


class _Chunk(NamedTuple):
    """Tokens for a character range. Word ``w`` starts at token ``firsts[w]`` and character offset ``places[w]``."""

    start: int
    end: int
    ids: list[int]
    firsts: np.ndarray
    places: np.ndarray

    def token_at(self, char_offset: int) -> int:
        return (
            self.firsts[np.searchsorted(self.places, char_offset)] if char_offset else 0
        )


class ChunkedTokenizer:
    """Encodes texts in chunks, matching whole-text encoding exactly. The tokenizer is loaded lazily in the task."""

    def __init__(self, tokenizer_path: str, chunk_chars: int, overlap_chars: int):
        path = Path(tokenizer_path)
        if path.suffix not in _ENCODERS or min(chunk_chars, overlap_chars) < 1:
            raise ValueError(
                "a tokenizer is a .json or .model file, and chunks and overlaps must not be empty"
            )
        self.kind = _ENCODERS[path.suffix]
        self.content = path.read_bytes()
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars
        self._encoder = self._memo = None

    @property
    def encoder(self) -> _JsonEncoder | _SentencePieceEncoder:
        self._encoder = self._encoder or self.kind(self.content)
        return self._encoder

    def _chunk(self, text: str, start: int, end: int) -> _Chunk:
        ids, offsets, is_word_start = self.encoder.with_offsets(text[start:end])
        starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
        # If one character expands to several words, only the first has its own offset in the source text.
        is_word_start[1:] &= (
            starts[1:] >= np.maximum.accumulate(np.maximum(ends, starts + 1))[:-1]
        )
        return _Chunk(
            start,
            end,
            ids,
            np.flatnonzero(is_word_start),
            start + starts[is_word_start],
        )

    def _seam(self, left: _Chunk, right: _Chunk) -> int | None:
        """Return the offset of the first word outside the margins with the same span and tokens in both chunks."""
        common_offsets, left_indices, right_indices = np.intersect1d(
            left.places, right.places, assume_unique=True, return_indices=True
        )
        outside_margins = (common_offsets[:-1] >= right.start + self.encoder.margin) & (
            common_offsets[1:] <= left.end - self.encoder.margin
        )
        for i in np.flatnonzero(outside_margins):
            left_start, left_end = left.firsts[left_indices[i : i + 2]]
            right_start, right_end = right.firsts[right_indices[i : i + 2]]
            if left.ids[left_start:left_end] == right.ids[right_start:right_end]:
                return int(common_offsets[i])
        return None

    def pieces(self, text: str) -> Iterator[list[int]]:
        """Yield the token IDs of the full text, one spliced chunk at a time."""
        if len(text) <= self.chunk_chars + self.overlap_chars:
            yield self.encoder.ids(text)
            return
        emitted_offset = 0
        split_offset = self.chunk_chars
        overlap = self.overlap_chars
        left = self._chunk(text, 0, split_offset + overlap)
        while left.end < len(text):
            next_split_offset = left.end + self.chunk_chars
            right = self._chunk(
                text, split_offset, next_split_offset + self.overlap_chars
            )
            if (splice_offset := self._seam(left, right)) is None:
                overlap *= 2
                left = self._chunk(text, left.start, split_offset + overlap)
            else:
                yield left.ids[
                    left.token_at(emitted_offset) : left.token_at(splice_offset)
                ]
                left = right
                emitted_offset = splice_offset
                split_offset = next_split_offset
                overlap = self.overlap_chars
        yield left.ids[left.token_at(emitted_offset) :]

    def _counts_by_word(self, texts: pa.Array) -> np.ndarray:
        """Sum per-word token counts for each text, encoding only words missing from the task's cache."""
        self._memo = self._memo or (
            np.zeros(_CACHE_SLOTS, np.int64),
            np.zeros(_CACHE_SLOTS, np.int32),
        )
        cached_hashes, cached_counts = self._memo
        words = TokenizedTexts(texts)
        hashes = words.hashes().view(np.int64)
        slots = hashes & (_CACHE_SLOTS - 1)
        counts = cached_counts[slots]
        misses = np.flatnonzero(cached_hashes[slots] != hashes)
        _, first_indices, inverse_indices = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        for batch in slice_by_size(
            words.ends[unique_misses] - words.starts[unique_misses], self.chunk_chars
        ):
            spans = zip(
                words.starts[unique_misses[batch]].tolist(),
                words.ends[unique_misses[batch]].tolist(),
            )
            decoded_words = [
                words.data[start:end].decode(errors="replace") for start, end in spans
            ]
            counts[unique_misses[batch]] = self.encoder.word_counts(decoded_words)
        counts[misses] = counts[unique_misses][inverse_indices]
        cached_hashes[slots[unique_misses]], cached_counts[slots[unique_misses]] = (
            hashes[unique_misses],
            counts[unique_misses],
        )
        return np.diff(np.append(0, np.cumsum(counts, dtype=np.int64))[words.bounds])

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text. Single-chunk texts share a cache if words are encoded independently."""
        strings = to_strings(texts)
        counts = np.zeros(len(texts), np.int64)
        use_word_cache = np.array(
            [
                self.encoder.is_wordwise and len(text) <= self.chunk_chars
                for text in strings
            ],
            bool,
        )
        if use_word_cache.any():
            counts[use_word_cache] = self._counts_by_word(texts.filter(use_word_cache))
        for row in np.flatnonzero(~use_word_cache):
            counts[row] = sum(map(len, self.pieces(strings[row])))
        return counts

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each text."""
        return [
            np.concatenate([np.array(ids, np.int32) for ids in self.pieces(text)])
            for text in to_strings(texts)
        ]


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return str(Path(tokenizer_dir, name))


def token_count(
    tokenizer_path: str,
    text: Column | str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> Column:
    """Count the tokens in the full text, without added special tokens, truncation or padding. Null returns 0.

    The tokenizer file (``.json`` for tokenizers, ``.model`` for SentencePiece) is read once and serialized
    with the tasks. ``chunk_chars`` and ``overlap_chars`` bound memory usage and do not affect the result.
    """
    return make_text_udf(
        ChunkedTokenizer(tokenizer_path, chunk_chars, overlap_chars).counts, "bigint"
    )(text)


def token_ids(
    tokenizer_path: str,
    text: Column | str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> Column:
    """Return the tokens counted by ``token_count`` as an array of IDs. Null returns an empty array."""
    return make_text_udf(
        ChunkedTokenizer(tokenizer_path, chunk_chars, overlap_chars).ids, "array<int>"
    )(text)
