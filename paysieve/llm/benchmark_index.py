"""Prefix index over the windows of a size-bounded block of benchmark items, used to match texts.

A window is a set of tokens, each a word shingle paired with its offset in the window. A text span
that contains a given percentage of those tokens must contain one of the window's rarest tokens, its
prefix. At 100% the prefix is a single token, and containment means an exact word match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from paysieve.llm.arrays import expand_ranges, merge_ranges, is_run_start, slice_by_size
from paysieve.llm.words import ALPHANUMERIC_TOKEN_PATTERN, TokenizedTexts, ngram_hashes
from paysieve.runtime import ship_module_to_executors

ship_module_to_executors(__name__)

_SHINGLE_WORDS = 3
_CELLS_PER_BATCH = 1 << 20


class ShingleSet:
    """Distinct shingle hashes of several widths, with a single-hash Bloom filter to reject most misses early."""

    def __init__(self, hashes: np.ndarray, widths: list[int]):
        self.hashes = np.unique(hashes)
        self.widths = widths
        self.filter = np.zeros(1 << (16 * len(self.hashes)).bit_length(), bool)
        self.filter[self.hashes & (len(self.filter) - 1)] = True

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each width, yield the text index, start word and index into ``hashes`` of every occurrence."""
        word_hashes = words.hashes()
        for width in self.widths:
            shingles = ngram_hashes(word_hashes, width)
            starts = np.flatnonzero(self.filter[shingles & (len(self.filter) - 1)])
            hash_idx = np.searchsorted(self.hashes, shingles[starts]) % len(self.hashes)
            text_idx = np.searchsorted(words.bounds, starts, "right") - 1
            is_match = (self.hashes[hash_idx] == shingles[starts]) & (
                starts + width <= words.bounds[text_idx + 1]
            )
            yield text_idx[is_match], starts[is_match], hash_idx[is_match]


class Windows:
    """Deduplicated windows of benchmark items. Window ``w`` spans ``lengths[w]`` words from ``starts[w]``."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array, width: int):
        words = TokenizedTexts(texts, ALPHANUMERIC_TOKEN_PATTERN, lower=True)
        self.item_ids = item_ids
        self.width = width
        self.vocabulary = {}
        raw_words = (
            words.data[start:end] for start, end in zip(words.starts, words.ends)
        )
        self.words = np.fromiter(
            (
                self.vocabulary.setdefault(word, len(self.vocabulary))
                for word in raw_words
            ),
            np.int32,
        )
        self.word_hashes = words.hashes()

        window_lengths = np.clip(words.counts, 1, width)
        items, starts = expand_ranges(
            words.bounds[:-1], words.bounds[1:] - window_lengths + 1
        )
        lengths = window_lengths[items]
        keys = np.zeros(len(items), np.int64)
        for length in np.unique(lengths):
            keys[lengths == length] = ngram_hashes(self.word_hashes, length)[
                starts[lengths == length]
            ]
        order = np.argsort(keys, kind="stable")
        run_starts = np.flatnonzero(is_run_start(keys[order]))
        self.starts = starts[order[run_starts]]
        self.lengths = lengths[order[run_starts]]
        self.items = items[order]
        self.item_bounds = np.append(run_starts, len(order))

    def shingles(self) -> ShingleSet:
        """Return all shingles that may occur in a window."""
        widths = np.unique(np.minimum(self.lengths, _SHINGLE_WORDS)).tolist()
        hashes = [ngram_hashes(self.word_hashes, width) for width in widths]
        return ShingleSet(np.concatenate([np.zeros(0, np.int64), *hashes]), widths)

    def item_names(self, windows: np.ndarray) -> list[str]:
        """Return the sorted, non-null ids of the items that contain any of the given windows."""
        _, indices = expand_ranges(
            self.item_bounds[windows], self.item_bounds[windows + 1]
        )
        return sorted(
            {self.item_ids[item] for item in np.unique(self.items[indices])} - {None}
        )


class PrefixIndex:
    """Inverted index of each window's rarest tokens, ranked by the corpus frequency of ``shingles``."""

    def __init__(
        self, windows: Windows, shingles: ShingleSet, counts: np.ndarray, percent: int
    ):
        self.windows, self.percent = windows, percent
        tokens = [np.zeros((3, 0), np.int64)]
        for length in np.unique(windows.lengths).tolist():
            hashes = ngram_hashes(windows.word_hashes, min(length, _SHINGLE_WORDS))
            size = self._set_size(length)
            frequencies = sliding_window_view(
                counts[np.searchsorted(shingles.hashes, hashes)], size
            )
            selected = np.flatnonzero(windows.lengths == length)
            for batch in slice_by_size(np.full(len(selected), size), _CELLS_PER_BATCH):
                by_frequency = np.argsort(
                    frequencies[windows.starts[selected[batch]]], axis=1, kind="stable"
                )
                prefixes = by_frequency[:, : size - self._needed(length) + 1]
                window_idx = np.repeat(selected[batch], prefixes.shape[1])
                offsets = prefixes.ravel()
                tokens.append(
                    np.stack(
                        [
                            hashes[windows.starts[window_idx] + offsets],
                            window_idx,
                            offsets,
                        ]
                    )
                )
        tokens = np.hstack(tokens)
        hashes, self.owners, self.offsets = tokens[:, np.argsort(tokens[0])]
        self.prefixes = ShingleSet(hashes, shingles.widths)
        self.bounds = np.append(np.flatnonzero(is_run_start(hashes)), len(hashes))

    @staticmethod
    def _set_size(length: int | np.ndarray) -> np.ndarray:
        return np.maximum(length - _SHINGLE_WORDS + 1, 1)

    def _needed(self, length: int | np.ndarray) -> np.ndarray:
        return -(-self._set_size(length) * self.percent // 100)

    def _candidates(self, words: TokenizedTexts) -> Iterator[np.ndarray]:
        """Yield stacked text, start word and window indices for prefix matches whose window fits inside the text."""
        for texts, starts, hash_idx in self.prefixes.occurrences(words):
            low = self.bounds[hash_idx]
            high = self.bounds[hash_idx + 1]
            for batch in slice_by_size(
                (high - low) * self.windows.width, _CELLS_PER_BATCH
            ):
                match_idx, token_idx = expand_ranges(low[batch], high[batch])
                text = texts[batch][match_idx]
                start = starts[batch][match_idx] - self.offsets[token_idx]
                window = self.owners[token_idx]
                in_bounds = (start >= words.bounds[text]) & (
                    start + self.windows.lengths[window] <= words.bounds[text + 1]
                )
                yield np.stack([text, start, window])[:, in_bounds]

    def _contained(
        self, words: TokenizedTexts, start: np.ndarray, window: np.ndarray
    ) -> np.ndarray:
        """Return whether each candidate span meets the containment threshold. Compares words, not hashes."""
        windows = self.windows
        offsets = np.arange(max(self.windows.width, _SHINGLE_WORDS))
        lengths = windows.lengths[window]
        clipped_offsets = np.minimum(offsets, lengths[:, None] - 1)
        positions, inverse = np.unique(
            start[:, None] + clipped_offsets, return_inverse=True
        )
        word_ids = np.array(
            [
                windows.vocabulary.get(words.passage(pos, pos + 1), -1)
                for pos in positions.tolist()
            ]
        )
        word_matches = (
            word_ids[inverse.reshape(clipped_offsets.shape)]
            == windows.words[windows.starts[window, None] + clipped_offsets]
        )
        token_matches = sliding_window_view(word_matches, _SHINGLE_WORDS, axis=1).all(
            axis=2
        )
        overlap = (
            token_matches
            & (offsets[: token_matches.shape[1]] < self._set_size(lengths)[:, None])
        ).sum(axis=1)
        return overlap >= self._needed(lengths)

    def search(self, texts: pa.Array) -> list[tuple]:
        """Return the word count, matched word ranges and matched item ids for each text."""
        words = TokenizedTexts(texts, ALPHANUMERIC_TOKEN_PATTERN, lower=True)
        results = [(count, [], []) for count in words.counts.tolist()]
        for candidates in self._candidates(words):
            hits = candidates[:, self._contained(words, *candidates[1:])]
            for text, start, window in np.split(
                hits, np.flatnonzero(is_run_start(hits[0])), axis=1
            )[1:]:
                _, ranges, item_ids = results[text[0]]
                start = start - words.bounds[text[0]]
                ranges += merge_ranges(start, start + self.windows.lengths[window])
                item_ids += self.windows.item_names(np.unique(window))
        return results
