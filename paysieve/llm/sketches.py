"""Shingle sets, bottom-k sketches and pairwise Jaccard comparison within bounded-size blocks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from paysieve.llm.arrays import is_run_start
from paysieve.llm.words import TokenizedTexts, ngram_hashes
from paysieve.runtime import ship_module_to_executors

ship_module_to_executors(__name__)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Two texts match if their word shingles have a Jaccard similarity of at least ``percent``.

    A sketch holds the ``sketch_size`` smallest shingle hashes. ``miss_rate`` bounds the sketch filter's
    false negative rate for pairs exactly at the threshold; the rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_rate: float = 1e-7

    def __post_init__(self):
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words and sketch_size must be positive, and percent between 1 and 100"
            )

    @property
    def allowed_misses(self) -> int:
        """Maximum number of unshared hashes in a similar pair's union sketch, derived from the binomial tail."""
        size, tail = self.sketch_size, 0
        for misses in range(size, 0, -1):
            tail += (
                math.comb(size, misses)
                * (100 - self.percent) ** misses
                * self.percent ** (size - misses)
            )
            if tail / 100**size > self.miss_rate:
                return min(misses, size - 1)
        return 0


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text. A text shorter than ``width`` words forms one shingle."""
    words = TokenizedTexts(texts, lower=True)
    hashes = words.hashes()
    shingles = ngram_hashes(hashes, width)
    for offset, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count < width:
            yield ngram_hashes(hashes[offset : offset + count], max(count, 1))
        else:
            sorted_shingles = np.sort(shingles[offset : offset + count - width + 1])
            yield sorted_shingles[is_run_start(sorted_shingles)]


class ShingleBlock:
    """Non-empty shingle sets, encoded as dense ids in hash order for vectorized one-to-many comparison."""

    def __init__(self, sets: pa.ListArray, sketch_size: int):
        unique_hashes, dense_ids = np.unique(
            sets.flatten().to_numpy(), return_inverse=True
        )
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        self.sets = np.split(dense_ids.astype(np.int32), np.cumsum(self.sizes)[:-1])
        self.padding = len(unique_hashes)
        self.sketches = np.full((len(sets), sketch_size), self.padding, np.int32)
        for sketch, shingle_ids in zip(self.sketches, self.sets):
            sketch[: len(shingle_ids)] = shingle_ids[:sketch_size]

    def sketch_misses(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Count the unshared hashes in each pair's union sketch. Their fraction estimates the Jaccard distance."""
        candidate_sketches = self.sketches[candidates]
        merged = np.sort(
            np.hstack(
                [
                    candidate_sketches,
                    np.broadcast_to(self.sketches[row], candidate_sketches.shape),
                ]
            ),
            axis=1,
        )
        is_duplicate = np.diff(merged, axis=1, prepend=np.int32(-1)) == 0
        in_union_sketch = (
            np.cumsum(~is_duplicate, axis=1, dtype=np.int32)
            <= candidate_sketches.shape[1]
        ) & (merged != self.padding)
        return in_union_sketch.sum(axis=1) - 2 * (in_union_sketch & is_duplicate).sum(
            axis=1
        )

    def reaches(self, row: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        """Return whether the exact Jaccard similarity between ``row`` and each candidate is at least ``percent``."""
        in_row = np.zeros(self.padding, bool)
        in_row[self.sets[row]] = True
        sizes = self.sizes[candidates]
        is_shared = in_row[
            np.concatenate([self.sets[candidate] for candidate in candidates.tolist()])
        ]
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return 100 * intersection_sizes >= percent * (
            self.sizes[row] + sizes - intersection_sizes
        )


def find_spanning_edges(
    tile: pa.Table, similarity: SimilarityConfig, allowed_misses: int
) -> pa.Table:
    """Return edges between ``label`` values that span the connected components of a tile's verified matches.

    A tile holds either one block, which is compared with itself, or two, where only cross-block pairs are compared.
    """
    block = ShingleBlock(tile["shingles"].combine_chunks(), similarity.sketch_size)
    labels = tile["label"].to_numpy()
    in_second_block = tile["across"].to_numpy()
    components = labels.copy()
    is_pending = in_second_block.copy() if in_second_block.any() else ~in_second_block
    for row in np.flatnonzero(~in_second_block).tolist():
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (components != components[row]))
        if len(candidates):
            candidates = candidates[
                block.sketch_misses(row, candidates) <= allowed_misses
            ]
        if len(candidates):
            matched_components = components[
                np.append(
                    candidates[block.reaches(row, candidates, similarity.percent)], row
                )
            ]
            components[np.isin(components, matched_components)] = (
                matched_components.min()
            )
    is_relabelled = components != labels
    return pa.table(
        {"label": labels[is_relabelled], "linked": components[is_relabelled]}
    )
