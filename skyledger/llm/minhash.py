"""Shingle sets and their circulant MinHash signatures (C-MinHash: Li and Li, ICML 2022), computed within a task."""

import math
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.words import (
    TokenisedTexts,
    iter_chunk_slices,
    hash_ngrams,
    splitmix64,
)

# Size of the hash space used for signatures only. Set comparisons use the full 64-bit shingle hashes.
POSITIONS = 1 << 21

# LSH banding targets: the maximum probability that a pair at the threshold shares no band, and the signature length.
MAX_FALSE_NEGATIVE_RATE = 5e-8
SIGNATURE_LENGTH = 128

_SHINGLE_BATCH_SIZE = 2048


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A non-empty text under ``shingle_words`` is one shingle."""
    tokens = TokenisedTexts(texts, lower=True)
    ngram_hashes = hash_ngrams(tokens.hashes, shingle_words)
    sets = []
    for start, word_count in zip(tokens.first.tolist(), tokens.counts.tolist()):
        if word_count >= shingle_words:
            sorted_hashes = np.sort(
                ngram_hashes[start : start + word_count - shingle_words + 1]
            )
            sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
        else:
            sets.append(
                hash_ngrams(
                    tokens.hashes[start : start + word_count], max(word_count, 1)
                )
            )
    return sets


@cache
def permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the two C-MinHash permutations, the second as a table whose column ``k`` is circularly shifted by ``k``.

    Each row of the table is contiguous in memory, so a single lookup fetches all coordinates of a shingle.
    """
    # Unlike the newer generators, RandomState is reproducible across NumPy versions.
    rng = np.random.RandomState(0)
    first, second = (rng.permutation(POSITIONS).astype(np.int32) for _ in range(2))
    return first, sliding_window_view(
        np.concatenate([second, second[: coordinates - 1]]), coordinates
    )


def compute_signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Compute a MinHash signature. Two sets match per coordinate with probability equal to their Jaccard similarity."""
    initial_perm, shifted_perms = permutations(coordinates)
    positions = initial_perm[(shingles % POSITIONS).view(np.int64)]
    signature = np.full(coordinates, POSITIONS, np.int32)
    for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
        np.minimum(
            signature,
            shifted_perms[positions[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
            out=signature,
        )
    return signature


class Similarity(NamedTuple):
    """Jaccard threshold and LSH banding parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_rows) ** bands``: one in 20 million
    at the threshold with these defaults. Changing ``percent`` requires different banding, so use ``at`` to derive it.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 4

    @classmethod
    def at(cls, percent: int, shingle_words: int = 5) -> "Similarity":
        """Choose the longest bands (fewest candidates) that meet ``MAX_FALSE_NEGATIVE_RATE`` at this threshold."""
        if not 1 <= percent <= 100 or shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle must have a word"
            )
        for band_rows in range(SIGNATURE_LENGTH, 0, -1):
            collision_prob = (percent / 100) ** band_rows
            bands = (
                math.ceil(
                    math.log(MAX_FALSE_NEGATIVE_RATE) / math.log1p(-collision_prob)
                )
                if collision_prob < 1
                else 1
            )
            if bands * band_rows <= SIGNATURE_LENGTH:
                break
        return cls(shingle_words, percent, bands, band_rows)

    def sign(self, texts: pa.Array) -> tuple:
        """Return the size and 128-bit digest of each text's shingle set, and its LSH bucket in each band."""
        sets = build_shingle_sets(texts, self.shingle_words)
        signatures = np.array(
            [
                compute_signature(shingles, self.bands * self.band_rows)
                for shingles in sets
            ],
            np.uint64,
        )
        buckets = splitmix64(np.arange(self.bands, dtype=np.uint64))
        for row in range(self.band_rows):
            buckets = splitmix64(buckets ^ signatures[:, row :: self.band_rows])
        digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        return (
            [len(shingles) for shingles in sets],
            digests,
            list(buckets.view(np.int64)),
        )

    def shingles(self, texts: pa.Array) -> tuple:
        return (
            [
                shingles.view(np.int64)
                for shingles in build_shingle_sets(texts, self.shingle_words)
            ],
        )

    def holds(self, texts: pa.Array, other_texts: pa.Array) -> tuple:
        """Check whether the exact Jaccard similarity of each pair's shingle sets meets the threshold."""
        is_similar = []
        for chunk in iter_chunk_slices(other_texts):
            for left, right in zip(
                *(
                    build_shingle_sets(side[chunk], self.shingle_words)
                    for side in (texts, other_texts)
                )
            ):
                overlap = len(np.intersect1d(left, right, assume_unique=True))
                is_similar.append(
                    100 * overlap >= self.percent * (len(left) + len(right) - overlap)
                )
        return (is_similar,)
