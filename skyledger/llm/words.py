"""Tokenise batches of texts into NumPy arrays, so that tasks can hash and compare words with vectorised operations."""

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are processed in chunks of about this size, which bounds a task's arrays and keeps them in the CPU cache.
CHUNK_BYTES = 1 << 19

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def _byte_class(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Lookup tables for word bytes: anything but ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices that each hold at most ``CHUNK_BYTES`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES, prepend=-1)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of every n-gram of ``size`` words, indexed by start position."""
    n_ngrams = max(0, len(word_hashes) - size + 1)
    hashes = word_hashes[:n_ngrams].copy()
    for offset in range(1, size):
        hashes *= _ODD_MULTIPLIER
        hashes += word_hashes[offset : offset + n_ngrams]
    return splitmix64(hashes)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    return np.repeat(starts - counts_to_offsets(counts)[:-1], counts) + np.arange(
        counts.sum()
    )


def to_list_array(
    parent_indices: np.ndarray, n_lists: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Group ``values`` into ``n_lists`` lists by ``parent_indices``, which must be non-decreasing."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class Fingerprints(NamedTuple):
    """N-grams selected by winnowing. The windows that selected an n-gram span the words in ``[start, end)``."""

    hash: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def where(self, mask: np.ndarray) -> "Fingerprints":
        return Fingerprints(*(column[mask] for column in self))


class TokenisedTexts:
    """A batch of tokenised texts with batch-wide word indices. Text ``i`` has the words ``[first[i], first[i + 1])``.

    ``lower`` lowercases ASCII letters only. ``starts``, ``ends`` and ``text_starts`` are byte offsets into ``data``.
    """

    def __init__(
        self, texts: pa.Array, byte_class: bytes = NON_SPACE, lower: bool = False
    ):
        encoded = to_utf8_bytes(texts)
        # Pad the buffer so that an eight-byte read from the start of any word stays in bounds.
        data = b" ".join([b"", *encoded, b" " * 8])
        self.data = data.lower() if lower else data
        is_word_byte = np.frombuffer(self.data.translate(byte_class), bool)
        self.starts, self.ends = (
            (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        self.text_starts = 1 + counts_to_offsets(
            np.array([len(text) + 1 for text in encoded])
        )
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes = sizes.astype(np.uint64) * _ODD_MULTIPLIER
        pending = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            block = (
                uint64_view[self.starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ block)
            pending = np.flatnonzero(sizes > offset + 8)
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spelled(pending, pending + 1)), np.uint64
        )
        return hashes

    def spelled(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each word span ``[start, end)``, including the separators between words."""
        bounds = zip(self.starts[starts].tolist(), self.ends[ends - 1].tolist())
        return [self.data[start:end] for start, end in bounds]

    def run_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a polynomial hash of each word span ``[start, end)``, in time independent of the span's length."""
        powers = np.cumprod(np.full(len(self), _ODD_MULTIPLIER))
        inverse_powers = np.cumprod(
            np.full(len(self), pow(int(_ODD_MULTIPLIER), -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.cumulative_sum(self.hashes * powers, include_initial=True)
        return (
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        ).view(np.int64)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start position of every window of ``size`` words that fits within a single text."""
        return ranges(self.first[:-1], np.maximum(self.counts - size + 1, 0))

    def winnow(self, ngram_size: int, window_size: int) -> Fingerprints:
        """Select the n-gram with the minimum hash in each window of ``window_size`` words, taking the leftmost on ties.

        The selection depends only on the window's contents, so identical windows always share a fingerprint.
        """
        hashes = hash_ngrams(self.hashes, ngram_size)
        # Pack the position into the low 32 bits so that the sliding minimum also gives the argmin.
        minima = (hashes << 32) | np.arange(len(hashes), dtype=np.uint64)
        ngrams_per_window = window_size - ngram_size + 1
        n_compared = 1
        while n_compared < ngrams_per_window:
            step = min(n_compared, ngrams_per_window - n_compared)
            minima = np.minimum(minima[:-step], minima[step:])
            n_compared += step

        starts = self.window_starts(window_size)
        positions = (minima[starts] & 0xFFFFFFFF).astype(np.int64)
        boundaries = np.flatnonzero(np.diff(positions, prepend=-1, append=-1))
        first_window = boundaries[:-1]
        last_window = boundaries[1:] - 1
        return Fingerprints(
            hashes[positions[first_window]].view(np.int64),
            positions[first_window],
            starts[first_window],
            starts[last_window] + window_size,
        )
