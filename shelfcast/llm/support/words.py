"""Vectorized word splitting and hashing over flat arrays. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.support.batches import counts_to_offsets, enumerate_runs
from shelfcast.llm.support.corpus import WHITE_SPACE

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(characters: str) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that marks the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


WORD_BYTES = ~byte_class(WHITE_SPACE)


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


@dataclass(frozen=True)
class HashedWords:
    """The 64-bit hashes of all words in a batch of texts, in order, with the word count of each text.

    Each row of ``spans`` holds a word's start and end byte offsets in ``data``.
    """

    hashes: np.ndarray
    counts: np.ndarray
    spans: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = WORD_BYTES) -> HashedWords:
        """Split non-null texts into words (runs of ``word_bytes``) and hash each word."""
        data, offsets = utf8_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * 8)
        )
        boundaries = np.flatnonzero(np.diff(word_bytes.take(data), prepend=False))
        starts = boundaries[0::2]
        lengths = boundaries[1::2] - boundaries[0::2]

        def hash_chunk(start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunk = (
                _sliding_uint64_view(data)[start]
                & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            )
            return scramble(
                scramble(chunk) + remaining_bytes.astype(np.uint64) * MULTIPLIER
            )

        hashes = hash_chunk(starts, lengths)
        word_idx, chunk_idx = enumerate_runs((lengths - 1) >> 3)
        np.add.at(
            hashes,
            word_idx,
            hash_chunk(
                starts[word_idx] + 8 * chunk_idx + 8,
                lengths[word_idx] - 8 * chunk_idx - 8,
            ),
        )
        return cls(
            hashes,
            np.diff(np.searchsorted(starts, offsets)),
            boundaries.reshape(-1, 2),
            data,
        )

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexes and ``size``-byte prefix hashes of words at least that long. ``size`` is at most 8."""
        word_idx = np.flatnonzero(self.spans[:, 1] - self.spans[:, 0] >= size)
        return word_idx, scramble(
            _sliding_uint64_view(self.data)[self.spans[word_idx, 0]] & _LOW_BYTES[size]
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def room(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(counts_to_offsets(self.counts)[1:], self.counts) - np.arange(
            len(self.hashes)
        )

    def grams(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text."""
        remaining = self.room()
        ngrams = self.hashes.copy()
        for offset in range(1, width):
            ngrams *= MULTIPLIER
            np.add(
                ngrams[:-offset],
                self.hashes[offset:],
                out=ngrams[:-offset],
                where=remaining[:-offset] > offset,
            )
        return scramble(ngrams)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles of each text as a flat array, with per-text offsets.

    A shingle is the hash of ``width`` ASCII-lowercased words, or of all words if the text has fewer.
    """
    words = HashedWords.of(pc.ascii_lower(texts))
    shingle_widths = np.minimum(words.counts, width)
    shingles = words.grams(width)[
        words.room() >= np.repeat(shingle_widths, words.counts)
    ].view(np.int64)
    offsets = counts_to_offsets(words.counts - shingle_widths + (shingle_widths > 0))
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first_occurrence = np.diff(shingles, prepend=0) != 0
    is_first_occurrence[offsets[:-1][shingle_widths > 0]] = True
    return (
        shingles[is_first_occurrence],
        counts_to_offsets(is_first_occurrence)[offsets],
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's text index, each word's dictionary code, and the dictionary of distinct words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    is_nonempty = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
    return (
        word_lists.value_parent_indices().to_numpy()[is_nonempty],
        codes[is_nonempty],
        words.dictionary,
    )
