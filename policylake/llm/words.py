"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from collections.abc import Iterator
from functools import cached_property
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from policylake.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    hash_spans,
    concat_bytes,
    concat_ranges,
)

# Lookup tables from byte to character class. A word is a run of bytes of the same nonzero class.
# All non-ASCII characters are treated as letters.
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(
    byte > 127 or chr(byte) in ascii_letters + digits for byte in range(256)
)
WORDS_AND_PUNCTUATION = bytes(map(sum, zip(NON_WHITESPACE, ALPHANUMERIC)))

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordWindows(NamedTuple):
    """The first word index, length and hash of each n-gram, with per-text n-gram offsets."""

    firsts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


class Words:
    """The words in a batch of texts, ASCII-lowercased and indexed across the whole batch.

    `starts` and `ends` are the words' byte offsets in the concatenated buffer, `offsets` are the
    texts' byte offsets, and `bounds` gives each text's range of word indices.
    """

    def __init__(self, texts: pa.Array, class_table: bytes) -> None:
        data, self.offsets = concat_bytes(texts)
        self.data = data.lower()
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        self._edges = np.flatnonzero(is_boundary)
        self._runs = np.flatnonzero(byte_classes[self._edges[:-1]] != 0)
        self.starts, self.ends = self._edges[self._runs], self._edges[self._runs + 1]
        self.bounds = np.searchsorted(self.starts, self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def rolling_hashes(self, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (n, n-gram hashes) for n from 1 to `max_length`. N-grams may span several texts."""
        ngram_hashes = self.hashes
        for length in range(1, max_length + 1):
            if length > 1:
                ngram_hashes = (
                    ngram_hashes[:-1] * _HASH_MULTIPLIER + self.hashes[length - 1 :]
                )
            yield length, ngram_hashes

    def windows(self, length: int) -> WordWindows:
        """Return each text's n-grams of the given length.

        A text with fewer words produces one shorter n-gram, or none if it has no words.
        """
        word_counts = np.diff(self.bounds)
        counts = np.where(
            word_counts > length, word_counts - length + 1, np.minimum(word_counts, 1)
        )
        start_indices = concat_ranges(self.bounds[:-1], counts)
        offsets = sizes_to_offsets(counts)
        lengths = np.repeat(np.minimum(word_counts, length), counts)
        hashes = np.empty(len(start_indices), np.uint64)
        for n, ngram_hashes in self.rolling_hashes(length):
            if n == length or n in word_counts:
                mask = lengths == n
                hashes[mask] = ngram_hashes[start_indices[mask]]
        return WordWindows(start_indices, lengths, hashes, offsets)

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the words of each given n-gram, joined by single spaces."""
        words = to_binary_array(self.data, self._edges).take(
            self._runs[concat_ranges(start_indices, lengths)]
        )
        space = pa.scalar(b" ", pa.large_binary())
        return pc.binary_join(to_list_array(words, sizes_to_offsets(lengths)), space)
