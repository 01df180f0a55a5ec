"""Vectorised word tokenisation, shingling and hashing for batches of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sendscope.llm.arrays import (
    string_buffers,
    splitmix64,
    counts_to_offsets,
    is_run_start,
    run_indices,
    concat_ranges,
)

# The word separators listed above, for use inside a regex character class.
SEPARATORS = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class Words:
    """Word boundaries in the byte buffer `data`, where each word is followed by a separator.

    Text `i` spans words `offsets[i]:offsets[i + 1]` and bytes
    `byte_offsets[i]:byte_offsets[i + 1]`, including one appended space.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte chunks."""
        lengths = self.ends - self.starts
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def load_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return uint64_view[starts] << (np.maximum(8 - remaining, 0) * 8).view(
                np.uint64
            )

        hashes = splitmix64(load_chunks(self.starts, lengths)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        offset = concat_ranges(1, n_tail_chunks) * 8
        tail_hashes = splitmix64(
            load_chunks(self.starts[word_idx] + offset, lengths[word_idx] - offset)
            ^ splitmix64(offset)
        )
        np.add.at(hashes, word_idx, tail_hashes)
        return hashes


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Split `texts` into words. `fold_case` lowercases ASCII letters only."""
    texts = texts.cast(pa.string()).fill_null("")
    if fold_case:
        texts = pc.ascii_lower(texts)
    return locate_words(*string_buffers(pc.binary_join_element_wise(texts, "", " ")))


def locate_words(data: np.ndarray, byte_offsets: np.ndarray) -> Words:
    """Find word boundaries in the concatenated texts in `data`. Each must end in a separator."""
    boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
    )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of `width` consecutive words."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = np.zeros(count, np.uint64)
    for offset in range(width):
        ngrams = splitmix64(ngrams + hashes[offset : offset + count])
    return ngrams


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles, ignoring ASCII case, and the count per text.

    A text with fewer than `width` words yields a single shingle; a text with no words yields none.
    """
    words = split_words(texts, fold_case=True)
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    starts = counts_to_offsets(padded_lengths)[:-1]
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    counts = np.maximum(padded_lengths - width + 1, 0)
    return ngram_hashes(padded, width)[concat_ranges(starts, counts)], counts


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like `shingles`, but sort and deduplicate the hashes within each text."""
    hashes, counts = shingles(texts, width)
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    text_idx = run_indices(counts)
    distinct_mask = is_run_start(text_idx, hashes)
    return hashes[distinct_mask], np.bincount(
        text_idx[distinct_mask], minlength=len(counts)
    )
