"""Document-level text statistics that are independent of language and topic.

They distinguish prose from symbol noise, all-caps text, keyword lists and repetitive text.
Fractions are square-root transformed to spread out small values.
"""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sendscope.llm.arrays import (
    list_array,
    splitmix64,
    run_indices,
    concat_ranges,
    run_offsets,
)
from sendscope.llm.batches import CHUNK_BYTES, add_text_columns, text_slices
from sendscope.llm.words import Words, ngram_hashes, split_words

SENTENCE_ENDS = ".?!"
PUNCTUATION = ".,;:?'\"()-"
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": PUNCTUATION.encode(),
    "symbols": bytes(
        ord(char) for char in string.punctuation if char not in PUNCTUATION
    ),
    "spaces": string.whitespace.encode(),
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    *BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_size",
    "word_size_spread",
    "short_words",
    "repeated_words",
    "commonest_word",
    "repeated_phrases",
    "log_words_per_line",
    "finished_lines",
    "repeated_lines",
)

SHORT_WORD_BYTES = 3
PHRASE_WORDS = 3

# Bits reserved for the text index in a sort key that packs the index together with a hash.
_TEXT_BITS = 11


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or overwrite a `statistics` column holding the `STATISTICS` values for each whole text.

    Null text is treated as empty. All values are finite.
    """

    def compute_statistics(texts: pa.Array) -> pa.RecordBatch:
        values = np.zeros((len(texts), len(STATISTICS)), np.float32)
        for rows in text_slices(texts, CHUNK_BYTES, 2**_TEXT_BITS):
            words = split_words(texts[rows])
            stats = _byte_statistics(words) | _word_statistics(words)
            values[rows] = np.column_stack([stats[name] for name in STATISTICS])
        offsets = np.arange(len(texts) + 1) * len(STATISTICS)
        return pa.record_batch({"statistics": list_array(values.ravel(), offsets)})

    return add_text_columns(docs, compute_statistics, {"statistics": "array<float>"})


def _byte_statistics(words: Words) -> dict[str, np.ndarray]:
    spans = pairwise(words.byte_offsets.tolist())
    counts = np.stack(
        [
            np.bincount(words.data[start : end - 1], minlength=256)
            for start, end in spans
        ]
    )
    fractions = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    entropy = -(fractions * np.log2(np.where(counts > 0, fractions, 1))).sum(axis=1)
    fractions_by_class = {
        name: fractions[:, list(members)] for name, members in BYTE_CLASSES.items()
    }
    return {"byte_entropy": entropy} | {
        name: np.sqrt(class_fractions.sum(axis=1))
        for name, class_fractions in fractions_by_class.items()
    }


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    counts = words.counts
    hashes = words.hashes()
    sizes = words.ends - words.starts
    log_sizes = np.log(sizes)
    mean_log_size = _mean_per_text(log_sizes, counts)
    n_phrases = np.maximum(counts - PHRASE_WORDS + 1, 0)
    phrase_hashes = ngram_hashes(hashes, PHRASE_WORDS)[
        concat_ranges(words.offsets[:-1], n_phrases)
    ]
    repeated_score, top_word_score = _repetition_statistics(hashes, counts)
    return _line_statistics(words, hashes) | {
        "log_words": np.log1p(counts),
        "log_word_size": mean_log_size,
        "word_size_spread": np.sqrt(
            _mean_per_text((log_sizes - np.repeat(mean_log_size, counts)) ** 2, counts)
        ),
        "short_words": np.sqrt(_mean_per_text(sizes <= SHORT_WORD_BYTES, counts)),
        "repeated_words": repeated_score,
        "commonest_word": top_word_score,
        "repeated_phrases": _repetition_statistics(phrase_hashes, n_phrases)[0],
    }


def _line_statistics(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Compute line statistics, ignoring blank lines and comparing lines by their word sequence."""
    text_idx = run_indices(words.counts)
    newlines = np.flatnonzero(words.data == ord("\n"))
    offsets = run_offsets(text_idx, newlines.searchsorted(words.starts))
    n_lines = np.bincount(text_idx[offsets[:-1]], minlength=len(words.counts))
    prefix_sums = np.cumulative_sum(
        splitmix64(hashes ^ splitmix64(concat_ranges(0, np.diff(offsets)))),
        include_initial=True,
    )
    last_bytes = words.data[words.ends[offsets[1:] - 1] - 1]
    ends_sentence = np.isin(last_bytes, list(SENTENCE_ENDS.encode()))
    return {
        "log_words_per_line": np.log1p(words.counts / np.maximum(n_lines, 1)),
        "finished_lines": np.sqrt(_mean_per_text(ends_sentence, n_lines)),
        "repeated_lines": _repetition_statistics(
            np.diff(prefix_sums[offsets]), n_lines
        )[0],
    }


def _mean_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(run_indices(counts), values, len(counts)) / np.maximum(counts, 1)


def _repetition_statistics(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the square roots of each text's duplicate-hash and most-frequent-hash fractions."""
    shift = 64 - _TEXT_BITS
    keys = np.sort(run_indices(counts).view(np.uint64) << shift | hashes >> _TEXT_BITS)
    runs = run_offsets(keys)
    text_idx = (keys[runs[:-1]] >> shift).view(np.int64)
    max_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(max_counts, text_idx, np.diff(runs))
    n_duplicates = counts - np.bincount(text_idx, minlength=len(counts))
    return np.sqrt(np.stack([n_duplicates, max_counts]) / np.maximum(counts, 1))
