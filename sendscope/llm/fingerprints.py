"""Compact document fingerprints: b-bit one-permutation MinHash with optimal densification.

Each shingle is hashed once and assigned to a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, 2012). An empty bin copies the first non-empty bin in its own fixed probe sequence
(Shrivastava, 2017). Only a few low bits of each bin are stored, and similarity estimates correct
for chance collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from sendscope.llm.arrays import (
    hash_to_range,
    binary_rows,
    string_buffers,
    splitmix64,
    run_indices,
)
from sendscope.llm.batches import CHUNK_BYTES, set_default_arrow_batch_size, text_slices
from sendscope.llm.words import shingles

EMPTY_BIN = np.iinfo(np.uint64).max

# Maximum number of bins, and of probes, that a task processes at a time.
MAX_CELLS_PER_BATCH = 2**18


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of `bins * bits / 8` bytes.

    Rows are processed independently without a shuffle, so duplicates, extra columns and empty
    tables need no special handling. Fingerprints ignore differences in whitespace and ASCII case.
    A text shorter than a shingle counts as one shingle, and long texts are not truncated. Null and
    blank texts get the all-zero fingerprint, which has similarity 1 to itself and 0 to any other.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.bins < 64
            or self.bins % 8
            or not 1 <= self.bits <= 8
        ):
            raise ValueError(
                "Expected 1 or more words, 64 or more bins in eights, and 1 to 8 bits"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the packed fingerprint of `text` as a binary column."""

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            slices = text_slices(
                texts, CHUNK_BYTES, max(MAX_CELLS_PER_BATCH // self.bins, 1)
            )
            packed = [self._pack(self.minima(texts[rows])) for rows in slices]
            return pa.chunked_array(packed, pa.binary()).combine_chunks()

        return arrow_udf(compute_fingerprints, "binary")(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints; null if either is null."""

        def estimate_similarity(
            left_batch: pa.Array, right_batch: pa.Array
        ) -> pa.Array:
            both_valid = pc.and_(left_batch.is_valid(), right_batch.is_valid())
            estimates = self._estimate(
                self._planes(left_batch), self._planes(right_batch)
            )
            return pc.if_else(both_valid, estimates, None)

        return arrow_udf(estimate_similarity, "double")(left, right)

    def compare(self, df: DataFrame, *other_cols: str) -> DataFrame:
        """Add the `fingerprint` of `text` and its similarity to each text column in `other_cols`.

        Adds `<col>_fingerprint` and `near_<col>` for each compared column. Existing columns with
        the same names are replaced.
        """
        set_default_arrow_batch_size(df.sparkSession)
        output_names = {"text": "fingerprint"} | {
            col: f"{col}_fingerprint" for col in other_cols
        }
        fingerprints = {
            name: self.fingerprint(col) for col, name in output_names.items()
        }
        similarities = {
            f"near_{col}": self.likeness("fingerprint", output_names[col])
            for col in other_cols
        }
        return df.withColumns(fingerprints).withColumns(similarities)

    def minima(self, texts: pa.Array) -> np.ndarray:
        """Return the densified MinHash signature of each text, with all 64 bits per bin."""
        hashes, counts = shingles(texts, self.shingle_words)
        signatures = np.full(len(counts) * self.bins, EMPTY_BIN)
        np.minimum.at(
            signatures,
            run_indices(counts) * self.bins + hash_to_range(hashes, self.bins),
            hashes,
        )

        is_filled, n_attempts = signatures != EMPTY_BIN, 0
        empty_bins = np.flatnonzero(~is_filled & np.repeat(counts > 0, self.bins))
        while len(empty_bins):
            # Sparse signatures need many probes, so the number of probes per iteration grows.
            n_probes = max(
                min(n_attempts, self.bins, MAX_CELLS_PER_BATCH // len(empty_bins)), 1
            )
            attempt_offsets = np.arange(n_attempts, n_attempts + n_probes) * self.bins
            probes = hash_to_range(
                splitmix64(np.arange(self.bins)[:, None] + attempt_offsets), self.bins
            )
            bin_indices = empty_bins % self.bins
            candidates = probes[bin_indices] + (empty_bins - bin_indices)[:, None]
            source_bins = candidates[
                np.arange(len(empty_bins)), is_filled[candidates].argmax(axis=1)
            ]
            has_source = is_filled[source_bins]
            signatures[empty_bins[has_source]] = signatures[source_bins[has_source]]
            empty_bins = empty_bins[~has_source]
            n_attempts = n_attempts + n_probes
        return signatures.reshape(-1, self.bins)

    def _pack(self, signatures: np.ndarray) -> pa.Array:
        # Rehash with the bin index so chance collisions stay independent when bins share a source.
        low_bits = splitmix64(signatures ^ splitmix64(np.arange(self.bins))).astype(
            np.uint8
        ) * (signatures != EMPTY_BIN)
        bit_planes = np.hstack([low_bits & (1 << bit) for bit in range(self.bits)])
        return binary_rows(np.packbits(bit_planes, axis=1))

    def _planes(self, fingerprints: pa.Array) -> np.ndarray:
        n_bytes = self.bits * self.bins // 8
        data, offsets = string_buffers(fingerprints.fill_null(bytes(n_bytes)))
        if (np.diff(offsets) != n_bytes).any():
            raise ValueError("The fingerprints were made with other settings")
        return data.reshape(-1, self.bits, self.bins // 8)

    def _estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(
            axis=1
        )
        collision_prob = 0.5**self.bits
        similarity = (1 - n_mismatches / self.bins - collision_prob) / (
            1 - collision_prob
        )
        is_comparable = left.any(axis=(1, 2)) == right.any(axis=(1, 2))
        return np.where(is_comparable, similarity.clip(0, 1), 0.0)
