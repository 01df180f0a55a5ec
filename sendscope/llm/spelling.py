"""Group rare spellings under a frequent word at edit distance 1.

To avoid pairwise comparison, the hashes of each word's edits are probed against a broadcast Bloom
filter of the words with the edit's length. Only the positives are built as strings and shuffled,
and a join with the vocabulary removes the false positives.

Each pair is generated in one direction only: by deleting from the longer word, or by substituting
a higher code point for a lower one. The filters grow with the vocabulary, so they are broadcast in
chunks of bounded size.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    regexp_extract_all,
    translate,
    when,
)

from sendscope.llm import bloom
from sendscope.llm.arrays import splitmix64, slices_by_weight, concat_ranges
from sendscope.operators.joins import lookup_join
from sendscope.operators.metrics import union_all
from sendscope.sources.scratch import ScratchDir, materialize

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LATIN_LETTERS = r"[A-Za-zÀ-ÿ]+"

# These only limit memory use and the false positive rate. They do not affect results.
BLOCKS_PER_BROADCAST = 2**19
FILTER_BITS_PER_LETTER = 3
PROBES_AT_ONCE = 2**17


@dataclass(frozen=True)
class VariantConfig:
    """Thresholds for filtering the vocabulary and identifying spelling variants.

    Attributes:
        min_letters: Minimum word length. Most short words are one edit away from unrelated words.
        min_count: Minimum number of occurrences of a word.
        min_ratio: Minimum ratio of the canonical form's frequency to the variant's.
    """

    min_letters: int = 6
    min_count: int = 5
    min_ratio: int = 5

    def __post_init__(self) -> None:
        if self.min_letters < 1:
            raise ValueError("A word has at least one letter")
        if self.min_ratio <= 1:
            raise ValueError(
                "min_ratio must exceed 1, or two words could be each other's form"
            )


def extract_words(docs: DataFrame, pattern: str = LATIN_LETTERS) -> DataFrame:
    """Return `doc_id` and `word` for every match of `pattern` in the text, lowercasing only A-Z.

    Null or empty text produces no rows. Duplicate rows and rows with a null id are included. Other
    columns are ignored.
    """
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(pattern), 0)
    return docs.select("doc_id", explode(words).alias("word"))


def group_spelling_variants(
    words_df: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Return one row per vocabulary word: `word`, `form`, `root`, `n`, `n_near` and `form_n`.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A
    word's canonical `form` is its most frequent neighbour, provided that is at least `min_ratio`
    times as frequent, and null otherwise. Ties go to the first in code-point order. `root` is the
    word reached by following `form` transitively.

    Each row of `words_df` is one occurrence of its `word`, so duplicate rows add to the count. Null
    and empty words are dropped, there is no maximum word length, other columns are ignored, and
    empty input returns an empty result.
    """
    with ScratchDir(words_df.sparkSession) as scratch:
        vocabulary = scratch.materialize(
            words_df.filter(F.length("word") >= config.min_letters)
            .groupBy("word")
            .agg(count("*").alias("n"))
            .filter(col("n") >= config.min_count)
        )
        forms_df = scratch.materialize(
            _with_canonical_forms(
                vocabulary, find_near_pairs(vocabulary, scratch), config
            )
        )
        resolved_df = forms_df.join(_resolve_roots(forms_df, scratch), "word", "left")
        root = coalesce("root", "word").alias("root")
        return materialize(
            resolved_df.select("word", "form", root, "n", "n_near", "form_n")
        )


def find_near_pairs(vocabulary: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as `word`, `n`, `near` and `near_n`.

    `vocabulary` must contain distinct, non-empty words and their counts `n`. It is scanned several
    times. The result is valid only for the lifetime of `scratch`.
    """
    lookup_df = vocabulary.selectExpr("word AS near", "n AS near_n")
    return (
        generate_candidate_edits(vocabulary, scratch)
        .join(lookup_df, "near")
        .select("word", "n", *lookup_df.columns)
    )


def generate_candidate_edits(vocabulary: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the edits that pass the Bloom filters: all `find_near_pairs` plus false positives."""
    shards = _plan_filter_shards(vocabulary)
    if not shards:
        return vocabulary.selectExpr("word", "n", "word AS near")
    entries = vocabulary.mapInArrow(
        partial(_build_bloom_entries, shards), bloom.ENTRY_SCHEMA
    )
    blocks = scratch.materialize(bloom.merge_entries(entries))
    alphabet = _collect_alphabet(vocabulary)
    all_blocks = range(shards[max(shards)].stop)

    def probe_blocks(block_range: range) -> DataFrame:
        overlapping_shards = {
            length: shard
            for length, shard in shards.items()
            if shard.start < block_range.stop and block_range.start < shard.stop
        }
        words = vocabulary.filter(
            F.length("word").between(
                min(overlapping_shards), max(overlapping_shards) + 1
            )
        )
        broadcast_bits = vocabulary.sparkSession.sparkContext.broadcast(
            bloom.fetch_block_range(blocks, block_range)
        )
        try:
            probe_func = _BloomFilterPartition(
                overlapping_shards, block_range, broadcast_bits, alphabet
            ).passing_edits
            return scratch.materialize(
                words.mapInArrow(probe_func, "word string, n long, near string")
            )
        finally:
            broadcast_bits.destroy()

    starts = all_blocks[::BLOCKS_PER_BROADCAST]
    return union_all(
        probe_blocks(all_blocks[start : start + BLOCKS_PER_BROADCAST])
        for start in starts
    )


def _plan_filter_shards(vocabulary: DataFrame) -> dict[int, range]:
    """Assign filter blocks to each word length. Longer words need more probes, so get more bits."""
    shards, start = {}, 0
    for length, n_words in sorted(
        vocabulary.groupBy(F.length("word")).count().collect()
    ):
        n_bits = n_words * min(FILTER_BITS_PER_LETTER * length, bloom.BLOCK_BITS)
        shards[length] = range(start, start + math.ceil(n_bits / bloom.BLOCK_BITS))
        start = shards[length].stop
    return shards


def _collect_alphabet(vocabulary: DataFrame) -> np.ndarray:
    """Collect the sorted distinct code points. Only these substitutions can yield a known word."""

    def extract_code_points(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, code_points in _group_by_length(batches):
            yield pa.record_batch({"letter": np.unique(code_points).astype(np.int32)})

    code_points = (
        vocabulary.mapInArrow(extract_code_points, "letter int")
        .distinct()
        .toArrow()["letter"]
    )
    return np.sort(code_points.to_numpy()).astype(np.uint32)


def _with_canonical_forms(
    vocabulary: DataFrame, pairs: DataFrame, config: VariantConfig
) -> DataFrame:
    forward_cols = "word, n, near, near_n"
    reverse_cols = "near, near_n, word, n"
    neighbours = pairs.selectExpr(
        f"stack(2, {forward_cols}, {reverse_cols}) AS ({forward_cols})"
    )
    top_neighbours = (
        union_all([neighbours, vocabulary])
        .groupBy("word", "n")
        .agg(
            count("near").alias("n_near"),
            F.max("near_n").alias("form_n"),
            expr("min(struct(-nvl(near_n, 0), near)).near AS form"),
        )
    )
    meets_ratio = col("form_n") >= config.min_ratio * col("n")
    return top_neighbours.withColumns(
        {name: when(meets_ratio, col(name)) for name in ("form", "form_n")}
    )


def _resolve_roots(forms_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Find the `root` of each word that has a canonical form by pointer doubling."""
    links = forms_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_links = links.toDF("root", "further")
        joined_df = scratch.materialize(lookup_join(links, next_links, "root", "left"))
        if joined_df.filter("further IS NOT NULL").isEmpty():
            return links
        links = joined_df.selectExpr("word", "coalesce(further, root) AS root")


def _group_by_length(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by word length, yielding each group's rows and code point matrix."""
    for batch in batches:
        lengths = pc.utf8_length(batch["word"])
        for length in lengths.unique():
            rows = batch.filter(pc.equal(lengths, length))
            encoded = "".join(rows["word"].to_pylist()).encode("utf-32-le")
            yield rows, np.frombuffer(encoded, "<u4").reshape(len(rows), -1)


def _position_multipliers(length: int) -> np.ndarray:
    """Return the weights for summing a word's letter hashes, so an edit can be rehashed in O(1)."""
    return splitmix64(~np.arange(length)) | np.uint64(1)


def _build_bloom_entries(
    shards: Mapping[int, range], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, code_points in _group_by_length(batches):
        length = code_points.shape[1]
        yield bloom.build_entries(
            splitmix64(splitmix64(code_points) @ _position_multipliers(length)),
            shards[length],
        )


@dataclass(frozen=True)
class _BloomFilterPartition:
    """A range of filter blocks (`piece`), its broadcast `bits`, and the `shards` overlapping it."""

    shards: Mapping[int, range]
    piece: range
    bits: Broadcast
    alphabet: np.ndarray

    def passing_edits(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows, code_points in _group_by_length(batches):
            if code_points.shape[1] - 1 in self.shards:
                row_indices, positions = self._deletions(code_points)
                yield _apply_edits(
                    rows.take(row_indices), positions, [""] * len(row_indices)
                )
            if code_points.shape[1] in self.shards:
                for row_indices, positions, replacements in self._replacements(
                    code_points
                ):
                    yield _apply_edits(
                        rows.take(row_indices),
                        positions,
                        list(map(chr, replacements.tolist())),
                    )

    def _deletions(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = code_points.shape[1] - 1
        letter_hashes = splitmix64(code_points)
        multipliers = _position_multipliers(length)
        prefix_sums, shifted_sums = (
            np.cumulative_sum(hashes * multipliers, axis=1, include_initial=True)
            for hashes in (letter_hashes[:, :-1], letter_hashes[:, 1:])
        )
        # Deleting any letter in a run of equal letters gives the same word, so try only the first.
        row_indices, positions = np.diff(code_points, axis=1, prepend=-1).nonzero()
        hits = self._positives(
            (prefix_sums + shifted_sums[:, -1:] - shifted_sums)[row_indices, positions],
            length,
        )
        return row_indices[hits], positions[hits]

    def _replacements(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        length = code_points.shape[1]
        alphabet_hashes = splitmix64(self.alphabet)
        multipliers = np.tile(_position_multipliers(length), len(code_points))
        terms = splitmix64(code_points) * multipliers.reshape(code_points.shape)
        partial_sums = (terms.sum(axis=1, keepdims=True) - terms).ravel()
        alphabet_starts = self.alphabet.searchsorted(code_points.ravel(), "right")
        counts = len(self.alphabet) - alphabet_starts
        for chunk in slices_by_weight(counts, PROBES_AT_ONCE):
            flat_indices = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
            alphabet_indices = concat_ranges(alphabet_starts[chunk], counts[chunk])
            hits = self._positives(
                partial_sums[flat_indices]
                + multipliers[flat_indices] * alphabet_hashes[alphabet_indices],
                length,
            )
            yield *np.divmod(flat_indices[hits], length), self.alphabet[
                alphabet_indices[hits]
            ]

    def _positives(self, sums: np.ndarray, length: int) -> np.ndarray:
        return bloom.positives(
            splitmix64(sums), self.shards[length], self.piece, self.bits.value
        )


def _apply_edits(
    rows: pa.RecordBatch, positions: np.ndarray, replacements: list[str]
) -> pa.RecordBatch:
    """Add `near`: each word with the letter at its position replaced (an empty string deletes)."""
    edits = zip(rows["word"].to_pylist(), positions.tolist(), replacements, strict=True)
    edited_words = pa.array(
        [word[:pos] + char + word[pos + 1 :] for word, pos, char in edits], pa.string()
    )
    return pa.record_batch({"word": rows["word"], "n": rows["n"], "near": edited_words})
