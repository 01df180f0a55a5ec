"""Exact substring deduplication using super-k-mer partitioning.

A *window* is a fixed number of consecutive words. Its *minimiser* is the short phrase (n-gram) in
it with the lowest hash rank, so identical windows have the same minimiser. Consecutive windows
that share a minimiser form a *segment* (a super-k-mer), which is shuffled to the minimiser's bucket
as one string. This shuffles about 3x the input text, compared with 20x for individual windows. Each
bucket then sorts its windows and finds duplicates independently, comparing the actual words.
Buckets are large so that their segments compress well together, and a task processes its bucket
one sub-bucket of minimisers (the `shelf` column) at a time.

Two measures limit bucket skew. Frequent phrases rank last, so the many different windows that
contain the same boilerplate do not all go to one bucket. Identical segments are also deduplicated
to their earliest occurrence both before and after the shuffle, so copies never accumulate.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, octet_length, struct

from sendscope.llm.arrays import (
    hash_to_range,
    binary_array,
    string_buffers,
    copy_byte_ranges,
    splitmix64,
    counts_to_offsets,
    run_indices,
    concat_ranges,
    run_offsets,
)
from sendscope.llm.batches import (
    columns,
    map_texts,
    coalesce_batches,
    release_memory,
    text_chunks,
    select_text_columns,
)
from sendscope.llm.words import (
    Words,
    ngram_hashes,
    is_word_byte,
    locate_words,
    split_words,
)
from sendscope.session import eager_shuffle_cleanup
from sendscope.sources.scratch import materialize

# Tuning parameters. They affect how the work is distributed, not the results.
PHRASE_WORDS = 4
MAX_SEGMENT_WINDOWS = 64
BUCKET_BYTES, SHELVES_PER_BUCKET = 64 * 2**20, 64
PILE_BYTES = 16 * 2**20
SEGMENT_BYTES_PER_TEXT_BYTE = 3
SAMPLE_BYTES = 8 * 2**20
MIN_SAMPLED_PHRASES = 8
MAX_FREQUENT_PHRASES = 2**15
FREQUENT_TABLE_SIZE = 2**20

_NUMERIC_COLUMNS = ("doc_id", "start", "n_windows", "shelf")
_SHUFFLE_BLOCK_TYPE = pa.struct(
    {"bucket": pa.int32(), "numbers": pa.binary(), "words": pa.binary()}
)


@dataclass(frozen=True)
class _BucketingPlan:
    window: int
    partitions: int
    buckets: int
    frequent: np.ndarray

    @property
    def phrase(self) -> int:
        return min(PHRASE_WORDS, self.window)


def find_repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return the word ranges (`doc_id`, `start`, `end`) covered by windows that also occur earlier.

    Earlier means in a document with a smaller id, or at a lower position in the same document.
    Positions are zero-based, `end` is exclusive, and ranges may overlap or be duplicated.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    docs = select_text_columns(docs).dropna()
    routing = _plan_bucketing(docs, window)

    def find_repeats(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_repeats_in_bucket(window, blocks)
        release_memory()

    # A duplicate's bucket depends on its batch, so a retried task must see the same row order.
    docs = docs.sortWithinPartitions("doc_id", "text")
    return (
        map_texts(
            docs,
            partial(_partition_segments, routing),
            "bucket int, numbers binary, words binary",
        )
        .repartitionById(routing.partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_repeats, "doc_id long, start long, end long")
    )


def spans_by_document(docs: DataFrame, window: int = 20) -> DataFrame:
    """Collect the distinct `spans` per `doc_id`, so duplicate rows cannot grow the array unboundedly."""
    spans = collect_set(struct("start", "end")).alias("spans")
    return find_repeated_spans(docs, window).groupBy("doc_id").agg(spans)


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove repeated passages from `text`, and add `n_words` and `n_removed` columns.

    Windows are compared on the original input, including case and punctuation, so the first
    occurrence of a passage is kept. Each removed word's trailing whitespace is removed with it;
    the rest of the text is unchanged.

    Null text stays null and has zero words. Rows with a null id are excluded from matching and
    pass through unchanged. Rows that share an id are treated as one document and have the same
    spans removed. Other columns pass through, except that existing `n_words` and `n_removed`
    columns are overwritten. Empty input produces empty output.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        spans_df = materialize(spans_by_document(docs, window))
    count_cols = ("n_words", "n_removed")
    input_cols = docs.drop(*count_cols).columns
    passthrough = struct(*(f"`{name}`" for name in input_cols if name != "text")).alias(
        "others"
    )
    input_df = docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), passthrough
    )
    schema = input_df.select(
        "others", "text", *(lit(0).cast("long").alias(n) for n in count_cols)
    ).schema
    deduped_df = map_texts(
        input_df.join(spans_df, "doc_id", "left"), _remove_spans, schema
    )
    output_cols = (
        name if name == "text" else col("others")[name].alias(name)
        for name in input_cols
    )
    return deduped_df.select(*output_cols, *count_cols)


def _plan_bucketing(docs: DataFrame, window: int) -> _BucketingPlan:
    """Derive the bucket count from the total text size, and find frequent phrases in a sample."""
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets_per_partition = math.ceil(
        total_bytes * SEGMENT_BYTES_PER_TEXT_BYTE / BUCKET_BYTES / partitions
    )
    routing = _BucketingPlan(
        window, partitions, buckets_per_partition * partitions, np.zeros(0, np.uint64)
    )

    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            hashes = ngram_hashes(split_words(chunk["text"]).hashes(), routing.phrase)
            yield pa.record_batch({"phrase": hashes.view(np.int64)})

    frequent_phrases = (
        docs.sample(min(1.0, SAMPLE_BYTES / total_bytes), seed=0)
        .mapInArrow(hash_phrases, "phrase long")
        .groupBy("phrase")
        .count()
        .filter(col("count") >= MIN_SAMPLED_PHRASES)
        .orderBy(desc("count"))
        .limit(MAX_FREQUENT_PHRASES)
        .toArrow()
    )
    return replace(
        routing, frequent=frequent_phrases["phrase"].to_numpy().view(np.uint64)
    )


def _partition_segments(
    routing: _BucketingPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments, and pack each coalesced batch into one shuffle block per bucket."""
    is_frequent = np.zeros(FREQUENT_TABLE_SIZE, bool)
    is_frequent[hash_to_range(routing.frequent, FREQUENT_TABLE_SIZE)] = True
    segments = (
        _split_into_segments(chunk, routing, is_frequent)
        for chunk in text_chunks(batches)
    )
    for blocks in map(
        partial(_pack_shuffle_blocks, routing), coalesce_batches(segments, PILE_BYTES)
    ):
        yield from blocks
        release_memory()


def _split_into_segments(
    chunk: pa.RecordBatch, routing: _BucketingPlan, is_frequent: np.ndarray
) -> pa.RecordBatch:
    words = split_words(chunk["text"])
    phrase_hashes = ngram_hashes(words.hashes(), routing.phrase)
    frequent_bit = is_frequent[
        hash_to_range(phrase_hashes, FREQUENT_TABLE_SIZE)
    ].astype(np.uint64)
    minimisers = _sliding_minimum(
        frequent_bit << 63 | phrase_hashes >> 1, routing.window - routing.phrase + 1
    )

    n_windows = np.maximum(words.counts - routing.window + 1, 0)
    text_idx = run_indices(n_windows)
    first_word = concat_ranges(words.offsets[:-1], n_windows)
    runs = run_offsets(text_idx, minimisers[first_word])
    n_segments = -(-np.diff(runs) // MAX_SEGMENT_WINDOWS)
    segment_starts = (
        np.repeat(runs[:-1], n_segments)
        + concat_ranges(0, n_segments) * MAX_SEGMENT_WINDOWS
    )
    lengths = np.diff(segment_starts, append=len(text_idx))
    text_idx = text_idx[segment_starts]
    first_word = first_word[segment_starts]
    end_word = first_word + lengths + routing.window - 1

    normalized, byte_offsets = _normalize_whitespace(words)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(text_idx),
            "start": first_word - words.offsets[text_idx],
            "n_windows": lengths,
            "words": copy_byte_ranges(
                normalized, byte_offsets[first_word], byte_offsets[end_word]
            ),
            "minimiser": minimisers[first_word],
            "shelf": (minimisers[first_word] % SHELVES_PER_BUCKET).view(np.int64),
        }
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _normalize_whitespace(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return a buffer with exactly one space after each word, and the word offsets into it."""
    data = words.data.copy()
    keep_mask = is_word_byte(words.data)
    data[words.ends], keep_mask[words.ends] = 0x20, True
    return data[keep_mask], counts_to_offsets(words.ends - words.starts + 1)


def _pack_shuffle_blocks(
    routing: _BucketingPlan, pile: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Pack segments into one compressed block per bucket, copying one block's words at a time."""
    # Known duplicates need no further comparison, so they are sent without words to any bucket.
    minimiser, doc_id, start = columns(pile, "minimiser", "doc_id", "start")
    is_duplicate = np.zeros(len(pile), bool)
    candidates = _find_duplicate_candidates(pile)
    words = pile["words"].take(candidates)
    is_duplicate[candidates] = _occurs_earlier(
        words, doc_id[candidates], start[candidates]
    )
    partition_key = np.where(
        is_duplicate, splitmix64(doc_id) + start.view(np.uint64), minimiser
    )
    bucket = hash_to_range(splitmix64(partition_key), routing.buckets)
    order = bucket.argsort(kind="stable")
    sizes = np.where(is_duplicate, 0, pc.binary_length(pile["words"]))
    numbers = np.column_stack([*columns(pile, *_NUMERIC_COLUMNS), sizes])
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = []
    for rows in np.split(order, run_offsets(bucket[order])[:-1])[1:]:
        # Group bytes of equal significance (byte stream split) to improve compression.
        byte_planes = numbers[rows].view(np.uint8).T.tobytes()
        words, _ = string_buffers(pile["words"].take(rows[~is_duplicate[rows]]))
        blocks.append((bucket[rows[0]], compress(byte_planes), compress(words)))
    yield pa.RecordBatch.from_struct_array(pa.array(blocks, _SHUFFLE_BLOCK_TYPE))


def _find_duplicate_candidates(segments: pa.RecordBatch) -> np.ndarray:
    """Return the indices of segments that share a minimiser; only these can be duplicates."""
    _, inverse, counts = np.unique(
        segments["minimiser"], return_inverse=True, return_counts=True
    )
    return np.flatnonzero(counts[inverse] > 1)


def _unpack_shuffle_blocks(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for block in (row for batch in blocks for row in batch.to_pylist()):
        byte_planes = np.frombuffer(decompress(block["numbers"]), np.uint8)
        *numbers, sizes = (
            byte_planes.reshape(8 * (len(_NUMERIC_COLUMNS) + 1), -1)
            .T.copy()
            .view(np.int64)
            .T
        )
        words = binary_array(
            np.frombuffer(decompress(block["words"]), np.uint8),
            counts_to_offsets(sizes),
        )
        yield pa.record_batch([*numbers, words], names=[*_NUMERIC_COLUMNS, "words"])


def _find_repeats_in_bucket(
    window: int, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sub_buckets = defaultdict(list)
    for batch in coalesce_batches(_unpack_shuffle_blocks(blocks), PILE_BYTES // 2):
        for sub_bucket_id in batch["shelf"].unique().to_pylist():
            new_segments = batch.filter(pc.equal(batch["shelf"], sub_bucket_id))
            segments = pa.concat_batches([*sub_buckets[sub_bucket_id], new_segments])
            doc_id, start, n_windows, _ = columns(segments, *_NUMERIC_COLUMNS)
            is_duplicate = pc.binary_length(segments["words"]).to_numpy() == 0
            is_duplicate |= _occurs_earlier(segments["words"], doc_id, start)
            yield _build_span_batch(
                doc_id[is_duplicate],
                start[is_duplicate],
                n_windows[is_duplicate],
                window,
            )
            sub_buckets[sub_bucket_id] = [segments.filter(~is_duplicate)]
        release_memory()
    while sub_buckets:
        _, (segments,) = sub_buckets.popitem()
        yield _find_repeated_windows(segments, window)


def _find_repeated_windows(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    doc_id, start, n_windows, _ = columns(segments, *_NUMERIC_COLUMNS)
    words = locate_words(*string_buffers(segments["words"]))
    first_word = concat_ranges(words.offsets[:-1], n_windows)

    # Prefilter by checksum: most windows have a unique one and so cannot be duplicates.
    prefix_sums = np.cumulative_sum(words.hashes(), include_initial=True)
    checksums = prefix_sums[first_word + window] - prefix_sums[first_word]
    order = checksums.argsort()
    counts = np.diff(run_offsets(checksums[order]))
    candidates = np.sort(order[np.repeat(counts > 1, counts)])

    segment_idx = run_indices(n_windows)[candidates]
    first_word = first_word[candidates]
    doc_id = doc_id[segment_idx]
    start = start[segment_idx] + first_word - words.offsets[segment_idx]
    window_texts = copy_byte_ranges(
        words.data, words.starts[first_word], words.ends[first_word + window - 1]
    )
    is_duplicate = _occurs_earlier(window_texts, doc_id, start)
    doc_id = doc_id[is_duplicate]
    start = start[is_duplicate]
    runs = run_offsets(doc_id, start - np.arange(len(start)))
    return _build_span_batch(doc_id[runs[:-1]], start[runs[:-1]], np.diff(runs), window)


def _occurs_earlier(
    strings: pa.Array, doc_id: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return a mask of the strings with a byte-identical match at an earlier (`doc_id`, `start`)."""
    codes = strings.dictionary_encode().indices.to_numpy()
    non_unique = np.flatnonzero(np.bincount(codes)[codes] > 1)
    order = non_unique[
        np.lexsort((start[non_unique], doc_id[non_unique], codes[non_unique]))
    ]
    runs = run_offsets(codes[order])
    first_idx = np.repeat(order[runs[:-1]], np.diff(runs))
    is_duplicate = np.zeros(len(codes), bool)
    is_duplicate[order] = (doc_id[order] != doc_id[first_idx]) | (
        start[order] != start[first_idx]
    )
    return is_duplicate


def _build_span_batch(
    doc_id: np.ndarray, start: np.ndarray, n_windows: np.ndarray, window: int
) -> pa.RecordBatch:
    end = start + n_windows + window - 1
    return pa.record_batch({"doc_id": doc_id, "start": start, "end": end})


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = split_words(chunk["text"])
        spans = chunk["spans"].flatten()
        text_idx = run_indices(chunk["spans"].value_lengths().fill_null(0).to_numpy())
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
        for endpoint, delta in (("start", 1), ("end", -1)):
            positions = np.minimum(
                spans.field(endpoint).to_numpy(), words.counts[text_idx]
            )
            np.add.at(coverage_deltas, words.offsets[text_idx] + positions, delta)
        removed = np.flatnonzero(coverage_deltas.cumsum())

        text_idx = run_indices(words.counts)[removed]
        text_ends = words.byte_offsets[1:] - 1
        next_starts = np.append(words.starts, len(words.data))[removed + 1]
        lengths = np.minimum(next_starts, text_ends[text_idx]) - words.starts[removed]
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[text_ends] = keep_mask[
            concat_ranges(words.starts[removed], lengths)
        ] = False
        sizes = np.diff(words.byte_offsets) - 1
        np.subtract.at(sizes, text_idx, lengths)
        deduped_texts = binary_array(
            words.data[keep_mask], counts_to_offsets(sizes)
        ).view(pa.string())
        yield pa.record_batch(
            {
                "others": chunk["others"],
                "text": pc.if_else(chunk["text"].is_valid(), deduped_texts, None),
                "n_words": words.counts,
                "n_removed": np.bincount(text_idx, minlength=len(chunk)),
            }
        )
