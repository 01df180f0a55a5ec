"""Exact top-k document retrieval for many query items, using integer BM25 scores.

Documents are never shuffled. Items are processed in blocks of bounded size. For each block:

1. One pass reduces every document to its length and its counts of the block's terms.
2. The block is broadcast as a tree. Each task builds trees over its own documents and runs a
   dual-tree search, pruning node pairs that cannot reach the top k (see `dual_tree`).
3. The top-k results of all tasks are merged.

A small pilot sample of the documents is searched first. Its k-th scores are lower bounds for the
search of the remaining documents, so each task can start pruning from its first document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    pmod,
    row_number,
    xxhash64,
)

from sendscope.llm.arrays import (
    binary_array,
    string_buffers,
    list_array,
    counts_to_offsets,
    run_indices,
)
from sendscope.llm.batches import columns, map_texts, text_chunks, select_text_columns
from sendscope.llm.dual_tree import (
    TopMatches,
    SparseVectors,
    build_item_tree,
    tree_order,
)
from sendscope.operators.metrics import union_all
from sendscope.operators.running import running_total
from sendscope.sources.scratch import ScratchDir, materialize

# These only control how the work is split. Results do not depend on them.
BLOCK_BYTES = 2**20
TREE_CELLS = 2**22
PILOT_SAMPLE_INTERVAL = 16

# ASCII letters and digits, and every byte of a non-ASCII character.
_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

_MATCH_SCHEMA = "item long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties are reproducible across machines.

    A score is the sum of `weight` times `saturation` over the item's distinct terms. Up to
    rounding, this equals the standard BM25 score times 10^9 / (k1 + 1).
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    @staticmethod
    def weight(doc_freq: int, n_documents: int) -> int:
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def length_norm(self, length: int, n_documents: int, total_length: int) -> int:
        """Return the length norm (100 at average length). Intermediates may exceed 64 bits."""
        return (
            100 - self.b_percent + self.b_percent * length * n_documents // total_length
        )

    def saturation(self, counts: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        return 10**9 * counts // (1000 * counts + self.k1_tenths * length_norms)


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return each item's top `k` documents scoring above 0: `item_id`, `rank`, `doc_id`, `score`.

    Terms are runs of ASCII letters, digits and non-ASCII characters in the full `text`, with ASCII
    letters lower-cased. Ties are broken by ascending `doc_id`.

    Null or empty text has no terms: such items have no matches, and such documents are excluded
    from corpus statistics. Documents with a null id are dropped, and duplicates are kept as
    separate documents. Rows with the same `item_id`, including null, are merged into one item with
    the union of their terms. Other columns are ignored. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    docs, spark = select_text_columns(docs).dropna(), docs.sparkSession
    with ScratchDir(spark) as scratch:
        blocks = scratch.materialize(_assign_item_blocks(items, scratch))
        block_matches = []
        for (block_id,) in sorted(blocks.select("block").distinct().collect()):
            block = (
                blocks.filter(col("block") == block_id)
                .select("item", "terms")
                .toArrow()
            )
            block_matches.append(_search_block(docs, block, k, scoring, scratch))
        matches = union_all(block_matches or [spark.createDataFrame([], _MATCH_SCHEMA)])
        top_matches = _top_k_matches(matches, k).join(
            blocks.select("item", "item_id"), "item"
        )
        return materialize(top_matches.select("item_id", "rank", "doc_id", "score"))


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize `texts`, returning all terms in order as bytes and the term count of each text."""
    data, offsets = string_buffers(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    )
    in_term = _IS_TERM_BYTE[data]
    starts, ends = np.flatnonzero(np.diff(in_term, prepend=False)).reshape(-1, 2).T
    terms = binary_array(data[in_term], counts_to_offsets(ends - starts))
    return terms, np.diff(starts.searchsorted(offsets))


def _assign_item_blocks(items: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each item's distinct `terms`, a numeric surrogate key `item`, and its `block`.

    A block's total term size exceeds `BLOCK_BYTES` by at most the size of its last item.
    """

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            terms, counts = split_terms(chunk["text"])
            yield pa.record_batch(
                {"item_id": chunk["item_id"].take(run_indices(counts)), "term": terms}
            )

    texts = items.select("item_id", col("text").cast("string")).dropna(subset="text")
    term_sets = (
        map_texts(
            texts,
            explode_terms,
            texts.selectExpr("item_id", "binary(text) AS term").schema,
        )
        .distinct()
        .groupBy("item_id")
        .agg(collect_list("term").alias("terms"), F.sum(F.length("term")).alias("size"))
    )
    keyed_items = running_total(
        scratch.materialize(term_sets), [], ["item_id"], col("size"), "item"
    )
    return keyed_items.withColumn("block", expr(f"(item - size) DIV {BLOCK_BYTES}"))


def _search_block(
    docs: DataFrame, block: pa.Table, k: int, scoring: Bm25, output_dir: ScratchDir
) -> DataFrame:
    """Return a superset of the top `k` matches per item in `block`, written to `output_dir`."""
    broadcast = docs.sparkSession.sparkContext.broadcast
    term_lists = block["terms"].combine_chunks()
    encoded_terms = term_lists.flatten().dictionary_encode()
    vocabulary = broadcast(encoded_terms.dictionary)
    term_ids = encoded_terms.indices.to_numpy()
    with ScratchDir(docs.sparkSession) as scratch:
        schema = "doc_id long, length long, terms array<int>, counts array<int>"
        term_counts = scratch.materialize(
            map_texts(docs, partial(_count_terms, vocabulary), schema)
        )
        n_documents, total_length = term_counts.agg(count("*"), F.sum("length")).first()
        weights = np.zeros(len(encoded_terms.dictionary), np.int64)
        doc_freqs = (
            term_counts.select(explode("terms").alias("term")).groupBy("term").count()
        )
        for term_id, doc_freq in doc_freqs.collect():
            weights[term_id] = scoring.weight(doc_freq, n_documents)

        vectors = SparseVectors(
            counts_to_offsets(term_lists.value_lengths().to_numpy()),
            term_ids,
            weights[term_ids],
        )
        order = tree_order(vectors)
        item_keys = block["item"].to_numpy()[order]
        tree = broadcast(
            (
                item_keys,
                [tuple(level) for level in build_item_tree(vectors.take(order))],
            )
        )
        searcher = _BlockSearcher(
            tree, k, scoring, len(weights), n_documents, total_length
        )

        def find_matches(df: DataFrame, min_scores: dict[int, int]) -> DataFrame:
            search_partition = partial(
                searcher.run,
                np.array([min_scores.get(item, 0) for item in item_keys.tolist()]),
            )
            candidates = df.filter("size(terms) > 0")
            return output_dir.materialize(
                map_texts(candidates, search_partition, _MATCH_SCHEMA)
            )

        in_pilot_sample = pmod(xxhash64("doc_id"), PILOT_SAMPLE_INTERVAL) == 0
        pilot_matches = find_matches(term_counts.filter(in_pilot_sample), {})
        kth_scores = (
            _top_k_matches(pilot_matches, k)
            .filter(col("rank") == k)
            .select("item", "score")
        )
        remaining_matches = find_matches(
            term_counts.filter(~in_pilot_sample), dict(kth_scores.collect())
        )
    vocabulary.destroy()
    tree.destroy()
    return pilot_matches.union(remaining_matches)


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("item").orderBy(desc("score"), "doc_id")
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _count_terms(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's length and `vocabulary` term counts, skipping zero-length documents."""
    vocab_size = len(vocabulary.value)
    for chunk in text_chunks(batches):
        terms, lengths = split_terms(chunk["text"])
        term_ids = pc.index_in(terms, vocabulary.value).fill_null(-1).to_numpy()
        flat_indices, counts = np.unique(
            (run_indices(lengths) * vocab_size + term_ids)[term_ids >= 0],
            return_counts=True,
        )
        offsets = flat_indices.searchsorted(np.arange(len(chunk) + 1) * vocab_size)
        doc_stats = {
            "doc_id": chunk["doc_id"],
            "length": lengths,
            "terms": list_array((flat_indices % vocab_size).astype(np.int32), offsets),
            "counts": list_array(counts.astype(np.int32), offsets),
        }
        yield pa.record_batch(doc_stats).filter(lengths > 0)


@dataclass(frozen=True)
class _BlockSearcher:
    """Searches one partition of documents for the top matches of a block of items."""

    tree: Broadcast
    k: int
    scoring: Bm25
    n_terms: int
    n_documents: int
    total_length: int

    def run(
        self, min_scores: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        item_keys, levels = self.tree.value
        top_matches = TopMatches(
            [SparseVectors(*level) for level in levels], min_scores, self.k
        )
        docs_per_tree = max(1, TREE_CELLS // self.n_terms)
        for batch in batches:
            for chunk in (
                batch.slice(start, docs_per_tree)
                for start in range(0, len(batch), docs_per_tree)
            ):
                top_matches.search(
                    *columns(chunk, "doc_id"), self._vectors(chunk), self.n_terms
                )
        item, slot = top_matches.scores.nonzero()
        arrays = [
            item_keys[item],
            top_matches.doc_ids[item, slot],
            top_matches.scores[item, slot],
        ]
        yield pa.record_batch(arrays, names=["item", "doc_id", "score"])

    def _vectors(self, batch: pa.RecordBatch) -> SparseVectors:
        corpus_stats = self.n_documents, self.total_length
        norms = [
            self.scoring.length_norm(length, *corpus_stats)
            for length in batch["length"].to_pylist()
        ]
        terms_per_doc = batch["terms"].value_lengths().to_numpy()
        terms, counts = (
            batch[name].flatten().to_numpy() for name in ("terms", "counts")
        )
        values = self.scoring.saturation(
            counts.astype(np.int64), np.repeat(norms, terms_per_doc)
        )
        return SparseVectors(counts_to_offsets(terms_per_doc), terms, values)
