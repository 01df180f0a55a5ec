"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in a seeded random order, repeating if the target exceeds
the source size, and the stream is split into blocks with a fixed word count. A document belongs
to the block in which it starts. The root of the tree holds the exact block count of every source.
Each node splits its blocks between the two halves of its shard range by sampling without
replacement, so every shard has the same distribution as under a global shuffle of all blocks,
while the totals stay exact. A shard takes its own range of each source's permuted blocks and
shuffles their documents locally. Any executor can compute this independently from the seed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    md5,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from sendscope.llm.arrays import splitmix64, run_indices, concat_ranges
from sendscope.llm.batches import map_texts, text_chunks
from sendscope.llm.words import SEPARATORS, split_words
from sendscope.operators.joins import null_safe_join
from sendscope.operators.running import running_total
from sendscope.sources.scratch import ScratchDir, materialize

# Bounded because one value per source is collected to the driver and sent to every task.
MAX_SOURCES = 100_000

# NumPy's hypergeometric sampler requires a population smaller than this.
NUMPY_URN_LIMIT = 10**9


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix. All sizes are word counts.

    Attributes:
        weights: A mapping from source to weight, where missing sources default to 0, or a
            sequence that is cycled over the sources in code point order, nulls last.
        volume: Output size as a multiple of the total input size.
        max_repeats: Cap on each target, as a multiple of its source size. Any excess is
            redistributed among the other sources.
        exact: Whether to truncate one copy of one document per source to meet the target exactly.
            Otherwise documents stay whole, and a source is off by at most half a document.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: int = 1
    exact: bool = False
    block_words: int = 2048
    shard_words: int = 2**20
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.seed) < 0:
            raise ValueError(
                "Weights are required, and no weight, volume or seed may be negative"
            )
        if min(self.max_repeats, self.block_words, self.shard_words) < 1:
            raise ValueError("Repeats, blocks and shards must be at least 1")

    def weights_of(self, sources: Sequence[str | None]) -> list[float]:
        if isinstance(self.weights, Mapping):
            return [self.weights.get(source, 0) for source in sources]
        return list(islice(cycle(self.weights), len(sources)))


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan whose DataFrames join on `doc_key`, a hash of id, source and text.

    Attributes:
        documents: One row per document: `doc_id`, `source`, `size`, `source_size` and `target`.
        draws: One row per sampled copy: `copy` number, `words`, `shard` and `position` within it.
    """

    documents: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return `documents` with the sampled word count (`taken`, across copies) and `shards`."""
        draw_totals = self.draws.groupBy("doc_key").agg(
            F.sum("words").alias("taken"),
            sort_array(collect_list("shard")).alias("shards"),
        )
        usage = self.documents.join(draw_totals, "doc_key", "left").fillna({"taken": 0})
        return usage.withColumn("shards", coalesce("shards", array())).drop("doc_key")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of `docs`, partitioned by shard and in shuffled order.

        Adds `copy`, `shard` and `position`, replacing any existing columns with those names.
        """
        added_cols = ("copy", "shard", "position")
        keyed_docs = docs.drop(*added_cols).select(_doc_key(), struct("*").alias("row"))
        sampled = keyed_docs.dropDuplicates(["doc_key"]).join(self.draws, "doc_key")
        word_pattern = lit(f"[{SEPARATORS}]*+[^{SEPARATORS}]*+")
        first_words = F.slice(
            regexp_extract_all("row.text", word_pattern, 0), 1, col("words")
        )
        truncated = when(expr("words < size"), array_join(first_words, ""))
        return (
            sampled.withColumn(
                "row", col("row").withField("text", coalesce(truncated, "row.text"))
            )
            .select("row.*", *added_cols)
            .repartition("shard")
            .sortWithinPartitions("shard", "position")
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan which documents to sample, how many times, and into which shards.

    Only document sizes are shuffled, not text. The plan depends on the rows and the seed, not on
    row order or partitioning. Null sources and ids are treated as regular values. Null or blank
    text has size 0 and is never sampled. Rows are deduplicated on `doc_id`, `source` and `text`.
    Empty input produces an empty mix.
    """
    spark = docs.sparkSession
    keyed_docs = docs.select(
        _doc_key(), *map(expr, ("bigint(doc_id)", "string(source)", "string(text)"))
    ).toDF("doc_key", "doc_id", "source", "text")
    with ScratchDir(spark) as scratch:
        doc_sizes = map_texts(
            keyed_docs,
            _compute_doc_sizes,
            "doc_key binary, doc_id long, source string, size long",
        )
        doc_sizes = scratch.materialize(doc_sizes.distinct())
        source_targets = _source_targets(doc_sizes, config)
        documents = materialize(
            null_safe_join(
                doc_sizes, broadcast(spark.createDataFrame(source_targets)), ["source"]
            )
        )

    quotas = source_targets["quota"].to_numpy()
    n_shards = max(math.ceil(quotas.sum() / config.shard_words), 1)
    tree = SplittingTree(-(-quotas // config.block_words), n_shards, config.seed)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            tree.blocks(shard) for batch in batches for shard in batch["id"].to_pylist()
        )

    blocks = spark.range(n_shards).mapInArrow(
        assign_blocks, "source_number long, block long, shard long"
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64("doc_key", "copy", lit(config.seed)), "doc_key", "copy"
    )
    # Force a sort-merge join: Spark sizes `blocks` from the small shard range and would broadcast it.
    draws = _copies(documents, config).join(
        blocks.hint("merge"), ["source_number", "block"]
    )
    position = (row_number().over(shuffle_window) - 1).alias("position")
    return MixPlan(
        documents.select(
            "doc_key", "doc_id", "source", "size", "source_size", "target"
        ),
        materialize(
            draws.select("doc_key", "copy", "size", "words", "shard", position)
        ),
    )


def capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` in proportion to `weights`, redistributing any excess over `caps`."""
    exact_weights = [Fraction(weight) for weight in weights]
    shares = [Fraction(0)] * len(caps)
    remaining_weight = sum(exact_weights)
    for i in sorted(
        (i for i, w in enumerate(exact_weights) if w),
        key=lambda i: caps[i] / exact_weights[i],
    ):
        shares[i] = min(Fraction(caps[i]), total * exact_weights[i] / remaining_weight)
        total = total - shares[i]
        remaining_weight = remaining_weight - exact_weights[i]
    return shares


@dataclass(frozen=True)
class SplittingTree:
    """Assigns `quotas[s]` blocks of each source `s` to shards balanced to within one block."""

    quotas: np.ndarray
    shards: int
    seed: int

    def share(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts for all preceding shards and for this shard."""
        total = int(self.quotas.sum())
        offsets = np.zeros_like(self.quotas)
        counts = self.quotas
        low = 0
        high = self.shards
        while high - low > 1:
            middle = (low + high) // 2
            n_left = total * middle // self.shards - total * low // self.shards
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = sample_multivariate_hypergeometric(rng, counts, n_left)
            if shard < middle:
                counts, high = left_counts, middle
            else:
                offsets = offsets + left_counts
                counts = counts - left_counts
                low = middle
        return offsets, counts

    def blocks(self, shard: int) -> pa.RecordBatch:
        offsets, counts = self.share(shard)
        source_ids = run_indices(counts)
        keys = splitmix64(splitmix64(source_ids) + np.uint64(self.seed))
        block_ids = permute(
            concat_ranges(offsets, counts), self.quotas[source_ids], keys
        )
        return pa.record_batch(
            {
                "source_number": source_ids,
                "block": block_ids,
                "shard": np.full(len(block_ids), shard),
            }
        )


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, n_samples: int
) -> np.ndarray:
    """Sample `n_samples` items without replacement and return the count per category.

    Supports populations beyond NumPy's limit. Selecting each item with probability 0.5 yields a
    prefix of a random permutation. The sample either lies within that prefix or contains all of
    it, so each iteration roughly halves the remaining population.
    """
    sampled = np.zeros_like(counts)
    while counts.sum() >= NUMPY_URN_LIMIT:
        prefix = rng.binomial(counts, 0.5)
        if prefix.sum() >= n_samples:
            counts = prefix
        else:
            sampled = sampled + prefix
            counts = counts - prefix
            n_samples = n_samples - prefix.sum()
    return sampled + rng.multivariate_hypergeometric(counts, n_samples)


def permute(values: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each value through a keyed permutation of [0, size) without storing the permutation.

    Uses a Feistel network over the next power of four, cycle walking until the result is in range.
    """
    permuted = values.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for _ in range(4):
            key = splitmix64(key)
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.view(np.int64)


def _doc_key() -> Column:
    key_json = to_json(struct("doc_id", "source", xxhash64("text").alias("text")))
    return unhex(md5(key_json)).alias("doc_key")


def _compute_doc_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        sizes = pa.array(split_words(chunk["text"]).counts)
        yield chunk.drop_columns("text").append_column("size", sizes)


def _source_targets(doc_sizes: DataFrame, config: MixConfig) -> pa.Table:
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    totals = totals.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"There are more than {MAX_SOURCES} sources; group them first")
    names = [row.source for row in totals]
    sizes = [row.size for row in totals]
    caps = [size * config.max_repeats for size in sizes]
    targets = capped_shares(
        Fraction(config.volume) * sum(sizes), config.weights_of(names), caps
    )
    return pa.table(
        {
            "source": pa.array(names, pa.string()),
            "source_number": np.arange(len(names)),
            "source_size": np.array(sizes, np.int64),
            "target": np.array(targets, np.float64),
            "quota": np.array([round(target) for target in targets], np.int64),
        }
    )


def _copies(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the document copies within each source's quota, with their block numbers."""
    non_empty_docs = documents.filter("size > 0").select(
        "doc_key",
        "size",
        "source_number",
        "source_size",
        "quota",
        xxhash64("doc_key", lit(config.seed)).alias("draw"),
    )
    with_offsets = running_total(
        non_empty_docs, ["source_number"], ["draw", "doc_key"], col("size"), "end"
    )
    copies = (
        with_offsets.withColumn(
            "copy", expr("explode(sequence(0, int(quota div source_size)))")
        )
        .withColumn("start", expr("copy * source_size + end - size"))
        .withColumn("block", expr(f"start div {config.block_words}"))
    )
    if config.exact:
        return copies.filter("start < quota").selectExpr(
            "*", "least(size, quota - start) AS words"
        )
    return copies.filter("2 * start + size <= 2 * quota").selectExpr(
        "*", "size AS words"
    )
