"""Document scoring by masked pseudo-log-likelihood (Salazar et al., 2020).

Each word is predicted from its left and right context, and the log-probabilities are summed. The
model is trained on the whole corpus. Spark first builds an unpruned vocabulary of word counts.
In each pass, documents are hash-partitioned across tasks that each train a replica of the network,
and the replicas' weight updates are averaged. Each document is used in exactly one pass per epoch.

The most frequent words have a dedicated token. Every other word, as both target and context, maps
to a class token derived from its last two bytes. Its probability is the class probability times
its relative frequency within the class. The word counts grow with the corpus, so they stay in a
Spark table that is joined at scoring time. The top counts are shipped with each task, so only rare
words are shuffled and frequent words do not skew the join.

Words are case-insensitive for ASCII letters. Each class reserves a count for out-of-vocabulary
(OOV) words based on its number of singletons, and distributes it with a byte-level spelling model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from sendscope.llm.arrays import (
    hash_to_range,
    list_array,
    splitmix64,
    counts_to_offsets,
    run_indices,
    concat_ranges,
    run_offsets,
)
from sendscope.llm.batches import (
    CHUNK_BYTES,
    PIECES,
    add_text_columns,
    to_dense_batch,
    map_texts,
    coalesce_batches,
    sum_dense_vectors,
    text_chunks,
    text_slices,
    select_text_columns,
)
from sendscope.llm.window_network import Adam, NetworkShape, WindowNetwork
from sendscope.llm.words import Words, is_word_byte, split_words
from sendscope.operators.joins import lookup_join
from sendscope.session import eager_shuffle_cleanup
from sendscope.sources.scratch import ScratchDir, materialize, new_scratch_path

# Token ids below this value are word classes; the rest are individual words.
NUM_WORD_CLASSES = 1024

# Size of the text buffer within which words are counted and training examples are shuffled.
POOL_BYTES = 16 * 2**20
WORDS_PER_BATCH = 1024

# The vocabulary join is a shuffled hash join, which cannot spill, so cap the words per task.
WORDS_PER_JOIN_TASK = 1_000_000

_SUFFIX_TO_CLASS = (
    hash_to_range(splitmix64(np.arange(256 * 256)), NUM_WORD_CLASSES)
    .astype(np.int32)
    .reshape(256, 256)
)
_SPACE = ord(" ")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the masked model.

    Attributes:
        own_tokens: Number of words that get a dedicated token instead of a class token.
        carried_counts: Number of additional word counts cached in each scoring task, at 16 bytes
            each. The remaining counts are joined, so this does not affect scores.
        words_per_trainer: Approximate maximum number of words per network replica in each pass.
        mask_rate: Fraction of each document's words used as targets. A context window never
            includes its own target, so this can be 1.
    """

    own_tokens: int = 10_000
    carried_counts: int = 250_000
    shape: NetworkShape = NetworkShape()
    epochs: int = 1
    passes_per_epoch: int = 3
    words_per_trainer: int = 1_500_000
    mask_rate: float = 1.0
    batch_size: int = 1024
    learning_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class MaskedModel:
    """A token-level network, plus the counts that give word probabilities within each class.

    Attributes:
        frequent: Word hashes for the token ids from `NUM_WORD_CLASSES` onwards.
        vocabulary_path: Path to a table of every `word` hash in the corpus and its count `n`.
        class_counts: Occurrences of each class, including its `unseen_counts`.
        byte_counts: Occurrences of each byte, used by the spelling model for OOV words.
        carried: Cached vocabulary counts for the most frequent words after those in `frequent`.
    """

    frequent: pd.Index
    vocabulary_path: str
    class_counts: np.ndarray
    unseen_counts: np.ndarray
    network: WindowNetwork
    byte_counts: np.ndarray
    carried: pd.Series = field(default_factory=partial(pd.Series, dtype=np.int64))

    def tokens(self, words: Words, hashes: np.ndarray | None = None) -> np.ndarray:
        hashes = words.hashes() if hashes is None else hashes
        frequent_idx = self.frequent.get_indexer(hashes.view(np.int64)).astype(np.int32)
        return np.where(
            frequent_idx < 0, _word_classes(words), frequent_idx + NUM_WORD_CLASSES
        )

    def score(self, texts: pa.Array) -> pa.RecordBatch:
        """Return each text's partial score, omitting the terms that need the vocabulary join.

        `in_classes` lists the distinct class-token words whose count is not in `carried`. For each,
        the caller must add `times` * log(count), or `times` * `if_unseen` if the word is OOV.
        """
        slices = text_slices(texts, CHUNK_BYTES, CHUNK_BYTES)
        return pa.concat_batches([self._score(texts[rows]) for rows in slices])

    def _score(self, texts: pa.Array) -> pa.RecordBatch:
        words = split_words(texts, fold_case=True)
        hashes = words.hashes().view(np.int64)
        tokens = self.tokens(words, hashes)
        text_idx = run_indices(words.counts)
        contexts = self.network.contexts(tokens, words.counts, np.arange(len(tokens)))
        scores = np.zeros(len(tokens))
        for start in range(0, len(tokens), WORDS_PER_BATCH):
            batch = slice(start, start + WORDS_PER_BATCH)
            scores[batch] = self.network.log_probabilities(
                contexts[batch], tokens[batch]
            )

        rare_idx = np.flatnonzero(tokens < NUM_WORD_CLASSES)
        scores[rare_idx] -= np.log(self.class_counts)[tokens[rare_idx]]
        cache_idx = self.carried.index.get_indexer(hashes[rare_idx])
        scores[rare_idx[cache_idx >= 0]] += np.log(
            self.carried.to_numpy()[cache_idx[cache_idx >= 0]]
        )
        rare_idx = rare_idx[cache_idx < 0]
        word_codes, unique_hashes = pd.factorize(hashes[rare_idx])
        text_word_keys = text_idx[rare_idx] * len(unique_hashes) + word_codes
        order = text_word_keys.argsort()
        key_offsets = run_offsets(text_word_keys[order])
        rare_idx = rare_idx[order[key_offsets[:-1]]]
        term_counts = np.diff(key_offsets).astype(np.int32)
        lengths = words.ends[rare_idx] + 1 - words.starts[rare_idx]
        byte_log_probs = self._byte_scores[
            words.data[concat_ranges(words.starts[rare_idx], lengths)]
        ]
        oov_scores = np.log(self.unseen_counts / self._spelled_shares)[tokens[rare_idx]]
        oov_scores += np.bincount(run_indices(lengths), byte_log_probs)
        entries = pa.record_batch(
            {
                "word": hashes[rare_idx],
                "times": term_counts,
                "if_unseen": np.float32(oov_scores),
            }
        )
        offsets = counts_to_offsets(
            np.bincount(text_idx[rare_idx], minlength=len(texts))
        )
        return pa.record_batch(
            {
                "n_words": words.counts,
                "pseudo_log_likelihood": np.bincount(
                    text_idx, scores, len(texts)
                ).astype(float),
                "in_classes": list_array(entries.to_struct_array(), offsets),
            }
        )

    @cached_property
    def _byte_scores(self) -> np.ndarray:
        """Byte log-probabilities, with all separators treated as one end-of-word symbol."""
        counts = self.byte_counts + 1.0
        is_separator = ~is_word_byte(np.arange(256))
        return np.log(
            np.where(is_separator, counts[is_separator].sum(), counts) / counts.sum()
        )

    @cached_property
    def _spelled_shares(self) -> np.ndarray:
        """Probability of each word class under the byte-level spelling model."""
        all_bytes = np.arange(256)
        probs = np.exp(self._byte_scores) * (
            is_word_byte(all_bytes) | (all_bytes == _SPACE)
        )
        return np.bincount(_SUFFIX_TO_CLASS.ravel(), np.outer(probs, probs).ravel())


def fit_masked_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Train on the `text` column, collecting only the top words and the weights to the driver.

    Null and blank texts are ignored, and duplicate rows count once per occurrence. If the corpus
    has no words, the model falls back to spelling alone. The result does not depend on input order
    or partitioning: rows are partitioned and sorted by a hash of `doc_id` and `text`, which also
    spreads out duplicate texts. The vocabulary table persists until the application ends.
    """
    spark = docs.sparkSession
    texts = select_text_columns(docs).dropna(subset="text")
    path = new_scratch_path(spark)
    counts_by_word = map_texts(
        texts, _count_words, "word long, class int, n long"
    ).groupBy("word")
    counts_by_word.agg(
        F.min("class").alias("class"), F.sum("n").alias("n")
    ).write.parquet(path)
    vocabulary = spark.read.parquet(path)
    ranked_words = _most_frequent_words(
        vocabulary, training.own_tokens + training.carried_counts
    )
    top_words = ranked_words[: training.own_tokens]
    cached_words = ranked_words[training.own_tokens :]
    class_counts, unseen_counts = _class_counts(vocabulary, top_words)
    token_counts = np.append(class_counts, top_words["n"].to_numpy())
    network = WindowNetwork.untrained(token_counts, training.shape, training.seed)
    frequent = pd.Index(top_words["word"].to_numpy())
    model = MaskedModel(
        frequent, path, class_counts, unseen_counts, network, np.zeros(256)
    )

    n_passes = training.passes_per_epoch
    n_weights = len(network.weights)
    n_replicas = math.ceil(token_counts.sum() / n_passes / training.words_per_trainer)
    hashed_texts = texts.select(
        "text", shiftrightunsigned(xxhash64("*"), 1).alias("draw")
    )
    for pass_idx in range(training.epochs * n_passes):
        pass_texts = (
            hashed_texts.where(col("draw") % n_passes == pass_idx % n_passes)
            .repartitionById(
                n_replicas, expr(f"int(draw DIV {n_passes} % {n_replicas})")
            )
            .sortWithinPartitions("draw")
        )
        updates = map_texts(
            pass_texts, partial(_train_partition, model, training, pass_idx), PIECES
        )
        with eager_shuffle_cleanup(spark):
            sums = sum_dense_vectors(updates, n_weights + 257)
        weighted_delta, byte_counts, n_examples = np.split(
            sums, [n_weights, n_weights + 256]
        )
        weights = network.weights + weighted_delta / max(n_examples.item(), 1)
        network = replace(network, weights=weights.astype(np.float32))
        model = replace(
            model, network=network, byte_counts=model.byte_counts + byte_counts
        )
    return replace(
        model,
        carried=pd.Series(
            cached_words["n"].to_numpy(), cached_words["word"].to_numpy()
        ),
    )


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add `n_words`, `n_rare`, `pseudo_log_likelihood` in nats, and its per-word mean `score`.

    Higher scores mean text more similar to the training corpus. Every word of every row is scored,
    and `n_rare` counts the OOV words. A null or blank text has a log-likelihood of 0 and a null
    `score`. Existing columns with these names are replaced, and all others pass through. `docs` is
    evaluated twice, so its texts must be deterministic.
    """
    digest = sha2(coalesce(col("text").cast("string"), lit("")), 256)
    output_columns = ("n_words", "n_rare", "pseudo_log_likelihood", "score")
    rows = docs.drop(*output_columns).select(
        digest.alias("digest"), struct("*").alias("given")
    )
    column_types = {
        "n_words": "long",
        "pseudo_log_likelihood": "double",
        "in_classes": "array<struct<word long, times int, if_unseen float>>",
    }
    spark = docs.sparkSession
    vocabulary = spark.read.parquet(model.vocabulary_path)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        shuffle_partitions, math.ceil(vocabulary.count() / WORDS_PER_JOIN_TASK)
    )
    with ScratchDir(spark) as scratch:
        # Shuffle a row id with each word, as it is much smaller than the digest.
        partial_scores = scratch.materialize(
            add_text_columns(
                rows.select("digest", "given.text"), model.score, column_types
            )
            .drop("text")
            .withColumn("row", monotonically_increasing_id())
        )
        rare_word_terms = (
            partial_scores.select("row", inline("in_classes"))
            .repartition(n_partitions, "word")
            .join(
                vocabulary.repartition(n_partitions, "word").hint("shuffle_hash"),
                "word",
                "left",
            )
            .groupBy("row")
            .agg(
                expr("sum(if(n IS NULL, times, 0)) AS unseen"),
                expr("sum(times * nvl(ln(n), if_unseen)) AS term"),
            )
        )
        totals = partial_scores.join(rare_word_terms, "row", "left").selectExpr(
            "digest",
            "n_words",
            "nvl(unseen, 0) AS n_rare",
            "pseudo_log_likelihood + nvl(term, 0) AS pseudo_log_likelihood",
        )
        totals = materialize(totals.dropDuplicates(["digest"]))
        scored = lookup_join(rows, totals, "digest", "left", sample_from=partial_scores)
    scored = scored.withColumn("score", try_divide("pseudo_log_likelihood", "n_words"))
    return scored.select("given.*", *output_columns)


def _word_classes(words: Words) -> np.ndarray:
    penultimate_byte = np.where(
        words.ends - words.starts > 1, words.data[words.ends - 2], _SPACE
    )
    return _SUFFIX_TO_CLASS[penultimate_byte, words.data[words.ends - 1]]


def _most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    # Prefilter on a minimum count from a log2 histogram, so partitions don't each emit a full top-k.
    histogram = vocabulary.groupBy(length(F.bin("n")).alias("bits")).count().collect()
    cutoffs = (
        min_bits
        for min_bits, _ in histogram
        if sum(n for bits, n in histogram if bits >= min_bits) >= limit
    )
    frequent = vocabulary.where(col("n") >= 2 ** (max(cutoffs, default=1) - 1))
    return frequent.orderBy(desc("n"), "word").limit(limit).toArrow()


def _class_counts(
    vocabulary: DataFrame, top_words: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each class's count excluding `top_words`, and the part reserved for OOV words."""

    def sum_by_class(table: pa.Table, values: np.ndarray) -> np.ndarray:
        return np.bincount(table["class"].to_numpy(), values, NUM_WORD_CLASSES)

    aggs = (F.sum("n").alias("total"), expr("count_if(n = 1) AS once"))
    class_stats = vocabulary.groupBy("class").agg(*aggs).toArrow()
    top_counts = top_words["n"].to_numpy()
    seen = sum_by_class(class_stats, class_stats["total"].to_numpy()) - sum_by_class(
        top_words, top_counts
    )
    unseen = (
        sum_by_class(class_stats, class_stats["once"].to_numpy())
        - sum_by_class(top_words, top_counts == 1)
        + 1
    )
    return seen + unseen, unseen


def _iter_word_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[Words]]:
    for pool in coalesce_batches(batches, POOL_BYTES):
        yield (
            split_words(chunk["text"], fold_case=True) for chunk in text_chunks([pool])
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pool in _iter_word_pools(batches):
        chunks = (
            (words.hashes().view(np.int64), _word_classes(words)) for words in pool
        )
        hashes, classes = map(np.concatenate, zip(*chunks, strict=True))
        word_codes, unique_hashes = pd.factorize(hashes, size_hint=len(hashes) // 8)
        class_of_word = np.zeros(len(unique_hashes), np.int32)
        class_of_word[word_codes] = classes
        yield pa.record_batch(
            {
                "word": unique_hashes,
                "class": class_of_word,
                "n": np.bincount(word_codes),
            }
        )


def _train_partition(
    model: MaskedModel,
    training: TrainingConfig,
    number: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a network replica on one partition, where `number` is the index of the pass.

    Yields one vector: the weight delta scaled by the example count, the byte counts, and the
    example count.
    """
    network = replace(model.network, weights=model.network.weights.copy())
    optimiser = Adam(network, training.learning_rate / np.sqrt(number + 1).item())
    rng = np.random.default_rng([training.seed, number])
    byte_counts, n_examples = np.zeros(256), 0
    for pool in _iter_word_pools(batches):
        chunks = []
        for words in pool:
            byte_counts += np.bincount(words.data, minlength=256)
            chunks.append(network.padded(model.tokens(words), words.counts))
        tokens = np.concatenate(chunks)
        is_sampled = rng.random(len(tokens), np.float32) < training.mask_rate
        masked_idx = np.flatnonzero(is_sampled & (tokens != network.edge))
        rng.shuffle(masked_idx)
        for start in range(0, len(masked_idx), training.batch_size):
            batch_idx = masked_idx[start : start + training.batch_size]
            optimiser.step(
                network.gradient(
                    network.neighbours(tokens, batch_idx), tokens[batch_idx]
                )
            )
        n_examples += len(masked_idx)
    weighted_delta = (network.weights - model.network.weights) * n_examples
    yield to_dense_batch(np.concatenate([weighted_delta, byte_counts, [n_examples]]))
