"""Nearest-centroid language identification, with several TF-IDF centroids per language.

Text is lower-cased, and non-letters are treated as word breaks. Hashed character n-grams are
weighted by sublinear term frequency and inverse document frequency, then L2-normalized. Spherical
k-means fits several centroids per language to cover its scripts, genres or dialects.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    create_map,
    length,
    lit,
    log2,
    shiftrightunsigned,
    xxhash64,
)

from sendscope.llm.arrays import counts_to_offsets
from sendscope.llm.batches import (
    CHUNK_BYTES,
    SPARSE_VECTOR_SCHEMA,
    add_text_columns,
    to_sparse_batch,
    map_texts,
    sum_sparse_vectors,
    text_slices,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 500
KMEANS_STEPS = 10

# Maximum number of n-gram counters that a task holds in memory at a time.
MAX_CELLS_PER_BATCH = 2**19


@dataclass(frozen=True)
class NGrams:
    """Character n-grams of up to `max_order` characters, hashed to `2 ** bits` features."""

    max_order: int = 3
    bits: int = 14

    @property
    def size(self) -> int:
        return 2**self.bits

    def count(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the feature counts and letter counts of `texts` in small batches."""
        for rows in text_slices(
            texts, CHUNK_BYTES, max(MAX_CELLS_PER_BATCH // self.size, 1)
        ):
            yield self._count(
                [f" {(text or '').lower()} " for text in texts[rows].to_pylist()]
            )

    def _count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        starts = counts_to_offsets(np.array([len(text) for text in texts]))[:-1]
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        is_letter = np.strings.isalpha(
            np.arange(code_points.max() + 1, dtype="<u4").view("<U1")
        )[code_points]
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[starts] = True
        symbols = (code_points * is_letter)[keep_mask] + np.uint32(1)
        lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
        row_offsets = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << self.bits, lengths
        )

        counts = np.zeros(len(texts) * self.size + 1, np.float32)
        hashes = np.zeros(len(symbols) + 1, np.uint32)
        for shift in range(self.max_order):
            hashes = (hashes[:-1] ^ symbols[shift:]) * np.uint32(0x9E3779B1)
            flat_indices = row_offsets[shift:] | (hashes >> (32 - self.bits))
            # N-grams that span two texts go to the extra last counter, which is discarded.
            flat_indices[row_offsets[shift:] != row_offsets[: len(flat_indices)]] = (
                len(counts) - 1
            )
            np.add.at(counts, flat_indices, np.float32(1))
        letter_counts = np.add.reduceat(is_letter, starts, dtype=np.int64)
        return counts[:-1].reshape(len(texts), -1), letter_counts


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalized `centroids` and their labels in `languages`.

    Short texts are further from every centroid than long ones, so `usual_cosines` stores the
    mean cosine similarity of the training texts at each of the `log_lengths`.
    """

    ngrams: NGrams
    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    log_lengths: tuple[float, ...] = (0.0,)
    usual_cosines: tuple[float, ...] = (0.0,)

    def judge(self, texts: pa.Array, min_closeness: float) -> pa.RecordBatch:
        """Compute the prediction columns described in `identify_language`."""
        nearest = [np.zeros(0, int)]
        max_cosines = [np.zeros(0)]
        letter_counts = [np.zeros(0, int)]
        for counts, n_letters in self.ngrams.count(texts):
            cosines = _normalized_tf_idf(counts, self.idf) @ self.centroids.T
            nearest.append(cosines.argmax(axis=1))
            max_cosines.append(cosines.max(axis=1))
            letter_counts.append(n_letters)
        nearest, max_cosines, letter_counts = map(
            np.concatenate, (nearest, max_cosines, letter_counts)
        )
        score = np.where(letter_counts > 0, max_cosines.clip(0, 1).round(4), 0.0)
        expected_score = np.interp(
            np.log2(letter_counts + 1), self.log_lengths, self.usual_cosines
        )
        labels = pa.array([UNDETERMINED, *self.languages])
        predictions = {
            "lang_pred": labels.take(np.where(letter_counts > 0, nearest + 1, 0)),
            "score": score,
            "rejected": (letter_counts == 0) | (score < min_closeness * expected_score),
            "n_letters": letter_counts,
        }
        return pa.record_batch(predictions)


def fit_language_model(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    texts_per_language: int = 1000,
    ngrams: NGrams = NGrams(),
) -> LanguageModel:
    """Fit a model on the rows with a non-null `lang` and at least one letter in `text`.

    Document frequencies and mean cosine similarities use all of those rows. Only the centroids use
    a sample: up to `texts_per_language` distinct, untruncated texts per language, chosen by
    smallest hash so the result is independent of row order and partitioning. With no training
    rows, the model predicts `und` for every text and rejects only those without letters.
    """
    train_df = labelled_df.select(
        col("lang").cast("string"), col("text").cast("string")
    )
    train_df = train_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    idf = _inverse_document_frequencies(train_df, ngrams)

    def fit_clusters(group: pa.Table) -> pa.Table:
        sample = group.sort_by("draw")["text"][:texts_per_language].combine_chunks()
        vectors = np.empty((len(sample), ngrams.size), np.float32)
        offset = 0
        for counts, _ in ngrams.count(sample):
            vectors[offset : offset + len(counts)] = _normalized_tf_idf(counts, idf)
            offset += len(counts)
        sums = _spherical_kmeans(vectors, centroids_per_language)
        return pa.table({"lang": group["lang"][:1], "sums": [sums.tobytes()]})

    samples_by_lang = _sample_per_language(train_df, texts_per_language).groupBy("lang")
    cluster_rows = samples_by_lang.applyInArrow(
        fit_clusters, "lang string, sums binary"
    ).collect()
    if not cluster_rows:
        return LanguageModel(
            ngrams, idf, np.zeros((1, ngrams.size), np.float32), (UNDETERMINED,)
        )
    clusters = {
        lang: np.frombuffer(sums, np.float32).reshape(-1, ngrams.size)
        for lang, sums in sorted(cluster_rows)
    }
    return _calibrate(
        LanguageModel(ngrams, idf, *_drop_mislabelled_centroids(clusters)), train_df
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_closeness: float = 0.4
) -> DataFrame:
    """Add `lang_pred`, `score`, `rejected` and `n_letters`, computed only from the full `text`.

    `lang_pred` is the language of the nearest centroid, with ties broken by name, and `score` is
    the cosine similarity to it. A text is `rejected` if its score is below `min_closeness` times
    the mean training score for its length. Null texts and texts without letters are labelled
    `und`, score 0 and are rejected. Each input row produces one output row. Existing columns with
    the same names are replaced.
    """
    output_types = {
        "lang_pred": "string",
        "score": "double",
        "rejected": "boolean",
        "n_letters": "long",
    }
    return add_text_columns(
        docs, partial(model.judge, min_closeness=min_closeness), output_types
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.vecdot(vectors, vectors)).clip(min=1e-12)[:, None]


def _normalized_tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(counts) * idf)


def _inverse_document_frequencies(df: DataFrame, ngrams: NGrams) -> np.ndarray:
    partial_counts = map_texts(
        df.select("text"),
        partial(_count_document_frequencies, ngrams),
        SPARSE_VECTOR_SCHEMA,
    )
    doc_freqs = sum_sparse_vectors(partial_counts, ngrams.size + 1)
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _count_document_frequencies(
    ngrams: NGrams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the texts containing each feature. The last element is the total number of texts."""
    doc_freqs = np.zeros(ngrams.size + 1, np.int64)
    for batch in batches:
        doc_freqs[-1] += len(batch)
        for counts, _ in ngrams.count(batch["text"]):
            doc_freqs[:-1] += (counts > 0).sum(axis=0, dtype=np.int32)
    yield to_sparse_batch(doc_freqs)


def _sample_per_language(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample `sample_size` to about twice that many distinct texts per language, by smallest hash.

    A histogram of hash bit lengths sets the cutoff, so only the sampled texts are shuffled.
    """
    df = df.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    bit_length = length(F.bin("draw")).alias("bits")
    histogram = df.select("lang", "draw").distinct().groupBy("lang", bit_length).count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy("bits")
    ) - col("count")
    sampled_buckets = histogram.withColumn("shorter", preceding_count).filter(
        col("shorter") < sample_size
    )
    cutoffs = (
        sampled_buckets.groupBy("lang")
        .agg(F.max("bits"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} language labels")
    if not cutoffs:
        return df
    cutoff_by_lang = create_map(*(lit(value) for pair in cutoffs for value in pair))
    return df.filter(bit_length <= cutoff_by_lang[col("lang")]).distinct()


def _spherical_kmeans(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the vector sums of at most `k` clusters. Expects unit vectors in random order."""
    assignments = np.arange(len(vectors)) % k
    for _ in range(KMEANS_STEPS):
        sums = (assignments == np.unique(assignments)[:, None]).astype(
            np.float32
        ) @ vectors
        assignments = (vectors @ _l2_normalize(sums).T).argmax(axis=1)
    return sums


def _drop_mislabelled_centroids(
    clusters: dict[str, np.ndarray],
) -> tuple[np.ndarray, tuple[str, ...]]:
    """Drop clusters closer to another language's mean, as they consist of mislabelled texts."""
    means = _l2_normalize(np.stack([sums.sum(axis=0) for sums in clusters.values()]))
    centroids, languages = [], []
    for lang_index, (language, sums) in enumerate(clusters.items()):
        matches_label = (sums @ means.T).argmax(axis=1) == lang_index
        centroids.append(
            _l2_normalize(sums[matches_label])
            if matches_label.any()
            else means[[lang_index]]
        )
        languages += [language] * len(centroids[-1])
    return np.vstack(centroids), tuple(languages)


def _calibrate(model: LanguageModel, train_df: DataFrame) -> LanguageModel:
    mean_scores = (
        identify_language(train_df, model)
        .groupBy(F.round(log2(col("n_letters") + 1)))
        .agg(avg(col("score").cast("decimal(5, 4)")).cast("double"))
        .collect()
    )
    log_lengths, cosines = zip(*sorted(mean_scores), strict=True)
    return replace(model, log_lengths=log_lengths, usual_cosines=cosines)
