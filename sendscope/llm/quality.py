"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the
regression linear. Each partition computes a partial sum of the normal equations, and only the
fixed-size total is collected and solved on the driver. No labelled documents are sampled out.

The sums are accumulated per fold, so the penalty can be cross-validated without another pass over
the data, and the isotonic calibration is fitted only on out-of-fold scores.

    stats_df = materialize(with_statistics(docs).drop("text"))
    model = fit_quality_model(stats_df.join(labels, "doc_id"))
    scored_df = score_quality(stats_df, model)
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    inline_outer,
    lit,
    pmod,
    xxhash64,
)

from sendscope.llm.batches import PIECES, to_dense_batch, columns, sum_dense_vectors
from sendscope.llm.text_statistics import STATISTICS
from sendscope.sources.scratch import ScratchDir

# Statistics are clipped to this many standard deviations, so that an outlier keeps a meaningful
# kernel similarity to its nearest training examples.
MAX_DEVIATIONS = 4.0

# Histogram bins for calibrating ridge scores. Out-of-range scores go to the first or last bin.
SCORE_BINS = np.linspace(-0.5, 1.5, 4001)

ROWS_PER_BATCH = 2048

SummaryFunc = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting the quality model.

    Attributes:
        frequencies: Number of random frequencies, each giving a sine and a cosine feature. Higher
            values approximate the kernel more closely.
        bandwidth: Kernel bandwidth. At 1, two random examples have a similarity of about 1/e.
        penalties: Candidate ridge penalties.
        folds: Number of cross-validation folds for penalty selection and calibration.
    """

    frequencies: int = 128
    bandwidth: float = 1.0
    penalties: Sequence[float] = (0.01, 0.1, 1.0, 10.0, 100.0)
    folds: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError("Cross-validation needs at least two folds")
        if (
            not self.penalties
            or min(self.frequencies, self.bandwidth, *self.penalties) <= 0
        ):
            raise ValueError("Frequencies, bandwidth and penalties must be positive")


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel on standardised statistics."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1]

    def standardised(self, statistics: np.ndarray) -> np.ndarray:
        return ((statistics - self.mean) / self.deviation).clip(
            -MAX_DEVIATIONS, MAX_DEVIATIONS
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = self.standardised(statistics) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with intercept `base_rate` and an isotonic calibration (`knots`, `levels`)."""

    features: FourierFeatures
    base_rate: float
    weights: np.ndarray
    penalty: float
    knots: np.ndarray
    levels: np.ndarray

    def ridge_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.base_rate + self.features(statistics) @ self.weights

    def calibrated(self, ridge_scores: np.ndarray) -> np.ndarray:
        return np.interp(ridge_scores, self.knots, self.levels).clip(0, 1)


def fit_quality_model(
    labelled_df: DataFrame,
    label_col: str = "quality",
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model of the probability that `label_col` is 1, using only the `statistics` column.

    Rows with null statistics or a label other than 0 or 1 are dropped. Rows are deduplicated by
    their statistics and their labels averaged, so heavily duplicated texts cannot dominate the
    model. With no examples the model always predicts 0.5; with a single class, it predicts that
    class.
    """
    deduplicated_df = (
        labelled_df.select("statistics", col(label_col).cast("double").alias("label"))
        .filter("label IN (0, 1) AND statistics IS NOT NULL")
        .groupBy("statistics")
        .agg(avg("label").alias("label"))
        .withColumn(
            "fold", pmod(xxhash64("statistics", lit(config.seed)), config.folds)
        )
    )
    with ScratchDir(labelled_df.sparkSession) as scratch:
        examples = scratch.materialize(deduplicated_df)
        features, base_rate = _sample_fourier_features(examples, config)
        fold_grams = _normal_equations(examples, features, base_rate, config.folds)
        penalty = min(
            config.penalties, key=lambda value: _held_out_error(fold_grams, value)
        )
        fold_weights = _held_out_weights(fold_grams, penalty)

        def compute_histogram(
            statistics: np.ndarray, labels: np.ndarray, fold_ids: np.ndarray
        ) -> np.ndarray:
            scores = base_rate + np.vecdot(features(statistics), fold_weights[fold_ids])
            bins = SCORE_BINS[:-1].searchsorted(scores)
            return np.stack(
                [
                    np.bincount(bins, row_weights, len(SCORE_BINS))
                    for row_weights in (labels, None)
                ]
            )

        knots, levels = isotonic_regression(
            SCORE_BINS,
            *_sum_over_partitions(examples, compute_histogram, (2, len(SCORE_BINS))),
        )
    weights = _solve_ridge(fold_grams.sum(axis=0), penalty)
    return QualityModel(features, base_rate, weights, penalty, knots, levels)


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add `ridge_score`, the calibrated `score` in [0, 1], and `predicted` (1 if `score` >= 0.5).

    Scores depend only on `statistics`, so identical texts score the same, as do null and empty
    texts. Null statistics produce nulls. Use `ridge_score` to break ties in `score`. Existing
    columns with these three names are replaced, and empty input returns an empty result.
    """

    def score_batch(statistics: pa.Array) -> pa.Array:
        null_mask = statistics.is_null()
        valid_indices = np.flatnonzero(np.logical_not(null_mask))
        matrix = _to_matrix(statistics)
        ridge_scores = np.zeros(len(statistics))
        for row_slice in _batch_slices(len(valid_indices)):
            ridge_scores[valid_indices[row_slice]] = model.ridge_scores(
                matrix[row_slice]
            )
        scores = [ridge_scores, model.calibrated(ridge_scores)]
        return pa.StructArray.from_arrays(
            scores, ["ridge_score", "score"], mask=null_mask
        )

    scores = arrow_udf(score_batch, "ridge_score double, score double")("statistics")
    scored_df = stats_df.drop("ridge_score", "score").select(
        "*", inline_outer(array(scores))
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def isotonic_regression(
    scores: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `scores` of non-empty bins and a non-decreasing fit to `positives / totals`.

    `scores` must be ascending. Uses the pool-adjacent-violators algorithm, which merges adjacent
    bins while the lower one has the higher rate.
    """
    non_empty = np.flatnonzero(totals)
    if not len(non_empty):
        return np.zeros(1), np.full(1, 0.5)
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [positives[non_empty], totals[non_empty], np.ones(len(non_empty))]
    ):
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_positives, pooled_totals, widths = np.transpose(pools)
    return scores[non_empty], np.repeat(
        pooled_positives / pooled_totals, widths.astype(int)
    )


def _sample_fourier_features(
    examples: DataFrame, config: TrainingConfig
) -> tuple[FourierFeatures, float]:
    """Return random Fourier features standardised on `examples`, and the mean label."""

    def compute_moments(
        statistics: np.ndarray, labels: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        values = np.column_stack([statistics, labels])
        return np.stack([(values**power).sum(axis=0) for power in range(3)])

    sums = _sum_over_partitions(examples, compute_moments, (3, len(STATISTICS) + 1))
    _, mean, mean_square = sums / np.maximum(sums[0], 1)
    variance = (mean_square - mean**2)[:-1]
    std = np.sqrt(np.where(variance > 1e-9, variance, 1))
    frequency_std = 1 / (config.bandwidth * math.sqrt(len(STATISTICS)))
    shape = len(STATISTICS), config.frequencies
    frequencies = np.random.default_rng(config.seed).normal(0, frequency_std, shape)
    return FourierFeatures(mean[:-1], std, frequencies), float(mean[-1])


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, base_rate: float, n_folds: int
) -> np.ndarray:
    """Return each fold's Gram matrix of the features, with the centred label as the last column."""

    def compute_grams(
        statistics: np.ndarray, labels: np.ndarray, fold_ids: np.ndarray
    ) -> np.ndarray:
        design = np.column_stack([features(statistics), labels - base_rate])
        fold_designs = (design[fold_ids == fold] for fold in range(n_folds))
        return np.stack([fold_design.T @ fold_design for fold_design in fold_designs])

    return _sum_over_partitions(
        examples, compute_grams, (n_folds, features.size + 1, features.size + 1)
    )


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        gram[:-1, :-1] + penalty * np.eye(len(gram) - 1), gram[:-1, -1]
    )


def _held_out_weights(fold_grams: np.ndarray, penalty: float) -> np.ndarray:
    """For each fold, return the ridge weights fitted on all other folds."""
    return np.stack(
        [
            _solve_ridge(train_gram, penalty)
            for train_gram in fold_grams.sum(axis=0) - fold_grams
        ]
    )


def _held_out_error(fold_grams: np.ndarray, penalty: float) -> float:
    """Compute the total cross-validation squared error from the Gram matrices alone."""
    residual_coefs = np.column_stack(
        [_held_out_weights(fold_grams, penalty), -np.ones(len(fold_grams))]
    )
    return float(np.einsum("fi,fij,fj", residual_coefs, fold_grams, residual_coefs))


def _sum_over_partitions(
    examples: DataFrame, summary_func: SummaryFunc, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum `summary_func(statistics, labels, fold_ids)` within and then across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in _batch_slices(len(batch))
        ):
            total += summary_func(
                _to_matrix(chunk["statistics"]), *columns(chunk, "label", "fold")
            )
        yield to_dense_batch(total.ravel())

    return sum_dense_vectors(
        examples.mapInArrow(sum_partition, PIECES), math.prod(shape)
    ).reshape(shape)


def _batch_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + ROWS_PER_BATCH)
        for start in range(0, n_rows, ROWS_PER_BATCH)
    )


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return (
        statistics.flatten().to_numpy().reshape(-1, len(STATISTICS)).astype(np.float64)
    )
