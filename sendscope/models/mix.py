"""Mix-adjusted effects of platform, recipient class, source and industry on replies.

Fits a Poisson model per cohort: `replies = sends * one factor per dimension`. Sources are free
text and can have high cardinality, so their factors are never collected to the driver: given the
other factors, each has a closed-form solution over that source's rows. The few remaining platform,
class and vertical factors are fitted with Newton's method, which converges in a few iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, get, lit, try_divide, when

from sendscope.dimensions import CELL
from sendscope.operators.metrics import sum_counts
from sendscope.sources.scratch import ScratchDir, materialize

MAX_ITERATIONS = 200

# Convergence tolerances for the difference between each level's observed and expected replies.
RELATIVE_TOLERANCE = 1e-4
ABSOLUTE_TOLERANCE = 5e-3

_KEYS = (*CELL, "industry")
_COUNTS = ("sends", "human_replies")
_FACTOR_COLUMNS = {
    "sender_esp": "esp_factor",
    "recipient_class": "class_factor",
    "industry": "industry_factor",
}


def mix_adjusted_effects(cube: DataFrame) -> DataFrame:
    """Return the four fitted factors and `expected_replies` for each dimension combination.

    Compare factors within a dimension: a platform with twice another's factor gets twice the
    replies from the same mix. The source factor also absorbs the cohort's base rate.
    """
    cells = materialize(sum_counts(cube, _KEYS, _COUNTS))
    unpivoted = cells.unpivot(
        ["cohort_type", *_COUNTS], list(_FACTOR_COLUMNS), "dimension", "value"
    )
    # Levels with no replies get a factor of 0 and are excluded from the fit.
    level_counts = sum_counts(unpivoted, ["cohort_type", "dimension", "value"], _COUNTS)
    levels = sorted(level_counts.where("human_replies > 0").collect(), key=repr)

    index_cols = {
        name: _level_index(levels, dimension)
        for dimension, name in _FACTOR_COLUMNS.items()
    }
    factors = lit(_fit_factors(cells, levels, list(index_cols.values()))).cast(
        "array<double>"
    )
    fitted = cells.withColumns(
        {
            name: coalesce(get(factors, index), lit(0.0))
            for name, index in index_cols.items()
        }
    ).withColumn(
        "exposure", expr("sends * esp_factor * class_factor * industry_factor")
    )

    source_window = Window.partitionBy("cohort_type", "lead_source")
    rate = try_divide(
        F.sum("human_replies").over(source_window),
        F.sum("exposure").over(source_window),
    )
    return fitted.withColumn("source_factor", coalesce(rate, lit(0.0))).selectExpr(
        *_KEYS,
        *_COUNTS,
        "esp_factor",
        "class_factor",
        "source_factor",
        "industry_factor",
        "exposure * source_factor AS expected_replies",
    )


def _level_index(levels: list[Row], dimension: str) -> Column:
    """Return the index in `levels` of each row's `dimension` value, or null if not found."""
    cohort = col("cohort_type")
    value = col(dimension)
    matches = [
        when(
            cohort.eqNullSafe(level.cohort_type) & value.eqNullSafe(level.value), index
        )
        for index, level in enumerate(levels)
        if level.dimension == dimension
    ]
    return coalesce(*matches, lit(None).cast("int"))


def _fit_factors(
    cells: DataFrame, levels: list[Row], index_cols: list[Column]
) -> np.ndarray:
    """Fit one factor per level. Cohorts share each scan but update and converge independently."""
    if not levels:
        return np.zeros(0)
    levels_pdf = pd.DataFrame(levels, columns=levels[0].__fields__)
    observed = levels_pdf["human_replies"].to_numpy(float)
    # Initialize each factor to the level's reply rate divided by its dimension's overall rate.
    by_dimension = levels_pdf.groupby(["cohort_type", "dimension"], dropna=False)
    totals = by_dimension[list(_COUNTS)].transform("sum")
    factors = np.array(
        observed / levels_pdf["sends"] * totals["sends"] / totals["human_replies"]
    )

    with ScratchDir(cells.sparkSession) as scratch:
        # A source has at most one row per platform, class and vertical, so these lists are short.
        sources = scratch.materialize(
            cells.withColumn("levels", array(*index_cols))
            .where("forall(levels, level -> level IS NOT NULL)")
            .groupBy("cohort_type", "lead_source")
            .agg(
                F.sum("human_replies").alias("replies"),
                expr("flatten(collect_list(concat(array(sends), levels))) AS cells"),
            )
        )
        for _ in range(MAX_ITERATIONS):
            expected, hessian = _expected_replies(sources, factors)
            residuals = observed - expected
            unconverged = np.abs(residuals) > np.maximum(
                RELATIVE_TOLERANCE * observed, ABSOLUTE_TOLERANCE
            )
            if not unconverged.any():
                return factors
            for idx in levels_pdf.groupby("cohort_type", dropna=False).indices.values():
                if unconverged[idx].any():
                    step = _newton_step(
                        residuals[idx], hessian[np.ix_(idx, idx)], observed[idx]
                    )
                    factors[idx] *= np.exp(step)
    raise RuntimeError(f"The factors did not settle in {MAX_ITERATIONS} passes")


def _newton_step(
    residuals: np.ndarray, hessian: np.ndarray, observed: np.ndarray
) -> np.ndarray:
    """Compute a Newton step for the log-factors, damped to guarantee the likelihood increases.

    The step size follows Sun and Tran-Dinh, "Generalized self-concordant functions" (2019). A
    small ridge term fixes the relative scale of the dimensions, which is otherwise unidentifiable.
    """
    step = np.linalg.solve(hessian + np.diag(1e-9 * observed), residuals)
    step_bound = len(_FACTOR_COLUMNS) * np.ptp(step)
    return step * np.log1p(step_bound) / step_bound if step_bound else step


def _expected_replies(
    sources: DataFrame, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected replies per level and their derivatives with respect to the log-factors."""
    num_levels = len(factors)
    row_width = 1 + len(_FACTOR_COLUMNS)

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((1 + num_levels, num_levels))
        for batch in batches:
            for replies, packed in zip(batch["replies"], batch["cells"], strict=True):
                sends, levels = np.split(packed.reshape(-1, row_width), [1], axis=1)
                indicators = np.zeros((len(levels), num_levels))
                np.put_along_axis(indicators, levels, 1, axis=1)
                exposure = sends[:, 0] * factors[levels].prod(axis=1)
                weights = exposure / exposure.sum()
                mix = weights @ indicators
                sums[0] += replies * mix
                sums[1:] += replies * (
                    (indicators.T * weights) @ indicators - np.outer(mix, mix)
                )
        yield pd.DataFrame({"entry": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = sources.mapInPandas(aggregate_partition, "entry long, part double")
    totals = [
        total
        for _, total in sorted(partial_sums.groupBy("entry").sum("part").collect())
    ]
    sums = np.reshape(totals, (1 + num_levels, num_levels))
    return sums[0], sums[1:]
