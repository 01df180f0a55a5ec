"""Beta-binomial alerts and rate estimates per cell that are robust to small samples."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
from numpy.polynomial import Chebyshev
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode

from sendscope.analyses.decay import HISTORY_WEEKS
from sendscope.dimensions import CELL, CELL_WEEK, COHORT_WEEK
from sendscope.functions.ratios import rounded_ratio
from sendscope.functions.rules import map_lookup
from sendscope.functions.statistics import hypergeometric_tail, log_beta
from sendscope.operators.joins import null_safe_join
from sendscope.operators.metrics import sum_counts
from sendscope.operators.windows import weeks_back_window
from sendscope.sources.scratch import materialize

# Search bounds for the prior's alpha and beta.
PRIOR_MIN, PRIOR_MAX = 1e-3, 1e6

# Enough interpolation nodes to reproduce the likelihood to within rounding error.
INTERPOLATION_NODES = 128

_LOG_RANGE = (math.log(PRIOR_MIN), math.log(2 * PRIOR_MAX))

LogLikelihood = Callable[[np.ndarray, np.ndarray], np.ndarray]


def bayesian_decay_alerts(
    cube: DataFrame, weeks: int = HISTORY_WEEKS, threshold: float = 0.025
) -> DataFrame:
    """Flag weeks in which a cell's reply count is improbably low given its preceding `weeks`.

    The reply rate has a uniform prior updated with that history, so no grace period is needed.
    However, the prior mean is 50%, and a history too short to contain a few replies does not
    correct it. Use `rare_outcome_alerts` for such cells and for rarer outcomes.
    """
    weekly = _with_history(cube, CELL, "human_replies", weeks).filter(
        "history_sends > 0"
    )
    scored = _with_tail_probability(
        weekly, "human_replies", "history_human_replies + 1", "history_sends + 1"
    )
    renamed = scored.withColumnRenamed("history_human_replies", "history_replies")
    return renamed.withColumn("alert", col("tail_probability") < threshold)


def rare_outcome_alerts(
    cube: DataFrame,
    weeks: int = HISTORY_WEEKS,
    threshold: float = 0.025,
    outcome: str = "opportunities",
) -> DataFrame:
    """Like `bayesian_decay_alerts`, but fit the prior on the cohort over the same lookback window.

    The prior is equivalent to one outcome in `prior_sends`, the number of sends per outcome in the
    cohort's other cells. A new cell is therefore expected to perform like them, with high variance.
    If they had no outcomes, `prior_sends` is null and the test reduces to Fisher's exact test.
    """
    history_col = f"history_{outcome}"
    cells = materialize(sum_counts(cube, CELL_WEEK, ["sends", outcome]))
    cohorts = _with_history(cells, ["cohort_type"], outcome, weeks).selectExpr(
        *COHORT_WEEK,
        "history_sends AS cohort_sends",
        f"{history_col} AS cohort_outcomes",
    )
    weekly = _with_history(cells, CELL, outcome, weeks).filter("history_sends > 0")
    prior_sends = rounded_ratio(
        "cohort_sends - history_sends", f"cohort_outcomes - {history_col}"
    )
    with_prior = null_safe_join(weekly, cohorts, COHORT_WEEK).select(
        *weekly.columns, prior_sends.alias("prior_sends")
    )
    successes = f"{history_col} + nvl2(prior_sends, 1, 0)"
    trials = "history_sends + nvl(prior_sends, 0)"
    scored = _with_tail_probability(with_prior, outcome, successes, trials)
    return scored.withColumn("alert", col("tail_probability") < threshold)


def _with_history(
    cube: DataFrame, keys: Sequence[str], outcome: str, weeks: int
) -> DataFrame:
    count_cols = ["sends", outcome]
    window = weeks_back_window(keys, weeks, 1)
    weekly = sum_counts(
        cube.filter("send_week IS NOT NULL"), [*keys, "send_week"], count_cols
    )
    return weekly.withColumns(
        {f"history_{name}": F.sum(name).over(window) for name in count_cols}
    )


def _with_tail_probability(
    weekly: DataFrame, outcome: str, successes: str, trials: str
) -> DataFrame:
    """Add the lower `tail_probability` under a Beta(successes, trials - successes + 1) rate."""
    # With integer parameters, the beta-binomial lower tail equals a hypergeometric upper tail.
    hypergeom_params = {
        "at_least": expr(f"double({successes})"),
        "draws": expr(f"double({successes} + {outcome})"),
        "marked": expr(f"double({trials})"),
        "unmarked": expr("double(sends)"),
    }
    tail = hypergeometric_tail(*map(col, hypergeom_params)).alias("tail_probability")
    return weekly.withColumns(hypergeom_params).select(*weekly.columns, tail)


def cell_rate_shrinkage(cube: DataFrame) -> DataFrame:
    """Shrink each cell's opportunity rate towards its cohort's rate using empirical Bayes.

    Each cohort's beta prior is fitted to its cells by maximum likelihood. Large cells stay close to
    their observed rate, while small, noisy cells shrink more.
    """
    cells = materialize(sum_counts(cube, CELL, ["sends", "opportunities"]))
    priors = {
        cohort: _fit_prior(log_lik)
        for cohort, log_lik in _build_log_likelihoods(cells).items()
    }

    def prior_param(index: int) -> Column:
        values = {cohort: prior[index] for cohort, prior in priors.items()}
        return map_lookup(col("cohort_type"), values).cast("double")

    return cells.withColumns(
        {"prior_alpha": prior_param(0), "prior_beta": prior_param(1)}
    ).withColumn(
        "shrunk_rate_pct",
        expr(
            "100 * (opportunities + prior_alpha) / (sends + prior_alpha + prior_beta)"
        ),
    )


def _build_log_likelihoods(cells: DataFrame) -> dict[str, LogLikelihood]:
    """Build each cohort's log-likelihood of (alpha, beta), up to a constant, in a single pass.

    It decomposes into three smooth functions: of alpha, of beta and of their sum. Spark aggregates
    each at fixed Chebyshev nodes, so the size of the collected result is independent of the number
    of cells.
    """
    log_nodes = Chebyshev.basis(INTERPOLATION_NODES, domain=_LOG_RANGE).roots()
    outcomes = cells.selectExpr(
        "cohort_type",
        "posexplode(array(opportunities, sends - opportunities, sends)) AS (curve, n)",
    )
    sums = (
        outcomes.filter("n > 0")
        .select("*", posexplode(lit(np.exp(log_nodes))).alias("node", "at"))
        .groupBy("cohort_type", "curve", "node")
        .agg(F.sum(log_beta(col("n").cast("double"), col("at"))))
    )
    node_values = defaultdict(lambda: np.zeros((3, INTERPOLATION_NODES)))
    for cohort, curve, node, total in sums.collect():
        node_values[cohort][curve, node] = total

    def interpolate(curves: np.ndarray) -> LogLikelihood:
        successes, failures, trials = (
            Chebyshev.fit(log_nodes, y, INTERPOLATION_NODES - 1, _LOG_RANGE)
            for y in curves
        )
        return (
            lambda a, b: trials(np.log(a + b))
            - successes(np.log(a))
            - failures(np.log(b))
        )

    return {cohort: interpolate(curves) for cohort, curves in node_values.items()}


def _fit_prior(log_likelihood: LogLikelihood) -> tuple[float, float]:
    """Fit (alpha, beta) by coarse-to-fine grid search over the concentration `alpha + beta`.

    At a fixed concentration the likelihood is unimodal, so ternary search finds the best log-odds.
    """

    def to_alpha_beta(
        concentration: np.ndarray, log_odds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return concentration / (1 + np.exp(-log_odds)), concentration / (
            1 + np.exp(log_odds)
        )

    grid_min, grid_max = 2 * PRIOR_MIN, 2 * PRIOR_MAX
    for _ in range(3):
        concentrations = np.geomspace(grid_min, grid_max, 200)
        min_param = np.maximum(PRIOR_MIN, concentrations - PRIOR_MAX)
        high = np.log((concentrations - min_param) / min_param)
        low = -high
        for _ in range(55):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            log_liks = log_likelihood(
                *to_alpha_beta(concentrations, np.stack([left, right]))
            )
            is_increasing = log_liks[0] < log_liks[1]
            low = np.where(is_increasing, left, low)
            high = np.where(is_increasing, high, right)
        alphas, betas = np.clip(
            to_alpha_beta(concentrations, (low + high) / 2), PRIOR_MIN, PRIOR_MAX
        )
        best = int(np.argmax(log_likelihood(alphas, betas)))
        grid_min = concentrations[max(best - 1, 0)]
        grid_max = concentrations[min(best + 1, len(concentrations) - 1)]
    return float(alphas[best]), float(betas[best])
