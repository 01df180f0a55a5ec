"""Probability functions that Spark lacks, composed from its built-in expressions."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from sendscope.functions.ratios import share

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96

# Stirling's series is accurate to about 1e-10 for arguments at or above this value.
STIRLING_THRESHOLD = 10

# Terms more than this many standard deviations from the mode contribute less than 1e-12.
TAIL_SIGMAS = 8


def rate_variance(successes: str, trials: str) -> Column:
    """Return the sampling variance `p * (1 - p) / n` of an observed rate."""
    rate = share(successes, trials)
    return rate * (1 - rate) / col(trials)


def pooled_z_score(
    successes: str, trials: str, other_successes: str, other_trials: str
) -> Column:
    """Return the pooled two-proportion z-score, or null if the standard error is 0."""
    rate_diff = share(successes, trials) - share(other_successes, other_trials)
    pooled_rate = share(
        f"{successes} + {other_successes}", f"{trials} + {other_trials}"
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (share("1", trials) + share("1", other_trials))
    )
    return try_divide(rate_diff, sqrt(variance))


def _stirling_remainder(z: Column) -> Column:
    """Return `ln Gamma(z)` minus its Stirling approximation."""

    def series(x: Column) -> Column:
        return (1 / 12 - (1 / 360 - 1 / 1260 / (x * x)) / (x * x)) / x

    shifted = z + STIRLING_THRESHOLD
    rising_factorial = math.prod((z + i for i in range(1, STIRLING_THRESHOLD)), start=z)
    correction = (
        (shifted - 0.5) * log(shifted)
        - (z - 0.5) * log(z)
        - STIRLING_THRESHOLD
        - log(rising_factorial)
    )
    return when(z >= STIRLING_THRESHOLD, series(z)).otherwise(
        series(shifted) + correction
    )


def log_beta(p: Column, q: Column) -> Column:
    """Return `ln B(p, q)` for two positive doubles.

    The large terms of the three log-gammas are cancelled analytically, so the result keeps its
    precision when one argument is a count in the billions.
    """
    leading_terms = (
        log(2 * math.pi * (1 / p + 1 / q)) / 2 - p * log1p(q / p) - q * log1p(p / q)
    )
    return (
        leading_terms
        + _stirling_remainder(p)
        + _stirling_remainder(q)
        - _stirling_remainder(p + q)
    )


def hypergeometric_tail(
    min_successes: Column, draws: Column, successes: Column, failures: Column
) -> Column:
    """Return the hypergeometric upper tail `P(X >= min_successes)`.

    `successes` and `failures` are counts in the population. All arguments are doubles.
    """
    population = successes + failures
    success_rate = successes / population
    sample_fraction = draws / population
    return _tail_probability(
        min_successes,
        mode=floor((draws + 1) * (successes + 1) / (population + 2)),
        variance=draws * (1 - sample_fraction) * success_rate * (1 - success_rate),
        support=(greatest(draws - failures, lit(0.0)), least(draws, successes)),
        step=lambda k: (
            (successes - k + 1) * (draws - k + 1),
            k * (failures - draws + k),
        ),
    )


def binomial_tail(min_successes: Column, trials: Column, probability: Column) -> Column:
    """Return the binomial upper tail `P(X >= min_successes)`. All arguments are doubles."""
    return _tail_probability(
        min_successes,
        mode=least(floor((trials + 1) * probability), trials),
        variance=trials * probability * (1 - probability),
        support=(lit(0.0), trials),
        step=lambda k: ((trials - k + 1) * probability, k * (1 - probability)),
    )


def _tail_probability(
    min_successes: Column,
    mode: Column,
    variance: Column,
    support: tuple[Column, Column],
    step: Callable[[Column], tuple[Column, Column]],
) -> Column:
    """Compute a discrete upper tail by summing the PMF outwards from the mode, at any sample size.

    `step(k)` returns the ratio `P(k) / P(k - 1)` as a numerator and a denominator. The number of
    terms grows only with the square root of the counts.
    """
    max_steps = TAIL_SIGMAS * (sqrt(variance) + 2)

    def sum_from_mode(direction: int, steps_to_bound: Column) -> Column:
        def add_term(acc: Column, _: Column) -> Column:
            value, weight, total, tail = (acc[i] for i in range(4))
            ratio = step(value + 1) if direction > 0 else reversed(step(value))
            return array(
                value + direction,
                weight * try_divide(*ratio),
                total + weight,
                when(value >= min_successes, tail + weight).otherwise(tail),
            )

        # Both directions include the mode, so each subtracts half its weight to avoid double counting.
        initial = array(
            mode, lit(1.0), lit(-0.5), (mode >= min_successes).cast("double") / -2
        )
        terms = array_repeat(
            lit(direction), least(max_steps, steps_to_bound).cast("int") + 1
        )
        return aggregate(terms, initial, add_term)

    lower_sums = sum_from_mode(-1, mode - support[0])
    upper_sums = sum_from_mode(1, support[1] - mode)
    combined = array(zip_with(lower_sums, upper_sums, lambda x, y: x + y))
    return transform(combined, lambda sums: sums[3] / sums[2])[0]
