import math
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from sendscope.functions import weeks
from sendscope.functions.display import DASH, format_count, format_percent
from sendscope.functions.ratios import exact_product, percent, rounded_ratio
from sendscope.functions.rules import map_lookup, is_null_or_not_in
from sendscope.functions.statistics import hypergeometric_tail, log_beta
from tests.support import collect_rows


def round_half_away_from_zero(value: Fraction) -> int:
    return math.floor(abs(value) + Fraction(1, 2)) * (1 if value >= 0 else -1)


@pytest.mark.parametrize("decimals", [1, 3, 6])
def test_percent_matches_exact_arithmetic(make, decimals):
    pairs = [(n, d) for d in (7, 16, 160, 1600, 8000) for n in range(-60, 200)]
    pairs += [
        (9 * 10**14 + 1, 10**15),
        (57 * 10**11, 8 * 10**14),
        (57 * 10**11 - 1, 8 * 10**14),
    ]
    df = make.of("n long, d long", pairs).select("n", "d", percent("n", "d", decimals))
    for n, d, rate in df.collect():
        assert (
            rate
            == round_half_away_from_zero(Fraction(100 * 10**decimals * n, d))
            / 10**decimals
        )


def test_ratios_are_null_for_zero_or_null_denominator(make):
    df = make.of("n long, d long", [(5, 2), (5, 0), (5, None)])
    assert collect_rows(df.select(rounded_ratio("n", "d"), percent("n", "d", 1))) == [
        (3, 250.0),
        (None, None),
        (None, None),
    ]


def test_exact_product_avoids_precision_loss_and_overflow(make):
    df = make.of("small long, huge long", [(30, 10**15 + 1)])
    tenth, square = df.select(
        exact_product(0.1, "small"), exact_product("huge", "huge")
    ).first()
    assert (tenth, square) == (3, (10**15 + 1) ** 2)


def test_map_lookup_treats_quotes_and_backslashes_as_literals(make):
    mapping = {"it's": "a", 'say "hi"\\': "b", "süd\n": "c"}
    df = make.of("text string", [(text,) for text in [*mapping, "else", None]])
    assert [
        row[0] for row in df.select(map_lookup(col("text"), mapping)).collect()
    ] == [
        *mapping.values(),
        None,
        None,
    ]


def test_is_null_or_not_in_matches_null_and_unlisted_values(make):
    df = make.of("text string", [("a",), ("A",), (None,)])
    assert collect_rows(df.filter(is_null_or_not_in("text", ["a"]))) == [
        ("A",),
        (None,),
    ]


def test_count_and_percent_formatting(make):
    df = make.of("n long, rate double", [(1234567, 0.5), (0, 100.0), (None, None)])
    assert collect_rows(
        df.select(format_count("n"), format_percent("rate", 3, "HRR "))
    ) == [
        ("1,234,567", "HRR 0.500%"),
        ("0", "HRR 100.000%"),
        (DASH, DASH),
    ]


@pytest.mark.parametrize("offset", range(7))
def test_week_boundaries(offset):
    monday = date(2024, 12, 30)
    day = monday + timedelta(days=offset)
    assert weeks.monday_of(day) == monday
    assert weeks.sunday_of(day) == date(2025, 1, 5)
    assert weeks.monday_on_or_after(day) == (date(2025, 1, 6) if offset else monday)
    settled_week = weeks.last_settled_week(day, 7)
    assert 7 <= (day - weeks.sunday_of(settled_week)).days < 14


def test_log_beta_matches_standard_library(make):
    values = [0.001, 0.5, 1.0, 9.99, 10.0, 123.4, 1e5]
    df = make.of("p double, q double", [(p, q) for p in values for q in values])
    for p, q, actual in df.select("p", "q", log_beta(col("p"), col("q"))).collect():
        expected = math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q)
        assert actual == pytest.approx(expected, abs=1e-8)


def test_log_beta_is_numerically_stable_for_large_counts(spark):
    actual = spark.range(1).select(log_beta(lit(1e13), lit(1.0))).first()[0]
    assert actual == pytest.approx(-math.log(1e13), abs=1e-8)


def test_hypergeometric_tail_matches_combinatorial_formula(make):
    populations = [(1, 1), (3, 9), (40, 2), (300, 500)]
    cases = [
        (k, draws, successes, failures)
        for successes, failures in populations
        for draws in {
            1,
            successes,
            failures,
            successes + failures - 1,
            successes + failures,
        }
        for k in {
            0,
            1,
            draws * successes // (successes + failures),
            draws // 2,
            draws,
            draws + 1,
        }
    ]
    df = make.of("least double, draws double, marked double, unmarked double", cases)
    tail_probs = df.select(hypergeometric_tail(*map(col, df.columns))).collect()
    for (k, draws, successes, failures), (actual,) in zip(
        cases, tail_probs, strict=True
    ):
        n_combs = sum(
            math.comb(successes, x) * math.comb(failures, draws - x)
            for x in range(k, draws + 1)
        )
        assert actual == pytest.approx(
            n_combs / math.comb(successes + failures, draws), abs=1e-10
        )


@pytest.mark.parametrize(
    ("draws", "marked", "unmarked"),
    [(3300, 3300, 3300), (41_500, 10**7, 10**5), (5900, 10**5, 10**6)],
)
def test_high_variance_hypergeometric_tail_approximates_pmf_sum(
    make, draws, marked, unmarked
):
    support = np.arange(draws + 1)
    k = support[1:]
    log_pmf_ratios = np.log(
        (marked - k + 1) * (draws - k + 1) / (k * (unmarked - draws + k))
    )
    log_weights = np.append(0, log_pmf_ratios.cumsum())
    tail_sums = np.exp(log_weights - log_weights.max())[::-1].cumsum()[::-1]
    near_mode = support[np.abs(support - log_weights.argmax()) < 150]
    df = make.of("least double", [(float(value),) for value in near_mode])
    counts = (lit(float(count)) for count in (draws, marked, unmarked))
    actual = [
        row[0]
        for row in df.select(hypergeometric_tail(col("least"), *counts)).collect()
    ]
    assert actual == pytest.approx(tail_sums[near_mode] / tail_sums[0], abs=1e-4)
    assert 0 <= min(actual) and max(actual) <= 1
