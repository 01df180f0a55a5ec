"""Validate the statistical models against brute-force reference implementations."""

import math
from collections import defaultdict
from itertools import product
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from sendscope import Warehouse
from sendscope.dimensions import CELL
from sendscope.models import bayesian, forecast, mix, queries
from sendscope.models.allocation import AllocationLimits, volume_allocation_plan
from sendscope.presets import AS_OF, load_cube
from sendscope.sources.schemas import LEAD_COSTS, SEND_COSTS
from sendscope.sources.scratch import materialize
from sendscope.sources.versions import VersionedTable
from tests.builders import make_cube_row, lead, week
from tests.support import assert_same_rows, collect_rows

log_gamma = np.vectorize(math.lgamma)


def log_beta(a, b):
    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def cube(spark, request):
    return materialize(load_cube(spark, request.getfixturevalue(request.param)))


def weeks_with_history(cube, outcome):
    """Yield (key, counts, cell history, peer history) for each cell-week that has history.

    Counts and histories are (sends, outcomes) pairs. Histories cover the previous twelve
    weeks, and peers are the other cells in the same cohort.
    """
    weekly = (
        cube.dropna(subset="send_week")
        .groupBy(*CELL, "send_week")
        .sum("sends", outcome)
    )
    rows = collect_rows(weekly)
    history = defaultdict(lambda: np.zeros(2, int))
    for (*cell, monday, n, k), week_offset in product(rows, range(1, 13)):
        for key in (tuple(cell), cell[0]):
            history[key, monday.toordinal() + 7 * week_offset] += (n, k)
    for *cell, monday, n, k in rows:
        cell_sums, cohort_sums = (
            history[key, monday.toordinal()] for key in (tuple(cell), cell[0])
        )
        if cell_sums[0]:
            yield (*cell, monday), (n, k), cell_sums.tolist(), (
                cohort_sums - cell_sums
            ).tolist()


def beta_binomial_cdf(k, n, a, b):
    x = np.arange(k + 1)
    log_comb = -math.log(n + 1) - log_beta(x + 1, n - x + 1)
    return (
        float(np.exp(log_comb + log_beta(x + a, n - x + b) - log_beta(a, b)).sum())
        if a
        else 1.0
    )


def test_tail_probabilities_match_beta_binomial_cdf(cube):
    expected = [
        (*key, n, k, m, h, beta_binomial_cdf(k, n, 1 + h, 1 + m - h))
        for key, (n, k), (m, h), _ in weeks_with_history(cube, "human_replies")
    ]
    alerts = bayesian.bayesian_decay_alerts(cube)
    assert_same_rows(alerts.drop("alert"), expected)
    assert alerts.where(
        "alert <> (tail_probability < 0.025) OR tail_probability > 1"
    ).isEmpty()


def test_rare_outcome_prior_uses_cohort_history(cube):
    expected = []
    for key, (n, k), (m, h), (peer_sends, peer_opps) in weeks_with_history(
        cube, "opportunities"
    ):
        prior = (2 * peer_sends + peer_opps) // (2 * peer_opps) if peer_opps else None
        a, trials = (h + 1, m + prior) if prior else (h, m)
        expected.append(
            (*key, n, k, m, h, prior, beta_binomial_cdf(k, n, a, trials - a + 1))
        )
    assert_same_rows(bayesian.rare_outcome_alerts(cube).drop("alert"), expected)


@pytest.mark.parametrize("history", [20, 100, 5000])
def test_false_positive_rate_is_bounded_for_cells_with_short_history(make, history):
    rng = np.random.default_rng(history)
    rows = [
        make_cube_row(
            sends,
            opps=rng.binomial(sends, 0.0007),
            lead_source=str(n),
            send_week=week(w),
        )
        for n in range(500)
        for w, sends in enumerate((history, 5000))
    ]
    assert (
        bayesian.rare_outcome_alerts(make.cube(*rows)).where("alert").count()
        <= 0.025 * 500
    )


def test_alerts_on_sharp_rate_drop_but_not_on_first_opportunities(make):
    cube = make.cube(
        make_cube_row(10),
        make_cube_row(2000, opps=3, send_week=week(1)),
        make_cube_row(100_000, opps=70, lead_source="collapses"),
        make_cube_row(20_000, opps=2, lead_source="collapses", send_week=week(1)),
    )
    assert_same_rows(
        bayesian.rare_outcome_alerts(cube).select(
            "lead_source", "prior_sends", "alert"
        ),
        [("intent_vendor_a", 1429, False), ("collapses", None, True)],
    )


@pytest.mark.parametrize("sends", [10**2, 10**4, 10**6])
def test_tail_probability_is_exact_across_sample_sizes(make, sends):
    replies = round(sends * 0.05 - math.sqrt(sends * 0.05))
    cube = make.cube(
        make_cube_row(20 * sends, sends),
        make_cube_row(sends, replies, send_week=week(1)),
    )
    (actual,) = bayesian.bayesian_decay_alerts(cube).collect()
    expected = beta_binomial_cdf(replies, sends, 1 + sends, 1 + 19 * sends)
    assert actual.tail_probability == pytest.approx(expected, abs=1e-7)


def test_tail_probability_matches_normal_approximation_for_large_counts(make):
    sends, history_sends, rate = 10**10, 10**11, 0.01
    sigma = math.sqrt(sends * rate * (1 - rate) * (1 + sends / history_sends))
    cube = make.cube(
        make_cube_row(history_sends, round(history_sends * rate)),
        make_cube_row(sends, round(sends * rate - 2 * sigma), send_week=week(1)),
    )
    (actual,) = bayesian.bayesian_decay_alerts(cube).collect()
    assert actual.tail_probability == pytest.approx(NormalDist().cdf(-2), abs=1e-4)


def assert_optimal_priors(cube):
    for _, cells in (
        bayesian.cell_rate_shrinkage(cube).toPandas().groupby("cohort_type")
    ):
        n, k = cells.sends.to_numpy(), cells.opportunities.to_numpy()
        ((a, b),) = set(zip(cells.prior_alpha, cells.prior_beta, strict=True))
        global_grid = product(np.geomspace(1e-3, 1e6, 28), repeat=2)
        local_grid = product(
            a * np.geomspace(0.8, 1.25, 11), b * np.geomspace(0.8, 1.25, 11)
        )
        priors = np.clip([(a, b), *global_grid, *local_grid], 1e-3, 1e6)
        log_likelihoods = [
            (log_beta(k + p, n - k + q) - log_beta(p, q)).sum() for p, q in priors
        ]
        assert (
            tuple(priors[0]) == (a, b)
            and log_likelihoods[0] >= max(log_likelihoods) - 1e-4
        )
        assert np.allclose(cells.shrunk_rate_pct, 100 * (k + a) / (n + a + b))


def test_fitted_prior_maximizes_marginal_likelihood(cube):
    assert_optimal_priors(cube)


@pytest.mark.parametrize(
    ("intent", "prospecting"),
    [
        ([(50, 0), (7, 0)], [(9, 9), (4, 4)]),
        ([(10**5, 1000)] * 4, [(30, 0), (30, 30), (1, 0)]),
        ([(1, 1)], [(10**7, 10**5), (10**7, 101_000), (10**7, 99_200)]),
    ],
)
def test_priors_are_optimal_at_parameter_bounds(make, intent, prospecting):
    rows = [
        make_cube_row(sends, opps=opps, cohort_type=cohort, sender_esp=str(index))
        for cohort, cells in (("intent", intent), ("prospecting", prospecting))
        for index, (sends, opps) in enumerate(cells)
    ]
    assert_optimal_priors(make.cube(*rows))


def assert_margins_match(cube):
    fitted = mix.mix_adjusted_effects(cube).toPandas()
    factor_cols = {
        "sender_esp": "esp_factor",
        "recipient_class": "class_factor",
        "lead_source": "source_factor",
        "industry": "industry_factor",
    }
    factors = fitted[list(factor_cols.values())].to_numpy()
    assert np.isfinite(factors).all() and (factors >= 0).all()
    assert np.allclose(fitted.expected_replies, fitted.sends * factors.prod(axis=1))
    for dimension, factor_col in factor_cols.items():
        for _, group in fitted.groupby(["cohort_type", dimension], dropna=False):
            assert group[factor_col].nunique() == 1
            observed = pytest.approx(group.human_replies.sum(), rel=2e-4, abs=0.01)
            assert group.expected_replies.sum() == observed
    return fitted


def test_factors_reproduce_marginal_reply_totals(cube):
    assert_margins_match(cube)


def test_esp_factor_controls_for_lead_source_mix(make):
    fitted = assert_margins_match(
        make.cube(
            make_cube_row(99_000, 19_800, sender_esp="favoured", lead_source="warm"),
            make_cube_row(1000, 20, sender_esp="favoured", lead_source="cold"),
            make_cube_row(1000, 400, sender_esp="better", lead_source="warm"),
            make_cube_row(99_000, 3960, sender_esp="better", lead_source="cold"),
        )
    )
    factors = dict(zip(fitted.sender_esp, fitted.esp_factor, strict=True))
    assert factors["better"] / factors["favoured"] == pytest.approx(2, rel=0.01)


def test_fit_converges_without_exact_finite_solution(make):
    assert_margins_match(
        make.cube(
            make_cube_row(10, 5, sender_esp="a", lead_source="x"),
            make_cube_row(1000, 0, sender_esp="a", lead_source="y"),
            make_cube_row(10, 5, sender_esp="b", lead_source="y"),
            make_cube_row(10, 0, sender_esp=None, lead_source=None),
            make_cube_row(10, 0, cohort_type="prospecting"),
        )
    )


def test_forecast_outperforms_naive_baseline(spark, cube, tmp_path):
    weeks = (queries.FIRST_EVALUATED_WEEK, queries.LAST_SETTLED_WEEK)
    results = forecast.backtest(cube, *weeks, tmp_path).toPandas()
    assert results.forecast_hrr_pct.between(0, 100).all()
    mse, naive_mse = (
        np.average(
            (results[column] - results.actual_hrr_pct) ** 2, weights=results.sends
        )
        for column in ("forecast_hrr_pct", "last_hrr_pct")
    )
    assert mse <= 0.8 * naive_mse
    errors = VersionedTable(spark, tmp_path / "error").read()
    assert_same_rows(
        errors, [(len(results), float(mse), float(naive_mse), float(mse / naive_mse))]
    )


def test_forecast_has_no_target_leakage(cube):
    start = queries.FIRST_EVALUATED_WEEK
    end = queries.LAST_SETTLED_WEEK
    masked_replies = when(col("send_week") >= start, 0).otherwise(col("human_replies"))
    original_df, masked_df = (
        forecast.cell_rate_forecast(df, start, end).where(col("send_week") == start)
        for df in (cube, cube.withColumn("human_replies", masked_replies))
    )
    assert_same_rows(
        original_df.drop("actual_hrr_pct"), masked_df.drop("actual_hrr_pct")
    )


def test_allocation_maximizes_expected_opportunities(make):
    outcomes = [
        ("a", "scarce", 4),
        ("b", "scarce", 3),
        ("a", "plenty", 1),
        ("b", "plenty", 0),
    ]
    cells = [
        make_cube_row(4, opps=n, sender_esp=esp, lead_source=source)
        for esp, source, n in outcomes
    ]
    plan = volume_allocation_plan(
        make.cube(*cells),
        make.leads(*(lead(str(n), "scarce" if n < 8 else "plenty") for n in range(50))),
        make.sends(),
        make.of(SEND_COSTS, []),
        make.of(LEAD_COSTS, []),
        week(2),
        AllocationLimits(history_weeks=1, sends_per_lead=1),
    ).orderBy(desc("shrunk_rate_pct"))
    assert collect_rows(plan, "planned_sends", "limited_by") == [
        (8, "growth"),
        (2, "lead_supply"),
        (5, "volume"),
        (1, "volume"),
    ]
    rates, expected_opps = np.array(
        collect_rows(plan, "shrunk_rate_pct", "expected_opps")
    ).T
    feasible = [
        p
        for p in product(range(1, 9), repeat=4)
        if sum(p) == 16 and sum(p[:2]) <= 2 + 8
    ]
    assert expected_opps.sum() == pytest.approx(
        (np.array(feasible) @ rates).max() / 100
    )


def test_allocation_improves_on_current_within_constraints(spark, sample_dir):
    plan = queries.volume_allocation_plan(spark, sample_dir).toPandas()
    assert plan.planned_sends.sum() == round(plan.current_sends.sum())
    assert plan.planned_sends.between(
        plan.current_sends // 4, np.ceil(2 * plan.current_sends)
    ).all()
    assert plan.expected_opps.sum() > 1.2 * plan.current_opps.sum()


def test_cells_over_cost_limit_get_minimum_volume(spark, sample_dir):
    tables = Warehouse(spark, sample_dir)
    limits = AllocationLimits(max_cost_per_opp=5)
    plan = volume_allocation_plan(
        load_cube(spark, sample_dir),
        tables.leads,
        tables.sends,
        *tables.prices,
        AS_OF,
        limits,
    ).toPandas()
    over_limit = plan[plan.expected_cost > 5 * plan.expected_opps]
    assert (
        len(over_limit)
        and (over_limit.planned_sends == over_limit.current_sends // 4).all()
    )
    assert set(over_limit.limited_by) == {"cost"}
