from collections import Counter, defaultdict

import pytest

from sendscope import Warehouse
from sendscope.analyses import experiments
from sendscope.analyses.experiments import FULL_FACTORIAL, HALF_FACTORIAL
from tests.builders import CUBE_COLUMNS, make_cube_row, week
from tests.support import (
    NO_COALESCING,
    assert_same_rows,
    configured,
    connect_duckdb,
    collect_rows,
)


def make_variant_cube(make, *rows):
    return make.of(f"{CUBE_COLUMNS}, copy_variant string", rows)


def test_sample_sizes(make):
    cells = {
        "usual": (1000, 5),
        "silent": (10, 0),
        "at the top": (6, 5),
        "over the top": (10, 9),
    }
    cube = make.cube(
        *(make_cube_row(*counts, sender_esp=esp) for esp, counts in cells.items())
    )
    sizes = experiments.sample_size_per_arm(experiments.power_baseline(cube))
    assert dict(collect_rows(sizes, "sender_esp", "n_per_arm")) == {
        "usual": 85_862,
        "silent": None,
        "at the top": 42,
        "over the top": None,
    }


def test_overdispersion_increases_required_sample_size(make):
    replies = {"calm": [50] * 6, "restless": [20, 80] * 3}
    cube = make.cube(
        *(
            make_cube_row(10_000, count, send_week=week(index), sender_esp=esp)
            for esp, counts in replies.items()
            for index, count in enumerate(counts)
        )
    )
    stable, volatile = (
        experiments.cell_test_feasibility(cube).orderBy("sender_esp").collect()
    )
    assert (stable.dispersion, stable.n_per_arm, stable.weeks_needed) == (0, 85_862, 18)
    assert volatile.dispersion == pytest.approx(6 * 30**2 / 49.75 / 5)
    assert volatile.n_per_arm == pytest.approx(85_862 * volatile.dispersion, rel=1e-4)


def test_standard_error_rounds_half_up(make):
    baseline = experiments.power_baseline(make.cube(make_cube_row(16_384, 8_192)))
    assert collect_rows(baseline, "std_error_of_rate") == [(0.39063,)]


def test_variants_are_compared_with_control_in_same_cohort(make):
    cube = make_variant_cube(
        make,
        make_cube_row(50, 0, copy_variant="S1B1C1"),
        make_cube_row(50, 20, copy_variant="better"),
        make_cube_row(50, 0, copy_variant="s1b1c1"),
        make_cube_row(50, 9, copy_variant=None),
        make_cube_row(50, 9, copy_variant="better", cohort_type="prospecting"),
    )
    assert_same_rows(
        experiments.variant_ab_test(cube).select(
            "copy_variant", "lift_pct", "z_score", "significant"
        ),
        [("better", None, 5.0, True), ("s1b1c1", None, None, False)],
    )


def test_recovers_known_factorial_effects(make):
    def simulate_replies(variant: str) -> int:
        return (
            100 + 40 * ("S2" in variant) + 20 * (("B2" in variant) == ("C2" in variant))
        )

    complete = [
        make_cube_row(1000, simulate_replies(arm), copy_variant=arm)
        for arm in FULL_FACTORIAL
    ]
    partial = [
        make_cube_row(copy_variant=arm, cohort_type="prospecting")
        for arm in FULL_FACTORIAL[1:]
    ]
    effects = experiments.factorial_copy_effects(
        make_variant_cube(make, *complete, *partial)
    )
    assert_same_rows(
        effects.select("term", "effect_points"),
        [
            ("S", 4.0),
            ("BC", 2.0),
            *((term, 0.0) for term in ("B", "C", "SB", "SC", "SBC")),
        ],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_assignment_covers_all_unmailed_leads_and_balances_strata(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    tables = Warehouse(spark, data_dir)
    assigned = collect_rows(
        experiments.factorial_test_assignment(tables.leads, tables.sends)
    )
    query = "SELECT lead_id FROM leads ANTI JOIN email_send_events USING (lead_id)"
    assert_same_rows(
        [row[:1] for row in assigned], connect_duckdb(data_dir).sql(query).fetchall()
    )
    strata = defaultdict(Counter)
    for _, *stratum, arm in assigned:
        strata[tuple(stratum)][arm] += 1
    for arm_counts in strata.values():
        sizes = [arm_counts[arm] for arm in HALF_FACTORIAL]
        assert sum(sizes) == arm_counts.total() and max(sizes) - min(sizes) <= 1


def test_assignment_is_randomized_by_seed_and_independent_of_partitioning(
    spark, sample_dir
):
    tables = Warehouse(spark, sample_dir)

    def assign_arms(leads, seed):
        assigned = experiments.factorial_test_assignment(leads, tables.sends, seed)
        return [
            arm for _, arm in sorted(collect_rows(assigned, "lead_id", "copy_variant"))
        ]

    def compute_match_rate(left, right):
        return sum(a == b for a, b in zip(left, right, strict=False)) / len(left)

    arms = assign_arms(tables.leads, 1)
    with configured(spark, NO_COALESCING):
        assert assign_arms(tables.leads.repartition(5), 1) == arms
    assert compute_match_rate(arms, assign_arms(tables.leads, 2)) == pytest.approx(
        0.25, abs=0.04
    )
    assert compute_match_rate(arms, arms[1:]) == pytest.approx(0.25, abs=0.04)
