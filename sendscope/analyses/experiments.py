"""Power analysis, variant assignment and significance testing for email copy experiments."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from itertools import combinations, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from sendscope.analyses.decay import MIN_HISTORY_WEEKS, weekly_hrr
from sendscope.dimensions import CELL
from sendscope.functions.ratios import exact_product, percent, share, snap_to_zero
from sendscope.functions.statistics import Z_95, pooled_z_score, rate_variance
from sendscope.operators.enrich import select_lead_dimensions
from sendscope.operators.filters import filter_trailing_weeks, unmailed_leads
from sendscope.operators.metrics import sum_counts
from sendscope.operators.running import number_rows
from sendscope.operators.windows import asc_nulls_last
from sendscope.settings import DEFAULT_SETTINGS, Settings
from sendscope.sources.scratch import materialize

# A variant tag encodes the level (1 or 2) of each factor: subject, body and call to action.
FACTORS = "SBC"
FULL_FACTORIAL = tuple(
    "S{}B{}C{}".format(*levels) for levels in product("12", repeat=3)
)
CONTROL = "S1B1C1"

# Half-fraction design in which each pair of factors still covers all four level combinations.
HALF_FACTORIAL = ("S1B1C1", "S1B2C2", "S2B1C2", "S2B2C1")


def power_baseline(
    cube: DataFrame, as_of: date | None = None, weeks: int = 8
) -> DataFrame:
    """Compute HRR per cohort and platform, with its standard error in percentage points."""
    keys = ["cohort_type", "sender_esp"]
    # Scale to units of the fifth decimal place before dividing so that rounding ties stay exact.
    scaled_stddev = (
        "sqrt(1e14 * human_replies * (sends - human_replies) / nullif(sends, 0))"
    )
    scaled_std_error = share(scaled_stddev, "sends")
    return (
        sum_counts(filter_trailing_weeks(cube, as_of, weeks), keys)
        .select(
            *keys,
            col("sends").alias("total_sends_8_weeks"),
            col("human_replies").alias("total_replies"),
            percent("human_replies", "sends", 4).alias("baseline_hrr_pct"),
            (F.round(scaled_std_error) / 100_000).alias("std_error_of_rate"),
        )
        .orderBy("cohort_type", desc("baseline_hrr_pct"), *asc_nulls_last("sender_esp"))
    )


@dataclass(frozen=True)
class Sensitivity:
    """Minimum detectable relative `lift` in HRR, at a given two-sided `alpha` and `power`."""

    lift: float = 0.20
    alpha: float = 0.05
    power: float = 0.80

    def __post_init__(self) -> None:
        if self.lift == 0 or self.lift < -1:
            raise ValueError("The lift must be a non-zero change of at least -1")

    def sends_per_arm(self, replies: str, sends: str) -> Column:
        """Return the unrounded sample size per arm.

        The result is null if there are no replies or the lifted rate would exceed 100%. Uses the
        normal approximation for two proportions (Lachin, Controlled Clinical Trials 2, 1981).
        """
        z_alpha, z_power = map(NormalDist().inv_cdf, (1 - self.alpha / 2, self.power))
        p_control = share(replies, sends)
        p_treated = p_control * (1 + self.lift)
        p_pooled = (p_control + p_treated) / 2
        null_stddev = sqrt(2 * p_pooled * (1 - p_pooled))
        alt_stddev = sqrt(p_control * (1 - p_control) + p_treated * (1 - p_treated))
        sqrt_n = try_divide(
            z_alpha * null_stddev + z_power * alt_stddev, p_treated - p_control
        )
        is_feasible = exact_product(1 + Decimal(str(self.lift)), replies) <= col(sends)
        return when(is_feasible, F.pow(sqrt_n, 2))


DEFAULT_SENSITIVITY = Sensitivity()


def sample_size_per_arm(
    baseline: DataFrame, sensitivity: Sensitivity = DEFAULT_SENSITIVITY
) -> DataFrame:
    """Compute the required sends per test arm for each row of `power_baseline`."""
    size = ceil(sensitivity.sends_per_arm("total_replies", "total_sends_8_weeks"))
    return baseline.select(
        "cohort_type", "sender_esp", "baseline_hrr_pct", size.alias("n_per_arm")
    )


def cell_test_feasibility(
    cube: DataFrame,
    sensitivity: Sensitivity = DEFAULT_SENSITIVITY,
    arms: int = 2,
    min_weeks: int = MIN_HISTORY_WEEKS,
) -> DataFrame:
    """Estimate the sample size and duration of a test in each cell, at its average weekly volume.

    `dispersion` is the variance of the cell's weekly HRR relative to sampling variance alone
    (Pearson's chi-square per degree of freedom). Values above 1 inflate the sample size
    proportionally.
    """
    cell_stats = (
        weekly_hrr(cube, CELL)
        .groupBy(*CELL)
        .agg(
            count("*").alias("weeks_with_data"),
            F.sum("sends").alias("sends"),
            F.sum("human_replies").alias("human_replies"),
            expr("sum(human_replies / sends * human_replies) AS weighted_squares"),
        )
        .filter(col("weeks_with_data") >= min_weeks)
        .withColumn("rate", share("human_replies", "sends"))
    )
    dispersion = share(
        "weighted_squares - rate * human_replies",
        "rate * (1 - rate) * (weeks_with_data - 1)",
    )
    inflation = greatest(dispersion, lit(1.0))
    size = ceil(inflation * sensitivity.sends_per_arm("human_replies", "sends"))
    sample_sizes = cell_stats.select(
        *CELL,
        "weeks_with_data",
        "sends",
        "human_replies",
        snap_to_zero(dispersion).alias("dispersion"),
        size.alias("n_per_arm"),
    )
    duration = share(f"{arms:d} * n_per_arm * weeks_with_data", "sends")
    return sample_sizes.withColumn("weeks_needed", ceil(duration))


def variant_ab_test(
    variant_cube: DataFrame, control: str = CONTROL, z: float = Z_95
) -> DataFrame:
    """Run a pooled z-test of each copy variant's HRR against the control, within each cohort.

    `variant_cube` must include `copy_variant` in its grain. No multiple-testing correction is
    applied.
    """
    keys = ["cohort_type", "copy_variant"]
    variants = sum_counts(
        variant_cube.filter("copy_variant IS NOT NULL"),
        keys,
        ["sends", "human_replies"],
    )
    is_control = col("copy_variant") == control
    by_cohort = Window.partitionBy("cohort_type")
    with_control = variants.withColumns(
        {
            "control_sends": F.max(when(is_control, col("sends"))).over(by_cohort),
            "control_replies": F.max(when(is_control, col("human_replies"))).over(
                by_cohort
            ),
        }
    ).filter(~is_control & col("control_sends").isNotNull())

    control_rate = share("control_replies", "control_sends")
    lift = try_divide(
        100 * (share("human_replies", "sends") - control_rate), control_rate
    )
    z_score = pooled_z_score(
        "human_replies", "sends", "control_replies", "control_sends"
    )
    scored = with_control.withColumns({"lift_pct": lift, "z_score": z_score})
    return scored.withColumn("significant", (F.abs("z_score") > z).eqNullSafe(True))


def factorial_copy_effects(variant_cube: DataFrame) -> DataFrame:
    """Estimate main effects and interactions of subject, body and call to action, in HRR points.

    An effect is the mean rate of the four variants in which the term's sign is positive, minus
    that of the other four. Cohorts missing any of the eight variants are excluded.
    """
    variants = sum_counts(
        variant_cube.filter(col("copy_variant").isin(*FULL_FACTORIAL)),
        ["cohort_type", "copy_variant"],
    )
    terms = [
        "".join(term) for size in (1, 2, 3) for term in combinations(FACTORS, size)
    ]
    sign = math.prod(
        expr(
            f"if(contains(term, '{factor}') AND contains(copy_variant, '{factor}1'), -1, 1)"
        )
        for factor in FACTORS
    )
    scale = 100 / (len(FULL_FACTORIAL) / 2)
    effect = scale * F.sum(sign * share("human_replies", "sends"))
    std_error = scale * sqrt(F.sum(rate_variance("human_replies", "sends")))
    return (
        variants.withColumn("term", explode(lit(terms)))
        .groupBy("cohort_type", "term")
        .agg(
            snap_to_zero(effect).alias("effect_points"),
            std_error.alias("std_error_points"),
            count("*").alias("variants"),
        )
        .filter(col("variants") == len(FULL_FACTORIAL))
        .drop("variants")
    )


def factorial_test_assignment(
    leads: DataFrame,
    sends: DataFrame,
    seed: int = 0,
    arms: tuple[str, ...] = HALF_FACTORIAL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Assign unmailed leads to `arms` round-robin, stratified by cohort, source and industry.

    Leads are ordered by a seeded hash of their id, so the assignment is deterministic for the same
    leads and seed. The starting arm is offset per stratum, so no arm gets all the remainders.
    """
    stratum = ["cohort_type", "lead_source", "industry"]
    unmailed = select_lead_dimensions(unmailed_leads(leads, sends), settings).select(
        "lead_id", *stratum
    )
    hash_order = [xxhash64(lit(seed), "lead_id"), "lead_id"]
    numbered = number_rows(materialize(unmailed), stratum, hash_order, "turn")
    arm = pmod(col("turn") + F.hash(lit(seed), *stratum), len(arms)).cast("int")
    return numbered.select(
        "lead_id", *stratum, get(lit(list(arms)), arm).alias("copy_variant")
    )
