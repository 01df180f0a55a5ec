"""Sending platform rankings and routing recommendations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, first, lit, struct, when

from sendscope.dimensions import COHORTS
from sendscope.functions.ratios import percent, share
from sendscope.functions.statistics import Z_95, rate_variance
from sendscope.operators.filters import filter_trailing_weeks
from sendscope.operators.metrics import (
    headline_metrics,
    filter_min_sample,
    sum_counts,
    union_all,
)
from sendscope.operators.windows import asc_nulls_last, rank_by_rate

# Replies are frequent enough that this sample size gives a usable reply rate.
MIN_GROUP_SENDS = 5_000


def sender_ranking(
    cube: DataFrame, as_of: date | None = None, weeks: int = 4
) -> DataFrame:
    """Rank each cohort's sending platforms by opportunity rate."""
    keys = ["cohort_type", "sender_esp"]
    rank = rank_by_rate("opportunities", ["cohort_type"])
    return (
        sum_counts(filter_trailing_weeks(cube, as_of, weeks), keys)
        .select(*keys, "sends", *headline_metrics(), rank.alias("rank_in_cohort"))
        .orderBy(*asc_nulls_last("cohort_type", "rank_in_cohort", "sender_esp"))
    )


def _rank_within_industry(
    cube: DataFrame, route_keys: Sequence[str], min_sends: int
) -> DataFrame:
    partition_keys = ["cohort_type", "industry"]
    return filter_min_sample(
        sum_counts(cube, [*partition_keys, *route_keys]), min_sends
    ).select(
        *partition_keys,
        *route_keys,
        "sends",
        percent("human_replies", "sends", 3).alias("hrr_pct"),
        rank_by_rate("human_replies", partition_keys).alias("sender_rank"),
    )


def industry_sender_ranking(
    cube: DataFrame,
    as_of: date | None = None,
    weeks: int = 4,
    min_sends: int = MIN_GROUP_SENDS,
) -> DataFrame:
    """Rank sending platforms by human reply rate within each cohort and industry."""
    ranked = _rank_within_industry(
        filter_trailing_weeks(cube, as_of, weeks), ["sender_esp"], min_sends
    )
    return ranked.orderBy(
        *asc_nulls_last("cohort_type", "industry", "sender_rank", "sender_esp")
    )


def industry_routing(cube: DataFrame, min_sends: int = MIN_GROUP_SENDS) -> DataFrame:
    """Return the platform and recipient class with the highest reply rate per cohort and industry.

    Routes that tie for first place are all returned.
    """
    routable = cube.filter("sender_esp IS NOT NULL")
    ranked = _rank_within_industry(
        routable, ["sender_esp", "recipient_class"], min_sends
    )
    return ranked.filter("sender_rank = 1").drop("sender_rank")


def sender_migration_impact(cube: DataFrame, z: float = Z_95) -> DataFrame:
    """Estimate the opportunities gained by moving each platform's sends to the cohort's best one.

    The confidence interval is plus or minus `z` standard errors. The estimate is observational
    and confounded by each platform's traffic mix, which `mix_adjusted_effects` controls for.
    """
    valid_rows = cube.filter("sender_esp IS NOT NULL AND sends > 0")
    platforms = sum_counts(valid_rows, ["cohort_type", "sender_esp"])
    platform_rates = platforms.withColumns(
        {
            "rate": share("opportunities", "sends"),
            "variance": rate_variance("opportunities", "sends"),
        }
    )
    by_rate_desc = Window.partitionBy("cohort_type").orderBy(desc("rate"), "sender_esp")
    best_platform = first(struct("sender_esp", "rate", "variance")).over(by_rate_desc)
    extra_opps = expr("sends * (best.rate - rate)")
    margin = z * expr("sends * sqrt(variance + best.variance)")
    return (
        platform_rates.withColumn("best", best_platform)
        .filter("sender_esp <> best.sender_esp")
        .select(
            "cohort_type",
            col("sender_esp").alias("from_esp"),
            col("best.sender_esp").alias("to_esp"),
            "sends",
            extra_opps.alias("extra_opps"),
            (extra_opps - margin).alias("impact_low"),
            (extra_opps + margin).alias("impact_high"),
        )
    )


def cohort_winner_comparison(
    cube: DataFrame,
    dimensions: Sequence[str] = ("sender_esp", "recipient_class", "industry"),
) -> DataFrame:
    """For each dimension, find each cohort's top value by reply rate and flag whether they differ.

    Different winners indicate that the cohorts must be analysed separately.
    """
    count_cols = ["sends", "human_replies"]
    unpivoted = cube.unpivot(
        ["cohort_type", *count_cols], list(dimensions), "dimension", "value"
    )
    totals = sum_counts(
        unpivoted.filter("value IS NOT NULL AND sends > 0"),
        ["dimension", "cohort_type", "value"],
        count_cols,
    )
    # A placeholder row keeps each dimension in the result even if it has no values.
    placeholders = cube.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(dimensions))).alias("dimension")
    )
    sort_key = struct((-share("human_replies", "sends")).alias("shortfall"), "value")
    winners = [
        F.min(when(col("cohort_type") == cohort, sort_key))["value"].alias(
            f"{cohort}_winner"
        )
        for cohort in COHORTS
    ]
    return (
        union_all([totals, placeholders])
        .groupBy("dimension")
        .agg(*winners)
        .withColumn("differs", expr("intent_winner <> prospecting_winner"))
    )
