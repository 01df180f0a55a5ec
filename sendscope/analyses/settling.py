"""Analyses that keep late-arriving outcomes, which lag a send by days, from biasing rates."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct, when

from sendscope.functions.ratios import percent
from sendscope.functions.rules import has_id, is_eligible
from sendscope.operators.merge import FEED_ORDER
from sendscope.operators.metrics import emails_per_opp, union_and_sum

SETTLE_DAYS = 7

_OUTCOME_FLAGS = ("has_human_reply", "has_auto_reply", "has_opportunity", "is_bounced")


def settled_rates(
    daily_cube: DataFrame, as_of: date, settle_days: int = SETTLE_DAYS
) -> DataFrame:
    """Compute weekly volume from all sends, and rates only from sends at least `settle_days` old.

    `daily_cube` must include `send_date` in its grain, because the cutoff can fall mid-week. It is
    read twice, so it should be materialized.
    """
    cutoff_date = as_of - timedelta(days=settle_days)

    def sum_settled(count_col: str) -> Column:
        settled_count = when(col("send_date") <= cutoff_date, col(count_col)).otherwise(
            0
        )
        return F.sum(settled_count).alias(f"settled_{count_col}")

    weekly = daily_cube.groupBy("cohort_type", "send_week").agg(
        F.sum("sends").alias("sends"),
        *map(sum_settled, ("sends", "human_replies", "opportunities")),
    )
    return weekly.select(
        "cohort_type",
        "send_week",
        "sends",
        "settled_sends",
        percent("settled_human_replies", "settled_sends", 4).alias("hrr_pct"),
        percent("settled_opportunities", "settled_sends", 6).alias("opp_rate_pct"),
        emails_per_opp("settled_sends", "settled_opportunities"),
        lit(cutoff_date).alias("rates_through"),
        daily_cube.agg(F.max("send_date")).scalar().alias("volume_through"),
    )


def reply_settling_curve(feed: DataFrame, feed_start: date) -> DataFrame:
    """Compute a histogram of days from send to first sync per outcome, with cumulative percentages.

    Only sends on or after `feed_start` are used, since the feed lacks the early history of older
    ones. The latest version of a send determines its eligibility and outcomes.
    """
    final_state = struct(is_eligible().alias("eligible"), "send_date", *_OUTCOME_FLAGS)
    per_send = (
        feed.filter(has_id("send_id"))
        .groupBy("send_id")
        .agg(
            max_by(final_state, struct(*FEED_ORDER)).alias("final"),
            *(
                expr(f"min(synced_at) FILTER (WHERE {flag}) AS {flag}")
                for flag in _OUTCOME_FLAGS
            ),
        )
        .filter(col("final.eligible") & (col("final.send_date") >= feed_start))
    )
    lags = per_send.selectExpr(
        *(
            f"if(final.{flag}, datediff(CAST({flag} AS DATE), final.send_date), NULL) AS {flag}"
            for flag in _OUTCOME_FLAGS
        )
    )
    histogram = (
        lags.unpivot([], list(_OUTCOME_FLAGS), "outcome", "lag_days")
        .filter("lag_days IS NOT NULL")
        .groupBy("outcome", "lag_days")
        .agg(count("*").alias("sends"))
    )
    by_outcome = Window.partitionBy("outcome")
    running_total = F.sum("sends").over(by_outcome.orderBy("lag_days"))
    return histogram.withColumn(
        "cumulative_pct", 100 * running_total / F.sum("sends").over(by_outcome)
    )


def late_outcome_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return cohorts and weeks whose sends, replies or opportunities differ between two cubes."""
    keys = ["cohort_type", "send_week"]
    measures = {"sends": "sends", "replies": "human_replies", "opps": "opportunities"}

    def select_measures(cube: DataFrame, suffix: str) -> DataFrame:
        return cube.selectExpr(
            *keys, *(f"{measures[name]} AS {name}_{suffix}" for name in measures)
        )

    column_pairs = [(f"{name}_before", f"{name}_after") for name in measures]
    return (
        union_and_sum(
            keys, select_measures(before, "before"), select_measures(after, "after")
        )
        .filter(" OR ".join(f"{old} <> {new}" for old, new in column_pairs))
        .select(*keys, *chain(*column_pairs))
    )
