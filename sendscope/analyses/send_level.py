"""Analyses at grains the cube omits: campaign, lead, sequence step and sending domain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    dense_rank,
    expr,
    inline,
)

from sendscope.functions.ratios import percent
from sendscope.functions.rules import is_outreach, was_sent
from sendscope.functions.weeks import week_of
from sendscope.operators.enrich import (
    attribute_sends,
    join_senders,
    select_lead_dimensions,
)
from sendscope.operators.joins import find_hot_keys
from sendscope.operators.metrics import (
    count_outcomes,
    emails_per_opp,
    sum_counts,
    union_all,
    with_metrics,
)
from sendscope.operators.running import number_rows
from sendscope.operators.windows import asc_nulls_last, lag_one_week
from sendscope.settings import DEFAULT_SETTINGS, Settings


def send_level_rollup(
    enriched: DataFrame, grains: Sequence[str] = ("campaign", "lead")
) -> DataFrame:
    """Aggregate counts and metrics per cohort and `<grain>_id`, for all `grains` in one pass."""
    entities = array(
        *(
            expr(f"struct('{grain}' AS grain, {grain}_id AS entity_id)")
            for grain in grains
        )
    )
    exploded = enriched.select("*", inline(entities))
    return with_metrics(count_outcomes(exploded, ["grain", "cohort_type", "entity_id"]))


def sequence_step_performance(
    sends: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute metrics by step in the sequence of emails sent to a lead within a campaign.

    Steps are ordered by date, then send id; duplicate sends share a step. Regular leads are
    numbered by a window that reuses the lead join's shuffle. Hot keys (catch-all leads) have
    sequences too long for one task, so they are numbered in slices.
    """
    sequence_keys = ["lead_id", "campaign_id"]
    order_cols = ["send_date", "send_id"]
    keys = ["cohort_type", "step"]
    attributed = attribute_sends(sends, senders, settings)
    cohorts = select_lead_dimensions(leads, settings).select("lead_id", "cohort_type")
    hot_leads = list(find_hot_keys(sends, "lead_id"))
    is_hot = col("lead_id").isin(hot_leads)

    step = dense_rank().over(
        Window.partitionBy(*sequence_keys).orderBy(*asc_nulls_last(*order_cols))
    )
    regular_sends = attributed.filter(~is_hot).join(cohorts, "lead_id")
    parts = [count_outcomes(regular_sends.withColumn("step", step.cast("long")), keys)]
    if hot_leads:
        # `find_hot_keys` returns a bounded number of leads, so their rows can be broadcast.
        hot_sends = attributed.filter(is_hot).join(
            broadcast(cohorts.filter(is_hot)), "lead_id"
        )
        distinct_sends = count_outcomes(
            hot_sends, ["cohort_type", *sequence_keys, *order_cols]
        )
        parts.append(
            number_rows(
                distinct_sends, sequence_keys, asc_nulls_last(*order_cols), "step"
            )
        )

    step_totals = sum_counts(
        union_all(parts), keys, ["sends", "human_replies", "opportunities"]
    )
    reply_rate = percent("human_replies", "sends", 4).alias("hrr_pct")
    return step_totals.select("*", reply_rate, emails_per_opp())


def sender_domain_health(sends: DataFrame, senders: DataFrame) -> DataFrame:
    """Compute weekly warm-up volume, bounce rate and prior-week bounce rate per sending domain."""
    dated_sends = sends.filter(was_sent() & col("send_date").isNotNull())
    return (
        join_senders(dated_sends, senders, "sender_domain")
        .groupBy("sender_domain", week_of("send_date").alias("send_week"))
        .agg(
            count_if("is_warmup").alias("warmup_sends"),
            count_if(is_outreach()).alias("sends"),
            count_if(is_outreach() & col("is_bounced")).alias("bounces"),
        )
        .withColumn("bounce_rate_pct", percent("bounces", "sends", 4))
        .withColumn(
            "prev_week_bounce_pct", lag_one_week("bounce_rate_pct", ["sender_domain"])
        )
    )
