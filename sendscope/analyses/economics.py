"""Cost per opportunity and headroom for scaling send volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from sendscope.analyses.efficiency import MIN_CELL_OPPS, MIN_CELL_SENDS
from sendscope.dimensions import CELL
from sendscope.functions.ratios import share
from sendscope.operators.enrich import attribute_sends, select_lead_dimensions
from sendscope.operators.filters import unmailed_leads
from sendscope.operators.joins import null_safe_join
from sendscope.operators.metrics import count_outcomes, filter_min_sample, sum_counts
from sendscope.operators.windows import with_group_totals
from sendscope.settings import DEFAULT_SETTINGS, Settings


def with_prices(
    aggregates: DataFrame, send_costs: DataFrame, lead_costs: DataFrame
) -> DataFrame:
    """Add `cost_per_send` and `cost_per_lead` to aggregated rows; null where there is no price."""
    send_prices = send_costs.selectExpr(
        "sender_esp", "double(cost_per_send) AS cost_per_send"
    )
    lead_prices = lead_costs.selectExpr(
        "lead_source_raw AS lead_source", "double(cost_per_lead) AS cost_per_lead"
    )
    return aggregates.join(send_prices, "sender_esp", "left").join(
        lead_prices, "lead_source", "left"
    )


def cost_per_opportunity(
    sends: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    send_costs: DataFrame,
    lead_costs: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute sending and lead costs per opportunity, by cohort, source and platform.

    Each lead is paid for once, and its price is allocated evenly across its sends. A missing price
    is treated as 0, and `unpriced_sends` counts the affected sends in each row.
    """
    keys = ["cohort_type", "lead_source", "sender_esp"]
    # Pre-aggregate to avoid skew: even the catch-all lead is reduced to one row per platform.
    lead_outcomes = count_outcomes(
        attribute_sends(sends, senders, settings), ["lead_id", "sender_esp"]
    )
    lead_shares = lead_outcomes.withColumn(
        "leads_used", col("sends") / F.sum("sends").over(Window.partitionBy("lead_id"))
    )
    aggregates = sum_counts(
        lead_shares.join(select_lead_dimensions(leads, settings), "lead_id"),
        keys,
        ["sends", "opportunities", "leads_used"],
    )
    costs = with_prices(aggregates, send_costs, lead_costs).selectExpr(
        *keys,
        "sends",
        "opportunities",
        "if(cost_per_send IS NULL OR cost_per_lead IS NULL, sends, 0) AS unpriced_sends",
        "sends * coalesce(cost_per_send, 0) AS sending_cost",
        "leads_used * coalesce(cost_per_lead, 0) AS lead_cost",
    )
    return costs.withColumn(
        "cost_per_opp", share("sending_cost + lead_cost", "opportunities")
    )


def with_lead_supply(cells: DataFrame, leads: DataFrame, sends: DataFrame) -> DataFrame:
    """Add the source's `unmailed_leads`, and the `class_share` of its sends in the cell's class.

    A lead's mailbox is unknown until it is mailed, so the historical recipient class distribution
    is used as a proxy for unmailed leads.
    """
    supply = (
        unmailed_leads(leads, sends)
        .groupBy(col("lead_source_raw").alias("lead_source"))
        .agg(count("*").alias("unmailed_leads"))
    )
    totals = with_group_totals(cells, "source", ["lead_source"], ["sends"])
    totals = with_group_totals(
        totals, "class", ["lead_source", "recipient_class"], ["sends"]
    )
    return null_safe_join(totals, supply, ["lead_source"], "left").select(
        *cells.columns,
        coalesce("unmailed_leads", lit(0)).alias("unmailed_leads"),
        share("class_sends", "source_sends").alias("class_share"),
    )


def cell_scaling_headroom(
    cube: DataFrame,
    leads: DataFrame,
    sends: DataFrame,
    min_sends: int = MIN_CELL_SENDS,
    min_opps: int = MIN_CELL_OPPS,
) -> DataFrame:
    """Estimate the opportunities each cell would gain from emailing every unmailed lead once.

    Only cells that meet the minimum sample size are included. Cells that differ only in platform
    share the same leads, so their estimates are not additive.
    """
    cells = with_lead_supply(
        sum_counts(cube, CELL, ["sends", "opportunities"]), leads, sends
    )
    return filter_min_sample(cells, min_sends, min_opps).withColumn(
        "expected_opps", expr("unmailed_leads * class_share * opportunities / sends")
    )
