"""Allocate next week's send volume across cells."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    when,
)

from sendscope.analyses.economics import with_lead_supply, with_prices
from sendscope.analyses.settling import SETTLE_DAYS
from sendscope.dimensions import CELL
from sendscope.functions.weeks import last_settled_week, weeks_before
from sendscope.models.bayesian import cell_rate_shrinkage
from sendscope.operators.filters import filter_week_range
from sendscope.operators.running import running_total


@dataclass(frozen=True)
class AllocationLimits:
    """Constraints on an allocation plan.

    Attributes:
        history_weeks: Number of settled weeks used to estimate rates and current volumes.
        weekly_volume: Total sends to allocate. Defaults to the recent weekly average.
        min_share: Minimum fraction of its current volume that each cell keeps, so that active
            sequences finish and its rate stays measurable.
        max_growth: Cap on each cell's volume as a multiple of its current volume, since a sudden
            spike harms sender reputation.
        sends_per_lead: Number of emails each lead can be sent. Converts lead counts to send
            volume and per-lead prices to per-send costs.
        max_cost_per_opp: Cells above this cost per opportunity get only their minimum volume.
    """

    history_weeks: int = 8
    weekly_volume: int | None = None
    min_share: float = 0.25
    max_growth: float = 2.0
    sends_per_lead: float = 3.0
    max_cost_per_opp: float | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.min_share <= self.max_growth:
            raise ValueError("min_share must lie between 0 and max_growth")

    def history(self, as_of: date) -> tuple[date, date]:
        """Return the first and last week of the lookback window for a plan made on `as_of`."""
        last_week = last_settled_week(as_of, SETTLE_DAYS)
        return weeks_before(last_week, self.history_weeks - 1), last_week


DEFAULT_LIMITS = AllocationLimits()


def volume_allocation_plan(
    cube: DataFrame,
    leads: DataFrame,
    sends: DataFrame,
    send_costs: DataFrame,
    lead_costs: DataFrame,
    as_of: date,
    limits: AllocationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute the `planned_sends` per cell that maximise expected opportunities within `limits`.

    Each cell gets its minimum. The rest is allocated greedily by descending shrunk opportunity
    rate, until a cell hits its growth cap or exhausts the unmailed leads for its lead source and
    recipient class. The constraints are nested, so the greedy allocation is optimal. `limited_by`
    reports each cell's binding constraint: `cost`, `growth`, `lead_supply` or `volume`.
    """
    recent = filter_week_range(cube, *limits.history(as_of))
    current_sends = col("sends") / limits.history_weeks
    cells = cell_rate_shrinkage(recent).withColumns(
        {
            "current_sends": current_sends,
            "minimum": floor(current_sends * limits.min_share),
        }
    )

    current_volume, min_volume = (
        cells.agg(F.sum("current_sends"), F.sum("minimum")).fillna(0).first()
    )
    volume = (
        round(current_volume) if limits.weekly_volume is None else limits.weekly_volume
    )
    if volume < min_volume:
        raise ValueError(
            f"The cells' minimums add up to {min_volume} sends, more than {volume}"
        )

    unit_cost = expr(
        f"coalesce(cost_per_send, 0) + coalesce(cost_per_lead, 0) / {limits.sends_per_lead}"
    )
    exceeds_cost_cap = 100 * col("unit_cost") / col("shrunk_rate_pct") > lit(
        limits.max_cost_per_opp
    )
    max_extra_sends = ceil(current_sends * limits.max_growth) - col("minimum")
    candidates = (
        with_prices(with_lead_supply(cells, leads, sends), send_costs, lead_costs)
        .withColumn("unit_cost", unit_cost)
        .withColumn("wanted", when(exceeds_cost_cap, 0).otherwise(max_extra_sends))
    )

    priority_order = [desc("shrunk_rate_pct"), "unit_cost", *CELL]
    supply_window = Window.partitionBy("lead_source", "recipient_class").orderBy(
        *priority_order
    )
    supply = floor(col("unmailed_leads") * col("class_share") * limits.sends_per_lead)
    supplied = _allocated_amount("wanted", F.sum("wanted").over(supply_window), supply)
    cumulative = running_total(
        candidates.withColumn("supplied", supplied),
        [],
        priority_order,
        col("supplied"),
        "queued",
    )
    remaining_volume = lit(volume - min_volume)
    plan = cumulative.withColumn(
        "extra", _allocated_amount("supplied", col("queued"), remaining_volume)
    )

    planned_sends = col("minimum") + col("extra")
    limited_by = (
        when(exceeds_cost_cap, "cost")
        .when(col("extra") == col("wanted"), "growth")
        .when(col("extra") == col("supplied"), "lead_supply")
        .otherwise("volume")
    )
    return plan.select(
        *CELL,
        "shrunk_rate_pct",
        "current_sends",
        planned_sends.alias("planned_sends"),
        (col("current_sends") * col("shrunk_rate_pct") / 100).alias("current_opps"),
        (planned_sends * col("shrunk_rate_pct") / 100).alias("expected_opps"),
        (planned_sends * col("unit_cost")).alias("expected_cost"),
        limited_by.alias("limited_by"),
    )


def _allocated_amount(
    demand_col: str, cumulative_demand: Column, capacity: Column
) -> Column:
    """Return how much of each row's demand is met when `capacity` is allocated in row order."""
    remaining = capacity - (cumulative_demand - col(demand_col))
    return greatest(least(col(demand_col), remaining), lit(0))
