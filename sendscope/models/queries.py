"""Preset model queries. Trained models and quality reports are written to a scratch directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sendscope.analyses.settling import SETTLE_DAYS
from sendscope.dimensions import CELL, CELL_WEEK
from sendscope.functions.weeks import last_settled_week, weeks_before
from sendscope.models import allocation, bayesian, forecast, industry, mix, propensity
from sendscope.operators.cube import build_cube
from sendscope.presets import AS_OF, SETTLED_THROUGH, load_cube
from sendscope.sources.scratch import new_scratch_path
from sendscope.sources.warehouse import Warehouse

# Send models are evaluated on the last four settled weeks and trained on earlier weeks.
LAST_SETTLED_WEEK = last_settled_week(AS_OF, SETTLE_DAYS)
FIRST_EVALUATED_WEEK = weeks_before(LAST_SETTLED_WEEK, 3)

LEADS_SCORED_FROM = weeks_before(AS_OF, 8)
REVIEWS_HELD_OUT_FROM = date(2025, 5, 1)


def bayesian_decay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each cell's weekly replies are, given its previous twelve weeks."""
    return bayesian.bayesian_decay_alerts(load_cube(spark, data_dir, CELL_WEEK))


def opportunity_decay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous settled weekly opportunities are, given cell and cohort history."""
    settled_cube = load_cube(spark, data_dir, CELL_WEEK, end=LAST_SETTLED_WEEK)
    return bayesian.rare_outcome_alerts(settled_cube)


def cell_rate_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each cell's opportunity rate towards its cohort's rate."""
    return bayesian.cell_rate_shrinkage(load_cube(spark, data_dir, CELL))


def mix_adjusted_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate reply effects of platform, recipient class, source and industry."""
    return mix.mix_adjusted_effects(load_cube(spark, data_dir, [*CELL, "industry"]))


def cell_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual reply rates per cell for the last four settled weeks."""
    cube = load_cube(spark, data_dir, CELL_WEEK, end=LAST_SETTLED_WEEK)
    forecasts = forecast.backtest(
        cube, FIRST_EVALUATED_WEEK, LAST_SETTLED_WEEK, new_scratch_path(spark)
    )
    return forecasts.drop("last_hrr_pct")


def reply_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a human reply for each recent settled send."""
    return propensity.score_reply_propensity(
        *Warehouse(spark, data_dir).star,
        FIRST_EVALUATED_WEEK,
        SETTLED_THROUGH,
        new_scratch_path(spark),
    )


def lead_opportunity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of an opportunity for each lead created in the last eight weeks."""
    return propensity.score_lead_opportunity(
        *Warehouse(spark, data_dir).star,
        LEADS_SCORED_FROM,
        SETTLED_THROUGH,
        new_scratch_path(spark),
    )


def industry_mapping_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested vertical for every industry text outside the vocabulary."""
    warehouse = Warehouse(spark, data_dir)
    return industry.suggest_industries(
        warehouse.leads,
        warehouse.industry_reviews,
        REVIEWS_HELD_OUT_FROM,
        new_scratch_path(spark),
    )


def volume_allocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate next week's send volume across cells to maximize opportunities."""
    warehouse = Warehouse(spark, data_dir)
    start, end = allocation.DEFAULT_LIMITS.history(AS_OF)
    cube = build_cube(*warehouse.star, start=start, end=end, dimensions=CELL_WEEK)
    return allocation.volume_allocation_plan(
        cube, warehouse.leads, warehouse.sends, *warehouse.prices, AS_OF
    )
