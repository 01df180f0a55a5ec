"""Predefined analysis queries. Each reads only the weeks and columns it needs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sendscope.analyses import (
    audience,
    backtest,
    capacity,
    decay,
    economics,
    efficiency,
    experiments,
    list_health,
    routing,
    send_level,
    settling,
)
from sendscope.dimensions import CELL, CELL_WEEK, COHORT_WEEK, PLATFORM, SOURCE
from sendscope.functions.weeks import last_settled_week, weeks_before
from sendscope.operators.cube import build_cube
from sendscope.operators.enrich import attribute_sends
from sendscope.operators.metrics import union_all
from sendscope.presets import (
    AS_OF,
    SETTLED_THROUGH,
    SMALL_VOLUME,
    SMALL_VOLUME_CELL_SENDS,
    YEAR_END,
    YEAR_START,
    load_cube,
    load_enriched_sends,
)
from sendscope.sources.schemas import QUOTAS
from sendscope.sources.scratch import materialize, new_scratch_path
from sendscope.sources.versions import VersionedTable
from sendscope.sources.warehouse import Warehouse

_PLATFORM_WEEK_KEYS = (*PLATFORM, "send_week")
_SOURCE_WEEK_KEYS = (*SOURCE, "send_week")
_ROUTE_KEYS = (*PLATFORM, "recipient_class", "industry")
_VARIANT_KEYS = ("cohort_type", "copy_variant")


def _build_recent_cube(
    spark: SparkSession, data_dir: str, keys: Sequence[str], weeks: int
) -> DataFrame:
    return load_cube(spark, data_dir, keys, weeks_before(AS_OF, weeks))


def _union_by_min_sends(results: Mapping[int, DataFrame]) -> DataFrame:
    """Union the results of one analysis at several sample thresholds, labeled by `min_sends`."""
    return union_all(
        df.select(lit(min_sends).alias("min_sends"), "*")
        for min_sends, df in results.items()
    )


def cohort_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute this year's emails per opportunity for each cohort."""
    return efficiency.cohort_efficiency(
        load_cube(spark, data_dir, ["cohort_type"], YEAR_START, YEAR_END)
    )


def top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this year's 20 most efficient cells at the default and small-volume thresholds."""
    cube = load_cube(spark, data_dir, CELL, YEAR_START)
    small_volume = efficiency.top_cells(
        cube, min_sends=SMALL_VOLUME_CELL_SENDS, min_opps=SMALL_VOLUME.cell_opps
    )
    return _union_by_min_sends(
        {
            efficiency.MIN_CELL_SENDS: efficiency.top_cells(cube),
            SMALL_VOLUME_CELL_SENDS: small_volume,
        }
    )


def recipient_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cohorts' volume and reply rate per recipient class over the last four weeks."""
    cube = _build_recent_cube(spark, data_dir, ["cohort_type", "recipient_class"], 4)
    return efficiency.recipient_by_cohort(cube)


def cohort_gap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly efficiency gap between the cohorts and their share of volume."""
    return efficiency.cohort_gap_trend(load_cube(spark, data_dir, COHORT_WEEK))


def efficiency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells with a conversion rate at least five times that of their cohort."""
    cube = load_cube(spark, data_dir, CELL)
    return efficiency.efficiency_outliers(cube, min_sends=SMALL_VOLUME_CELL_SENDS)


def opportunity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each cohort's sends and opportunities that come from its top cells."""
    return efficiency.opportunity_concentration(load_cube(spark, data_dir, CELL))


def source_kill_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which cells of each weak source underperform and which are worth keeping."""
    return efficiency.source_kill_review(
        load_cube(spark, data_dir, CELL), SMALL_VOLUME_CELL_SENDS
    )


def sender_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each cohort's platforms by opportunity rate over the last four weeks."""
    return routing.sender_ranking(_build_recent_cube(spark, data_dir, PLATFORM, 4))


def industry_sender_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank platforms by reply rate within each cohort and industry, at two sample thresholds."""
    cube = _build_recent_cube(spark, data_dir, [*PLATFORM, "industry"], 4)
    thresholds = (routing.MIN_GROUP_SENDS, SMALL_VOLUME.industry_sends)
    return _union_by_min_sends(
        {n: routing.industry_sender_ranking(cube, min_sends=n) for n in thresholds}
    )


def industry_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best platform and recipient class for each cohort and industry."""
    return routing.industry_routing(
        load_cube(spark, data_dir, _ROUTE_KEYS), SMALL_VOLUME.industry_sends
    )


def sender_migration_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the impact of moving each platform's sends to the cohort's best platform."""
    return routing.sender_migration_impact(load_cube(spark, data_dir, PLATFORM))


def cohort_winner_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the best platform, recipient class and industry differ between the cohorts."""
    return routing.cohort_winner_comparison(load_cube(spark, data_dir, _ROUTE_KEYS))


def allocation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest selecting the top 20% of each settled week's sends, by source and by cell."""
    last_week = last_settled_week(AS_OF, settling.SETTLE_DAYS)
    cube = load_cube(spark, data_dir, CELL_WEEK, end=last_week)
    return backtest.allocation_backtest(cube, min_sends=SMALL_VOLUME_CELL_SENDS)


def source_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each source's weekly reply rate and change over eight weeks, at two sample thresholds."""
    cube = _build_recent_cube(spark, data_dir, _SOURCE_WEEK_KEYS, 8)
    thresholds = (decay.MIN_WEEKLY_SENDS, SMALL_VOLUME.source_weekly_sends)
    return _union_by_min_sends(
        {n: decay.source_decay(cube, min_sends=n) for n in thresholds}
    )


def cell_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's reply rate variability and alert thresholds, at two sample thresholds."""
    cube = _build_recent_cube(spark, data_dir, CELL_WEEK, decay.HISTORY_WEEKS)
    thresholds = (decay.MIN_WEEKLY_SENDS, SMALL_VOLUME.cell_weekly_sends)
    return _union_by_min_sends(
        {n: decay.cell_variance(cube, min_sends=n) for n in thresholds}
    )


def platform_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's weekly reply rate and week-over-week change, by cohort."""
    cube = load_cube(spark, data_dir, _PLATFORM_WEEK_KEYS)
    return decay.week_over_week(decay.weekly_hrr(cube, PLATFORM), PLATFORM)


def platform_rate_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variability of each platform's weekly reply rate, by cohort."""
    cube = load_cube(spark, data_dir, _PLATFORM_WEEK_KEYS)
    return decay.rate_moments(decay.weekly_hrr(cube, PLATFORM), PLATFORM)


def cell_decay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each cell's weekly reply rate for decay against the cell's own history."""
    cube = load_cube(spark, data_dir, CELL_WEEK)
    return decay.cell_decay_alerts(cube, min_sends=SMALL_VOLUME.cell_weekly_sends)


def decay_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the per-cell rule agrees with a global 30% drop rule."""
    cube = load_cube(spark, data_dir, CELL_WEEK)
    return decay.decay_rule_comparison(cube, min_sends=SMALL_VOLUME.cell_weekly_sends)


def source_decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources whose reply rate has declined for several consecutive weeks."""
    cube = load_cube(spark, data_dir, _SOURCE_WEEK_KEYS)
    return decay.source_decline_streaks(cube, SMALL_VOLUME.source_weekly_sends)


def source_rolling_hrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's rolling three-week reply rate."""
    return decay.source_rolling_hrr(load_cube(spark, data_dir, _SOURCE_WEEK_KEYS))


def source_resilience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify sources as degrading, volatile or stable over the last twelve weeks."""
    return decay.source_resilience(
        _build_recent_cube(spark, data_dir, _SOURCE_WEEK_KEYS, decay.HISTORY_WEEKS)
    )


def reply_signal_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each weekly change in reply rate to engagement or to the recipient pool."""
    return decay.reply_signal_diagnosis(load_cube(spark, data_dir, COHORT_WEEK))


def reply_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each weekly change in reply rate into within-cell and mix effects."""
    return decay.reply_change_decomposition(load_cube(spark, data_dir, CELL_WEEK))


def power_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight-week reply rate and its standard error per cohort and platform."""
    return experiments.power_baseline(_build_recent_cube(spark, data_dir, PLATFORM, 8))


def sample_size_per_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sends per arm required to detect a 20% lift over each baseline."""
    return experiments.sample_size_per_arm(power_baseline(spark, data_dir))


def cell_test_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sends and weeks a two-arm test needs per cell, from its last twelve weeks."""
    cube = _build_recent_cube(spark, data_dir, CELL_WEEK, decay.HISTORY_WEEKS)
    return experiments.cell_test_feasibility(cube)


def variant_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each copy variant's reply rate against the control."""
    return experiments.variant_ab_test(load_cube(spark, data_dir, _VARIANT_KEYS))


def factorial_copy_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the main effects and interactions of subject, body and call to action."""
    cube = load_cube(spark, data_dir, _VARIANT_KEYS)
    return experiments.factorial_copy_effects(cube)


def factorial_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unmailed lead to one of four copy variants, and write the table."""
    tables = Warehouse(spark, data_dir)
    assignment = experiments.factorial_test_assignment(tables.leads, tables.sends)
    return VersionedTable(spark, new_scratch_path(spark)).overwrite(assignment).read()


def settled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly volume from all sends, and rates from sends at least seven days old."""
    daily_cube = materialize(load_cube(spark, data_dir, [*COHORT_WEEK, "send_date"]))
    return settling.settled_rates(daily_cube, AS_OF)


def reply_settling_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of sync lag in days for each outcome type."""
    return settling.reply_settling_curve(Warehouse(spark, data_dir).feed, AS_OF)


def send_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and metrics per campaign and per lead."""
    return send_level.send_level_rollup(load_enriched_sends(spark, data_dir))


def sequence_step_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each step of an email sequence."""
    return send_level.sequence_step_performance(*Warehouse(spark, data_dir).star)


def sender_domain_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sending domain's weekly bounce rate and warm-up volume."""
    tables = Warehouse(spark, data_dir)
    return send_level.sender_domain_health(tables.sends, tables.senders)


def sender_account_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's bounces over the full log with its platform's in the same weeks."""
    tables = Warehouse(spark, data_dir)
    return list_health.sender_account_health(
        attribute_sends(tables.sends, tables.senders)
    )


def sending_capacity_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's weekly booked capacity and its accounts' utilization and overage."""
    tables = Warehouse(spark, data_dir)
    return capacity.sending_capacity_use(
        tables.sends, tables.senders, tables.table(QUOTAS)
    )


def list_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics by the number of earlier weeks in which a mailbox was mailed."""
    return list_health.list_saturation(load_enriched_sends(spark, data_dir))


def delivery_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's daily batches of leads with its other deliveries."""
    return list_health.delivery_batch_quality(
        load_enriched_sends(spark, data_dir), SETTLED_THROUGH
    )


def sends_after_bounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sends to mailboxes that had already bounced."""
    return list_health.sends_after_bounce(load_enriched_sends(spark, data_dir))


def cost_per_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost per opportunity for each cohort, source and platform."""
    tables = Warehouse(spark, data_dir)
    return economics.cost_per_opportunity(*tables.star, *tables.prices)


def cell_scaling_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each proven cell's potential yield from its source's unmailed leads."""
    tables = Warehouse(spark, data_dir)
    cube = build_cube(*tables.star, dimensions=CELL)
    return economics.cell_scaling_headroom(
        cube, tables.leads, tables.sends, SMALL_VOLUME_CELL_SENDS
    )


def approx_lead_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct leads reached by each source, per week and overall."""
    return audience.approx_lead_reach(load_enriched_sends(spark, data_dir))


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of mailboxes shared by each pair of sources."""
    return audience.approx_source_overlap(load_enriched_sends(spark, data_dir))


def approx_lead_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of lead age at send time, per source and week."""
    return audience.approx_lead_age_quantiles(load_enriched_sends(spark, data_dir))


def approx_top_recipient_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains that account for at least 0.5% of a recipient class's sends."""
    return audience.approx_top_recipient_domains(load_enriched_sends(spark, data_dir))


def linked_lead_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of leads linked by shared mailboxes."""
    return audience.linked_lead_groups(load_enriched_sends(spark, data_dir))
