"""Preconfigured example job runs. Each writes to a scratch directory and returns its output."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from sendscope.analyses import settling
from sendscope.dimensions import CELL_WEEK, COUNTS, DIMENSIONS
from sendscope.functions.weeks import monday_of
from sendscope.operators.cube import CubeRules, cube_sql
from sendscope.operators.deltas import COUNT_CHANGES
from sendscope.operators.filters import filter_week_range
from sendscope.operators.merge import FEED_ORDER
from sendscope.operators.metrics import union_all
from sendscope.operators.queries import COHORT_SLICE
from sendscope.plans import ingest, publish, reconcile, repair, stored_cube
from sendscope.plans.backfill import ReportArchive
from sendscope.plans.change_log import ChangeLog
from sendscope.plans.remapping import Mappings, restate_cube
from sendscope.plans.store import Store
from sendscope.plans.sync_to_report import sync_to_report as run_sync_to_report
from sendscope.presets import AS_OF, REPORT_WINDOW, SMALL_VOLUME, YEAR_START
from sendscope.quality.gate import ReconciliationError
from sendscope.settings import DEFAULT_SETTINGS
from sendscope.sources.scratch import materialize, new_scratch_path
from sendscope.sources.versions import DatasetBundle, create_null_row_df
from sendscope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The last stored week and the two that the feeds add.
SYNCED_WINDOW = (date(2025, 5, 26), date(2025, 6, 15))

# Start dates of the second and third feed periods.
PERIOD_STARTS = (date(2025, 6, 7), date(2025, 6, 11))

# Processing order that simulates the second period arriving late.
LATE_ARRIVAL_ORDER = (1, 3, 2)

# An intent data vendor that the source mapping check reports as unmapped.
NEW_VENDOR = "intent_vendor_d"

_SUMMARY_SCHEMA = (
    "section string, cohort_type string, send_week date, sends bigint, human_replies bigint,"
    " opportunities bigint, bounces bigint, hrr_pct double, opp_rate_pct double,"
    " emails_per_opp bigint"
)
_SETTLED_SCHEMA = (
    "section string, cohort_type string, sender_esp string, recipient_class string,"
    " lead_source string, send_week date, volume_sends bigint, sends bigint,"
    " human_replies bigint, opportunities bigint, hrr_pct double, opp_rate_pct double,"
    " emails_per_opp bigint, rank_in_cohort int, rates_through date"
)
_MANIFEST_SCHEMA = "section string, row_count bigint"


def _blocked_report_row(
    spark: SparkSession, schema_ddl: str, error: ReconciliationError
) -> DataFrame:
    """Log the error and return a placeholder row for a report blocked by the quality gate."""
    log.error("%s", error)
    return create_null_row_df(spark, StructType.fromDDL(schema_ddl)).fillna(
        {"section": "blocked"}
    )


def _run_and_summarize(
    spark: SparkSession, publish_fn: Callable[[str], DatasetBundle]
) -> DataFrame:
    try:
        return publish.union_summary_sections(publish_fn(new_scratch_path(spark)))
    except ReconciliationError as error:
        return _blocked_report_row(spark, _SUMMARY_SCHEMA, error)


def sync_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sync feed and return the send log with each row's `origin`."""
    tables = Warehouse(spark, data_dir, verify=True)
    store = Store(spark, new_scratch_path(spark)).start(tables.sends, feed=tables.feed)
    return store.sends.read().drop(*FEED_ORDER)


def sync_rewritten_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the feed and return changed and written row counts per rewritten daily partition."""
    tables = Warehouse(spark, data_dir)
    store = Store(spark, new_scratch_path(spark)).start(tables.sends)
    initial_version = store.sends.current().number
    return ingest.get_rewritten_days(store.sync(tables.feed), initial_version)


def import_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the vendor deliveries and return the lead table."""
    tables = Warehouse(spark, data_dir, verify=True)
    store = Store(spark, new_scratch_path(spark)).start(leads=tables.leads)
    return (
        store.import_leads(tables.deliveries).read().drop("delivery_row_id", "added_in")
    )


def _filter_period(df: DataFrame, column: str, period: int) -> DataFrame:
    started_flags = [
        (col(column).cast("date") >= start).cast("int") for start in PERIOD_STARTS
    ]
    return df.filter(sum(started_flags, lit(1)) == period)


def import_lead_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leads appended or corrected by each of three imports. Period 2 arrives last."""
    tables = Warehouse(spark, data_dir)
    store = Store(spark, new_scratch_path(spark)).start(leads=tables.leads)
    cycle_results = []
    for cycle, period in enumerate(LATE_ARRIVAL_ORDER, start=1):
        previous_version = store.leads.current().number
        store.import_leads(_filter_period(tables.deliveries, "delivered_at", period))
        imported = ingest.get_imported_leads(store.leads, previous_version).withColumn(
            "cycle", lit(cycle)
        )
        cycle_results.append(
            materialize(imported.select("cycle", "action", *tables.leads.columns))
        )
    return union_all(cycle_results)


def tag_internal_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the internal recipient list and return each send's test flag."""
    tables = Warehouse(spark, data_dir, verify=True)
    tagged = ingest.write_tagged_sends(
        tables.sends, tables.internal_recipients, new_scratch_path(spark)
    )
    return tagged.read().select(
        "send_id", "recipient_email", "on_list", "is_internal_test"
    )


def _create_store_with_cube(tables: Warehouse) -> Store:
    store = Store(tables.spark, new_scratch_path(tables.spark)).start(
        tables.sends, tables.leads
    )
    store.refresh_cube(tables.senders)
    return store


def refresh_stored_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cube, then refresh the weeks affected by the feed and the deliveries."""
    tables = Warehouse(spark, data_dir)
    return (
        _create_store_with_cube(tables)
        .run_cycle(tables.senders, tables.feed, tables.deliveries)
        .read()
    )


def run_sync_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored cube after each of three sync cycles. Feed period 2 arrives last."""
    tables = Warehouse(spark, data_dir)
    store, cubes = _create_store_with_cube(tables), []
    for cycle, feed_period in enumerate(LATE_ARRIVAL_ORDER, start=1):
        feed = _filter_period(tables.feed, "synced_at", feed_period)
        deliveries = _filter_period(tables.deliveries, "delivered_at", cycle)
        cube = store.run_cycle(tables.senders, feed, deliveries).read()
        cubes.append(
            materialize(cube.select(lit(cycle).alias("cycle"), *DIMENSIONS, *COUNTS))
        )
    return union_all(cubes)


def cube_refresh_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refresh delta per cube row, split into late-arriving leads and changed sends."""
    tables = Warehouse(spark, data_dir)
    store = Store(spark, new_scratch_path(spark)).start(tables.sends, tables.leads)
    initial_state = store.inputs(tables.senders).state()
    store.take_in(tables.feed, tables.deliveries)
    return (
        store.inputs(tables.senders)
        .delta_since(initial_state)
        .withColumnsRenamed(COUNT_CHANGES)
    )


def sync_cube_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all leads, then return the cube additions and retractions for each sync run."""
    tables = Warehouse(spark, data_dir, verify=True)
    store = Store(spark, new_scratch_path(spark)).start(tables.sends, tables.leads)
    store.import_leads(tables.deliveries)
    store.refresh_cube(tables.senders)
    return ChangeLog(store).apply(tables.feed, tables.senders).read()


def _build_live_cube(tables: Warehouse) -> DataFrame:
    store = Store(tables.spark, new_scratch_path(tables.spark))
    store.start(tables.sends, tables.leads, feed=tables.feed).import_leads(
        tables.deliveries
    )
    return store.live_cube(tables.senders)


def live_week_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest week's cube from a synced store's daily partitions and bucketed leads."""
    last_day = SYNCED_WINDOW[1]
    return filter_week_range(
        _build_live_cube(Warehouse(spark, data_dir)), monday_of(last_day), last_day
    )


def live_cube_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a synced store with SQL for the prospecting cohort's cells in the last three weeks."""
    start, end = SYNCED_WINDOW
    parameters = {"cohort": "prospecting", "start": start, "end": end}
    return cube_sql(
        _build_live_cube(Warehouse(spark, data_dir)), COHORT_SLICE, parameters
    )


def build_settled_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the year-to-date cube for active accounts and full weeks, with settled rates only."""
    cube = stored_cube.store_settled_cube(
        *Warehouse(spark, data_dir).star,
        new_scratch_path(spark),
        CubeRules.all_on(AS_OF, settling.SETTLE_DAYS),
        start=YEAR_START,
        end=REPORT_WINDOW[1],
    )
    return cube.read().drop("last_send_date")


def apply_mapping_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort and industry reclassifications from a new intent vendor and the reviews."""
    tables = Warehouse(spark, data_dir)
    new_mappings = Mappings(
        DEFAULT_SETTINGS.with_intent_sources(NEW_VENDOR), tables.industry_reviews
    )
    return restate_cube(
        *tables.star, Mappings(), new_mappings, AS_OF, new_scratch_path(spark)
    ).read("moves")


def late_outcome_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging the feed and the deliveries would change the weekly metrics."""
    tables = Warehouse(spark, data_dir)
    return ingest.preview_restatement(*tables.star, tables.feed, tables.deliveries)


def reconciliation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten standard checks and return the result of each."""
    tables = Warehouse(spark, data_dir)
    return reconcile.run_reconciliation(
        *tables.star, AS_OF, new_scratch_path(spark)
    ).summary


def repair_send_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the send log and return one row per send with its fixed and unresolved issues."""
    tables = Warehouse(spark, data_dir, verify=True)
    return repair.repair_send_log(
        *tables.star, tables.deliveries, AS_OF, new_scratch_path(spark)
    ).sends


def validate_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each documented key, foreign key and accepted-values constraint."""
    return reconcile.validate_source_tables(spark, data_dir, new_scratch_path(spark))


def send_exclusion_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count send rows per week that are included in the cube or excluded, by reason."""
    return reconcile.explain_exclusions(
        *Warehouse(spark, data_dir).star, new_scratch_path(spark)
    )


def publish_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the snapshot, cohort split and weekly trend, or one `blocked` row."""
    tables = Warehouse(spark, data_dir).star
    return _run_and_summarize(
        spark,
        lambda output: publish.publish_weekly_report(*tables, *REPORT_WINDOW, output),
    )


def publish_full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all twelve sections and return their row counts, or one `blocked` row."""
    tables = Warehouse(spark, data_dir).star
    try:
        report = publish.publish_full_report(
            *tables,
            *REPORT_WINDOW,
            AS_OF,
            new_scratch_path(spark),
            thresholds=SMALL_VOLUME,
        )
    except ReconciliationError as error:
        return _blocked_report_row(spark, _MANIFEST_SCHEMA, error).fillna(
            {"row_count": 0}
        )
    return publish.build_manifest(report)


def publish_settled_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return settled rates, rankings and decay alerts, or one `blocked` row."""
    tables = Warehouse(spark, data_dir).star
    try:
        report = publish.publish_settled_report(
            *tables,
            *REPORT_WINDOW,
            AS_OF,
            new_scratch_path(spark),
            thresholds=SMALL_VOLUME,
        )
    except ReconciliationError as error:
        return _blocked_report_row(spark, _SETTLED_SCHEMA, error)
    return publish.union_sections(report, report.names(), CELL_WEEK)


def restate_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every week, merge the feed and the deliveries, and update the weeks that changed."""
    tables = Warehouse(spark, data_dir)
    store = Store(spark, new_scratch_path(spark)).start(tables.sends, tables.leads)
    archive = ReportArchive(spark, f"{store.root}/reports")
    archive.restate(store.inputs(tables.senders))
    store.take_in(tables.feed, tables.deliveries)
    return archive.restate(store.inputs(tables.senders))


def backfill_weekly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill past weeks and return each quality gate result, with outcomes for published weeks."""
    archive = ReportArchive(spark, new_scratch_path(spark)).backfill(
        *Warehouse(spark, data_dir).star
    )
    outcomes = archive.section("snapshot").selectExpr(
        "report_week AS send_week", "human_replies", "opportunities"
    )
    return archive.ledger().drop("held_back_for").join(outcomes, "send_week", "left")


def sync_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the deliveries, merge the feed and return the weekly report."""
    tables = Warehouse(spark, data_dir, verify=True)
    return _run_and_summarize(
        spark, lambda output: run_sync_to_report(tables, *SYNCED_WINDOW, output)
    )
