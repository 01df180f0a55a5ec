"""Tests for the physical plan properties that let the jobs scale to a large send log."""

import re
from datetime import date

import pytest

from sendscope import Store, Warehouse, build_cube
from sendscope.cli import discover_queries
from sendscope.operators.cube import CUBE_VIEW, cube_sql
from sendscope.operators.filters import is_sent_in_weeks
from sendscope.plans.stored_cube import store_cube
from sendscope.sources.monthly import write_sends_by_month
from sendscope.sources.schemas import LEADS, SENDERS, SENDS
from sendscope.sources.versions import VersionedTable
from tests.builders import account, lead, send, week, write_table
from tests.support import assert_same_rows, get_physical_plan, collect_rows

QUERIES = discover_queries()
ANALYSES = [
    "cohort_efficiency",
    "top_cells",
    "source_decay",
    "sender_ranking",
    "recipient_by_cohort",
    "industry_sender_ranking",
    "cell_variance",
    "power_baseline",
]


def find_table_scans(plan: str, table: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]


def test_cube_scans_each_table_once_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(QUERIES["build_cube"](spark, sample_dir))
    (sends_scan,), (leads_scan,) = find_table_scans(
        plan, "email_send_events"
    ), find_table_scans(plan, "leads")
    assert "EqualTo(send_status,sent)" in sends_scan
    assert "send_id" not in sends_scan and "campaign_id" not in sends_scan
    assert "created_at" not in leads_scan and "cohort_flag" not in leads_scan
    assert plan.count("hashpartitioning") == 1


@pytest.mark.parametrize("name", [*ANALYSES, "report_snapshot", "full_weeks_only"])
def test_date_filters_are_pushed_down(spark, sample_dir, name):
    scans = find_table_scans(
        get_physical_plan(QUERIES[name](spark, sample_dir)), "email_send_events"
    )
    assert scans and all("GreaterThanOrEqual(send_date" in scan for scan in scans)


@pytest.mark.parametrize(
    "name", ["cohort_efficiency", "sender_ranking", "source_decay"]
)
def test_unused_dimension_columns_are_pruned(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert "recipient_email" not in plan and "industry_raw" not in plan


def test_non_contiguous_weeks_are_pushed_down_as_date_ranges(spark, sample_dir):
    week_filter = is_sent_in_weeks(
        [date(2024, 1, 1), date(2025, 5, 12), date(2025, 5, 19), None]
    )
    plan = get_physical_plan(Warehouse(spark, sample_dir).sends.where(week_filter))
    assert (
        "GreaterThanOrEqual(send_date,2025-05-12),LessThanOrEqual(send_date,2025-05-25)"
        in plan
    )


def test_cube_sql_leaves_cube_view_unfiltered(spark, sample_dir):
    full_cube = build_cube(*Warehouse(spark, sample_dir).star)
    QUERIES["cube_sql"](spark, sample_dir)
    assert_same_rows(spark.table(CUBE_VIEW), full_cube)


@pytest.fixture(scope="module", params=["daily", "monthly"])
def stored_dir(spark, make, request, tmp_path_factory):
    """Store a three-month send log and corrupt all data files outside `week(0)`."""
    root = tmp_path_factory.mktemp(request.param)
    sends = make.sends(
        send(send_date=None), *(send(send_date=week(n)) for n in (-5, 0, 1, 5))
    )
    if request.param == "daily":
        Store(spark, root).start(sends=sends)
    else:
        write_sends_by_month(sends, root / SENDS)
    store_cube(sends, *make.star()[1:], root / "cube")
    for file in root.glob("*/data/**/*.parquet"):
        if not file.parent.name.endswith(f"={week(0)}"):
            file.write_bytes(b"made unreadable on purpose")
    write_table(root / f"{LEADS}.parquet", LEADS, [lead()])
    write_table(root / f"{SENDERS}.parquet", SENDERS, [account()])
    return root


def test_date_range_prunes_stored_log_partitions(spark, stored_dir, without_broadcast):
    cube = build_cube(*Warehouse(spark, stored_dir).star, start=week(0), end=week(0))
    assert re.search(r"PartitionFilters: \[.*send_date", get_physical_plan(cube))
    assert collect_rows(cube, "send_week", "sends") == [(week(0), 1)]


def test_sql_on_unfiltered_view_prunes_partitions(spark, stored_dir, without_broadcast):
    live_cube = build_cube(*Warehouse(spark, stored_dir).star)
    for cube in (live_cube, VersionedTable(spark, stored_dir / "cube").read()):
        statement = "SELECT sum(sends) FROM outreach_cube WHERE send_week = :week"
        assert collect_rows(cube_sql(cube, statement, {"week": week(0)})) == [(1,)]


def test_cohort_filter_is_pushed_below_leads_join(spark, sample_dir):
    plan = get_physical_plan(QUERIES["cube_sql"](spark, sample_dir))
    assert re.search(r"Condition : .*lead_source_raw#\d+ IN \(intent_vendor_a", plan)


@pytest.mark.parametrize(
    "name",
    [
        *ANALYSES,
        "all_violations",
        "approx_source_overlap",
        "bayesian_decay_alerts",
        "cell_scaling_headroom",
        "check_dimension_totals",
        "cost_per_opportunity",
        "settled_rates",
    ],
)
def test_large_plans_avoid_cartesian_products_broadcasts_and_python_udfs(
    spark, sample_dir, without_broadcast, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)
    assert "Broadcast" not in plan or "_carried" in plan
