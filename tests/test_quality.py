"""Each data quality check passes on valid data and fails on the violation it targets."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from sendscope import build_cube
from sendscope.plans import reconcile
from sendscope.plans.stored_cube import store_cube
from sendscope.quality import checks
from sendscope.quality.gate import ReconciliationError
from sendscope.sources.schemas import LEADS, SENDERS, SENDS
from sendscope.sources.versions import VersionedTable
from tests.builders import MONDAY, account, make_cube_row, lead, send, week, write_table
from tests.support import assert_same_rows, collect_rows

AS_OF = week(3)


def collect_violations(violations):
    return collect_rows(violations.drop("check_name"))


@pytest.fixture
def healthy(make):
    return make.star(
        send("a", has_human_reply=True),
        send("b", send_date=week(1), has_opportunity=True),
        send("c", is_warmup=True),
    )


def test_valid_data_passes_all_checks(healthy, tmp_path):
    result = reconcile.run_reconciliation(*healthy, AS_OF, tmp_path)
    assert collect_rows(result.summary, "check_no", "passed") == [
        (n, True) for n in range(1, 11)
    ]
    result.raise_on_failure()
    sends, leads, _ = healthy
    assert checks.check_outcome_totals(build_cube(*healthy), sends).isEmpty()
    assert checks.check_dimension_totals(build_cube(*healthy), sends, leads).isEmpty()


def test_stale_stored_cube_fails_reconciliation(spark, healthy, tmp_path):
    sends, leads, senders = healthy
    stale_cube = store_cube(
        sends.filter("send_id <> 'b'"), leads, senders, tmp_path / "cube"
    ).read()
    result = reconcile.run_reconciliation(*healthy, AS_OF, tmp_path, cube=stale_cube)
    assert collect_rows(result.summary.filter("NOT passed"), "check_no") == [(1,), (6,)]
    violations = VersionedTable(spark, tmp_path / "violations").read()
    assert {name: json.loads(detail) for name, detail in violations.collect()} == {
        checks.TOTAL_SENDS: {"cube_sends": 1, "source_sends": 2, "difference": 1},
        checks.DATE_COVERAGE: {"missing_date": week(1).isoformat()},
    }
    with pytest.raises(ReconciliationError, match="Missing dates"):
        result.raise_on_failure()


def test_empty_cube_fails_totals_checks_against_nonempty_source(make, healthy):
    sends, empty_cube = healthy[0], make.cube()
    assert collect_violations(checks.check_total_sends(empty_cube, sends)) == [
        (0, 2, 2)
    ]
    assert_same_rows(
        checks.check_outcome_totals(empty_cube, sends),
        [("human_replies", 0, 1), ("opportunities", 0, 1)],
    )
    assert checks.check_cohort_split(empty_cube).isEmpty()
    assert checks.check_industry_coverage(empty_cube).isEmpty()
    assert checks.check_exclusions(empty_cube, sends).isEmpty()


def test_detects_unknown_cohorts_and_recipient_classes(make):
    cube = make.cube(
        make_cube_row(1),
        make_cube_row(2, cohort_type=None, recipient_class=None, lead_source="small"),
        make_cube_row(4, cohort_type="Intent", recipient_class="odd", lead_source=None),
    )
    assert collect_violations(checks.check_cohort_split(cube)) == [(1, 0, 1, 7, 6)]
    assert checks.check_window_cohorts(cube, week(1), week(2)).isEmpty()
    assert collect_violations(checks.check_cohort_domain(cube)) == [
        (None, 1, 4),
        ("small", 1, 2),
    ]
    assert_same_rows(
        collect_violations(checks.check_recipient_domain(cube)),
        [(None, 1, 2), ("odd", 1, 4)],
    )


def test_duplicate_check_covers_all_statuses_but_excludes_warmup(make):
    sends = make.sends(
        *[
            send("sent"),
            send("failed", send_status="failed"),
            send("warm", is_warmup=True),
        ]
        * 2
    )
    assert_same_rows(
        collect_violations(checks.check_duplicate_sends(sends)),
        [("sent", 2), ("failed", 2)],
    )


def test_midweek_cutoff_passes_when_weeks_are_aligned(make):
    friday = MONDAY + timedelta(days=4)
    tables = make.star(send(send_date=friday))
    cube, sends = build_cube(*tables), tables[0]
    assert checks.check_date_coverage(cube, sends, friday, days=1).isEmpty()
    assert checks.check_window_sends(cube, sends, friday, week(2)).isEmpty()
    strict = {"align_weeks": False}
    assert collect_violations(
        checks.check_date_coverage(cube, sends, friday, 1, **strict)
    ) == [(friday,)]
    violations = checks.check_window_sends(cube, sends, friday, week(2), **strict)
    assert collect_violations(violations) == [(0, 1, 1)]


def test_detects_warmup_sends_in_cube(healthy):
    sends, leads, senders = healthy
    cube_with_warmup = build_cube(
        sends.withColumn("is_warmup", lit(False)), leads, senders
    )
    assert collect_violations(checks.check_exclusions(cube_with_warmup, sends)) == [
        (3, 3, 1, 2)
    ]


def test_detects_out_of_bounds_rates(make):
    cube = make.cube(
        make_cube_row(1, 0),
        make_cube_row(2, 2, 2),
        make_cube_row(3, 4),
        make_cube_row(4, opps=-1),
    )
    assert collect_rows(checks.check_rate_bounds(cube), "sends") == [(3,), (4,)]


@pytest.mark.parametrize(("other", "expected"), [(300, []), (301, [(301, 1001, 30.1)])])
def test_other_industry_share_limit_is_inclusive(make, other, expected):
    cube = make.cube(make_cube_row(700), make_cube_row(other, industry="other"))
    assert collect_violations(checks.check_industry_coverage(cube)) == expected


def test_detects_unmapped_sources_of_recent_leads(make):
    cutoff = datetime.combine(AS_OF, datetime.min.time()) - timedelta(days=90)
    leads = make.leads(
        lead(source="prospecting_platform_c"),
        lead(source=None),
        lead(source="new", created_at=cutoff),
        lead(source="retired", created_at=cutoff - timedelta(microseconds=1)),
        lead(source="undated", created_at=None),
    )
    assert_same_rows(
        collect_violations(checks.check_source_mapping(leads, AS_OF)),
        [(None,), ("new",)],
    )


def test_detects_cohort_flag_that_contradicts_lead_source(make, healthy):
    mislabeled_leads = make.leads(lead(cohort_flag="prospecting"))
    assert_same_rows(
        checks.check_dimension_totals(
            build_cube(*healthy), healthy[0], mislabeled_leads
        ),
        [("cohort", "intent", 2, 0), ("cohort", "prospecting", 0, 2)],
    )


def test_orphans_are_written_for_repair(spark, make, tmp_path):
    tables = make.star(
        send("fine"),
        send("both", lead_id=None, sender_account_id="gone"),
        send("account", sender_account_id="gone"),
        send("warm", lead_id=None, is_warmup=True),
    )
    assert reconcile.explain_exclusions(*tables, tmp_path).count() == 4
    orphans = VersionedTable(spark, tmp_path / "orphans").read()
    assert orphans.columns == [*tables[0].columns, "reason"]
    assert_same_rows(
        orphans.select("send_id", "reason"),
        [("both", "unknown_lead"), ("account", "unknown_sender")],
    )


def test_offending_keys_are_written_with_their_rule(spark, tmp_path):
    tables = {
        SENDS: [send("a"), send("a"), send("a", send_status=None, lead_id="stranger")],
        LEADS: [lead(), lead(cohort_flag="Intent")],
        SENDERS: [account()],
    }
    for name, rows in tables.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    assert (
        reconcile.validate_source_tables(spark, tmp_path, tmp_path / "out").count() == 8
    )
    assert_same_rows(
        VersionedTable(spark, tmp_path / "out" / "offenders").read(),
        [
            (SENDS, "repeated_key", "a", 2),
            (SENDS, "bad_status", "a", 1),
            (SENDS, "unknown_lead", "a", 1),
            (LEADS, "repeated_key", "lead", 1),
            (LEADS, "bad_cohort_flag", "lead", 1),
        ],
    )
