"""Tests for the three settled cube rules and for cube restatement after mapping changes."""

from datetime import date, timedelta
from functools import partial

import pytest

from sendscope import Settings, Warehouse, build_cube
from sendscope.cli import ANALYSES
from sendscope.operators.cube import NO_RULES, CubeRules, build_settled_cube
from sendscope.plans.remapping import Mappings, restate_cube
from sendscope.plans.stored_cube import store_settled_cube
from sendscope.presets import AS_OF, SMALL_VOLUME
from sendscope.quality import checks
from sendscope.reports import sections
from sendscope.sources.schemas import INDUSTRY_REVIEWS
from sendscope.sources.scratch import materialize
from sendscope.sources.versions import VersionedTable
from tests.builders import MONDAY, account, lead, send, week
from tests.support import assert_same_rows, collect_rows

TUESDAY = MONDAY + timedelta(days=1)


@pytest.fixture(scope="module")
def tables(make):
    sends = make.sends(
        *(
            send(send_date=day, has_human_reply=True)
            for day in (MONDAY, TUESDAY, week(1))
        ),
        send(sender_account_id="unknown state"),
        send(sender_account_id="newcomer", send_date=TUESDAY),
    )
    accounts = (
        account(),
        account("unknown state", is_active=None),
        account("newcomer", "new"),
    )
    return sends, make.leads(lead()), make.senders(*accounts)


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (CubeRules(rates_through=MONDAY), [(3, 2, 50.0), (1, 0, None)]),
        (CubeRules(active_accounts=True), [(2, 2, 100.0), (1, 1, 100.0)]),
        (CubeRules(whole_weeks=True), [(3, 3, 66.6667)]),
    ],
)
def test_each_rule_applies_independently(tables, rules, expected):
    cube = build_settled_cube(*tables, rules, end=week(1) + timedelta(days=5))
    platform_df = cube.filter("sender_esp = 'platform_a'").orderBy("send_week")
    assert collect_rows(platform_df, "volume_sends", "sends", "hrr_pct") == expected


def test_settled_cube_without_rules_matches_base_cube(spark, awkward_dir):
    star = Warehouse(spark, awkward_dir).star
    settled_cube = build_settled_cube(*star, NO_RULES).drop(
        "last_send_date", "volume_sends"
    )
    assert_same_rows(settled_cube, build_cube(*star))


def test_stored_settled_cube_records_cutoff_dates_in_metadata(tables, tmp_path):
    metadata = store_settled_cube(*tables, tmp_path, CubeRules(MONDAY)).notes()
    assert (metadata["rates_through"], metadata["volume_through"]) == (
        str(MONDAY),
        str(week(1)),
    )


def test_analyses_and_sections_accept_groups_without_settled_sends(tables):
    cube = materialize(build_settled_cube(*tables, CubeRules(MONDAY)))
    kwargs = {"start": MONDAY, "end": week(2), "thresholds": SMALL_VOLUME}
    section_fns = (
        sections.best_combinations,
        sections.patterns,
        sections.recommendations,
    )
    for analysis in (
        *ANALYSES.values(),
        *(partial(section, **kwargs) for section in section_fns),
    ):
        assert set(collect_rows(analysis(cube))) >= set(
            collect_rows(analysis(cube.filter("sends > 0")))
        )


def test_restatement_reclassifies_sends_and_persists_mappings(spark, make, tmp_path):
    leads = make.leads(
        lead("known"),
        lead("moves", "newcomer", industry_raw="dentist"),
        lead("unmapped", "Newcomer", industry_raw="bakery"),
    )
    sends = make.sends(
        *(send(lead_id=key) for key in ("known", "moves", "moves", "unmapped"))
    )
    labels = {"saas": "healthcare", "dentist": "healthcare", "bakery": "Healthcare"}
    reviews = make.of(
        INDUSTRY_REVIEWS, [(*pair, date(2030, 1, 1)) for pair in labels.items()]
    )
    after = Mappings(Settings().with_intent_sources("newcomer"), reviews)
    result = restate_cube(
        sends, leads, make.senders(account()), Mappings(), after, AS_OF, tmp_path
    )
    assert_same_rows(
        result.read("moves").drop("human_replies", "opportunities"),
        [
            ("intent", "tech_it", "intent", "tech_it", 1, 1),
            ("prospecting", "other", "intent", "healthcare", 1, 2),
            ("prospecting", "other", "prospecting", "other", 1, 1),
        ],
    )
    assert collect_rows(result.read("reviews")) == [("dentist", "healthcare")]
    assert collect_rows(result.read("remaining"), "check_name") == [
        (checks.SOURCE_MAPPING,)
    ]
    cube_table = VersionedTable(spark, tmp_path / "cube")
    assert "newcomer" in cube_table.notes()["settings"]["intent_sources"]
    assert collect_rows(
        cube_table.read().filter("industry = 'healthcare'"), "sends"
    ) == [(2,)]
