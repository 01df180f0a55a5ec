from datetime import date, timedelta

import pytest
from pyspark.errors import ParseException

from sendscope import Settings, build_cube
from sendscope.dimensions import COUNTS, DIMENSIONS, METRICS
from sendscope.operators import filters
from sendscope.operators.classify import (
    classify_leads,
    classify_sends,
    tag_internal_traffic,
)
from sendscope.operators.cube import cube_sql
from sendscope.operators.metrics import rollup_all_grains, rollup_metrics, union_and_sum
from sendscope.sources.schemas import INTERNAL_RECIPIENTS
from tests.builders import MONDAY, account, make_cube_row, lead, send, week
from tests.support import assert_same_rows, collect_rows

# Synthetic recipients as (email, MX provider, expected recipient class).
RECIPIENTS = [
    ("A@GMAIL.COM", "microsoft", "gmail_personal"),
    ("a@b@gmail.example", None, "gmail_personal"),
    ("a@outlook.com", "microsoft", "personal"),
    ("a@mail.gmail.com", "google", "gmail_workspace_business"),
    (None, "google", "gmail_workspace_business"),
    ("a@corp.example", "microsoft", "ms_m365_business"),
    ("a@yahoo.co.uk", "Google", "business"),
    ("a@gmail.com ", None, "business"),
    ("a@gmail.com\n", None, "business"),
    ("gmail.com", None, "business"),
    ("a@outloo\N{KELVIN SIGN}.com", None, "business"),
]


def test_recipient_classification(make):
    sends = make.sends(
        *(
            send(recipient_email=email, recipient_mx_provider=mx)
            for email, mx, _ in RECIPIENTS
        )
    )
    columns = ("recipient_email", "recipient_mx_provider", "recipient_class")
    assert collect_rows(classify_sends(sends), *columns) == RECIPIENTS


def test_send_week_spans_year_boundary(make):
    sends = make.sends(
        *(send(send_date=day) for day in (date(2024, 12, 30), date(2025, 1, 5), None))
    )
    assert collect_rows(
        classify_sends(sends), "send_week", "send_year", "send_iso_week"
    ) == [
        (date(2024, 12, 30), 2024, 1),
        (date(2024, 12, 30), 2025, 1),
        (None, None, None),
    ]


def test_lead_classification_requires_exact_match(make):
    leads = make.leads(
        lead(
            source="intent_vendor_b", industry_raw="pharma", cohort_flag="prospecting"
        ),
        lead(source="Intent_Vendor_A", industry_raw="SaaS"),
        lead(source="intent_vendor_a ", industry_raw="saas "),
        lead(source=None, industry_raw=None),
    )
    assert collect_rows(classify_leads(leads), "cohort_type", "industry") == [
        ("intent", "healthcare"),
        *[("prospecting", "other")] * 3,
    ]


def test_classification_uses_custom_settings(make):
    settings = Settings(
        intent_sources=[],
        industries={"cloud": ["saas"]},
        consumer_domains=["Firm.Example"],
    )
    cube = build_cube(*make.star(send()), settings)
    assert collect_rows(cube, "cohort_type", "industry", "recipient_class") == [
        ("prospecting", "cloud", "personal")
    ]


def test_cube_counts_only_clean_sends_with_matching_lead_and_account(make):
    excluded = [
        {"is_warmup": True},
        {"is_warmup": None},
        {"is_internal_test": True},
        {"is_internal_test": None},
        {"send_status": "queued"},
        {"send_status": "Sent"},
        {"lead_id": "stranger"},
        {"lead_id": None},
        {"sender_account_id": None},
    ]
    sends = make.sends(send(), *(send(**overrides) for overrides in excluded))
    cube = build_cube(sends, make.leads(lead()), make.senders(account(is_active=False)))
    assert collect_rows(cube, "sends") == [(1,)]


def test_counts_and_metrics(make):
    cube = build_cube(
        *make.star(
            send(has_human_reply=True),
            send(has_human_reply=True, has_auto_reply=True),
            send(has_human_reply=True, has_auto_reply=None, has_opportunity=True),
            send(has_opportunity=True, is_bounced=None),
            send(is_bounced=True),
        )
    )
    assert cube.columns == [*DIMENSIONS, *COUNTS, *METRICS]
    assert collect_rows(cube, *COUNTS, *METRICS) == [
        (5, 1, 1, 2, 1, 20.0, 20.0, 40.0, 20.0, 3)
    ]


@pytest.mark.parametrize("shift", [0, 1, 6])
def test_date_filter_is_equivalent_before_and_after_aggregation(make, shift):
    tables = make.star(
        send(send_date=None),
        *(send(send_date=MONDAY + timedelta(days=n)) for n in range(-8, 30))
    )
    start = week(0) + timedelta(days=shift)
    end = week(2) + timedelta(days=shift)
    assert_same_rows(
        build_cube(*tables, start=start, end=end),
        filters.filter_week_range(build_cube(*tables), start, end),
    )


@pytest.mark.parametrize("numbers", [[], [0], [0, 1, 5], range(0, 80, 2)])
@pytest.mark.parametrize("undated", [True, False])
def test_week_predicate_and_its_negation_cover_all_sends(make, numbers, undated):
    days = [
        week(index) + timedelta(days=6 * is_end)
        for index in range(80)
        for is_end in (0, 1)
    ]
    sends = make.sends(*(send(send_date=day) for day in [*days, None]))
    in_weeks = filters.is_sent_in_weeks([*map(week, numbers), *[None] * undated])
    n_rows = 2 * len(numbers) + undated
    assert (sends.filter(in_weeks).count(), sends.filter(~in_weeks).count()) == (
        n_rows,
        161 - n_rows,
    )


def test_full_weeks_only_drops_partial_weeks(make):
    sends = make.sends(*(send(send_date=MONDAY + timedelta(days=n)) for n in range(14)))
    tuesday = MONDAY + timedelta(days=1)
    sunday = MONDAY + timedelta(days=13)
    assert filters.full_weeks_only(sends, tuesday, sunday).count() == 7
    assert filters.full_weeks_only(sends, tuesday, sunday - timedelta(days=1)).isEmpty()


def test_internal_traffic_tagging(make):
    internal_recipients = make.of(
        INTERNAL_RECIPIENTS,
        [
            (" QA.example", "domain"),
            ("qa.example", "domain"),
            ("probe@qa.example", "address"),
            ("Probe@Firm.example", "address"),
            ("firm.example", None),
            (" ", "domain"),
        ],
    )
    expected = [
        ("probe@qa.example", True, True),
        (" PROBE@firm.example ", True, True),
        ("x@sub.qa.example", False, None),
        ("x@firm.example", False, None),
        ("qa.example", False, None),
        ("x@", False, None),
        (None, False, None),
    ]
    sends = make.sends(
        *(send(recipient_email=row[0], is_internal_test=None) for row in expected)
    )
    tagged = tag_internal_traffic(sends, internal_recipients)
    assert_same_rows(
        tagged.select("recipient_email", "on_list", "is_internal_test"), expected
    )
    assert_same_rows(tag_internal_traffic(tagged, internal_recipients), tagged)


def test_rollup_sums_counts_within_each_cohort(make):
    cube = make.cube(
        make_cube_row(10, replies=5),
        make_cube_row(90, replies=0, industry="other"),
        make_cube_row(7, cohort_type="prospecting"),
    )
    assert_same_rows(
        rollup_metrics(cube).select("cohort_type", "sends", "hrr_pct"),
        [("intent", 100, 5.0), ("prospecting", 7, 0.0)],
    )


def test_every_grain_sums_to_cube_total(make):
    cube = make.cube(
        make_cube_row(3),
        make_cube_row(4, sender_esp=None),
        make_cube_row(5, send_week=None),
    )
    totals = rollup_all_grains(cube).groupBy("grain").sum("sends").collect()
    assert len(totals) == 32
    assert {total for _, total in totals} == {12}


def test_union_and_sum_groups_null_keys_and_zero_fills_missing_values(make):
    left = make.of("key string, a long", [(None, 1), (None, 2), ("x", 3)])
    right = make.of("key string, b long", [(None, 5), ("y", 7)])
    assert_same_rows(
        union_and_sum(["key"], left, right), [(None, 3, 5), ("x", 3, 0), ("y", 0, 7)]
    )


def test_cube_sql_parameters_prevent_injection(make):
    cube = make.cube(make_cube_row(1), make_cube_row(2, lead_source="x' OR '1'='1"))
    statement = (
        "SELECT sends FROM outreach_cube WHERE lead_source = :source -- one source\n;"
    )
    assert collect_rows(cube_sql(cube, statement, {"source": "x' OR '1'='1"})) == [(2,)]


def test_cube_sql_preserves_order_by(make):
    cube = make.cube(*(make_cube_row(sends) for sends in (2, 3, 1)))
    statement = "WITH c AS (SELECT * FROM outreach_cube) SELECT sends FROM c ORDER BY sends DESC"
    assert collect_rows(cube_sql(cube, statement)) == [(3,), (2,), (1,)]


@pytest.mark.parametrize(
    "statement", ["DROP VIEW outreach_cube", "CREATE TABLE t AS SELECT 1"]
)
def test_cube_sql_rejects_write_statements(make, statement):
    with pytest.raises(ParseException):
        cube_sql(make.cube(make_cube_row()), statement)
