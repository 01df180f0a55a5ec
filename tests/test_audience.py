"""Compare sketch estimates with exact counts, including at sizes where sketches are approximate."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from sendscope.analyses import audience
from sendscope.presets import load_enriched_sends
from tests.support import assert_same_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def enriched(spark, request):
    return load_enriched_sends(spark, request.getfixturevalue(request.param))


def test_lead_reach_is_within_tolerance(enriched):
    leads = defaultdict(list)
    for row in enriched.select(
        "cohort_type", "lead_source", "send_week", "lead_id"
    ).collect():
        leads["week", *row[:3]].append(row.lead_id)
        leads["all", *row[:2], None].append(row.lead_id)
    estimates = audience.approx_lead_reach(enriched).collect()
    assert Counter(row[:4] for row in estimates) == Counter(leads.keys())
    for row in estimates:
        assert row.sends == len(leads[row[:4]])
        assert row.approx_leads == pytest.approx(len(set(leads[row[:4]])), rel=0.03)


def test_source_overlap_matches_exact_counts(enriched):
    mailboxes = defaultdict(set)
    for source, address in (
        enriched.select("lead_source", "recipient_email").dropna().collect()
    ):
        if address.strip(" "):
            mailboxes[source].add(address.strip(" ").lower())
    expected = [
        (a, b, len(mailboxes[a]), len(mailboxes[b]), len(mailboxes[a] & mailboxes[b]))
        for a, b in combinations(sorted(mailboxes), 2)
    ]
    assert_same_rows(audience.approx_source_overlap(enriched), expected)


def test_source_overlap_beyond_sketch_capacity(spark):
    def make_source_df(name: str, start: int, end: int):
        return spark.range(start, end, numPartitions=3).selectExpr(
            f"'{name}' AS lead_source", "concat(id, '@firm.example') AS recipient_email"
        )

    df = make_source_df("a", 0, 2_500_000).union(
        make_source_df("b", 1_000_000, 3_000_000)
    )
    (overlap,) = audience.approx_source_overlap(df).collect()
    assert overlap[2:4] == pytest.approx((2_500_000, 2_000_000), rel=0.01)
    assert overlap.shared_mailboxes == pytest.approx(1_500_000, abs=0.005 * 3_000_000)


def test_source_overlap_with_hundreds_of_sources(spark):
    """Source n has mailbox IDs starting at 100 * n. Every tenth source exceeds sketch capacity."""
    sizes = [60_000 if n % 10 == 0 else 150 for n in range(300)]
    mailbox_expr = "explode(sequence(100 * id, 100 * id + if(id % 10 = 0, 59999, 149)))"
    df = spark.range(300).selectExpr(
        "string(1000 + id) AS lead_source", f"{mailbox_expr} AS box"
    )
    df = df.selectExpr("lead_source", "concat(box, '@firm.example') AS recipient_email")
    overlaps = audience.approx_source_overlap(df, precision=15).collect()
    assert len(overlaps) == 300 * 299 // 2
    for row in overlaps:
        a = int(row.source_a) - 1000
        b = int(row.source_b) - 1000
        num_shared = max(min(100 * a + sizes[a], 100 * b + sizes[b]) - 100 * b, 0)
        assert row[2:4] == pytest.approx((sizes[a], sizes[b]), rel=0.05)
        # These sketches are 32 times smaller than the default, whose tolerance is 0.5% of the union.
        tolerance = max(0.005 * 32**0.5 * (sizes[a] + sizes[b] - num_shared), 3) * (
            num_shared > 0
        )
        assert row.shared_mailboxes == pytest.approx(num_shared, abs=tolerance)


def assert_frequent_domains(enriched):
    domain_counts = defaultdict(Counter)
    for class_name, address in (
        enriched.select("recipient_class", "recipient_email").dropna().collect()
    ):
        _, separator, domain = address.rpartition("@")
        if separator and domain.strip(" "):
            domain_counts[class_name][domain.strip(" ").lower()] += 1
    totals = {
        class_name: counts.total() for class_name, counts in domain_counts.items()
    }
    estimates = {
        row[:2]: row
        for row in audience.approx_top_recipient_domains(enriched).collect()
    }
    for (class_name, domain), row in estimates.items():
        assert row.class_sends == totals[class_name]
        assert domain_counts[class_name][domain] >= 0.004 * totals[class_name]
        assert row.approx_sends == pytest.approx(
            domain_counts[class_name][domain], abs=0.001 * totals[class_name]
        )
    for class_name, counts in domain_counts.items():
        assert all(
            (class_name, domain) in estimates
            for domain, n in counts.items()
            if n >= totals[class_name] / 200
        )


def test_frequent_domains(enriched):
    assert_frequent_domains(enriched)


def test_frequent_domains_beyond_sketch_capacity(spark):
    domain_expr = (
        "CASE WHEN id % 200 < 20 THEN concat('frequent', id % 200)"
        " WHEN id % 200 < 40 AND id % 4000 < 3000 THEN concat('rare', id % 200) ELSE string(id) END"
    )
    df = spark.range(200_000, numPartitions=5).selectExpr(
        "'business' AS recipient_class",
        f"concat('x@', {domain_expr}, '.example') AS recipient_email",
    )
    assert_frequent_domains(df)


def test_leads_are_linked_transitively_but_not_by_blank_addresses(make):
    contacts = make.of(
        "lead_id string, cohort_type string, recipient_email string",
        [
            ("c", "intent", "one@firm.example"),
            ("a", "prospecting", "two@firm.example"),
            ("d", "prospecting", " ONE@firm.example"),
            ("d", "prospecting", "two@firm.example"),
            ("b", "intent", " "),
            ("e", "intent", " "),
            ("f", "intent", None),
        ],
    )
    assert_same_rows(
        audience.linked_lead_groups(contacts).drop("cohort_type"),
        [
            *((lead_id, "a", 3, True) for lead_id in "acd"),
            *((lead_id, lead_id, 1, False) for lead_id in "bef"),
        ],
    )
