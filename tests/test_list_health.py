from datetime import date, datetime, timedelta

from pyspark.sql.functions import lit

from sendscope.analyses import list_health
from sendscope.operators.enrich import attribute_sends, enrich_sends
from tests.builders import MONDAY, account, lead, send, week
from tests.support import assert_same_rows, collect_rows

TUESDAY = MONDAY + timedelta(days=1)


def test_saturation_counts_prior_weeks_per_mailbox_across_leads(make):
    sends = make.sends(
        send(),
        send(send_date=TUESDAY),
        send(
            send_date=week(4), lead_id="resold", recipient_email="SOMEONE@firm.example "
        ),
        send(send_date=None),
        send(recipient_email=" "),
    )
    enriched = enrich_sends(
        sends, make.leads(lead(), lead("resold", None)), make.senders(account())
    )
    assert_same_rows(
        list_health.list_saturation(enriched).select(
            "cohort_type", "earlier_weeks", "sends"
        ),
        [("intent", 0, 2), ("prospecting", 1, 1)],
    )


def test_only_sends_after_bounce_date_count_as_avoidable(make):
    tables = make.star(
        send(send_date=week(-1)),
        send(is_bounced=True),
        send(),
        send(send_date=TUESDAY, is_bounced=True),
        send(send_date=TUESDAY, recipient_email="other@firm.example"),
    )
    avoidable = list_health.sends_after_bounce(enrich_sends(*tables))
    assert collect_rows(avoidable, "send_week", "sends", "bounces") == [(MONDAY, 1, 1)]


def simulate_sends(spark, num_sends, batches, reply_rate="0.02", bounce_rate="0.02"):
    """Generate sends for one source and platform, heavily skewed to early batches and accounts."""
    df = spark.range(num_sends, numPartitions=2).selectExpr(
        f"int({batches} * pow(rand(1), 4)) AS n"
    )
    with_week = df.selectExpr("*", f"n * 8 div {batches} + int(3 * rand(2)) AS w")
    return with_week.selectExpr(
        *(f"'same' AS {name}" for name in ("cohort_type", "lead_source", "sender_esp")),
        "string(n) AS sender_account_id",
        "date_add(DATE '2020-01-01', n) AS lead_created_at",
        f"date_add(DATE '{week(-12)}', int(7 * w)) AS send_week",
        "send_week AS send_date",
        f"rand(3) < {reply_rate} AS human_reply",
        f"rand(4) < {bounce_rate} AS bounced",
        "false AS auto_reply",
        "false AS opportunity",
    )


def flagged(sends):
    batches = list_health.delivery_batch_quality(sends, MONDAY).filter("suspect")
    accounts = list_health.sender_account_health(sends).filter("at_risk")
    days = sorted(row.delivered_on.day for row in batches.collect())
    return days, collect_rows(accounts, "sender_account_id")


def test_many_small_healthy_groups_produce_no_false_positives(spark):
    assert flagged(simulate_sends(spark, 30_000, batches=3000)) == ([], [])


def test_source_wide_decline_flags_no_batches_or_accounts(spark):
    declining = simulate_sends(
        spark, 300_000, 30, "if(w < 6, 0.05, 0.005)", "if(w < 6, 0.01, 0.2)"
    )
    assert flagged(declining) == ([], [])


def test_detects_injected_anomalies(spark):
    anomalous = simulate_sends(
        spark, 100_000, 30, "if(n = 4, 0, 0.02)", "if(n = 20, 0.1, 0.02)"
    )
    assert flagged(anomalous) == ([5, 21], [("20",)])


def test_single_bounce_is_not_flagged(spark):
    healthy = simulate_sends(spark, 50_000, 1, bounce_rate="0")
    single_bounce = healthy.limit(1).withColumns(
        {
            "bounced": lit(True),
            "sender_account_id": lit("new"),
            "lead_created_at": lit(MONDAY),
        }
    )
    assert flagged(healthy.union(single_bounce)) == ([], [])


def test_bad_batch_is_flagged_unless_unsettled_or_without_peers(make):
    leads = make.leads(
        lead(), lead("bad", created_at=datetime(2025, 5, 2, 9)), lead("lone", "new")
    )
    sends = make.sends(
        *20
        * [
            send(),
            send(lead_id="bad", is_bounced=True),
            send(lead_id="lone", is_bounced=True),
        ]
    )
    enriched = enrich_sends(sends, leads, make.senders(account()))
    batches = list_health.delivery_batch_quality(enriched, MONDAY)
    assert collect_rows(batches.filter("suspect"), "delivered_on") == [
        (date(2025, 5, 2),)
    ]
    assert list_health.delivery_batch_quality(enriched, week(-1)).isEmpty()


def test_account_health_uses_per_platform_baseline(make):
    senders = make.senders(account(), account("failing"), account("alone", None))
    bounced = [
        send(sender_account_id=name, is_bounced=True) for name in ("failing", "alone")
    ]
    attributed = attribute_sends(
        make.sends(*8 * [send(lead_id=None), *bounced]), senders
    )
    health = list_health.sender_account_health(attributed)
    assert_same_rows(
        health.select("sender_account_id", "expected_bounces", "bounce_p", "at_risk"),
        [
            ("account", 4.0, 1.0, False),
            ("failing", 4.0, 1 / 256, True),
            ("alone", 8.0, 1.0, False),
        ],
    )
