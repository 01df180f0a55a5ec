"""Tests that a repair keeps the top-ranked row per send without losing or fabricating data."""

import pytest

from sendscope import Store, Warehouse
from sendscope.plans.repair import repair_send_log, split_duplicates
from sendscope.presets import AS_OF
from sendscope.quality import checks
from sendscope.sources.schemas import LEADS, SENDS
from sendscope.sources.scratch import ScratchDir
from sendscope.sources.versions import VersionedTable
from tests.builders import make_delivery, send
from tests.support import assert_same_rows, collect_rows, stopping_before_commit


def test_deduplication_keeps_top_ranked_row_regardless_of_input_order(spark, make):
    duplicate_pairs = [
        (send("status"), send("status", send_status=None, has_opportunity=True)),
        (
            send("flags", campaign_id="z", is_bounced=True),
            send("flags", has_auto_reply=None),
        ),
        (send("null", lead_id="é"), send("null", lead_id=None)),
        (send("text", copy_variant="Z"), send("text", copy_variant="a")),
        (send("false"), send("false", is_warmup=True)),
        (send("same"), send("same")),
    ]
    preferred, duplicates = zip(*duplicate_pairs)
    for rows in (
        preferred + duplicates + duplicates,
        duplicates + duplicates + preferred,
    ):
        with ScratchDir(spark) as scratch:
            deduped_df, removed_df = split_duplicates(
                make.sends(*rows, send("single")), scratch
            )
            assert_same_rows(deduped_df, make.sends(*preferred, send("single")))
            assert_same_rows(removed_df, make.sends(*duplicates, *duplicates))


def test_repair_writes_audit_record_and_is_idempotent(spark, make, tmp_path):
    sends, leads, senders = make.star(
        *3 * [send("replayed")],
        send("found", lead_id="lost"),
        send("orphan", lead_id=None, sender_account_id="gone"),
        send("failed", lead_id="never", send_status="failed"),
    )
    deliveries = make.deliveries(
        make_delivery(1, "lost"), make_delivery(2, "unmailed"), make_delivery(3, "lead")
    )
    common_args = (senders, deliveries, AS_OF, tmp_path)
    with stopping_before_commit(LEADS):
        repair_send_log(sends, leads, *common_args)
    assert not VersionedTable(spark, tmp_path / SENDS).exists()

    repair = repair_send_log(sends, leads, *common_args)
    assert_same_rows(
        repair.sends.select("send_id", "stored_copies", "lead_state", "sender_known"),
        [
            ("replayed", 3, "known", True),
            ("found", 1, "recovered", True),
            ("orphan", 1, "missing", False),
            ("failed", 1, "missing", True),
        ],
    )
    unresolved = collect_rows(repair.record.read("unresolved"), "send_id", "reason")
    assert unresolved == [("orphan", "unknown_lead, unknown_sender")]
    check_results = repair.record.read("checks")
    failed_before = [("before", checks.DUPLICATE_SENDS), ("before", checks.TOTAL_SENDS)]
    assert check_results.count() == 20
    assert_same_rows(
        check_results.filter("NOT passed").select("stage", "check_name"),
        [*failed_before, ("after", checks.TOTAL_SENDS)],
    )

    first_snapshot = Warehouse(spark, tmp_path)
    assert_same_rows(
        first_snapshot.sends.union(repair.record.read("removed_copies")), sends
    )
    assert_same_rows(first_snapshot.leads.select("lead_id"), [("lead",), ("lost",)])
    repair_send_log(first_snapshot.sends, first_snapshot.leads, *common_args)
    for name in (SENDS, LEADS):
        assert_same_rows(
            Warehouse(spark, tmp_path).table(name), first_snapshot.table(name)
        )


def test_repair_does_not_overwrite_existing_store(spark, make, tmp_path):
    tables = make.star(send())
    Store(spark, tmp_path).start(leads=tables[1])
    with pytest.raises(ValueError, match="holds a store"):
        repair_send_log(*tables, make.deliveries(), AS_OF, tmp_path)
