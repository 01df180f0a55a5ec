"""Repair the source tables after a failed reconciliation, where the available data allows.

Replayed syncs create duplicate sends, and a missed import leaves orphaned sends with no lead.
Sends are deduplicated by status and outcome count, and missing leads are recovered from vendor
deliveries. No values are imputed and no send is dropped; unresolved issues are reported instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)

from sendscope.operators.filters import eligible_sends
from sendscope.operators.joins import lookup_join
from sendscope.operators.merge import get_new_leads
from sendscope.operators.metrics import union_all
from sendscope.operators.screening import hash_keys, split_by_bloom_filter
from sendscope.plans.reconcile import run_reconciliation
from sendscope.plans.store import Store
from sendscope.quality.audit import ORPHAN_REASONS, flag_orphans
from sendscope.session import map_concurrently
from sendscope.settings import DEFAULT_SETTINGS, Settings
from sendscope.sources.schemas import LEADS, SCHEMAS, SENDS
from sendscope.sources.scratch import ScratchDir, materialize
from sendscope.sources.versions import SENDS_BY_DAY, DatasetBundle, VersionedTable

REPAIR_RECORD_DIR = "repair"

_OUTCOME_FLAGS = ("has_human_reply", "has_auto_reply", "has_opportunity", "is_bounced")


@dataclass(frozen=True)
class RepairResult:
    """The result of `repair_send_log`.

    Attributes:
        sends: The repaired log. Each send also has a `stored_copies` count, a `lead_state` of
            `known`, `recovered` or `missing`, and a `sender_known` flag.
        record: The audit record: `removed_copies`, `recovered_leads`, `unresolved` eligible sends
            with their `reason`, and the `checks` and `violations` of each `stage`.
    """

    sends: DataFrame
    record: DatasetBundle


def repair_send_log(
    sends: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    deliveries: DataFrame,
    as_of: date,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> RepairResult:
    """Publish repaired sends and leads to `output`, reconciling `before` and `after` the repair.

    The audit record is published first, so every row is always in either the record or the log.
    The repair is idempotent and preserves both schemas. An `output` containing a store is rejected
    because its sync history would be lost; initialize a new store from the result instead.
    """
    spark = sends.sparkSession
    store = Store(spark, output)
    if store.sends.is_started() or store.leads.is_started():
        raise ValueError(f"{output} holds a store; choose another output")
    send_table, lead_table = (
        VersionedTable(spark, f"{output}/{name}") for name in (SENDS, LEADS)
    )
    with ScratchDir(spark) as scratch:
        deduped, removed = split_duplicates(sends, scratch)
        send_draft = send_table.draft(
            deduped, SENDS_BY_DAY, in_place=SENDS_BY_DAY.suits(sends)
        )
        deduped = send_table.read(version=send_draft)
        invalid_keys = _find_invalid_keys(deduped, removed, leads, senders)
        new_leads = get_new_leads(leads, deliveries, settings)
        recovered = scratch.materialize(
            new_leads.join(invalid_keys["lead_id"], "lead_id", "left_semi")
        )
        lead_draft = lead_table.draft(union_all([leads, recovered]))
        all_leads = lead_table.read(version=lead_draft)
        candidates, valid_sends = split_by_bloom_filter(
            deduped, {key: hash_keys(ids, key) for key, ids in invalid_keys.items()}
        )
        flagged = flag_orphans(materialize(candidates), all_leads, senders)

        def reconcile_stage(stage: str) -> list[DataFrame]:
            tables = (sends, leads) if stage == "before" else (deduped, all_leads)
            result = run_reconciliation(
                *tables, senders, as_of, scratch.new_path(), settings
            )
            stage_col = lit(stage).alias("stage")
            return [
                df.select(stage_col, "*") for df in (result.summary, result.violations)
            ]

        checks, violations = zip(
            *map_concurrently(spark, reconcile_stage, ["before", "after"]), strict=True
        )
        datasets = {
            "removed_copies": removed,
            "recovered_leads": recovered,
            "unresolved": _get_unresolved_orphans(flagged),
            "checks": union_all(checks),
            "violations": union_all(violations),
        }
        audit_record = DatasetBundle(spark, f"{output}/{REPAIR_RECORD_DIR}").publish(
            datasets, {"as_of": as_of}
        )
    metadata = {"repair_version": audit_record.current().number}
    lead_table.commit(lead_draft, metadata)
    send_table.commit(send_draft, metadata)
    return RepairResult(
        _with_findings(flagged, audit_record).unionByName(
            _with_default_findings(valid_sends)
        ),
        audit_record,
    )


def split_duplicates(
    sends: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated sends and the removed rows, both valid for the lifetime of `scratch`.

    Prefers rows with status `sent`, then those with the most outcomes. Ties are broken by the schema
    columns in order, ascending with nulls last. Only rows with a duplicate `send_id` are ranked.
    """
    id_counts = sends.groupBy("send_id").count()
    duplicate_ids = scratch.materialize(id_counts.filter("count > 1").select("send_id"))
    candidates, unique_sends = split_by_bloom_filter(
        sends, {"send_id": hash_keys(duplicate_ids, "send_id")}
    )
    # Add a row id to distinguish identical rows. It is only stable once materialized.
    duplicates = candidates.join(duplicate_ids, "send_id", "left_semi")
    duplicates = scratch.materialize(
        duplicates.withColumn("_copy", monotonically_increasing_id())
    )
    retained_ids = duplicates.groupBy("send_id").agg(
        min_by("_copy", _dedup_sort_key(sends)).alias("_copy")
    )
    retained_ids = scratch.materialize(retained_ids.select("_copy"))
    retained, removed = (
        duplicates.join(retained_ids, "_copy", how).select(*sends.columns)
        for how in ("left_semi", "left_anti")
    )
    deduped_candidates = retained.unionByName(
        candidates.join(duplicate_ids, "send_id", "left_anti")
    )
    return unique_sends.unionByName(SENDS_BY_DAY.gathered(deduped_candidates)), removed


def _find_invalid_keys(
    deduped: DataFrame, removed: DataFrame, leads: DataFrame, senders: DataFrame
) -> dict[str, DataFrame]:
    """Return duplicate send ids and unmatched foreign keys (including nulls), keyed by column."""
    invalid_keys = {"send_id": removed.select("send_id")}
    for key, table in (("lead_id", leads), ("sender_account_id", senders)):
        invalid_keys[key] = (
            deduped.select(key).distinct().join(table.select(key), key, "left_anti")
        )
    materialized = map_concurrently(
        deduped.sparkSession, materialize, invalid_keys.values()
    )
    return dict(zip(invalid_keys, materialized, strict=True))


def _dedup_sort_key(sends: DataFrame) -> Column:
    outcome_count = " + ".join(f"int({flag} IS TRUE)" for flag in _OUTCOME_FLAGS)
    schema_cols = (name for name in SCHEMAS[SENDS].names if name in sends.columns)
    tiebreakers = ", ".join(f"{name} IS NULL, {name}" for name in schema_cols)
    return expr(
        f"struct(send_status IS DISTINCT FROM 'sent', -({outcome_count}), {tiebreakers})"
    )


def _get_unresolved_orphans(flagged: DataFrame) -> DataFrame:
    reason = concat_ws(", ", *(when(col(name), name) for name in ORPHAN_REASONS))
    orphans = eligible_sends(flagged).filter(" OR ".join(ORPHAN_REASONS))
    return orphans.withColumn("reason", reason).drop(*ORPHAN_REASONS)


def _with_default_findings(valid_sends: DataFrame) -> DataFrame:
    default_exprs = (
        "1L AS stored_copies",
        "'known' AS lead_state",
        "true AS sender_known",
    )
    return valid_sends.selectExpr("*", *default_exprs)


def _with_findings(flagged: DataFrame, audit_record: DatasetBundle) -> DataFrame:
    removed_counts = (
        audit_record.read("removed_copies")
        .groupBy("send_id")
        .agg(count("*").alias("_surplus"))
    )
    recovered = audit_record.read("recovered_leads").selectExpr(
        "lead_id", "'recovered' AS _state"
    )
    joined = lookup_join(flagged, recovered, "lead_id", "left").join(
        removed_counts, "send_id", "left"
    )
    return joined.select(
        *flagged.drop(*ORPHAN_REASONS).columns,
        expr("1 + nvl(_surplus, 0) AS stored_copies"),
        expr("if(unknown_lead, 'missing', nvl(_state, 'known')) AS lead_state"),
        expr("NOT unknown_sender AS sender_known"),
    )
