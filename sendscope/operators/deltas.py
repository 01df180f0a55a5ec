"""Incremental cube deltas from changed sends and leads, without reaggregating unchanged rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lead, when

from sendscope.dimensions import COUNTS, DIMENSIONS, OUTCOME_COUNTS
from sendscope.operators.classify import classify_leads
from sendscope.operators.enrich import attribute_sends, enrich_sends
from sendscope.operators.joins import lookup_join
from sendscope.operators.merge import FEED_ORDER
from sendscope.operators.metrics import with_metrics
from sendscope.operators.signed import WEIGHT_COLUMN, net
from sendscope.settings import DEFAULT_SETTINGS, Settings

# Maps each cube count column to the name of its delta column.
COUNT_CHANGES = {count: f"{count}_change" for count in COUNTS}


def compute_send_delta(
    changes: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    group_cols: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Compute the cube count deltas for the signed send rows in `changes`."""
    return _signed_counts(enrich_sends(changes, leads, senders, settings), group_cols)


def compute_lead_delta(
    sends: DataFrame,
    changes: DataFrame,
    senders: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the cube count deltas from applying signed lead `changes` to signed `sends`.

    Sends to unchanged leads do not affect the result and can be omitted.
    """
    lead_changes = classify_leads(changes, settings).selectExpr(
        "lead_id",
        "cohort_type",
        "lead_source",
        "industry",
        f"{WEIGHT_COLUMN} AS _lead_weight",
    )
    attributed = attribute_sends(sends, senders, settings)
    affected = lookup_join(attributed, lead_changes, "lead_id", sample_from=sends)
    return _signed_counts(
        affected.withColumn(WEIGHT_COLUMN, expr(f"{WEIGHT_COLUMN} * _lead_weight")),
        DIMENSIONS,
    )


def summed_cube(parts: DataFrame) -> DataFrame:
    """Sum cube rows and count deltas into a cube, dropping rows whose counts all net to zero."""
    return with_metrics(net(parts.select(*DIMENSIONS, *COUNTS), COUNTS))


def build_validity_intervals(
    versions: DataFrame, keeps_tags: bool = False
) -> DataFrame:
    """Return the versions of each send in effect between sync runs, valid until `replaced_at`.

    A run is all rows with the same `synced_at`; only a send's last version in each run takes
    effect. Rows with a null `synced_at` predate the first run and are all retained.

    Args:
        keeps_tags: Whether `is_internal_test`, once set, carries forward to later versions.
    """
    send_window = Window.partitionBy("send_id").orderBy(*FEED_ORDER)
    full_window = send_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run, row_id = map(col, FEED_ORDER)
    is_stored = run.isNull()
    next_run = lead(run).over(send_window)
    is_last_stored = row_id.eqNullSafe(F.max(when(is_stored, row_id)).over(full_window))
    is_tagged = bool_or("is_internal_test").over(send_window) & keeps_tags
    annotated = versions.select(
        "*",
        when(is_stored, is_last_stored)
        .otherwise(~run.eqNullSafe(next_run))
        .alias("_in_force"),
        when(is_stored, F.min(run).over(full_window))
        .otherwise(next_run)
        .alias("replaced_at"),
        when(is_tagged, True).otherwise(col("is_internal_test")).alias("_tag"),
    )
    effective_versions = annotated.filter("_in_force").withColumn(
        "is_internal_test", col("_tag")
    )
    return effective_versions.drop("_in_force", "_tag")


def compute_delta_by_run(
    intervals: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute `COUNT_CHANGES` per sync run from signed `build_validity_intervals` rows.

    Each version is added at `synced_at` and retracted at `replaced_at`, where those are non-null.
    """
    stack_expr = f"stack(2, synced_at, {WEIGHT_COLUMN}, replaced_at, -{WEIGHT_COLUMN}) AS (_run, _step)"
    events = intervals.selectExpr("*", stack_expr).filter("_run IS NOT NULL")
    events = events.withColumns({"synced_at": col("_run"), WEIGHT_COLUMN: col("_step")})
    counts = compute_send_delta(
        events, leads, senders, settings, ["synced_at", *DIMENSIONS]
    )
    return counts.withColumnsRenamed(COUNT_CHANGES)


def _signed_counts(enriched: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    outcomes = (
        f"if({flag}, {WEIGHT_COLUMN}, 0) AS {count}"
        for count, flag in OUTCOME_COUNTS.items()
    )
    return net(
        enriched.selectExpr(*group_cols, f"{WEIGHT_COLUMN} AS sends", *outcomes), COUNTS
    )
