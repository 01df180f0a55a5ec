"""Restate the stored cube after the vendor and industry mappings have been extended."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sendscope.dimensions import COUNTS
from sendscope.operators.classify import classify_leads, filter_valid_reviews
from sendscope.operators.cube import build_cube
from sendscope.operators.enrich import attribute_sends
from sendscope.operators.metrics import count_outcomes, union_and_sum
from sendscope.plans.stored_cube import CUBE_TABLE
from sendscope.quality import checks, gate
from sendscope.settings import DEFAULT_SETTINGS, Settings
from sendscope.sources.versions import CUBE_BY_WEEK, DatasetBundle, VersionedTable

WEEKLY_COUNTS_CHECK = "REMAPPING: Weekly counts changed"


@dataclass(frozen=True)
class Mappings:
    """Lead classification rules: `settings`, plus optional `reviews` of unmapped industry values."""

    settings: Settings = DEFAULT_SETTINGS
    reviews: DataFrame | None = None


def compare_mappings(
    sends: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    before: Mappings,
    after: Mappings,
) -> DataFrame:
    """Aggregate contacted leads and their outcomes by cohort and industry under both mappings."""
    group_cols = []
    for stage, mappings in (("before", before), ("after", after)):
        renames = {"cohort_type": f"cohort_{stage}", "industry": f"industry_{stage}"}
        leads = classify_leads(
            leads, mappings.settings, mappings.reviews
        ).withColumnsRenamed(renames)
        group_cols += renames.values()
    lead_outcomes = count_outcomes(attribute_sends(sends, senders), ["lead_id"])
    sum_exprs = (
        F.sum(measure).alias(measure)
        for measure in ("sends", "human_replies", "opportunities")
    )
    contacted_leads = lead_outcomes.join(
        leads.select("lead_id", *group_cols), "lead_id"
    )
    return contacted_leads.groupBy(*group_cols).agg(
        count("*").alias("lead_count"), *sum_exprs
    )


def restate_cube(
    sends: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    before: Mappings,
    after: Mappings,
    as_of: date,
    output: str,
) -> DatasetBundle:
    """Fully rebuild `<output>/cube` with the new mappings, leaving the source tables unchanged.

    Returns the `<output>/mappings` bundle: the reclassifications (`moves`), the applied `reviews`,
    and the `remaining` violations of the two coverage checks. Both outputs record the settings in
    their metadata, and the cube also records the bundle's version. Mappings only move sends between
    groups, so if any weekly count changes, `ReconciliationError` is raised and nothing is published.
    """
    spark = sends.sparkSession
    source_tables = (sends, leads, senders)
    table = VersionedTable(spark, f"{output}/{CUBE_TABLE}")
    draft = table.draft(
        build_cube(*source_tables, after.settings, reviews=after.reviews), CUBE_BY_WEEK
    )
    old_cube = build_cube(*source_tables, before.settings, dimensions=["send_week"])
    new_cube = table.read(version=draft)
    weekly_totals = union_and_sum(
        ["send_week", "measure"],
        old_cube.unpivot("send_week", list(COUNTS), "measure", "before"),
        new_cube.unpivot("send_week", list(COUNTS), "measure", "after"),
    )
    gate.raise_on_violations(
        gate.all_violations(
            {WEEKLY_COUNTS_CHECK: weekly_totals.filter("before <> after")}
        )
    )

    coverage_checks = {
        checks.INDUSTRY_COVERAGE: checks.check_industry_coverage(
            new_cube, after.settings
        ),
        checks.SOURCE_MAPPING: checks.check_source_mapping(
            leads, as_of, settings=after.settings
        ),
    }
    datasets = {
        "moves": compare_mappings(*source_tables, before, after),
        "remaining": gate.all_violations(coverage_checks),
    }
    if after.reviews is not None:
        datasets["reviews"] = filter_valid_reviews(after.reviews, after.settings)
    metadata = {"settings": json.loads(after.settings.to_json()), "as_of": as_of}
    mappings_bundle = DatasetBundle(spark, f"{output}/mappings").publish(
        datasets, metadata
    )
    table.commit(
        draft, metadata | {"mappings_version": mappings_bundle.current().number}
    )
    return mappings_bundle
