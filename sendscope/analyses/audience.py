"""Audience analyses: lead reach, vendor overlap, lead age and recipient domains.

Unlike the cube's counts, these metrics are not additive. Most are computed from mergeable
summaries built map-side, so the input rows need no further shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from sendscope.dimensions import INTENT, SOURCE
from sendscope.functions.addresses import domain_of, normalize_text
from sendscope.operators.components import component_roots
from sendscope.operators.joins import lookup_join
from sendscope.operators.running import number_rows
from sendscope.sources.scratch import ScratchDir, materialize

# Pre-merge sketches in this many buckets so no single task merges all of a large group's sketches.
NUM_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    return (spark_partition_id() % NUM_MERGE_BUCKETS).alias("lane")


def approx_lead_reach(enriched: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct leads reached by each source, at the `week` and `all` grains.

    Weekly HyperLogLog sketches of `2 ** precision` registers are merged for the total. The
    default precision has a standard error of 0.8%.
    """
    weekly = enriched.groupBy(*SOURCE, "send_week", _merge_bucket()).agg(
        count("*").alias("sends"),
        hll_sketch_agg(xxhash64("lead_id"), precision).alias("sketch"),
    )
    keys = [*SOURCE, "send_week"]
    reach = weekly.groupingSets([keys, SOURCE], *keys).agg(
        expr("if(grouping(send_week) = 0, 'week', 'all') AS grain"),
        F.sum("sends").alias("sends"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("leads"),
    )
    return reach.select(
        "grain", *keys, "sends", least("leads", "sends").alias("approx_leads")
    )


def approx_source_overlap(enriched: DataFrame, precision: int = 20) -> DataFrame:
    """Estimate the mailboxes shared by each pair of lead sources, to find overlapping vendors.

    Each source retains roughly its `2 ** precision` smallest mailbox hashes, like a theta sketch
    stored as rows. Grouping by hash finds co-occurring sources, so the number of shuffles per hash
    does not depend on the number of pairs. By default the counts are exact up to about a million
    mailboxes per source; beyond that the standard error stays below 0.1% of the two sources'
    union.
    """
    mailboxes = enriched.select(
        "lead_source", normalize_text("recipient_email").alias("mailbox")
    )
    hash_expr = "shiftrightunsigned(xxhash64(mailbox), 1) AS draw"
    with ScratchDir(enriched.sparkSession) as scratch:
        hashed = scratch.materialize(
            mailboxes.dropna().selectExpr("lead_source", hash_expr)
        )
        theta = least(2**precision / approx_count_distinct("draw"), lit(1.0)).alias(
            "theta"
        )
        thetas = scratch.materialize(hashed.groupBy("lead_source").agg(theta))
        retained = lookup_join(hashed, thetas, "lead_source").filter(
            "draw <= theta * pow(2, 63)"
        )
        # Pre-aggregate mailboxes by their set of sources before exploding into pairs.
        source_set_counts = materialize(
            retained.groupBy("draw")
            .agg(
                sort_array(collect_set(struct("lead_source", "theta"))).alias("sellers")
            )
            .groupBy("sellers")
            .count()
        )
    overlaps = (
        source_set_counts.selectExpr("*", "posexplode(sellers) AS (place, a)")
        .selectExpr(
            "a", "count", "explode(slice(sellers, place + 2, size(sellers))) AS b"
        )
        .groupBy(expr("a.lead_source AS source_a"), expr("b.lead_source AS source_b"))
        .agg(expr("bigint(round(sum(count) / min(least(a.theta, b.theta)))) AS shared"))
    )
    source_sizes = (
        source_set_counts.select("count", inline("sellers"))
        .groupBy("lead_source")
        .agg(expr("bigint(round(sum(count) / min(theta))) AS mailboxes"))
    )
    sources = materialize(number_rows(source_sizes, [], ["lead_source"], "place"))
    preceding_positions = expr("explode(sequence(1, place - 1))")
    right_sources = sources.filter("place > 1").withColumn("place", preceding_positions)
    return (
        sources.toDF("source_a", "mailboxes_a", "place")
        .join(right_sources.toDF("source_b", "mailboxes_b", "place"), "place")
        .join(overlaps, ["source_a", "source_b"], "left")
        .withColumn(
            "shared_mailboxes", expr("least(nvl(shared, 0), mailboxes_a, mailboxes_b)")
        )
        .drop("place", "shared")
    )


def approx_lead_age_quantiles(
    enriched: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of lead age in days at send time, by source and week.

    Rising ages indicate stale lists. Ages are whole days, so a histogram is both exact and smaller
    than a quantile sketch.
    """
    keys = [*SOURCE, "send_week"]
    age = datediff("send_date", col("lead_created_at").cast("date")).alias("age")
    histogram = (
        enriched.select(*keys, age).dropna(subset="age").groupBy(*keys, "age").count()
    )
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(window.orderBy("age")),
            "sends": F.sum("count").over(window),
        }
    )
    return cumulative.groupBy(*keys, "sends").agg(
        *(
            expr(
                f"min(age) FILTER (WHERE 100 * so_far >= {pct} * sends) AS p{pct}_days"
            )
            for pct in percentiles
        )
    )


def approx_top_recipient_domains(
    enriched: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the domains with at least `min_share` of a recipient class's sends.

    A high-volume domain in a business class is usually a consumer provider missing from the
    settings. The frequent-items sketch's error is below a tenth of `min_share`, and the threshold
    is lowered by that amount to avoid false negatives.
    """
    tolerance = min_share / 10
    max_tracked = math.ceil(4 / tolerance)
    top_k = math.ceil(1 / (min_share - 2 * tolerance))
    domains = enriched.select(
        "recipient_class", normalize_text(domain_of("recipient_email")).alias("domain")
    ).dropna(subset="domain")
    sketches = (
        domains.groupBy("recipient_class", _merge_bucket())
        .agg(
            count("*").alias("sends"),
            expr(f"approx_top_k_accumulate(domain, {max_tracked}) AS sketch"),
        )
        .groupBy("recipient_class")
        .agg(
            F.sum("sends").alias("class_sends"),
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
    )
    frequent = sketches.withColumn(
        "top", expr(f"explode(approx_top_k_estimate(sketch, {top_k}))")
    )
    return frequent.selectExpr(
        "recipient_class",
        "top.item AS recipient_domain",
        "class_sends",
        "top.count AS approx_sends",
    ).filter(col("approx_sends") >= (min_share - tolerance) * col("class_sends"))


def linked_lead_groups(enriched: DataFrame) -> DataFrame:
    """Group leads into connected components, where leads that share a mailbox are connected.

    A group with several leads is a contact purchased more than once. Each lead is linked only to
    the smallest lead id of each of its mailboxes, so the edge count never exceeds the row count.
    """
    contacts = materialize(
        enriched.select(
            "lead_id", "cohort_type", normalize_text("recipient_email").alias("mailbox")
        ).distinct()
    )
    shared_mailboxes = materialize(
        contacts.dropna(subset="mailbox")
        .groupBy("mailbox")
        .agg(F.min("lead_id").alias("first_lead"), count("*").alias("leads"))
        .filter("leads > 1")
    )
    edges = lookup_join(contacts, shared_mailboxes, "mailbox")
    roots = component_roots(edges, "lead_id", "first_lead").toDF("lead_id", "root")
    members = materialize(
        contacts.select("lead_id", "cohort_type")
        .distinct()
        .join(roots, "lead_id", "left")
        .selectExpr("lead_id", "cohort_type", "coalesce(root, lead_id) AS group_id")
    )
    groups = (
        members.groupBy("group_id")
        .agg(
            count("*").alias("size"),
            count_if(col("cohort_type") == INTENT).alias("intent"),
        )
        .filter("size > 1")
    )
    return lookup_join(members, groups, "group_id", "left").selectExpr(
        "lead_id",
        "cohort_type",
        "group_id",
        "coalesce(size, 1) AS group_size",
        "(intent > 0 AND intent < size) IS TRUE AS mixed_cohorts",
    )
