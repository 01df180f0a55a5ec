"""Running totals and row numbers that scale to arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from sendscope.operators.joins import null_safe_join
from sendscope.sources.scratch import materialize


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the cumulative sum of `amount` per group, including the current row.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned so
    that a large group spans many partitions. Each partition computes a local running total, offset
    by the group's total in preceding partitions. `order_by` must be unique within a group.

    Range partitioning scans `df` twice, so materialize expensive inputs first.
    """
    # Range boundaries come from sampling, so materialize to give both uses the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {"_slice": spark_partition_id(), "_amount": amount, "_all": lit(True)}
        )
    )
    group_by = group_by or ["_all"]
    partition_keys = ["_slice", *group_by]

    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most one row per partition, since only its first group can start in an earlier partition.
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum("_amount").alias("_amount"))
        .select(*partition_keys, F.sum("_amount").over(offset_window).alias("_carried"))
        .filter(col("_carried").isNotNull())
    )

    local_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumn(
        "_within", F.sum("_amount").over(local_window)
    )
    total = col("_within") + coalesce("_carried", lit(0))
    return null_safe_join(
        local_totals, broadcast(offsets), partition_keys, "left"
    ).select(*df.columns, total.alias(output_col))


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the 1-based row number within each group."""
    return running_total(df, group_by, order_by, lit(1), output_col)
