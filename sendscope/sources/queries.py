"""Predefined queries that read and partition the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sendscope.sources import monthly
from sendscope.sources.scratch import new_scratch_path
from sendscope.sources.warehouse import Warehouse


def scan_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the send log and validate its schema."""
    return Warehouse(spark, data_dir, verify=True).sends


def scan_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the leads table and validate its schema."""
    return Warehouse(spark, data_dir, verify=True).leads


def write_sends_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the send log partitioned by month and return a monthly summary of the written table."""
    table = monthly.write_sends_by_month(
        scan_sends(spark, data_dir), new_scratch_path(spark)
    )
    return monthly.summarize_by_month(table.read())
