"""The send log partitioned by calendar month, so that date range reads can prune partitions."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from sendscope.functions.rules import is_eligible
from sendscope.functions.weeks import monday_of
from sendscope.operators.joins import with_key_frequencies
from sendscope.sources.schemas import SEND_REFERENCES
from sendscope.sources.versions import UNDATED_LABEL, Partitioning, VersionedTable

BY_MONTH = Partitioning("send_month", "date_format(send_date, 'yyyy-MM')", "send_date")


def write_sends_by_month(sends: DataFrame, path: str) -> VersionedTable:
    """Overwrite the table at `path` with one partition per month, and one for undated sends."""
    annotated_sends = with_key_frequencies(sends, *SEND_REFERENCES)
    return VersionedTable(sends.sparkSession, path).overwrite(annotated_sends, BY_MONTH)


def read_sends_between(
    spark: SparkSession, path: str, start: date, end: date
) -> DataFrame:
    """Read the sends dated from `start` to `end`, inclusive, scanning only those months."""
    table = VersionedTable(spark, path)
    start_month = start.isoformat()[:7]
    end_month = end.isoformat()[:7]
    months = [
        month for month in table.partitions() if start_month <= month <= end_month
    ]
    return table.read(months).filter(col("send_date").between(start, end))


def get_week_labels(month: str) -> list[str]:
    """Return the labels of the weeks that overlap the partition `month`."""
    if month == UNDATED_LABEL:
        return [UNDATED_LABEL]
    year, month_number = map(int, month.split("-"))
    days = (
        date(year, month_number, day + 1)
        for day in range(monthrange(year, month_number)[1])
    )
    return sorted({monday_of(day).isoformat() for day in days})


def summarize_by_month(sends: DataFrame) -> DataFrame:
    """Return each month's row count, distinct send id count, eligible row count and date range."""
    return sends.groupBy(expr(BY_MONTH.expression).alias("send_month")).agg(
        count("*").alias("row_count"),
        count_distinct("send_id").alias("distinct_send_ids"),
        count_if(is_eligible()).alias("eligible_rows"),
        F.min("send_date").alias("first_date"),
        F.max("send_date").alias("last_date"),
    )
