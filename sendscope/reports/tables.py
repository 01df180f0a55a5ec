"""Display formatting for the report's summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from sendscope.functions.display import DASH, format_count, format_percent
from sendscope.operators.metrics import union_all

# Column headers for each table, excluding the leading row label column.
HEADINGS = {
    "snapshot": ("Volume", "Portfolio rate"),
    "cohort_split": ("Sends", "HRR", "Opp Rate", "Emails / Opp"),
}


def format_snapshot_table(snapshot: DataFrame) -> DataFrame:
    """Format the snapshot section as three rows of `metric`, `volume` and `rate`."""
    row_specs = [
        ("Sends", "sends", lit(DASH)),
        ("Human replies", "human_replies", format_percent("hrr_pct", 3, "HRR ")),
        (
            "Opportunities",
            "opportunities",
            format_percent("opp_rate_pct", 4, "Opp Rate "),
        ),
    ]
    row_structs = [
        struct(
            lit(label).alias("metric"),
            format_count(count_col).alias("volume"),
            rate.alias("rate"),
        )
        for label, count_col, rate in row_specs
    ]
    return snapshot.select(inline(array(*row_structs)))


def format_cohort_table(cohort_split: DataFrame) -> DataFrame:
    """Format the cohort split section as one row of string columns per cohort."""
    return cohort_split.select(
        col("cohort_type").alias("cohort"),
        format_count("sends").alias("sends"),
        format_percent("hrr_pct", 3).alias("hrr"),
        format_percent("opp_rate_pct", 4).alias("opp_rate"),
        format_count("emails_per_opp").alias("emails_per_opp"),
    )


def display_tables(snapshot: DataFrame, cohort_split: DataFrame) -> DataFrame:
    """Format both tables and unpivot them to one row per table cell, for use by any renderer."""
    tables = {
        "snapshot": format_snapshot_table(snapshot),
        "cohort_split": format_cohort_table(cohort_split),
    }
    return union_all(
        table.toDF("row_label", *HEADINGS[section])
        .unpivot("row_label", None, "column_label", "cell_text")
        .select(lit(section).alias("section"), "*")
        for section, table in tables.items()
    )
