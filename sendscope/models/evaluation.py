"""Evaluate predictions against observed outcomes and report model quality metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor

from sendscope.sources.versions import VersionedTable

log = logging.getLogger(__name__)


def evaluate_scores(scored: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Compute labelled row count, observed and predicted rates, log loss and ROC AUC per cohort.

    AUC is computed from a histogram of scores binned to six decimal places, which avoids sorting
    the rows. It is null for a cohort with only one class.
    """
    log_loss = expr(f"-ln(if({label_col}, {score_col}, 1 - {score_col}))")
    histogram = (
        scored.dropna(subset=label_col)
        .groupBy("cohort_type", floor(col(score_col) * 1e6).alias("level"))
        .agg(
            count_if(label_col).alias("yes"),
            count_if(~col(label_col)).alias("no"),
            F.sum(score_col).alias("predicted"),
            F.sum(log_loss).alias("loss"),
        )
    )
    cumulative_negatives = F.sum("no").over(
        Window.partitionBy("cohort_type").orderBy("level")
    )
    return (
        histogram.withColumn("outranked", cumulative_negatives - col("no") / 2)
        .groupBy("cohort_type")
        .agg(
            expr("sum(yes + no) AS labelled_rows"),
            expr("sum(yes) / sum(yes + no) AS observed_rate"),
            expr("sum(predicted) / sum(yes + no) AS predicted_rate"),
            expr("sum(loss) / sum(yes + no) AS log_loss"),
            expr(
                "try_divide(sum(yes * outranked), double(sum(yes)) * sum(no)) AS roc_auc"
            ),
        )
    )


def report_quality(metrics: DataFrame, path: str) -> None:
    """Publish and log a model's quality `metrics`, either a single row or one row per cohort."""
    for row in (
        VersionedTable(metrics.sparkSession, path).overwrite(metrics).read().collect()
    ):
        log.info("%s: %s", path, row.asDict())
