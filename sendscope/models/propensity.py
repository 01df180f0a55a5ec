"""Propensity models for human replies and lead-to-opportunity conversion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sendscope.models.chance import SegmentedLogisticModel
from sendscope.models.evaluation import report_quality, evaluate_scores
from sendscope.operators.enrich import (
    attribute_sends,
    enrich_sends,
    select_lead_dimensions,
)
from sendscope.settings import DEFAULT_SETTINGS, Settings
from sendscope.sources.scratch import materialize
from sendscope.sources.versions import VersionedTable

# All features are available before the email is sent.
SEND_FEATURES = (
    "sender_esp",
    "recipient_class",
    "lead_source",
    "industry",
    "copy_variant",
)
LEAD_FEATURES = ("cohort_type", "lead_source", "industry")


def _publish_scores(
    scored: DataFrame, label_col: str, score_col: str, output_path: str
) -> DataFrame:
    published = (
        VersionedTable(scored.sparkSession, f"{output_path}/scores")
        .overwrite(scored)
        .read()
    )
    report_quality(
        evaluate_scores(published, label_col, score_col), f"{output_path}/quality"
    )
    return published


def score_reply_propensity(
    sends: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    score_from: date,
    score_through: date,
    output_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a per-cohort human reply model on sends before `score_from` and score later sends.

    Writes `model`, `scores` and per-cohort `quality` under `output_path` and returns the scores.
    """
    send_date = col("send_date")
    train_df, scoring_df = (
        enrich_sends(sends.filter(date_filter), leads, senders, settings)
        for date_filter in (
            send_date < score_from,
            send_date.between(score_from, score_through),
        )
    )
    features = [name for name in SEND_FEATURES if name in train_df.columns]
    model = SegmentedLogisticModel(sends.sparkSession, f"{output_path}/model")
    model.train(train_df, features, "human_reply", segment="cohort_type")
    scored = model.score(scoring_df, "reply_probability").select(
        "send_id", "cohort_type", "send_date", "human_reply", "reply_probability"
    )
    return _publish_scores(scored, "human_reply", "reply_probability", output_path)


def score_lead_opportunity(
    sends: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    score_from: date,
    settled_through: date,
    output_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a conversion model on older leads and score those created on or after `score_from`.

    Features come only from the lead, so it can be scored before its first send.
    `had_opportunity` is null for leads with no settled sends. Writes `model`, `scores` and
    per-cohort `quality` under `output_path` and returns the scores.
    """
    settled_sends = sends.filter(col("send_date") <= settled_through)
    outcomes = (
        attribute_sends(settled_sends, senders, settings)
        .groupBy("lead_id")
        .agg(F.max("opportunity").alias("had_opportunity"))
    )
    labelled = materialize(
        select_lead_dimensions(leads, settings).join(outcomes, "lead_id", "left")
    )
    is_recent = col("lead_created_at") >= score_from

    model = SegmentedLogisticModel(sends.sparkSession, f"{output_path}/model")
    train_df = labelled.filter(~is_recent).dropna(subset="had_opportunity")
    model.train(train_df, LEAD_FEATURES, "had_opportunity")
    scored = model.score(labelled.filter(is_recent), "score")
    return _publish_scores(
        scored.select("lead_id", "cohort_type", "had_opportunity", "score"),
        "had_opportunity",
        "score",
        output_path,
    )
