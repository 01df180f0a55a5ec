"""Trained models are accurate on held-out data and free of data leakage."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from sendscope import Warehouse
from sendscope.models import industry, propensity, queries
from sendscope.models.chance import SegmentedLogisticModel
from sendscope.presets import load_enriched_sends
from sendscope.settings import DEFAULT_SETTINGS
from sendscope.sources.schemas import INDUSTRY_REVIEWS
from sendscope.sources.versions import VersionedTable
from tests.builders import account, lead, send, week
from tests.support import assert_same_rows, collect_rows


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores, float)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def log_loss(labels, scores) -> float:
    return -np.log(np.where(labels, scores, 1 - scores)).mean()


def test_reply_scores_beat_cohort_baseline_without_leakage(spark, sample_dir, tmp_path):
    sends, leads, senders = Warehouse(spark, sample_dir).star
    period = start, end = queries.FIRST_EVALUATED_WEEK, queries.SETTLED_THROUGH
    scores = propensity.score_reply_propensity(sends, leads, senders, *period, tmp_path)
    enriched = load_enriched_sends(spark, sample_dir)
    scores_pdf = scores.toPandas()
    cols = scores.columns[:-1]
    assert_same_rows(
        scores.select(cols),
        enriched.where(col("send_date").between(start, end)).select(cols),
    )

    train_by_cohort = enriched.where(col("send_date") < start).groupBy("cohort_type")
    cohort_means = dict(train_by_cohort.agg(expr("avg(int(human_reply))")).collect())
    labels = scores_pdf.human_reply
    probs = scores_pdf.reply_probability
    assert roc_auc(labels, probs) >= 0.64
    assert log_loss(labels, probs) < log_loss(
        labels, scores_pdf.cohort_type.map(cohort_means)
    )
    for metrics in VersionedTable(spark, tmp_path / "quality").read().collect():
        mask = scores_pdf.cohort_type == metrics.cohort_type
        assert metrics.roc_auc == pytest.approx(
            roc_auc(labels[mask], probs[mask]), abs=1e-4
        )
        assert metrics.log_loss == pytest.approx(log_loss(labels[mask], probs[mask]))

    altered_label = col("has_human_reply") | (col("send_date") >= start)
    altered_scores = propensity.score_reply_propensity(
        sends.withColumn("has_human_reply", altered_label),
        leads,
        senders,
        *period,
        tmp_path,
    )
    assert_same_rows(altered_scores.drop("human_reply"), scores.drop("human_reply"))


def test_single_class_and_unseen_segments_get_constant_scores(spark, make, tmp_path):
    schema = "cohort string, source string, replied boolean"
    train_rows = [("silent", "a", False), ("silent", None, False), ("eager", "a", True)]
    SegmentedLogisticModel(spark, tmp_path).train(
        make.of(schema, train_rows), ["source"], "replied", "cohort"
    )
    test_df = make.of(schema, [*train_rows, ("unseen", "b", None)])
    scored = SegmentedLogisticModel(spark, tmp_path).score(test_df, "chance")
    assert [row.chance for row in scored.collect()] == pytest.approx(
        [1 / 6, 1 / 6, 0.75, 0.5]
    )


def test_lead_scores_rank_better_than_cohort_baseline(spark, sample_dir):
    scores = queries.lead_opportunity_scores(spark, sample_dir).toPandas()
    recent_leads = Warehouse(spark, sample_dir).leads.where(
        "created_at >= '2025-04-07'"
    )
    assert sorted(scores.lead_id) == sorted(
        row.lead_id for row in recent_leads.collect()
    )
    assert scores.score.between(0, 1, inclusive="neither").all()
    labeled = scores.dropna()
    auc = roc_auc(labeled.had_opportunity, labeled.score)
    assert auc >= 0.65 and auc > roc_auc(
        labeled.had_opportunity, labeled.cohort_type == "intent"
    )


def test_own_sends_determine_lead_label_but_not_score(make, tmp_path):
    old = datetime(2025, 1, 1)
    recent = datetime(2025, 5, 12)
    leads = make.leads(
        *(lead(name, created_at=old) for name in ("old won", "old lost")),
        *(lead(name, created_at=recent) for name in ("won", "lost", "unsettled")),
        lead("undated", created_at=None),
    )
    sends = make.sends(
        *(
            send(lead_id=name, has_opportunity=True)
            for name in ("old won", "won", "undated")
        ),
        *(
            send(lead_id=name, has_opportunity=None)
            for name in ("old lost", "won", "lost")
        ),
        send(lead_id="unsettled", has_opportunity=True, send_date=week(2)),
    )
    senders = make.senders(account())
    scores = propensity.score_lead_opportunity(
        sends, leads, senders, week(0), week(1), tmp_path
    )
    assert_same_rows(
        scores.selectExpr("lead_id", "had_opportunity", "round(score, 6)"),
        [("won", True, 0.5), ("lost", False, 0.5), ("unsettled", None, 0.5)],
    )


def test_industry_suggestions_match_held_out_labels(spark, sample_dir, tmp_path):
    tables = Warehouse(spark, sample_dir)
    cutoff = queries.REVIEWS_HELD_OUT_FROM
    result = industry.suggest_industries(
        tables.leads, tables.industry_reviews, cutoff, tmp_path
    )
    suggested = dict(collect_rows(result, "industry_raw", "suggested_industry"))
    assert set(suggested.values()) == set(DEFAULT_SETTINGS.verticals)
    holdout = (
        tables.industry_reviews.dropna().where(col("reviewed_on") >= cutoff).collect()
    )
    accuracy = np.mean(
        [suggested[row.industry_raw] == row.reviewed_industry for row in holdout]
    )
    assert accuracy >= 0.85
    assert_same_rows(
        VersionedTable(spark, tmp_path / "accuracy").read(), [(len(holdout), accuracy)]
    )


def test_industry_model_uses_full_text_and_does_not_train_on_held_out_labels(
    make, tmp_path
):
    # Synthetic vendor texts. The long one has its only meaningful words at the very end.
    long_text = "zq " * 5000 + "information technology"
    texts = [
        "saas",
        None,
        "",
        " MANUFACTURING ",
        "Manufacturing",
        "Manufacturing",
        long_text,
    ]
    leads = make.leads(*(lead(industry_raw=text) for text in texts))
    reviews = [
        (f"manufacturing {n}", label, day)
        for n, (label, day) in enumerate(
            3
            * [
                ("healthcare", date(2025, 5, 1)),
                ("healthcare", None),
                ("Other", date(2025, 1, 1)),
            ]
        )
    ]
    result = industry.suggest_industries(
        leads, make.of(INDUSTRY_REVIEWS, reviews), date(2025, 5, 1), tmp_path
    )
    assert_same_rows(
        result.where("industry_raw <> ''"),
        [
            (" MANUFACTURING ", 1, "manufacturing"),
            ("Manufacturing", 2, "manufacturing"),
            (long_text, 1, "tech_it"),
            *((text, 0, "manufacturing") for text, _, _ in reviews),
        ],
    )
    assert (
        result.where("industry_raw = '' AND suggested_industry IS NOT NULL").count()
        == 1
    )
