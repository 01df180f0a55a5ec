"""List health checks: saturation, vendor batch quality, bounced mailboxes and at-risk accounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, dense_rank, expr

from sendscope.dimensions import OUTCOME_COUNTS, SOURCE
from sendscope.functions.addresses import normalize_text
from sendscope.functions.ratios import share
from sendscope.functions.statistics import binomial_tail
from sendscope.operators.joins import lookup_join
from sendscope.operators.metrics import count_outcomes, sum_counts, with_metrics
from sendscope.operators.windows import with_group_totals
from sendscope.sources.scratch import materialize

SIGNIFICANCE_LEVEL = 0.05

# One or two bounces may come from a single invalid mailbox, however low the baseline rate is.
MIN_BOUNCES = 3


def _sends_with_mailbox(enriched: DataFrame) -> DataFrame:
    """Add the normalized address as `mailbox` and drop sends with no address or send date."""
    with_mailbox = enriched.withColumn("mailbox", normalize_text("recipient_email"))
    return with_mailbox.dropna(subset=["mailbox", "send_date"])


def _compare_to_peers(
    df: DataFrame, peer_keys: Sequence[str], member_key: str, outcomes: Sequence[str]
) -> DataFrame:
    """Return each member's observed counts and `expected_` counts at its peer group's weekly rates.

    Comparing week by week prevents a group-wide change from being attributed to whichever
    members were active at the time.
    """
    count_cols = ["sends", *outcomes]
    week_keys = [*peer_keys, "send_week"]
    weekly = count_outcomes(df, [*week_keys, member_key])
    weekly = with_group_totals(weekly, "all", week_keys, count_cols)
    expected = {
        f"expected_{col}": expr(f"sends * (all_{col} / all_sends)") for col in outcomes
    }
    members = sum_counts(
        weekly.withColumns(expected), [*peer_keys, member_key], [*count_cols, *expected]
    )
    return materialize(members)


def _binomial_p_value(observed: str, expected: str) -> Column:
    """Return the exact binomial probability of at least `observed` events in a row's sends.

    The test is conservative: probabilities that vary by week only reduce the variance of the
    total (Hoeffding, 1956).
    """
    successes, trials = (expr(f"double({value})") for value in (observed, "sends"))
    return binomial_tail(successes, trials, share(expected, "sends"))


def _is_significant(p_value_col: str, members: DataFrame, level: float) -> Column:
    """Check whether the p-value is below `level` after Bonferroni correction over `members`."""
    return F.col(p_value_col) * members.agg(count("*")).scalar() < level


def list_saturation(enriched: DataFrame) -> DataFrame:
    """Compute metrics per cohort by the number of `earlier_weeks` in which a mailbox was mailed.

    Exposure is tracked per mailbox, because the same person can be purchased as several leads.
    """
    weekly = count_outcomes(
        _sends_with_mailbox(enriched), ["mailbox", "send_week", "cohort_type"]
    )
    # Pre-aggregation leaves at most two rows per mailbox and week, regardless of send volume.
    exposure = dense_rank().over(Window.partitionBy("mailbox").orderBy("send_week")) - 1
    with_exposure = weekly.withColumn("earlier_weeks", exposure)
    return with_metrics(sum_counts(with_exposure, ["cohort_type", "earlier_weeks"]))


def delivery_batch_quality(
    enriched: DataFrame, settled_through: date, level: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Evaluate settled outcomes for each batch of leads, grouped by source and delivery date.

    A batch is `suspect` if it has significantly fewer replies or more bounces than the source's
    batches that were mailed in the same weeks. This supports requesting a refund rather than
    dropping the vendor. The family-wise error rate across all batches is below
    `level`.
    """
    settled = enriched.filter(F.col("send_date") <= settled_through).dropna(
        subset="lead_created_at"
    )
    dated = settled.withColumn("delivered_on", F.col("lead_created_at").cast("date"))
    batches = _compare_to_peers(
        dated, SOURCE, "delivered_on", ["human_replies", "bounces"]
    )
    scored = batches.withColumns(
        {
            "reply_p": _binomial_p_value(
                "sends - human_replies", "sends - expected_human_replies"
            ),
            "bounce_p": _binomial_p_value("bounces", "expected_bounces"),
        }
    )
    high_bounce = _is_significant("bounce_p", batches, level / 2) & (
        F.col("bounces") >= MIN_BOUNCES
    )
    return scored.withColumn(
        "suspect", _is_significant("reply_p", batches, level / 2) | high_bounce
    )


def sends_after_bounce(enriched: DataFrame) -> DataFrame:
    """Aggregate sends to mailboxes that had bounced on an earlier day, by source and week.

    Suppressing those mailboxes would avoid these sends and bounces, but also lose these replies.
    """
    keys = ["cohort_type", "lead_source", "send_week"]
    columns = [*keys, "mailbox", "send_date", *OUTCOME_COUNTS.values()]
    sends = materialize(_sends_with_mailbox(enriched).select(*columns))
    first_bounces = materialize(
        sends.filter("bounced")
        .groupBy("mailbox")
        .agg(F.min("send_date").alias("first_bounce"))
    )
    avoidable_sends = lookup_join(sends, first_bounces, "mailbox").filter(
        "send_date > first_bounce"
    )
    return with_metrics(count_outcomes(avoidable_sends, keys))


def sender_account_health(
    attributed: DataFrame, level: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Flag accounts as `at_risk` if they bounce significantly more than their platform.

    Rates are compared over the same weeks, and the family-wise error rate is below `level`.
    `attributed` comes from `attribute_sends`, since a bounce is harmful even if its lead is unknown.
    """
    accounts = _compare_to_peers(
        attributed, ["sender_esp"], "sender_account_id", ["bounces"]
    )
    scored = accounts.withColumn(
        "bounce_p", _binomial_p_value("bounces", "expected_bounces")
    )
    at_risk = _is_significant("bounce_p", accounts, level) & (
        F.col("bounces") >= MIN_BOUNCES
    )
    return scored.withColumn("at_risk", at_risk)
