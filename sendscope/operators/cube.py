"""Cube of sends aggregated by week, cohort, platform, recipient class, source and industry."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from sendscope.dimensions import DIMENSIONS, OUTCOME_COUNTS
from sendscope.operators.enrich import enrich_sends
from sendscope.operators.filters import filter_sends_by_week_range
from sendscope.operators.metrics import count_outcomes, with_metrics
from sendscope.settings import DEFAULT_SETTINGS, Settings

CUBE_VIEW = "outreach_cube"


def build_cube(
    sends: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    start: date | None = None,
    end: date | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
    extra_dimensions: Sequence[str] = (),
    reviews: DataFrame | None = None,
) -> DataFrame:
    """Compute five counts and five metrics for each observed combination of dimensions.

    Args:
        start: Exclude weeks whose Monday is before this date. Pushed down to the file scan.
        end: Exclude weeks whose Monday is after this date.
        dimensions: Grouping columns. A subset gives the same totals and prunes unused columns.
        extra_dimensions: Columns of `sends` to add to the grain, such as `copy_variant`.
        reviews: Analyst-assigned verticals for industry values unmapped in settings.
    """
    sends_in_range = filter_sends_by_week_range(sends, start, end)
    enriched = enrich_sends(sends_in_range, leads, senders, settings, reviews)
    return with_metrics(count_outcomes(enriched, [*dimensions, *extra_dimensions]))


@dataclass(frozen=True)
class CubeRules:
    """Send exclusion rules for like-for-like comparisons. All are disabled by default.

    Attributes:
        rates_through: Later and undated sends count only as volume, as replies may be pending.
        active_accounts: Exclude accounts that are not known to be active.
        whole_weeks: Exclude undated sends and weeks that extend outside the date range.
    """

    rates_through: date | None = None
    active_accounts: bool = False
    whole_weeks: bool = False

    @classmethod
    def all_on(cls, as_of: date, settle_days: int) -> CubeRules:
        return cls(
            as_of - timedelta(days=settle_days), active_accounts=True, whole_weeks=True
        )


NO_RULES = CubeRules()


def build_settled_cube(
    sends: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    rules: CubeRules,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Build the cube with `rules` applied, as a drop-in replacement in any analysis or report.

    Counts and metrics use only settled sends. The additional `volume_sends` and `last_send_date`
    columns cover both settled and unsettled sends.
    """
    if rules.active_accounts:
        senders = senders.filter("is_active")
    if rules.whole_weeks:
        sends = sends.dropna(subset="send_date")
        end = end and end - timedelta(days=6)
    enriched = enrich_sends(
        filter_sends_by_week_range(sends, start, end), leads, senders, settings
    )
    is_settled = (
        col("send_date") <= rules.rates_through if rules.rates_through else lit(True)
    )
    counts = enriched.groupBy(*DIMENSIONS).agg(
        F.max("send_date").alias("last_send_date"),
        F.count("*").alias("volume_sends"),
        count_if(is_settled).alias("sends"),
        *(
            count_if(is_settled & col(flag)).alias(count)
            for count, flag in OUTCOME_COUNTS.items()
        ),
    )
    return with_metrics(counts)


def register_cube_view(cube: DataFrame, name: str = CUBE_VIEW) -> DataFrame:
    """Register `cube` as a temporary view. It is not materialized, so every read recomputes it.

    Spark caches a table's file listing; run `REFRESH TABLE <name>` to invalidate it.
    """
    cube.createOrReplaceTempView(name)
    return cube.sparkSession.table(name)


def cube_sql(
    cube: DataFrame, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a query over the view `outreach_cube`, binding `parameters` to its `:name` markers.

    Values are bound as literals to prevent SQL injection. The statement runs as a subquery, so
    Spark rejects writes, DDL and configuration commands.
    """
    register_cube_view(cube)
    query = statement.strip().rstrip(";")
    return cube.sparkSession.sql(
        f"SELECT * FROM (\n{query}\n)", args=dict(parameters or {})
    )
