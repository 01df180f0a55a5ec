"""Count outcomes, aggregate the counts, and derive metrics from the totals."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, grouping, when

from sendscope.dimensions import COHORTS, COUNTS, DIMENSIONS, OUTCOME_COUNTS
from sendscope.functions.ratios import percent, rounded_ratio


def count_outcomes(enriched_sends: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count sends and the four outcomes by `keys`. Bounced sends are included in `sends`."""
    return enriched_sends.groupBy(*keys).agg(
        expr("count(*) AS sends"),
        *(
            expr(f"count_if({flag}) AS {count_col}")
            for count_col, flag in OUTCOME_COUNTS.items()
        ),
    )


def _sum_exprs(count_cols: Sequence[str]) -> list[Column]:
    return [expr(f"sum({count_col}) AS {count_col}") for count_col in count_cols]


def sum_counts(
    cube: DataFrame, keys: Sequence[str] = (), count_cols: Sequence[str] = COUNTS
) -> DataFrame:
    """Sum counts by `keys`. Without `keys`, return one row of totals (null for an empty cube)."""
    return cube.groupBy(*keys).agg(*_sum_exprs(count_cols))


def emails_per_opp(
    sends_col: str = "sends", opportunities_col: str = "opportunities"
) -> Column:
    """Compute the headline metric: sends per opportunity, or null if there are no opportunities."""
    return rounded_ratio(sends_col, opportunities_col).alias("emails_per_opp")


def with_metrics(counts_df: DataFrame) -> DataFrame:
    """Add the cube's four rates and `emails_per_opp`."""
    return counts_df.select(
        "*",
        percent("human_replies", "sends", 4).alias("hrr_pct"),
        percent("auto_replies", "sends", 4).alias("auto_rr_pct"),
        percent("opportunities", "sends", 6).alias("opp_rate_pct"),
        percent("bounces", "sends", 4).alias("bounce_rate_pct"),
        emails_per_opp(),
    )


def headline_metrics() -> list[Column]:
    """Return the three report metrics, rounded to their display precision."""
    return [
        percent("human_replies", "sends", 3).alias("hrr_pct"),
        percent("opportunities", "sends", 4).alias("opp_rate_pct"),
        emails_per_opp(),
    ]


def rollup_metrics(cube: DataFrame, dimensions: Sequence[str] = ()) -> DataFrame:
    """Compute counts and metrics by `dimensions`, always grouping by cohort as well."""
    return with_metrics(
        sum_counts(cube, list(dict.fromkeys(["cohort_type", *dimensions])))
    )


def rollup_all_grains(cube: DataFrame) -> DataFrame:
    """Compute `rollup_metrics` for every subset of the dimensions in a single pass.

    `grain` identifies the grouping set, distinguishing rolled-up dimensions from nulls in the data.
    """
    optional_dims = [name for name in DIMENSIONS if name != "cohort_type"]
    grouping_sets = [
        ["cohort_type", *subset]
        for size in range(len(optional_dims) + 1)
        for subset in combinations(optional_dims, size)
    ]
    grouped_dims = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in optional_dims)
    )
    totals = cube.groupingSets(grouping_sets, *DIMENSIONS).agg(
        grouped_dims.alias("kept"), *_sum_exprs(COUNTS)
    )
    grain = expr("coalesce(nullif(kept, ''), 'cohort') AS grain")
    return with_metrics(totals.select(grain, *DIMENSIONS, *COUNTS))


def filter_min_sample(
    counts_df: DataFrame, min_sends: int, min_opps: int = 0
) -> DataFrame:
    """Drop groups whose sample size is too small for reliable rates."""
    return counts_df.filter(
        (col("sends") >= min_sends) & (col("opportunities") >= min_opps)
    )


def pivot_cohorts(
    cube: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Pivot counts into `<cohort>_<count>` columns, using 0 where a cohort is absent."""
    return cube.groupBy(*keys).agg(
        *(
            expr(
                f"sum(if(cohort_type = '{cohort}', {count_col}, 0)) AS {cohort}_{count_col}"
            )
            for cohort in COHORTS
            for count_col in count_cols
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_and_sum(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union `dfs` and sum all non-key columns by `keys`, using 0 where an input lacks the group.

    This acts as a null-safe full outer join, implemented as a single partial aggregation.
    """
    combined = union_all(dfs)
    measures = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures)
    )
