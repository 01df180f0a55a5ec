"""Table deltas as signed rows: negative weights are deletes and positive weights are inserts.

Sums and joins distribute over signed rows, so a table's aggregates can be maintained
incrementally by aggregating only the delta.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sendscope.operators.metrics import sum_counts, union_all

# Row multiplicity: the number of copies inserted (positive) or deleted (negative).
WEIGHT_COLUMN = "_weight"


def scale_weights(rows: DataFrame, factor: int = 1) -> DataFrame:
    """Multiply each row's weight by `factor`. Unweighted rows default to a weight of 1."""
    weight = (
        col(WEIGHT_COLUMN) if WEIGHT_COLUMN in rows.columns else lit(1).cast("long")
    )
    return rows.withColumn(WEIGHT_COLUMN, weight * factor)


def change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the delta from `before` to `after` as signed rows."""
    return union_all([scale_weights(before, -1), scale_weights(after)])


def net(rows: DataFrame, measures: Sequence[str] = (WEIGHT_COLUMN,)) -> DataFrame:
    """Sum `measures` grouped by all other columns, dropping groups where every sum is zero."""
    totals = sum_counts(rows, rows.drop(*measures).columns, measures)
    return totals.filter(" OR ".join(f"{measure} != 0" for measure in measures))
