"""Parameters for the preset queries.

Each package has a `queries` module whose functions take only a session and a data directory.
Together they form a reproducible analysis as of Monday 2025-06-02, with minimum sample sizes
scaled down for low send volumes. For other dates or volumes, call the functions they wrap.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from sendscope.analyses.settling import SETTLE_DAYS
from sendscope.dimensions import DIMENSIONS
from sendscope.operators.cube import build_cube
from sendscope.operators.enrich import enrich_sends
from sendscope.reports.sections import Thresholds
from sendscope.sources.warehouse import Warehouse

AS_OF = date(2025, 6, 2)
SETTLED_THROUGH = AS_OF - timedelta(days=SETTLE_DAYS)
YEAR_START = date(2025, 1, 1)
YEAR_END = date(2025, 12, 31)
REPORT_WINDOW = (date(2025, 5, 12), date(2025, 6, 1))

SMALL_VOLUME = Thresholds(
    cell_sends=50,
    cell_opps=2,
    industry_sends=100,
    cell_weekly_sends=20,
    source_weekly_sends=200,
)

# Minimum sends per cell over its full history, rather than within one report window.
SMALL_VOLUME_CELL_SENDS = 150


def load_cube(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = DIMENSIONS,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Build the cube from `data_dir`, reading only the data needed for its grain and weeks."""
    return build_cube(
        *Warehouse(spark, data_dir).star, start=start, end=end, dimensions=dimensions
    )


def load_enriched_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and enrich the sends in `data_dir`."""
    return enrich_sends(*Warehouse(spark, data_dir).star)
