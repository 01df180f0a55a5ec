"""Cross-check built-in queries against their reference SQL in DuckDB."""

import pytest

from sendscope.cli import discover_queries
from sendscope.crosscheck import crosscheck_files

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in crosscheck_files()]


def test_only_estimates_and_models_lack_reference_sql():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == {
        "approx_lead_reach",
        "approx_source_overlap",
        "approx_top_recipient_domains",
        "bayesian_decay_alerts",
        "cell_rate_forecast",
        "cell_rate_shrinkage",
        "factorial_test_assignment",
        "industry_mapping_model",
        "lead_opportunity_scores",
        "mix_adjusted_effects",
        "opportunity_decay_alerts",
        "reply_propensity_model",
        "volume_allocation_plan",
    }
