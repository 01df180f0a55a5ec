"""Cohort-aware analytics for high-volume email outreach, built on Spark."""

from sendscope.operators.cube import build_cube
from sendscope.plans.store import Store
from sendscope.session import get_session
from sendscope.settings import Settings
from sendscope.sources.warehouse import Warehouse

__all__ = ["Settings", "Store", "Warehouse", "build_cube", "get_session"]
