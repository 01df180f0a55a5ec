"""Data quality checks that reconcile metrics with their sources before publication."""
