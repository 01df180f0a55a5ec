"""Reusable DataFrame transformations, including the cube aggregation."""
