"""Analyses over the cube or enriched sends. Cohorts are analysed separately throughout.

Functions that take `as_of` and `weeks` filter to the weeks starting at most `weeks` weeks before
`as_of`. If `as_of` is omitted, all input rows are used.
"""
