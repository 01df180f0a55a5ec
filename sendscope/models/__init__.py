"""Estimation and prediction models, all fitted on aggregated counts rather than raw send rows."""
