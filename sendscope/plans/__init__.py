"""Multi-step jobs that persist their results. All are safe to interrupt and rerun."""
