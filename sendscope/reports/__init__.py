"""Executive report sections, built as DataFrames and published by `sendscope.plans`."""
