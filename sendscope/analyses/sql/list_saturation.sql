-- uses: saturation_counts AS counts, with_metrics
SELECT * FROM with_metrics
