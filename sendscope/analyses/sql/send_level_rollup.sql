-- uses: entity_counts AS counts, with_metrics
SELECT * FROM with_metrics
