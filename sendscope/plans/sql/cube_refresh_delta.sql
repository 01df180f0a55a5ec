-- uses: counts_around_refresh AS signed_counts, summed_changes
SELECT * FROM summed_changes
