-- uses: counts_around_runs AS signed_counts, summed_changes
SELECT * FROM summed_changes
