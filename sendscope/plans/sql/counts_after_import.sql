-- uses: import_leads AS leads, cube_counts
SELECT * FROM cube_counts
