-- uses: enrich_sends, counted_sends
WITH both_sides AS (
    SELECT true AS in_cube, cohort_type AS cohort, send_week FROM enrich_sends
    UNION ALL
    SELECT false, cohort_flag, send_week FROM counted_sends LEFT JOIN leads USING (lead_id)
)
SELECT if(grouping(cohort) = 0, 'cohort', 'week') AS dimension,
       coalesce(cohort, send_week::VARCHAR) AS dimension_value,
       count(*) FILTER (in_cube) AS cube_sends,
       count(*) FILTER (NOT in_cube) AS source_sends
FROM both_sides
GROUP BY GROUPING SETS (cohort, send_week)
HAVING cube_sends <> source_sends
