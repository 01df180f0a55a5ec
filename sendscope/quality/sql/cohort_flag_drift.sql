-- uses: classify_leads
SELECT lead_source, cohort_type, cohort_flag, count(*) AS lead_count,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM leads
JOIN classify_leads USING (lead_id)
WHERE cohort_flag IS NULL OR cohort_flag <> cohort_type
GROUP BY ALL
