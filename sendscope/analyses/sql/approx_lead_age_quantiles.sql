-- uses: enrich_sends
SELECT cohort_type, lead_source, send_week, sends,
       ages[(50 * sends + 99) // 100] AS p50_days,
       ages[(90 * sends + 99) // 100] AS p90_days,
       ages[(99 * sends + 99) // 100] AS p99_days
FROM (
    SELECT cohort_type, lead_source, send_week, count(*) AS sends,
           list_sort(list((send_date - created_at::DATE)::INTEGER)) AS ages
    FROM enrich_sends
    JOIN leads USING (lead_id)
    WHERE send_date IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
