-- uses: enrich_sends
SELECT industry,
       count(*) FILTER (cohort_type = 'intent') AS intent_sends,
       count(*) FILTER (cohort_type = 'intent' AND opportunity) AS intent_opportunities,
       count(*) FILTER (cohort_type = 'prospecting') AS prospecting_sends,
       count(*) FILTER (cohort_type = 'prospecting' AND opportunity) AS prospecting_opportunities
FROM enrich_sends
GROUP BY ALL
