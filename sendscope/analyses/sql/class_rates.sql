-- Both cohorts per recipient class, over the enriched sends called `period`.
SELECT recipient_class,
       count(*) FILTER (cohort_type = 'intent') AS intent_sends,
       round(1e5 * count(*) FILTER (cohort_type = 'intent' AND human_reply)
             / nullif(intent_sends, 0)) / 1e3 AS intent_hrr_pct,
       count(*) FILTER (cohort_type = 'prospecting') AS prospecting_sends,
       round(1e5 * count(*) FILTER (cohort_type = 'prospecting' AND human_reply)
             / nullif(prospecting_sends, 0)) / 1e3 AS prospecting_hrr_pct
FROM period
GROUP BY 1
