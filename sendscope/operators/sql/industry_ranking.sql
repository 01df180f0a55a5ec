-- uses: rollup_metrics
SELECT * EXCLUDE (grain, send_week, sender_esp, recipient_class, lead_source),
       rank() OVER (PARTITION BY cohort_type ORDER BY opportunities / sends DESC)::INTEGER
           AS rank_in_cohort
FROM rollup_metrics
WHERE grain = 'industry'
