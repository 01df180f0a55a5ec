-- uses: rollup_counts
SELECT cohort_type, industry, sender_esp, recipient_class, sends,
       round(1e5 * human_replies / sends) / 1e3 AS hrr_pct
FROM rollup_counts
WHERE grain = 'sender_esp,recipient_class,industry' AND sender_esp IS NOT NULL AND sends >= 100
QUALIFY human_replies / sends = max(human_replies / sends) OVER (PARTITION BY cohort_type, industry)
