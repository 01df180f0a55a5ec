-- Platforms ranked by reply rate in each industry, over the enriched sends called `period`.
SELECT min_sends, cohort_type, industry, sender_esp, sends,
       round(1e5 * replies / sends) / 1e3 AS hrr_pct,
       rank() OVER (
           PARTITION BY min_sends, cohort_type, industry ORDER BY replies / sends DESC
       )::INTEGER AS sender_rank
FROM (
    SELECT cohort_type, industry, sender_esp,
           count(*) AS sends, count(*) FILTER (human_reply) AS replies
    FROM period
    GROUP BY ALL
)
JOIN (VALUES (5000), (100)) minimums(min_sends) ON sends >= min_sends
