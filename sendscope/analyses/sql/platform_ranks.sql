-- Platforms ranked by opportunity rate, over the enriched sends called `period`.
SELECT cohort_type, sender_esp, sends,
       round(1e5 * replies / sends) / 1e3 AS hrr_pct,
       round(1e6 * opps / sends) / 1e4 AS opp_rate_pct,
       round(sends / nullif(opps, 0))::BIGINT AS emails_per_opp,
       rank() OVER (PARTITION BY cohort_type ORDER BY opps / sends DESC)::INTEGER AS rank_in_cohort
FROM (
    SELECT cohort_type, sender_esp, count(*) AS sends,
           count(*) FILTER (human_reply) AS replies, count(*) FILTER (opportunity) AS opps
    FROM period
    GROUP BY ALL
)
