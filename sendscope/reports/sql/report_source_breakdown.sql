-- uses: reported_sends
SELECT *,
       round(1e5 * human_replies / sends) / 1e3 AS hrr_pct,
       round(1e6 * opportunities / sends) / 1e4 AS opp_rate_pct,
       round(sends / nullif(opportunities, 0))::BIGINT AS emails_per_opp,
       rank() OVER (PARTITION BY cohort_type ORDER BY opportunities / sends DESC)::INTEGER
           AS rank_in_cohort
FROM (
    SELECT cohort_type, lead_source, count(*) AS sends,
           count(*) FILTER (human_reply) AS human_replies,
           count(*) FILTER (opportunity) AS opportunities
    FROM reported_sends
    GROUP BY ALL
)
